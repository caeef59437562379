"""Read and write the concept catalog as headerless UTF-8 CSV with name and ID fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_csv, lit, when

SCHEMA = "concept STRING, concept_id STRING"

# Spark's CSV reader silently repairs malformed quoting, so validate each line before parsing it.
_VALID_LINE_PATTERN = r'\A(?:"(?:[^"]++|"")++"|[^",]++),(?:"[0-9]++"|[0-9]++)\z'
_CSV_OPTIONS = {"quote": '"', "escape": '"'}

# Spark strips a BOM at the start of a file or CSV record, but a BOM in a name is data. To preserve it, the
# writer puts a blank line before lines that start with one, and the reader prepends an empty field to every line.
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line_text` column as text files."""
    line = col("line_text")
    bom_safe_line = when(
        line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)
    ).otherwise(line)
    lines.select(bom_safe_line).write.text(path)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-empty line with its parsed fields or a `reject_reason`. Whitespace is not trimmed.

    A valid line has a non-empty name and a digits-only ID. Either may be quoted, with embedded quotes doubled.
    """
    lines_df = (
        spark.read.schema("line_text STRING").text(path).filter("line_text != ''")
    )
    is_valid = col("line_text").rlike(_VALID_LINE_PATTERN)
    fields = from_csv(
        concat(lit(","), "line_text"), f"padding STRING, {SCHEMA}", _CSV_OPTIONS
    )
    return lines_df.withColumn("fields", when(is_valid, fields)).select(
        "line_text",
        "fields.concept",
        "fields.concept_id",
        when(~is_valid, "bad_line").alias("reject_reason"),
    )
