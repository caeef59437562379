"""Input table readers. Each table is a `<name>.parquet` file or directory under the data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from themeloom.schemas import INPUT_TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def compute_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int:
    """Hash an input table's file metadata to detect added, removed or rewritten files without opening them."""
    files_df = spark.read.load(
        f"{data_dir}/{name}.parquet", format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source rejects a plain file path but accepts a glob matching a file or directory.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
