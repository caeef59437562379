"""Validation of raw feed records.

An invalid record gets a `reject_reason` and keeps its raw fields; it never fails the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from themeloom.functions.evaluation import compute_once
from themeloom.functions.parsing import is_missing, parse_date, parse_number
from themeloom.functions.status import status_from_flag
from themeloom.operators.catalog import names_by_id
from themeloom.scaling.skew import lookup_join

RAW_HEAT_FIELDS = ("obs_date", "val1", "val2")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason, dropping the `reject_reason` column."""
    return validated_df.filter("reject_reason IS NULL").drop("reject_reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return validated_df.filter("reject_reason IS NOT NULL")


def reject_where(validated_df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Mark the rows matching `condition` as rejected, preserving any existing reason."""
    return validated_df.withColumn(
        "reject_reason", coalesce("reject_reason", when(expr(condition), reason))
    )


def validate_constituents(raw_df: DataFrame) -> DataFrame:
    """Parse and validate each constituent record as one membership event.

    The feed uses `add_date` as the event date whenever it is present, even for a removal. An
    unparseable similarity defaults to 0, and a record with no date is accepted with a null `event_date`.
    """
    date_text = coalesce("add_date", "del_date")
    parsed_df = compute_once(
        raw_df,
        event_date=parse_date(substring_index(date_text, " ", 1)),
        similarity=coalesce(parse_number(col("concept_similarity")), lit(0.0)),
        status=status_from_flag(col("isvalid")),
    )
    return parsed_df.selectExpr(
        "*",
        "code AS symbol",
        "stock_name AS symbol_name",
        """CASE WHEN code IS NULL OR code = '' THEN 'missing_code'
                WHEN event_date IS NULL AND coalesce(add_date, del_date) != '' THEN 'bad_date'
           END AS reject_reason""",
    )


def validate_delivery(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Run `validate_constituents` and add each concept's current name, rejecting ids missing from the catalog."""
    enriched_df = lookup_join(
        validate_constituents(raw_df), names_by_id(catalog_df), "concept_id", how="left"
    )
    return reject_where(enriched_df, "concept IS NULL", "unknown_concept")


def validate_heat(raw_df: DataFrame) -> DataFrame:
    """Parse and validate heat observations. Missing numbers become null; a bad date or malformed number rejects the row."""
    raw_heat, raw_level = col("val1"), col("val2")
    parsed_df = compute_once(
        raw_df,
        trade_date=parse_date(col("obs_date")),
        hot_index=parse_number(raw_heat),
        concept_index=parse_number(raw_level),
    )
    return parsed_df.withColumn(
        "reject_reason",
        when(isnull("trade_date"), "bad_date")
        .when(isnull("hot_index") & ~is_missing(raw_heat), "bad_val1")
        .when(isnull("concept_index") & ~is_missing(raw_level), "bad_val2"),
    )


def clean_heat(raw_df: DataFrame) -> DataFrame:
    """Parse raw heat observations and return the accepted rows without their raw fields."""
    return select_accepted_heat(validate_heat(raw_df))


def select_accepted_heat(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows of `validate_heat` output without their raw fields."""
    return filter_accepted(validated_df).drop(*RAW_HEAT_FIELDS)


def clear_accepted_raw_text(validated_df: DataFrame) -> DataFrame:
    """Null out the raw fields of accepted heat observations to reduce storage. Rejected rows keep theirs."""
    is_rejected = isnotnull("reject_reason")
    return validated_df.withColumns(
        {field: when(is_rejected, col(field)) for field in RAW_HEAT_FIELDS}
    )
