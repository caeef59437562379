"""Helpers that avoid repeated evaluation of expensive expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, lit, split, struct, transform


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns so that each is evaluated once per row.

    After `withColumns`, Catalyst inlines an expression into every filter that references it, and into
    lambdas that then re-evaluate it for each array element. It does not inline generator output, so the
    columns are passed through a single-row `inline` generator.
    """
    values = array(struct(*(column.alias(name) for name, column in columns.items())))
    return (
        df.withColumn("_once", values).select("*", inline_outer("_once")).drop("_once")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` as an expression that evaluates `value` once, however often `func` references it."""
    return transform(array(value), func)[0]


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of numbers or dates, sent to the JVM in one call rather than one per element."""
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"ARRAY<{element_type}>")
