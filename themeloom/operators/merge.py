"""Combine batches by union or keyed upsert."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def union_batches(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        first_df,
    )


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return `value_cols` from the latest row per key, ordered by `order_cols`, which must have no ties."""
    sort_key = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    return df.groupBy(*key_cols).agg(
        *(max_by(col_name, sort_key).alias(col_name) for col_name in value_cols)
    )


def build_initial_upsert(
    source_df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build the initial load of a merged table, equivalent to an `upsert` into an empty target."""
    return source_df.selectExpr(*key_cols, *value_cols, "'inserted' AS change_kind")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Merge two tables with unique, non-null keys. Source values overwrite the target even when null; nothing is deleted.

    `change_kind` indicates whether a key was inserted, updated, unchanged, or retained from the target.
    """
    old_df = target_df.select(*key_cols, struct(*value_cols).alias("old"))
    new_df = source_df.select(*key_cols, struct(*value_cols).alias("new"))
    return old_df.join(new_df, list(key_cols), "full").selectExpr(
        *key_cols,
        *(f"coalesce(new, old).{col_name} AS {col_name}" for col_name in value_cols),
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'retained'
                WHEN old = new THEN 'unchanged'
                ELSE 'updated' END AS change_kind""",
    )
