"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from themeloom.scaling.runtime import scratch_result

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def row_key() -> Column:
    """Return a digest that identifies a document by both `doc_id` and `text`."""
    return digest(
        concat(
            coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
        )
    )


def uniform(*columns: Column) -> Column:
    """Hash `columns` to a uniform value in the open interval (0, 1), so task retries are deterministic."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of `df`."""
    max_underscores = max(
        (len(column) - len(column.lstrip("_")) for column in df.columns), default=0
    )
    return ["_" * (max_underscores + 1) + name for name in names]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table in the shared directory and clean up its upstream shuffle files."""
    return materialize_with_cleanup(lambda: df)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` as `stored` does, and also remove its intermediate scratch tables."""
    with ExitStack() as stack:

        def with_shuffle_cleanup() -> DataFrame:
            df = compute()
            conf = df.sparkSession.conf
            stack.callback(conf.set, _SHUFFLE_CLEANUP, conf.get(_SHUFFLE_CLEANUP))
            conf.set(_SHUFFLE_CLEANUP, "true")
            return df

        return scratch_result(with_shuffle_cleanup)


def attach(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns of `lookup` to `df` with a null-safe join of `keys` to the leading columns of `lookup`.

    Both join inputs come directly from a shuffle, so adaptive query execution can split a hot key.
    """
    key_cols = unique_column_names(df, *(f"key{i}" for i in range(len(keys))))
    value_cols = lookup.columns[len(keys) :]
    keyed = df.withColumns(dict(zip(key_cols, keys))).drop(*value_cols)
    lookup = lookup.toDF(*(f"{name}_found" for name in key_cols), *value_cols)
    joined = keyed.join(
        lookup, [col(name).eqNullSafe(col(f"{name}_found")) for name in key_cols], how
    )
    return joined.drop(*key_cols, *(f"{name}_found" for name in key_cols))


def range_offsets(amounts: DataFrame) -> DataFrame:
    """Given (group, range, amount) rows, return each range's offset: the total of the preceding ranges in its group."""
    totals = (
        amounts.toDF("group", "range", "amount")
        .groupBy("group", "range")
        .agg(F.sum("amount").alias("total"))
    )
    offset = F.sum("total").over(Window.partitionBy("group").orderBy("range")) - col(
        "total"
    )
    return stored(totals.select("group", "range", offset.alias("offset")))


def with_prefix_sum(
    df: DataFrame,
    name: str,
    offsets: DataFrame,
    keys: Sequence[Column],
    order_by: Sequence[Column],
    amount: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of `amount` within each group, without sorting a whole group in one task.

    `keys` identifies a row's group and its range within that group, `offsets` comes from `range_offsets`, and
    `order_by` sorts the rows within a range.
    """
    (offset_col,) = unique_column_names(df, "offset")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = attach(df, keys, offsets.withColumnRenamed("offset", offset_col))
    return joined.withColumn(
        name, col(offset_col) + F.sum(amount).over(window) - amount
    ).drop(offset_col)


def with_tie_numbers(
    df: DataFrame, name: str, tie_key: Column, is_tied: Column
) -> DataFrame:
    """Number tied rows from 0 per `tie_key`, using per-partition offsets to handle large groups. Other rows get 0."""
    (partition_col,) = unique_column_names(df, "part")
    tied = stored(df.filter(is_tied).withColumn(partition_col, spark_partition_id()))
    keys = [tie_key, col(partition_col)]
    one = lit(1)
    numbered = with_prefix_sum(
        tied,
        name,
        range_offsets(tied.select(*keys, one)),
        keys,
        [col(partition_col)],
        one,
    )
    return (
        df.filter(~is_tied).withColumn(name, lit(0)).union(numbered.drop(partition_col))
    )
