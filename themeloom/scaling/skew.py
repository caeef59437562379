"""Detect hot keys that are too large for one task, and mitigate join skew with salting."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, expr, lit, pmod, sequence, xxhash64

from themeloom.scaling.runtime import get_shuffle_partitions, spread

HOT_KEY_ROWS_SETTING = "spark.themeloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum slice count for skewed data: a few per partition, so hashing balances the load."""
    return 4 * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the `keys` columns, as a mapping from key hash to number of slices (salt values).

    The set of hot keys affects only how work is distributed, never the result. Counts can therefore come
    from any cheap table with a similar key distribution, such as the raw input of a cleaning step.
    """

    keys: tuple[str, ...]
    slices: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, *keys: str, fan_out: int = 1) -> "HotKeys":
        """Detect hot keys by counting rows per key, weighting each row by `fan_out`.

        At most a few keys per shuffle partition are collected. Any remaining key holds only a
        fraction of an average partition, so it cannot cause a straggler task.
        """
        return cls.of_counts(
            df.groupBy(xxhash64(*keys)).count(), *keys, fan_out=fan_out
        )

    @classmethod
    def of_counts(
        cls, key_counts: DataFrame, *keys: str, fan_out: int = 1
    ) -> "HotKeys":
        """Detect hot keys like `find`, from precomputed rows of each key's `xxhash64` and `count`."""
        spark = key_counts.sparkSession
        rows_per_slice = max(hot_key_rows(spark) // max(fan_out, 1), 1)
        max_slices = get_max_slices(spark)
        top_keys = (
            key_counts.filter(f"count > {rows_per_slice}")
            .orderBy(desc("count"))
            .limit(max_slices)
            .collect()
        )
        return cls(
            keys,
            {
                key: min(1 << math.ceil(math.log2(n_rows / rows_per_slice)), max_slices)
                for key, n_rows in top_keys
            },
        )

    def times(self, other: "HotKeys", max_slices: int) -> "HotKeys":
        """Multiply each key's slice count by its count in `other`, up to `max_slices`, for work that scales with both."""
        key_hashes = self.slices.keys() | other.slices.keys()
        return HotKeys(
            self.keys,
            {
                key: min(self.slices.get(key, 1) * other.slices.get(key, 1), max_slices)
                for key in key_hashes
            },
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def contains(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return expr(self._is_among(self.slices)) if self else lit(False)

    def scatter(self, df: DataFrame, salt_column: str, by: Sequence[str]) -> DataFrame:
        """Assign each row a salt value. Hashing `by` keeps the salt deterministic across task retries."""
        return df.withColumn(
            salt_column, pmod(xxhash64(*by), self._slice_count()).cast("int")
        )

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(
            salt_column, explode(sequence(lit(0), self._slice_count() - 1))
        )

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"{self._hash} IN ({', '.join(f'{key}L' for key in hashes)})"

    def _slice_count(self) -> Column:
        """Return each row's slice count. Counts are powers of two, so a few set lookups cover any number of hot keys."""
        hashes_by_count = groupby(
            sorted(self.slices, key=self.slices.get, reverse=True), self.slices.get
        )
        when_clauses = " ".join(
            f"WHEN {self._is_among(hashes)} THEN {count}"
            for count, hashes in hashes_by_count
        )
        return expr(
            f"CASE WHEN NOT {self._is_among(self.slices)} THEN 1 {when_clauses} END"
        )


def summarize_by_key(
    df: DataFrame, hot_keys: HotKeys, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn`, an aggregation within `hot_keys.keys` whose partial aggregates are larger than its input.

    Non-hot keys are repartitioned first to avoid shuffling partial aggregates. Hot keys stay distributed
    across the cluster; there are few of them, so their partial aggregates are small.
    """
    if not hot_keys:
        return aggregate_fn(spread(df, *hot_keys.keys))
    non_hot_df = aggregate_fn(spread(df.filter(~hot_keys.contains()), *hot_keys.keys))
    return non_hot_df.unionByName(aggregate_fn(df.filter(hot_keys.contains())))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    by: Sequence[str],
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join on `hot_keys.keys`, where `lookup` has few rows per key and `df` may be skewed.

    Rows with a hot key are salted by a hash of the `by` columns, and the matching lookup rows are
    replicated for each salt value.
    """
    return join_presalted(
        salt_and_repartition(df, hot_keys, by, also_on), lookup, hot_keys, how, also_on
    )


def salt_and_repartition(
    df: DataFrame, hot_keys: HotKeys, by: Sequence[str], also_on: Sequence[str] = ()
) -> DataFrame:
    """Salt and repartition `df` as the first step of `salted_join`, so multiple joins can reuse the partitioning."""
    if not hot_keys:
        return spread(df, *hot_keys.keys, *also_on)
    return spread(hot_keys.scatter(df, "_salt", by), *hot_keys.keys, *also_on, "_salt")


def join_presalted(
    salted_df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join the output of `salt_and_repartition` to `lookup`, as the second step of `salted_join`."""
    if not hot_keys:
        return salted_df.join(lookup, [*hot_keys.keys, *also_on], how)
    return salted_df.join(
        hot_keys.replicate(lookup, "_salt"), [*hot_keys.keys, *also_on, "_salt"], how
    ).drop("_salt")


def lookup_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with non-null keys, relying on adaptive query execution (AQE) to handle skew.

    This avoids counting keys up front. However, AQE splits a skewed partition only if both sides come
    directly from a shuffle, and a lookup already aggregated by the join key gets no separate shuffle.
    The null-safe join condition forces one.
    """
    renamed_lookup = lookup.withColumnsRenamed({key: f"_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
    return df.join(renamed_lookup, join_condition, how).drop(
        *(f"_{key}" for key in keys)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: tuple[HotKeys, HotKeys],
    by: tuple[Sequence[str], Sequence[str]],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner join inputs that may both be skewed, salting each side to split a hot key's matches into a grid of tiles."""
    (left_hot_keys, right_hot_keys), (left_by, right_by) = hot_keys, by
    if right_hot_keys:
        left = right_hot_keys.replicate(left, "_tile")
        right = right_hot_keys.scatter(right, "_tile", right_by)
        also_on = [*also_on, "_tile"]
    return salted_join(left, right, left_hot_keys, left_by, also_on=also_on).drop(
        "_tile"
    )


def find_tiled_join_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
    """Find the keys to salt on one side of a `tiled_join` to limit the output rows per tile."""
    return HotKeys.find(df, *keys, fan_out=math.isqrt(hot_key_rows(df.sparkSession)))
