"""A table clustered by key to support lookups without a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from themeloom.scaling.runtime import get_shuffle_partitions, spread
from themeloom.sources.tables import VersionedTable

_BUCKET = "bucket"


class ClusteredTable(VersionedTable):
    """A versioned table that is hash-partitioned by `key` and sorted by `key` within each file.

    A lookup lists and opens only the partitions for the requested keys. Within those, Parquet min/max statistics
    let it skip irrelevant pages, so lookup cost does not grow with table size.
    """

    PAGE_ROWS = 2000
    # Maximum number of keys to push down as an IN filter; larger lookups use a semi join.
    MOST_LISTED_KEYS = 1000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        is_skewed: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.key, self.is_skewed = key, is_skewed

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new version with one bucket per shuffle partition, and return the stored rows."""
        return super().replace(rows, n_buckets=get_shuffle_partitions(self.spark))

    def read_parts(self, part_names: Sequence[str]) -> DataFrame:
        """Read the given subdirectories."""
        return super().read_parts(part_names).drop(_BUCKET)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows of the latest version that match `keys_df` on the key column."""
        versions = self.current_parts()
        keys_df = keys_df.select(self.key).dropna().distinct()
        if not versions:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        n_buckets = self._notes(versions[0]).get("n_buckets")
        if n_buckets is None:
            return self.read().join(keys_df, self.key, "left_semi")

        hashed_df = keys_df.withColumn(_BUCKET, self._bucket(n_buckets))
        key_rows = hashed_df.limit(self.MOST_LISTED_KEYS + 1).collect()
        use_filter = len(key_rows) <= self.MOST_LISTED_KEYS
        buckets = {
            row[_BUCKET]
            for row in (
                key_rows
                if use_filter
                else hashed_df.select(_BUCKET).distinct().collect()
            )
        }
        bucket_dirs = (
            f"{versions[0]}/{_BUCKET}={bucket}" for bucket in sorted(buckets)
        )
        df = self.read_parts([name for name in bucket_dirs if self.folder.has(name)])
        if use_filter:
            return df.filter(_is_among(self.key, [row[self.key] for row in key_rows]))
        return df.join(keys_df, self.key, "left_semi")

    def _save(self, rows: DataFrame, path: str) -> None:
        # Rows aggregated by key already have the partitioning that `spread` requires, so Spark skips that shuffle.
        rows = rows.withColumn(
            _BUCKET, self._bucket(get_shuffle_partitions(self.spark))
        )
        rows = (
            rows.hint("rebalance", _BUCKET)
            if self.is_skewed
            else spread(rows, self.key)
        )
        writer = rows.sortWithinPartitions(_BUCKET, self.key).write.partitionBy(_BUCKET)
        writer.option("parquet.page.row.count.limit", self.PAGE_ROWS).parquet(path)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(F.hash(self.key), lit(n_buckets))


def _is_among(column: str, values: list[str]) -> Column:
    """Build a SQL IN predicate, avoiding the per-value JVM call of `isin`. Hex literals need no escaping."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"{column} IN ({literals})" if values else "false")
