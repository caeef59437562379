"""Bucketed Parquet datasets, which can be joined and aggregated on the bucket key without a shuffle.

Spark supports bucketing only through its catalog, so each call registers the directory as a uniquely named
external table and drops it afterwards. The data files remain and can be read by any later session.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Bucketing:
    """A bucket spec that hashes `key` into `n_buckets`. Tables with the same spec are co-partitioned."""

    key: str
    n_buckets: int

    def write(self, df: DataFrame, path: str, sort_column: str) -> None:
        """Write one file per bucket to a new directory, sorted by `sort_column` so filters on it can skip pages."""
        writer = (
            df.repartition(self.n_buckets, self.key)
            .write.bucketBy(self.n_buckets, self.key)
            .sortBy(sort_column)
        )
        with _temporary_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a dataset written with this bucket spec."""
        bucket_ddl = (
            f"USING parquet CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS"
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) {bucket_ddl} LOCATION :path",
                args={"path": path},
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"themeloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
