"""Access to a job's output tables and exports."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from themeloom.scaling.runtime import run_concurrently, shared_folder
from themeloom.sources.clustered import ClusteredTable
from themeloom.sources.folders import AtomicDirectory
from themeloom.sources.tables import (
    AppendTable,
    DatedTable,
    KeyedTable,
    VersionedTable,
    get_next_version,
)


def format_run_id(run_time: datetime) -> str:
    """Format the ID under which a run stores its output. A restart with the same `run_time` finds that output."""
    return run_time.strftime("%Y%m%dT%H%M%S_%f")


class Warehouse:
    """A directory of named tables. `root` defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{shared_folder(spark)}/themeloom-{uuid.uuid4().hex}"

    def path_of(self, name: str) -> str:
        """Return the path of a table or export."""
        return f"{self.root}/{name}"

    def appendable(
        self, name: str, schema: str | None = None, divide_by: str | None = None
    ) -> AppendTable:
        """Return a table that supports idempotent appends by load ID."""
        return AppendTable(self.spark, self.path_of(name), schema, divide_by)

    def versioned(self, name: str, schema: str | None = None) -> VersionedTable:
        """Return a table that is fully replaced on each write."""
        return VersionedTable(self.spark, self.path_of(name), schema)

    def clustered(
        self, name: str, schema: str, key: str, is_skewed: bool = False
    ) -> ClusteredTable:
        """Return a versioned table optimized for key lookups. Set `is_skewed` if the data may have hot keys."""
        return ClusteredTable(self.spark, self.path_of(name), schema, key, is_skewed)

    def dated(
        self, name: str, schema: str, date_column: str, divided: bool = False
    ) -> DatedTable:
        """Return a table that supports overwrites by date."""
        return DatedTable(self.spark, self.path_of(name), schema, date_column, divided)

    def keyed(
        self, name: str, schema: str, keys: Sequence[str], divide_by: str | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts and deletes by key."""
        return KeyedTable(self.spark, self.path_of(name), schema, keys, divide_by)

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Stage an export with `write_fn`, publish it as the next version of `name`, and return its path."""
        directory = AtomicDirectory(self.spark, self.path_of(name))
        staging_name = directory.staging_name()
        version = get_next_version(directory)
        write_fn(directory.path_of(staging_name))
        directory.publish(staging_name, version)
        return directory.path_of(version)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables concurrently and return the stored rows by table name."""
        write_tasks = [
            partial(self.versioned(name).replace, df) for name, df in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def append_all(
        self,
        tables: Mapping[str, DataFrame],
        load_id: str,
        schemas: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Append one load to each table concurrently and return the stored loads by table name."""
        write_tasks = [
            partial(
                self.appendable(name, schemas[name] if schemas else None).append,
                df,
                load_id,
            )
            for name, df in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )
