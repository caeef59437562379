"""Parquet tables with atomic writes, so an interrupted job never exposes partial data.

Each write is a regular Spark write to a staging subdirectory, which is renamed into place on
completion. The table types differ only in which subdirectories they read.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from themeloom.sources.folders import AtomicDirectory

_METADATA_FILE = "_notes.json"


class _Table:
    """Base class for tables stored as `<part>=<id>` subdirectories. The schema is inferred if not declared.

    If `divide_by` is set, data is partitioned by that column to allow partition pruning.
    """

    part: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        divide_by: str | None = None,
    ):
        self.spark = spark
        self.divide_by = [divide_by] if divide_by else []
        self.folder = AtomicDirectory(spark, path)
        self.schema = StructType.fromDDL(schema) if schema else None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts())

    def read_parts(self, part_names: Sequence[str]) -> DataFrame:
        """Read the given subdirectories."""
        return self._scan(part_names).drop(self.part)

    def _parts(self) -> list[str]:
        return self.folder.names(f"{self.part}=")

    def _write(self, rows: DataFrame, name: str, metadata: dict | None = None) -> None:
        self.schema = self.schema or rows.schema.toNullable()
        staging_name = self.folder.staging_name()
        self._save(
            rows.select(*self.schema.names).to(self.schema),
            self.folder.path_of(staging_name),
        )
        if metadata:
            self.folder.write_json(f"{staging_name}/{_METADATA_FILE}", metadata)
        self.folder.publish(staging_name, name)

    def _save(self, rows: DataFrame, path: str) -> None:
        rows = self._by_folder(rows) if self.divide_by else rows
        rows.write.partitionBy(*self.divide_by).parquet(path)

    def _by_folder(self, rows: DataFrame) -> DataFrame:
        """Repartition by the partition column to avoid writing one file per task to every partition directory.

        The rebalance hint requires adaptive query execution, which Spark disables for stateful streaming batches.
        Range partitioning has the same effect there: a small partition gets one task and a large one gets several.
        """
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return rows.hint("rebalance", *self.divide_by)
        return rows.repartitionByRange(*self.divide_by, xxhash64(*rows.columns))

    def _notes(self, name: str) -> dict:
        return (
            self.folder.read_json(f"{name}/{_METADATA_FILE}")
            if self.folder.has(f"{name}/{_METADATA_FILE}")
            else {}
        )

    def _scan(self, part_names: Sequence[str]) -> DataFrame:
        if not part_names:
            if self.schema is None:
                raise FileNotFoundError(f"no table at {self.folder.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.option("basePath", self.folder.path).parquet(
            *map(self.folder.path_of, part_names)
        )


class AppendTable(_Table):
    """A table of appended loads. Writes are idempotent per load ID."""

    part = "load"

    def append(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Append `rows`, matching columns by name, and return the stored load."""
        if not self.has_load(load_id):
            self._write(rows, f"{self.part}={load_id}")
        return self.read_load(load_id)

    def replace(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Replace all loads with `rows`, which may be derived from this table, and return the stored rows.

        The new load's metadata marks all earlier loads as superseded, so one rename commits the whole replacement.
        Their directories are retained for in-flight readers and to stop restarted jobs from appending them again.
        """
        if not self.has_load(load_id):
            self._write(rows, f"{self.part}={load_id}", {"retires": self._parts()})
        return self.read_load(load_id)

    def has_load(self, load_id: str) -> bool:
        """Return whether a load was ever committed, even if it has since been superseded."""
        return self.folder.has(f"{self.part}={load_id}")

    def current_parts(self, without_load: str | None = None) -> list[str]:
        """Return the subdirectories that `read` currently scans."""
        part_names = [
            name for name in self._parts() if name.partition("=")[2] != without_load
        ]
        superseded = {
            old_name
            for name in part_names
            for old_name in self._notes(name).get("retires", ())
        }
        return [name for name in part_names if name not in superseded]

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load."""
        return self.read_parts([f"{self.part}={load_id}"])

    def read(self, without_load: str | None = None) -> DataFrame:
        """Read all active loads. If `without_load` is set, read as if that load had never been written."""
        return self.read_parts(self.current_parts(without_load))


class VersionedTable(_Table):
    """A table that is fully replaced on each write. Readers see the latest committed version."""

    part = "version"

    def replace(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Write `rows` as a new version and return the stored rows. They may be derived from the current version."""
        version = get_next_version(self.folder)
        self._write(rows, version, metadata)
        return self.read_parts([version])

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.read_parts(self.current_parts())

    def current_parts(self) -> list[str]:
        """Return the subdirectories that `read` currently scans."""
        return self._parts()[-1:]

    def read_or_create(self, initial_df: DataFrame) -> DataFrame:
        """Read the latest version, creating the table from `initial_df` if it does not exist."""
        return self.read() if self.exists() else self.replace(initial_df)


class DatedTable(_Table):
    """A table where each write overwrites the specified dates and leaves the others unchanged.

    If `divided` is set, the data is also partitioned by date.
    """

    part = "version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        divided: bool = False,
    ):
        super().__init__(spark, path, schema, date_column if divided else None)
        self.column = date_column

    def replace_dates(
        self, rows: DataFrame, dates: Iterable[date], **metadata: Any
    ) -> None:
        """Overwrite `dates` with `rows`. Any of those dates with no matching rows is cleared."""
        version_metadata = {**metadata, "dates": [day.isoformat() for day in dates]}
        self._write(rows, get_next_version(self.folder), version_metadata)

    def note(self, key: str) -> Any:
        """Return a metadata value from the latest write."""
        return self._notes(self._parts()[-1])[key]

    def last_written_dates(self) -> set[date]:
        """Return the dates covered by the latest write."""
        return {
            date.fromisoformat(day) for day in self._notes(self._parts()[-1])["dates"]
        }

    def dates(self) -> set[date]:
        """Return the dates covered by any write."""
        return {date.fromisoformat(day) for day in self._version_of_dates()}

    def read(self) -> DataFrame:
        """Read the latest version of each date."""
        version_dates: dict[str, list[str]] = {}
        for day, name in self._version_of_dates().items():
            version_dates.setdefault(name, []).append(f"DATE '{day}'")
        # A directory name such as version=000002 is also the SQL predicate that selects that partition.
        sql = " OR ".join(
            f"({name} AND {self.column} IN ({', '.join(days)}))"
            for name, days in version_dates.items()
        )
        return self._scan(list(version_dates)).filter(sql or "false").drop(self.part)

    def _version_of_dates(self) -> dict[str, str]:
        return {
            day: name for name in self._parts() for day in self._notes(name)["dates"]
        }


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, updated by numbered batches of upserts and deletes.

    A batch normally stores only its delta, and readers keep the latest row per key. Every
    `COMPACT_EVERY` batches, a full snapshot is written instead to limit read amplification. If the
    table is partitioned by a key column, filters on that column benefit from partition pruning.
    """

    part = "batch"
    COMPACT_EVERY = 16
    DELETED = "is_deleted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        divide_by: str | None = None,
    ):
        super().__init__(spark, path, f"{schema}, {self.DELETED} BOOLEAN", divide_by)
        self.keys = list(keys)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key, deleting keys where `is_deleted` is true. Replaying a batch is a no-op."""
        batch_name = self._batch_name(batch_id)
        if self.folder.has(batch_name):
            return
        if self.DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(self.DELETED, lit(False))
        n_batches = len(self._parts())
        if n_batches and n_batches % self.COMPACT_EVERY == 0:
            unchanged_df = self.read().join(changes_df, self.keys, "left_anti")
            unchanged_df = unchanged_df.withColumn(self.DELETED, lit(False))
            changes_df = unchanged_df.unionByName(
                changes_df.select(*unchanged_df.columns).filter(f"NOT {self.DELETED}")
            )
        self._write(changes_df, batch_name)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to `before_batch`."""
        part_names = self._parts()
        if before_batch is not None:
            part_names = [
                name for name in part_names if name < self._batch_name(before_batch)
            ]
        part_names = part_names[
            max(len(part_names) - 1, 0) // self.COMPACT_EVERY * self.COMPACT_EVERY :
        ]
        df = self._scan(part_names)
        if len(part_names) > 1:
            latest_first = Window.partitionBy(*self.keys).orderBy(desc(self.part))
            df = df.withColumn("_age", row_number().over(latest_first)).filter(
                "_age = 1"
            )
        return df.filter(f"NOT {self.DELETED}").drop("_age", self.part, self.DELETED)

    def _batch_name(self, batch_id: int) -> str:
        return f"{self.part}={batch_id:09d}"


def get_next_version(directory: AtomicDirectory) -> str:
    """Return the name of the next version subdirectory."""
    latest_version = max(
        (int(name.partition("=")[2]) for name in directory.names("version=")), default=0
    )
    return f"version={latest_version + 1:06d}"
