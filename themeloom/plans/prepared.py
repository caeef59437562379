"""Precomputed, co-bucketed index inputs that are reused across periods and jobs.

Without them, each job rebuilds the exposure intervals from the full log and shuffles both the intervals and the
returns by stock. Here both are bucketed identically by stock, so jobs skip the raw tables and each task joins one
bucket of intervals with one bucket of returns. A prepared input is rebuilt when its raw files change.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit

from themeloom.functions.evaluation import literal_array
from themeloom.operators import returns
from themeloom.operators.calendars import Calendar
from themeloom.operators.index import Alignment, Exposures, Holdings
from themeloom.operators.returns import Market
from themeloom.scaling.runtime import run_concurrently, get_shuffle_partitions
from themeloom.scaling.skew import HotKeys
from themeloom.sources.buckets import Bucketing
from themeloom.sources.folders import AtomicDirectory
from themeloom.sources.inputs import compute_table_fingerprint, read_table
from themeloom.sources.warehouse import Warehouse

PREPARED_INPUTS_SETTING = "spark.themeloom.preparedInputs"
_INTERVALS_SCHEMA = (
    "concept STRING, symbol STRING, exposure DOUBLE, valid_from DATE, valid_to DATE"
)
_DAILY_RETURNS_SCHEMA = "trade_date DATE, symbol STRING, pct_chg DOUBLE"
_LAYOUT, _NOTES = "_layout.json", "_notes.json"


class PreparedInputs:
    """A data directory's prepared membership log and returns, stored under `root`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        root_dir = AtomicDirectory(spark, root)
        if not root_dir.has(_LAYOUT):
            root_dir.write_json(_LAYOUT, {"n_buckets": get_shuffle_partitions(spark)})
        self._spark = spark
        self._data_dir = data_dir
        self._warehouse = Warehouse(spark, root_dir.absolute_path())
        self._by_stock = Bucketing("symbol", root_dir.read_json(_LAYOUT)["n_buckets"])

    @classmethod
    def of_session(cls, spark: SparkSession, data_dir: str) -> "PreparedInputs | None":
        """Return the prepared inputs at the path in the session config, or None if no path is set."""
        root = spark.conf.get(PREPARED_INPUTS_SETTING, None)
        return cls(spark, data_dir, root) if root else None

    def holdings(
        self, start: date | None, end: date | None, alignment: Alignment
    ) -> Holdings:
        """Return holdings equivalent to calling `Holdings.of` on the raw tables."""
        exposures, market = run_concurrently(
            self._spark, lambda: self.exposures(end), lambda: self.market(start, end)
        )
        if start:
            active_intervals = exposures.intervals.filter(
                isnull("valid_to") | (col("valid_to") > start)
            )
            exposures = replace(exposures, intervals=active_intervals)
        return _BucketedHoldings.aligned(exposures, market, alignment)

    def exposures(self, cutoff: date | None = None) -> Exposures:
        """Return the exposures starting on or before `cutoff`. `is_common` flags stocks in very many concepts."""
        version_dir, metadata = self._current("membership_log", self._write_exposures)
        bucketed = self._by_stock.read(
            self._spark, version_dir.path_of("intervals"), _INTERVALS_SCHEMA
        )
        common = self._spark.read.schema(_INTERVALS_SCHEMA).parquet(
            version_dir.path_of("common_intervals")
        )
        intervals = bucketed.withColumn("is_common", lit(False)).union(
            common.withColumn("is_common", lit(True))
        )
        event_dates = explode(literal_array(metadata["event_dates"], "DATE")).alias(
            "valid_from"
        )
        starts_by_cutoff = (col("valid_from") <= cutoff) if cutoff else lit(True)
        return Exposures(
            intervals.filter(starts_by_cutoff),
            self._spark.read.schema("concept STRING").parquet(
                version_dir.path_of("concepts")
            ),
            self._spark.range(1, numPartitions=1)
            .select(event_dates)
            .filter(starts_by_cutoff),
            HotKeys(("concept",), dict(metadata["large_concepts"])),
            HotKeys(("symbol",), dict(metadata["common_stocks"])),
        )

    def market(self, start: date | None, end: date | None) -> Market:
        """Return the market data for a period, with one row per stock and day."""
        version_dir, metadata = self._current("stock_returns", self._write_returns)
        quotes = returns.between(
            self._by_stock.read(
                self._spark, version_dir.path_of("daily"), _DAILY_RETURNS_SCHEMA
            ),
            start,
            end,
        )
        trading_days = map(date.fromisoformat, metadata["trading_days"])
        calendar = Calendar(
            day for day in trading_days if (start or day) <= day <= (end or day)
        )
        return Market(quotes, calendar, HotKeys(("symbol",), {}), lies_by_stock=True)

    def _current(
        self, table_name: str, write_fn: Callable[[DataFrame, AtomicDirectory], dict]
    ) -> tuple[AtomicDirectory, dict]:
        """Return a prepared table's directory and metadata, building it with `write_fn` if missing or stale."""
        table_dir = AtomicDirectory(
            self._spark, self._warehouse.path_of(f"prepared_{table_name}")
        )
        fingerprint = compute_table_fingerprint(self._spark, self._data_dir, table_name)

        def write_version(path: str) -> None:
            staging_dir = AtomicDirectory(self._spark, path)
            metadata = write_fn(
                read_table(self._spark, self._data_dir, table_name), staging_dir
            )
            staging_dir.write_json(_NOTES, {**metadata, "source": fingerprint})

        latest_version = max(table_dir.names("version="), default=None)
        if (
            latest_version
            and table_dir.read_json(f"{latest_version}/{_NOTES}")["source"]
            == fingerprint
        ):
            version_dir = AtomicDirectory(
                self._spark, table_dir.path_of(latest_version)
            )
        else:
            version_dir = AtomicDirectory(
                self._spark,
                self._warehouse.export(f"prepared_{table_name}", write_version),
            )
        return version_dir, version_dir.read_json(_NOTES)

    def _write_exposures(self, log: DataFrame, version_dir: AtomicDirectory) -> dict:
        """Write the exposures and return their metadata. Common stocks are left unbucketed to avoid bucket skew."""
        exposures = Exposures.of(log)
        intervals = exposures.intervals
        is_common = exposures.common_stocks.contains()
        event_dates, *_ = run_concurrently(
            self._spark,
            lambda: Calendar.of(exposures.event_dates, "valid_from"),
            lambda: self._by_stock.write(
                intervals.filter(~is_common),
                version_dir.path_of("intervals"),
                "valid_to",
            ),
            lambda: intervals.filter(is_common).write.parquet(
                version_dir.path_of("common_intervals")
            ),
            lambda: exposures.concepts.write.parquet(version_dir.path_of("concepts")),
        )
        return {
            "event_dates": [day.isoformat() for day in event_dates.days],
            "large_concepts": list(exposures.large_concepts.slices.items()),
            "common_stocks": list(exposures.common_stocks.slices.items()),
        }

    def _write_returns(
        self, raw_returns: DataFrame, version_dir: AtomicDirectory
    ) -> dict:
        daily_returns = returns.compute_daily_means(
            returns.filter_valid_returns(raw_returns)
        ).drop("n_values")
        path = version_dir.path_of("daily")
        self._by_stock.write(daily_returns, path, "trade_date")
        calendar = Calendar.of(
            self._spark.read.schema(_DAILY_RETURNS_SCHEMA).parquet(path), "trade_date"
        )
        return {"trading_days": [day.isoformat() for day in calendar.days]}


@dataclass(frozen=True)
class _BucketedHoldings(Holdings):
    """Holdings that attach returns to spans with a bucketed join, except for common stocks."""

    def priced_spans(self) -> DataFrame:
        """Return the spans with their daily `returns` array. Only the spans of common stocks need a shuffle."""
        intervals = self.exposures.intervals
        common_stocks = self.exposures.common_stocks
        return_vectors = self.market.vectors()
        bucketed_spans = self.spans_of(intervals.filter("NOT is_common")).join(
            return_vectors.hint("merge"), "symbol", "left"
        )
        bucketed_spans = self.own_days(bucketed_spans, "returns")
        if not common_stocks:
            return bucketed_spans
        common_spans = self.spans_of(intervals.filter("is_common"))
        return bucketed_spans.unionByName(
            self.attach(
                common_spans, return_vectors.filter(common_stocks.contains()), "returns"
            )
        )
