"""Running and trailing windows over series of any length.

A window function processes each series in a single task. That is the cheapest plan for typical series,
but does not scale to one that holds a third of a table. Long series are therefore range-partitioned,
computed per range and then combined.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from themeloom.scaling.runtime import materialize, spread
from themeloom.scaling.skew import HotKeys, hot_key_rows, get_max_slices


@dataclass(frozen=True)
class SeriesScan:
    """Specification of the window columns to compute for each series.

    order: columns that define a total order within a series.
    totals: output column -> expression to compute a running sum of.
    carried: output column -> expression to forward-fill with its last non-null value.
    trailing: function that adds columns over an ordered window, using at most `lookback` preceding rows.
    """

    order: Sequence[str]
    totals: Mapping[str, Column] = field(default_factory=dict)
    carried: Mapping[str, Column] = field(default_factory=dict)
    trailing: Callable[[DataFrame, WindowSpec], DataFrame] | None = None
    lookback: int = 0

    def over(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Compute the columns for each series identified by `hot_keys.keys`. Key values must not be null."""
        if not hot_keys:
            return self._whole(df, hot_keys.keys)
        non_hot_df = self._whole(df.filter(~hot_keys.contains()), hot_keys.keys)
        return non_hot_df.unionByName(
            self._in_ranges(df.filter(hot_keys.contains()), hot_keys.keys)
        )

    def over_all(self, df: DataFrame) -> DataFrame:
        """Compute the columns, treating all rows as a single series."""
        df = materialize(df.withColumn("_series", lit(0)))
        scan_fn = (
            self._in_ranges
            if df.count() > hot_key_rows(df.sparkSession)
            else self._whole
        )
        return scan_fn(df, ["_series"]).drop("_series")

    def _whole(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        series_window = Window.partitionBy(*keys).orderBy(*self.order)
        running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
        df = spread(df, *keys).withColumns(
            _build_running_columns(self.totals, self.carried, running_window)
        )
        return self.trailing(df, series_window) if self.trailing else df

    def _in_ranges(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        sum_exprs = {**self.totals, "_position": lit(1)}
        # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
        partitioned = df.repartitionByRange(
            get_max_slices(df.sparkSession), *keys, *self.order
        )
        partitioned = materialize(
            partitioned.withColumn("_range", spark_partition_id())
        )

        partition_window = Window.partitionBy(*keys, "_range").orderBy(*self.order)
        local_columns = _build_running_columns(
            sum_exprs,
            self.carried,
            partition_window.rowsBetween(Window.unboundedPreceding, 0),
        )
        global_columns = {
            name: col(name) + coalesce(f"_before.{name}", lit(0)) for name in sum_exprs
        }
        global_columns |= {
            name: coalesce(name, f"_before.{name}") for name in self.carried
        }
        df = (
            partitioned.withColumns(local_columns)
            .join(
                self._state_before_ranges(partitioned, keys, sum_exprs),
                [*keys, "_range"],
            )
            .withColumns(global_columns)
            .drop("_range", "_before")
        )
        return (self._trailing_in_chunks(df, keys) if self.trailing else df).drop(
            "_position"
        )

    def _state_before_ranges(
        self,
        partitioned: DataFrame,
        keys: Sequence[str],
        sum_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Return one row per series and range, with the sums and last non-null values over all preceding ranges."""
        sort_key = struct(*self.order)
        summaries = partitioned.groupBy(*keys, "_range").agg(
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
            *(
                max_by(expr, when(expr.isNotNull(), sort_key)).alias(name)
                for name, expr in self.carried.items()
            ),
        )
        prefix_window = (
            Window.partitionBy(*keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_columns = _build_running_columns(
            {n: col(n) for n in sum_exprs},
            {n: col(n) for n in self.carried},
            prefix_window,
        )
        return summaries.withColumns(prefix_columns).select(
            *keys, "_range", struct(*prefix_columns).alias("_before")
        )

    def _trailing_in_chunks(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Apply `trailing` to overlapping chunks, each prefixed with the preceding `lookback` rows."""
        chunk_size = max(hot_key_rows(df.sparkSession) // 10, self.lookback, 1)
        primary_chunk = f"(_position - 1) DIV {chunk_size}"
        last_chunk = f"(_position - 1 + {self.lookback}) DIV {chunk_size}"
        chunked = df.withColumn(
            "_chunk", F.expr(f"explode(sequence({primary_chunk}, {last_chunk}))")
        )
        chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_position")
        return (
            self.trailing(spread(chunked, *keys, "_chunk"), chunk_window)
            .filter(f"_chunk = {primary_chunk}")
            .drop("_chunk")
        )


def _build_running_columns(
    sum_exprs: Mapping[str, Column],
    ffill_exprs: Mapping[str, Column],
    window: WindowSpec,
) -> dict[str, Column]:
    running_sums = {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}
    return running_sums | {
        name: last(expr, ignorenulls=True).over(window)
        for name, expr in ffill_exprs.items()
    }
