"""Detection of newly correlated groups of stocks that no existing concept explains.

Stocks are grouped by high recent correlation (see `correlated_groups`). Each group is then screened on exact metrics:
its mean pairwise correlation in the recent and earlier periods, and its largest overlap with a single concept.
"""

from bisect import bisect_left
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, try_divide

from themeloom.functions.stats import round_for_ranking
from themeloom.models import pearson
from themeloom.models.correlated_groups import CorrelationSearch, tiles
from themeloom.operators.returns import Market
from themeloom.scaling.runtime import scratch_table
from themeloom.scaling.skew import lookup_join

_PERIODS = ("recent", "earlier")


@dataclass(frozen=True)
class ThemeScreen:
    """Criteria for a correlated group of stocks to qualify as a candidate for a new concept.

    A candidate has at least `min_stocks` stocks, and no concept contains more than half of them. Its mean pairwise
    correlation is at least the search threshold in the recent period, and at most `most_earlier` or undefined in the
    earlier period. Concepts with more than `market_wide_share` of all member stocks are ignored as too broad.
    """

    search: CorrelationSearch = CorrelationSearch()
    min_stocks: int = 4
    most_earlier: float = 0.4
    market_wide_share: float = 1.0

    def candidates(
        self, market: Market, members: DataFrame, recent_from: date
    ) -> DataFrame:
        """Return one row per stock in each candidate group, identifying the group by its minimum symbol."""
        n_earlier = bisect_left(market.calendar.days, recent_from)
        recent = f"slice(returns, {n_earlier + 1}, size(returns))"
        earlier = f"slice(returns, 1, {n_earlier})"
        stocks = scratch_table(
            market.vectors().selectExpr("symbol", recent, earlier).toDF("id", *_PERIODS)
        )
        groups = self.search.groups(stocks.select("id", "recent"))
        unexplained = scratch_table(
            lookup_join(groups, self._unlisted(groups, members), "group")
        )
        newly_correlated = self._cohesion(unexplained.join(stocks, "id")).filter(
            (col("recent_correlation") >= self.search.threshold)
            & (
                isnull("earlier_correlation")
                | (col("earlier_correlation") <= self.most_earlier)
            )
        )
        return lookup_join(unexplained, newly_correlated, "group").selectExpr(
            "group AS candidate",
            "id AS symbol",
            "n_stocks",
            *newly_correlated.columns[1:],
            "most_in_one_concept",
        )

    def _unlisted(self, groups: DataFrame, members: DataFrame) -> DataFrame:
        """Return groups of at least `min_stocks` that no concept explains, with their size and largest overlap."""
        if self.market_wide_share < 1:
            max_concept_size = (
                self.market_wide_share * members.select("symbol").distinct().count()
            )
            market_wide = (
                members.groupBy("concept")
                .count()
                .filter(col("count") > max_concept_size)
            )
            members = lookup_join(members, market_wide, "concept", how="left_anti")
        overlaps = (
            groups.join(members.selectExpr("symbol AS id", "concept"), "id")
            .groupBy("group", "concept")
            .count()
        )
        return (
            groups.groupBy("group")
            .agg(F.count("*").alias("n_stocks"))
            .join(
                overlaps.groupBy("group").agg(
                    F.max("count").alias("most_in_one_concept")
                ),
                "group",
                "left",
            )
            .fillna({"most_in_one_concept": 0})
            .filter(
                f"n_stocks >= {self.min_stocks} AND n_stocks >= 2 * most_in_one_concept"
            )
        )

    def _cohesion(self, stocks: DataFrame) -> DataFrame:
        """Average the defined pairwise correlations per group and period, aggregating large groups in tiles."""
        min_days = self.search.min_days

        def sum_tile_correlations(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("part", "ascending"), ("id", "ascending")])
            part = tile["part"].to_numpy()
            other = tile["other"].to_numpy()
            totals = {"group": tile["group"][:1]}
            side_indices = np.flatnonzero(part <= other), np.flatnonzero(part >= other)
            for period in _PERIODS:
                total, count = pearson.sum_pair_correlations(
                    pearson.to_matrix(tile[period]), *side_indices, min_days
                )
                totals |= {f"{period}_total": [total], f"{period}_count": [count]}
            return pa.table(totals)

        schema = "group STRING" + "".join(
            f", {period}_total DOUBLE, {period}_count BIGINT" for period in _PERIODS
        )
        sums = tiles(
            stocks, expr(f"n_stocks DIV {self.search.block_size} + 1")
        ).applyInArrow(sum_tile_correlations, schema)
        means = {
            period: try_divide(F.sum(f"{period}_total"), F.sum(f"{period}_count"))
            for period in _PERIODS
        }
        return sums.groupBy("group").agg(
            *(
                round_for_ranking(mean).alias(f"{period}_correlation")
                for period, mean in means.items()
            )
        )
