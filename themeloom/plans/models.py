"""Jobs that fit a model to returns, memberships or heat."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from themeloom.defaults import PERIOD_END, PERIOD_START, RECENT_START, TRAINING_END
from themeloom.models.breakouts import forecast_breakouts
from themeloom.models.clusters import cluster_vectors
from themeloom.models.correlated_groups import CorrelationSearch
from themeloom.models.emerging import ThemeScreen
from themeloom.models.neighbours import find_nearest_neighbours
from themeloom.models.principal_components import compute_principal_components
from themeloom.models.pure_returns import ridge_by_concept
from themeloom.models.removals import forecast_removals
from themeloom.operators import index, returns
from themeloom.operators.heat import BollingerBand
from themeloom.operators.merge import union_batches
from themeloom.operators.vectors import build_unit_vectors
from themeloom.plans.loading import (
    load_heat,
    load_holdings,
    load_market,
    load_members,
    load_names,
    load_quotes,
)
from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.scaling.skew import lookup_join
from themeloom.sources.folders import AtomicDirectory
from themeloom.sources.inputs import read_table


def approx_correlated_concepts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    n_neighbours: int = 5,
) -> DataFrame:
    """Find each concept's approximate nearest neighbours by daily return correlation."""
    vectors_df = materialize(_load_concept_vectors(spark, data_dir, start, end))
    return find_nearest_neighbours(vectors_df, n_neighbours).withColumnRenamed(
        "id", "concept"
    )


def concept_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    n_clusters: int = 12,
) -> DataFrame:
    """Cluster concepts by their daily returns using k-means."""
    clusters_df = cluster_vectors(
        _load_concept_vectors(spark, data_dir, start, end), n_clusters
    )
    return clusters_df.withColumnRenamed("id", "concept")


def return_principal_components(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    n_components: int = 3,
) -> DataFrame:
    """Compute the principal components of daily stock returns. The first represents the market factor."""
    return compute_principal_components(
        load_market(spark, data_dir, start, end), n_components
    )


def pure_concept_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Attribute mean daily stock returns to concepts using ridge regression, to avoid double-counting overlaps."""
    daily_returns_df = returns.compute_daily_means(
        load_quotes(spark, data_dir, start, end)
    )
    targets_df = daily_returns_df.groupBy("symbol").agg(expr("avg(pct_chg) AS target"))
    return ridge_by_concept(load_members(spark, data_dir, end), targets_df)


def removal_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TRAINING_END,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict which members on `as_of` will be removed within `horizon_days`, and include the actual outcomes."""
    return forecast_removals(
        read_table(spark, data_dir, "membership_log"), as_of, horizon_days
    )


def breakout_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict whether the next observation is a breakout for each heat row after the training period."""
    series = load_heat(spark, data_dir).between(start, end)
    names = load_names(spark, data_dir)
    matched_df = lookup_join(
        series.rows,
        names.entries.select("concept_id").distinct(),
        "concept_id",
        how="left_semi",
    )
    predictions_df = names.label(
        forecast_breakouts(
            replace(series, rows=matched_df), training_end, BollingerBand()
        ),
        ["seq"],
        series.long,
    )
    return predictions_df.select(
        "concept", "seq", "trade_date", "next_signal", "probability"
    )


def emerging_concepts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    recent_from: date = RECENT_START,
    prices: Sequence[str] | None = None,
    least_recent: float = CorrelationSearch.threshold,
    most_earlier: float = ThemeScreen.most_earlier,
    min_days: int = CorrelationSearch.min_days,
    min_stocks: int = ThemeScreen.min_stocks,
    market_wide_share: float = ThemeScreen.market_wide_share,
    recall: float = CorrelationSearch.recall,
) -> DataFrame:
    """Find candidate themes: groups of recently correlated stocks where no existing concept covers the majority.

    Each returns table in `prices` is screened independently. The default is daily returns, plus session returns if
    present in the data directory. Two stocks are linked if their correlation since `recent_from` is at least
    `least_recent`. A linked group's mean correlation must also meet that threshold, and be at most `most_earlier`
    before `recent_from`. A `recall` of 1 compares all stock pairs; lower values use an approximate search that
    measures the fraction of links it finds.
    """
    has_session_returns = AtomicDirectory(spark, data_dir).has(
        "session_returns.parquet"
    )
    members_df = materialize(load_members(spark, data_dir, end))
    theme_screen = ThemeScreen(
        CorrelationSearch(least_recent, min_days, recall),
        min_stocks,
        most_earlier,
        market_wide_share,
    )

    def find_candidates(table_name: str) -> DataFrame:
        candidates_df = theme_screen.candidates(
            load_market(spark, data_dir, start, end, table_name),
            members_df,
            recent_from,
        )
        return candidates_df.select(lit(table_name).alias("prices"), "*")

    table_names = prices or [
        "stock_returns",
        *["session_returns"] * has_session_returns,
    ]
    return union_batches(
        *run_concurrently(
            spark, *(partial(find_candidates, table_name) for table_name in table_names)
        )
    )


def _load_concept_vectors(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    vectors_df = index.build_index_vectors(
        load_holdings(spark, data_dir, start, end, "asof")
    )
    return build_unit_vectors(vectors_df, "concept", "concept_returns")
