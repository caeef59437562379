"""Forecast the probability that a concept's next heat observation is a breakout."""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, try_divide, when

from themeloom.models.logistic import MIN_PROBABILITY, fit_probability
from themeloom.operators.heat import BollingerBand, HeatSeries
from themeloom.scaling.runtime import materialize

# Lags in rows. In a daily series, lags 6 and 13 fall on the same weekday as the next row.
_LAGS = (0, 1, 6, 13)

FEATURES = {
    **{f"standard_score_{lag}": f"now.score_{lag}" for lag in _LAGS},
    "above_mean": "greatest(now.score_0, 0D)",
    "relative_spread": "ln(now.spread + 0.01)",
    **{f"weekday_{day}": f"weekday(now.trade_date) = {day}" for day in range(1, 7)},
}


def forecast_breakouts(
    heat: HeatSeries, training_end: date, band: BollingerBand
) -> DataFrame:
    """Return `next_signal` and the breakout `probability` for each row after `training_end` that has a next row.

    The model is trained on rows up to `training_end`, and forecasts use no future data. A row that is not below
    the upper band cannot be followed by a breakout, so it gets `MIN_PROBABILITY` instead of a model prediction.
    """

    def add_lagged_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        def compute_z_score(lag: int) -> Column:
            deviation = F.lag("hot_index", lag).over(window) - expr(band.mean)
            return coalesce(try_divide(deviation, expr(band.std)), lit(0.0)).alias(
                f"score_{lag}"
            )

        features = struct(
            "seq",
            "trade_date",
            expr(f"hot_index < {band.upper} AS is_below_band"),
            expr(f"least(try_divide({band.std}, abs({band.mean})), 10D) AS spread"),
            *map(compute_z_score, _LAGS),
        )
        with_features = band.apply(df, window).withColumn("now", features)
        return with_features.withColumn("now", F.lag("now").over(window))

    samples = heat.scan(
        trailing=add_lagged_features, lookback=max(band.rows, max(_LAGS) + 1)
    )
    samples = materialize(
        samples.selectExpr(
            "concept_id", "now", "trade_date AS next_date", "signal AS next_signal"
        )
    )
    training_samples = samples.filter("now.is_below_band").filter(
        col("next_date") <= training_end
    )
    probability = fit_probability(training_samples, FEATURES, "next_signal = 1")
    return samples.filter(col("now.trade_date") > training_end).select(
        "concept_id",
        "now.seq",
        "now.trade_date",
        "next_signal",
        when(col("now.is_below_band"), probability)
        .otherwise(MIN_PROBABILITY)
        .alias("probability"),
    )
