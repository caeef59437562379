"""Forecasts of the probability that a member is removed from its concept within a given horizon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from themeloom.functions.status import is_removal
from themeloom.models.logistic import fit_probability
from themeloom.operators.membership import PAIR_KEY, aggregate_daily_events
from themeloom.scaling.runtime import materialize
from themeloom.scaling.skew import lookup_join

# Removal rates are per day of history, smoothed towards a prior of about one removal per 1,000 days.
FEATURES = {
    "similarity": "least(greatest(similarity, 0D), 1D)",
    "similarity_unknown": "similarity = 0",
    "time_since_last_event": "log1p(idle_days)",
    "long_settled": "least(idle_days, 730) / 365",
    "earlier_removals": "log1p(n_removals)",
    "own_removal_rate": "ln((n_removals + 0.3) / (n_days + 300))",
    "concept_removal_rate": "ln((concept_removals + 1) / (concept_days + 1000))",
    "stock_removal_rate": "ln((symbol_removals + 1) / (symbol_days + 1000))",
}


def forecast_removals(
    event_log: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return the `probability` of removal within the horizon, and the actual outcome, for each member as of `cutoff`.

    The model is trained on the members as of one horizon earlier, whose labels are known by the cutoff. Events after
    the cutoff are used only to populate `was_removed`.
    """
    horizon = timedelta(days=horizon_days)
    daily_events = materialize(aggregate_daily_events(event_log, cutoff))

    def build_examples(as_of: date) -> DataFrame:
        in_horizon = col("event_date").between(
            as_of + timedelta(days=1), as_of + horizon
        )
        removed = (
            event_log.filter(is_removal() & in_horizon)
            .selectExpr(*PAIR_KEY, "true AS was_removed")
            .distinct()
        )
        return (
            _get_removal_history(daily_events, as_of)
            .join(removed, list(PAIR_KEY), "left")
            .fillna({"was_removed": False})
        )

    probability = fit_probability(
        build_examples(cutoff - horizon), FEATURES, "was_removed"
    )
    return build_examples(cutoff).select(
        *PAIR_KEY, "similarity", "was_removed", probability.alias("probability")
    )


def _get_removal_history(daily_events: DataFrame, as_of: date) -> DataFrame:
    """Return the members on the `as_of` date, with removal counts to date per pair, concept and stock."""
    pairs = (
        daily_events.filter(col("event_date") <= as_of)
        .groupBy(*PAIR_KEY)
        .agg(
            expr("max_by(is_member, event_date) AS is_member"),
            expr("max_by(last_similarity, event_date) AS similarity"),
            expr(f"datediff(DATE '{as_of}', max(event_date)) AS idle_days"),
            expr(f"datediff(DATE '{as_of}', min(event_date)) AS n_days"),
            expr("count_if(was_removed) AS n_removals"),
        )
    )
    members = pairs.filter("is_member")
    for key in PAIR_KEY:
        totals = pairs.groupBy(key).agg(
            F.sum("n_removals").alias(f"{key}_removals"),
            F.sum("n_days").alias(f"{key}_days"),
        )
        members = lookup_join(members, totals, key)
    return members
