"""Logistic regression on a small feature set, scored as a native column expression."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from themeloom.scaling.runtime import materialize

MIN_PROBABILITY = 1e-6

# Round coefficients for reproducibility: their trailing digits depend on task completion order.
_COEFFICIENT_DECIMALS = 5


def fit_probability(
    examples: DataFrame, features: Mapping[str, str], label: str
) -> Column:
    """Fit the boolean `label` on named SQL `features` and return the predicted probability as a column expression.

    Falls back to a smoothed base rate if the training data is empty or contains only one class.
    """
    features_sql = ", ".join(f"double({feature})" for feature in features.values())
    training = materialize(
        examples.selectExpr(
            f"array({features_sql}) AS features", f"double({label}) AS label"
        )
    )
    n_positive, n_negative = training.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    intercept, weights = math.log((n_positive + 1) / (n_negative + 1)), [0.0] * len(
        features
    )
    if n_positive and n_negative:
        estimator = LogisticRegression(
            regParam=1 / (n_positive + n_negative), tol=1e-4, maxIter=50
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector("features"))
        )
        intercept, weights = model.intercept, model.coefficients.toArray()
    terms = [
        f"{weight:.{_COEFFICIENT_DECIMALS}f}D * double({feature})"
        for weight, feature in zip(
            [intercept, *weights], ["1", *features.values()], strict=True
        )
    ]
    probability_sql = f"1 / (1 + exp(-({' + '.join(terms)})))"
    return expr(
        f"least(greatest({probability_sql}, {MIN_PROBABILITY}D), {1 - MIN_PROBABILITY}D)"
    )
