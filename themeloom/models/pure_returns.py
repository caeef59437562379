"""Ridge regression of stock returns on concept memberships.

There is one coefficient per concept, so the model grows with the data. It is therefore stored as a DataFrame and
solved with the preconditioned conjugate gradient method; each iteration collects only a few sums to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from themeloom.functions.stats import EPSILON
from themeloom.graphs.network import Network
from themeloom.scaling.runtime import run_concurrently, materialize, scratch_table
from themeloom.scaling.skew import lookup_join


def ridge_by_concept(
    members: DataFrame,
    targets: DataFrame,
    penalty: float = 1.0,
    tolerance: float = 8e-4,
) -> DataFrame:
    """Fit a ridge regression of each stock's `target` on its concept similarities, with an intercept.

    The loss is the sum of squared errors plus `penalty` times the sum of squared coefficients. Iteration stops once
    the gradient norm guarantees that the loss is within a relative `tolerance` of its minimum.
    """
    targets = materialize(targets)
    network, (n_stocks, target_mean, loss) = run_concurrently(
        targets.sparkSession,
        lambda: Network.of(lookup_join(members, targets, "symbol")),
        targets.selectExpr(
            "greatest(count(*), 1)",
            "coalesce(avg(target), 0D)",
            "coalesce(var_pop(target) * count(*), 0D)",
        ).first,
    )
    # Centring the features and target eliminates the intercept. It would also make the sparse features dense,
    # so their means are applied as a correction term instead.
    model = materialize(
        network.edges.groupBy("concept")
        .agg(
            expr("count(*) AS n_stocks"),
            expr(f"sum(similarity) / {n_stocks} AS mean"),
            expr(
                f"sum(pow(similarity, 2)) - pow(sum(similarity), 2) / {n_stocks} + {penalty}D AS scale"
            ),
            expr(f"sum(similarity * (target - {target_mean}D)) AS residual"),
        )
        .selectExpr("*", "0D AS coefficient", "0D AS direction")
    )
    previous_sq_norm = None
    with network.pinned():
        while True:
            sums = _collect_sums(
                model,
                gradient="residual * residual",
                size="residual * residual / scale",
                mean_update="mean * residual / scale",
                mean_direction="mean * direction",
                mean_fit="mean * coefficient",
            )
            excess_loss = sums["gradient"] / penalty
            if excess_loss <= max(tolerance * (loss - excess_loss), EPSILON**2):
                intercept = lit(target_mean - sums["mean_fit"]).alias("intercept")
                return model.select("concept", "n_stocks", "coefficient", intercept)
            beta = sums["size"] / previous_sq_norm if previous_sq_norm else 0.0
            model = model.withColumn(
                "direction", expr(f"residual / scale + {beta}D * direction")
            )
            mean_offset = sums["mean_update"] + beta * sums["mean_direction"]
            model = scratch_table(_with_response(model, network, mean_offset, penalty))
            step_size = (
                sums["size"]
                / _collect_sums(model, curvature="direction * response")["curvature"]
            )
            model = model.withColumns(
                {
                    "coefficient": expr(f"coefficient + {step_size}D * direction"),
                    "residual": expr(f"residual - {step_size}D * response"),
                }
            ).drop("response")
            loss, previous_sq_norm = loss - step_size * sums["size"], sums["size"]


def _with_response(
    model: DataFrame, network: Network, mean_offset: float, penalty: float
) -> DataFrame:
    """Add `response`, the product of the normal-equations matrix and `direction`.

    `mean_offset` is the mean fitted value for `direction`, which is subtracted to centre the features implicitly.
    """
    fitted_values = (
        network.join_concepts(model.select("concept", "direction").hint("shuffle_hash"))
        .groupBy("symbol")
        .agg(expr(f"sum(similarity * direction) - {mean_offset}D AS fit"))
    )
    gram_product = (
        network.join_stocks(fitted_values.hint("shuffle_hash"))
        .groupBy("concept")
        .agg(expr("sum(similarity * fit) AS pull"))
    )
    response = expr(f"pull + {penalty}D * direction")
    return (
        model.join(gram_product.hint("shuffle_hash"), "concept")
        .withColumn("response", response)
        .drop("pull")
    )


def _collect_sums(model: DataFrame, **terms: str) -> dict[str, float]:
    sum_exprs = (f"coalesce(sum({term}), 0D) AS {name}" for name, term in terms.items())
    return model.selectExpr(*sum_exprs).first().asDict()
