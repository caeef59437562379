"""K-means clustering of daily time series."""

from itertools import groupby

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, lit, map_from_arrays, sqrt, zip_with

from themeloom.functions.evaluation import literal_array
from themeloom.functions.stats import EPSILON
from themeloom.scaling.runtime import materialize, spread


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int,
    min_converged_fraction: float = 0.98,
    iterations: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Return the `cluster_no` of each (id, vector) row and its `distance` to that cluster's centroid.

    Doubles `iterations` until at least `min_converged_fraction` of the vectors are assigned to their nearest centroid.
    """
    # Initial centroids are sampled, so reproducible results require deterministic partitioning and row order.
    points = materialize(spread(vectors, "id").sortWithinPartitions("id"))
    if points.isEmpty():
        return points.selectExpr("id", "0 AS cluster_no", "0D AS distance")
    points = points.withColumn("features", array_to_vector("vector"))
    # Spark's default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=n_clusters, tol=EPSILON, seed=seed, solver="row", predictionCol="cluster_no"
    )
    while True:
        clustered = materialize(
            _with_distances(
                k_means.setMaxIter(iterations).fit(points).transform(points)
            )
        )
        if (
            clustered.selectExpr(
                f"avg(int(distance <= least_distance + {EPSILON}))"
            ).first()[0]
            >= min_converged_fraction
        ):
            return clustered.drop("least_distance")
        iterations *= 2


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Compute each point's Euclidean distance to its assigned centroid and to the nearest centroid."""
    # Safe to collect: there is one centroid per cluster, with one value per trading day.
    means = (
        assignments.selectExpr("cluster_no", "posexplode(vector)")
        .groupBy("cluster_no", "pos")
        .avg("col")
        .collect()
    )

    def distance_to(centroid: list[float]) -> Column:
        diffs = zip_with(
            "vector", literal_array(centroid, "DOUBLE"), lambda x, c: x - c
        )
        return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))

    centroids = {
        cluster_no: [row[2] for row in rows]
        for cluster_no, rows in groupby(sorted(means), lambda row: row[0])
    }
    distances = map_from_arrays(
        lit(list(centroids)), array(*map(distance_to, centroids.values()))
    )
    return assignments.withColumn("distances", distances).selectExpr(
        "id",
        "cluster_no",
        "distances[cluster_no] AS distance",
        "array_min(map_values(distances)) AS least_distance",
    )
