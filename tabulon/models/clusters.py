"""K-means with multiple initializations, since a single run often converges to a poor local optimum."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    lit,
    size,
    sqrt,
    zip_with,
)

from tabulon.sources.scratch import materialize_with_metrics


def _fit_best_model(features: DataFrame, k: int, n_init: int) -> KMeansModel:
    @inheritable_thread_target(features.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, predictionCol="cluster_id").fit(features)

    features.persist()
    try:
        with ThreadPoolExecutor(n_init) as pool:
            return min(
                pool.map(fit, range(n_init)),
                key=lambda model: model.summary.trainingCost,
            )
    finally:
        features.unpersist()


def assign_clusters(
    df: DataFrame, features_col: str, k: int, n_init: int = 6
) -> DataFrame:
    """Cluster on the array column `features_col`, adding a zero-based `cluster_id` and the `distance` to its centroid."""
    points, metrics = materialize_with_metrics(df, width=F.max(size(features_col)))
    if not metrics["width"]:
        return points.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    points = points.withColumn("features", array_to_vector(col(features_col)))
    clustered_df = _fit_best_model(points.select("features"), k, n_init).transform(
        points
    )
    centroid = array(*(avg(col(features_col)[dim]) for dim in range(metrics["width"])))
    centroids = clustered_df.groupBy("cluster_id").agg(centroid.alias("_mean"))
    squared_diffs = zip_with(
        features_col, "_mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    with_centroids = clustered_df.join(broadcast(centroids), "cluster_id")
    return with_centroids.select(*df.columns, "cluster_id", distance.alias("distance"))
