"""Cluster applications into peer groups by product usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, zip_with

from accessgov.functions.numbers import array_sum
from accessgov.models.profiles import build_distinct_profiles, get_product_users
from accessgov.scale.concurrency import parallel_map
from accessgov.scale.joins import skew_join
from accessgov.sources.tables import collect_config_rows
from accessgov.sources.workspace import materialize

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_NUM_RESTARTS = 3


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", lit(0))
    estimators = [
        KMeans(
            k=num_clusters, weightCol="count", predictionCol="peer_group", seed=seed + n
        )
        for n in range(_NUM_RESTARTS)
    ]
    models = parallel_map(
        profiles.sparkSession, lambda estimator: estimator.fit(profiles), estimators
    )
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 3)
    ).transform(profiles)


def cluster_peer_groups(
    current_apps: DataFrame,
    connections: DataFrame,
    products: DataFrame,
    num_clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return each connected application's k-means cluster and its squared distance from the cluster centroid."""
    product_ids = sorted(
        product.product_id for product in collect_config_rows(products, "products")
    )
    app_products = get_product_users(
        current_apps.select("app_id"), connections, product_ids
    )
    profiles = _assign_clusters(
        build_distinct_profiles(app_products, product_ids), num_clusters, seed
    )

    # Recompute the centroids because the fitted centres lag the final assignment by one iteration.
    centroid = vector_to_array(Summarizer.mean(col("features"), col("count")))
    centroids = profiles.groupBy("peer_group").agg(centroid.alias("mean"))
    squared_diffs = zip_with(
        vector_to_array("features"), "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    profile_distances = skew_join(profiles, centroids, "peer_group").select(
        "products", "peer_group", array_sum(squared_diffs).alias("squared_distance")
    )
    return skew_join(app_products, materialize(profile_distances), "products").select(
        "app_id", size("products").alias("products"), "peer_group", "squared_distance"
    )
