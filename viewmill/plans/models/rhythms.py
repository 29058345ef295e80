"""K-means clustering of campaigns by hourly traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import utc_hour
from viewmill.functions.measures import all_not_null
from viewmill.scratch import materialize_with_metrics
from viewmill.sources.tables import read_views

NUM_CLUSTERS = 4
MIN_VIEWS = 20

_SEEDS = (1, 2)
_PROFILES_PER_TASK = 100_000

# Each iteration lowers the cost, so k-means should converge well before this limit. Reaching it raises an error.
_MOST_PASSES = 100_000


def _fit_centroids(
    profiles: DataFrame, campaigns: int, groups: int
) -> list[list[float]]:
    """Run k-means to convergence for each seed and return the centroids of the lowest-cost model."""
    # Initialization samples each partition, so partition independently of the Spark cluster for reproducibility.
    features = (
        profiles.repartition(1 + campaigns // _PROFILES_PER_TASK, "campaign_id")
        .sortWithinPartitions("campaign_id")
        .select(array_to_vector(F.col("profile")).alias("features"))
        .persist()
    )
    try:
        # The block solver fails if there are fewer distinct profiles than clusters.
        kmeans = KMeans(k=groups, tol=1e-9, maxIter=_MOST_PASSES, solver="row")
        models = [kmeans.setSeed(seed).fit(features) for seed in _SEEDS]
    finally:
        features.unpersist()
    if any(model.summary.numIter >= _MOST_PASSES for model in models):
        raise RuntimeError(
            f"the groups were still changing after {_MOST_PASSES} passes"
        )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    centroids = [
        centroid.round(12).tolist() for centroid in best_model.clusterCenters()
    ]
    return sorted(
        centroids, key=lambda centroid: (centroid.index(max(centroid)), centroid)
    )


def _distance(centroid: list[float]) -> Column:
    squared_diffs = F.zip_with(
        "profile", F.lit(centroid), lambda x, y: (x - y) * (x - y)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def cluster_hourly_profiles(
    views: DataFrame, groups: int = NUM_CLUSTERS, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Cluster campaigns by their share of views per UTC hour. Clusters are numbered in order of peak hour."""
    hourly_counts = (
        views.filter(all_not_null("campaign_id", "end_timestamp"))
        .groupBy("campaign_id", utc_hour("end_timestamp").alias("hour"))
        .count()
    )
    hourly_shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("view_count"),
    )
    profiles, metrics = materialize_with_metrics(
        hourly_counts.groupBy("campaign_id")
        .agg(
            F.sum("count").alias("view_count"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("view_count") >= min_views)
        .select("campaign_id", "view_count", hourly_shares.alias("profile")),
        campaigns=F.count("*"),
    )
    uniform_profile = [1 / 24] * 24
    centroids = (
        _fit_centroids(profiles, metrics["campaigns"], groups)
        if metrics["campaigns"]
        else [uniform_profile]
    )
    candidates = [
        F.struct(
            _distance(centroid).alias("distance"), F.lit(cluster_no).alias("cluster_no")
        )
        for cluster_no, centroid in enumerate(centroids, start=1)
    ]
    return profiles.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        "campaign_id", "view_count", "nearest.cluster_no", "nearest.distance"
    )


def campaign_daypart_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign campaigns to four clusters by hourly traffic profile."""
    return cluster_hourly_profiles(read_views(spark, data_dir))
