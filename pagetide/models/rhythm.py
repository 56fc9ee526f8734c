"""Cluster projects by their hour-of-day traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.hours import HOURS_PER_DAY, hour_of_day
from pagetide.workspace import materialize

MAX_ITERATIONS = 500
MAX_STARTS = 20
# Centroid movement below this threshold is floating-point noise.
CONVERGENCE_TOLERANCE = 1e-12


def cluster_projects_by_daily_profile(
    feed_df: DataFrame, num_clusters: int = 4, min_hits: int = 100
) -> DataFrame:
    """Cluster projects with at least `min_hits` by their share of hits per UTC hour.

    Returns each project's `peak_hour`, `cluster_id` and Euclidean `distance` to its centroid.
    K-means runs to convergence, so every project is assigned to its nearest centroid.
    """
    profiles_df = materialize(_build_daily_profiles(feed_df, min_hits))
    centroids = _fit_centroids(profiles_df, num_clusters)
    distances = F.array(
        *(_euclidean_distance(F.col("profile"), centroid) for centroid in centroids)
    )
    return profiles_df.withColumn("distances", distances.cast("array<double>")).select(
        "project_code",
        "total_hits",
        _index_of("profile", F.array_max("profile")).alias("peak_hour"),
        _index_of("distances", F.array_min("distances")).alias("cluster_id"),
        F.array_min("distances").alias("distance"),
    )


def _build_daily_profiles(feed_df: DataFrame, min_hits: int) -> DataFrame:
    def hourly_share(hour: Column) -> Column:
        return F.coalesce(F.try_element_at("hits_by_hour", hour), F.lit(0)) / F.col(
            "total_hits"
        )

    return (
        feed_df.filter(F.col("log_hour").isNotNull() & (F.col("page_hits") > 0))
        .groupBy("project_code", hour_of_day(F.col("log_hour")).alias("hour"))
        .agg(F.sum("page_hits").alias("hits"))
        .groupBy("project_code")
        .agg(
            F.sum("hits").alias("total_hits"),
            F.map_from_entries(F.collect_list(F.struct("hour", "hits"))).alias(
                "hits_by_hour"
            ),
        )
        .filter(F.col("total_hits") >= min_hits)
        .select(
            "project_code",
            "total_hits",
            F.transform(
                F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)), hourly_share
            ).alias("profile"),
        )
    )


def _fit_centroids(profiles_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return centroids for `num_clusters` non-empty clusters, capped at the distinct profile count."""
    distinct_profiles = profiles_df.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return sorted(row.profile for row in distinct_profiles)

    features_df = profiles_df.select(array_to_vector("profile").alias("features"))
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=MAX_ITERATIONS
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(f"K-means left a cluster empty in each of {MAX_STARTS} starts")


def _euclidean_distance(profile: Column, centroid: list[float]) -> Column:
    squared_diffs = F.zip_with(profile, F.lit(centroid), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _index_of(array_col: str, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of `value` in `array_col`."""
    return (F.array_position(array_col, value) - 1).cast("int")
