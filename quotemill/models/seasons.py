"""Clustering of commodities by seasonal price profile."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    lit,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from quotemill.operators.selection import filter_valid_prices
from quotemill.workspace import pin

MONTHS_PER_YEAR = 12
NUM_CLUSTERS = 4

_EPSILON = 1e-12

Centroids = dict[int, list[float]]


def compute_seasonal_profiles(quotes: DataFrame) -> DataFrame:
    """Return the peak month and the monthly mean prices divided by their mean, for names priced in all 12 months."""
    by_month = filter_valid_prices(quotes, "name").groupBy(
        "name", F.month("date").alias("month")
    )
    monthly = by_month.agg(avg("average").alias("price"))
    by_name = monthly.groupBy("name").agg(
        sort_array(collect_list(struct("month", "price")))["price"].alias("prices"),
        min_by("month", struct(-col("price"), "month")).alias("peak_month"),
    )
    complete = by_name.filter(size("prices") == MONTHS_PER_YEAR).withColumn(
        "mean", _array_sum(col("prices")) / MONTHS_PER_YEAR
    )
    profile = transform("prices", lambda price: price / col("mean"))
    return complete.select("name", "peak_month", profile.alias("profile"))


def cluster_seasonal_profiles(quotes: DataFrame) -> DataFrame:
    """Return each name's `cluster_id`, from 1 to 4, and its `distance` from the cluster centroid.

    Runs k-means initialised from each name's peak quarter. MLlib's Python API does not accept initial centroids;
    this initialisation makes the result deterministic and at least as compact as grouping by peak quarter.
    Iterates until convergence, which is guaranteed because every step lowers the sum of squared distances.
    """
    profiles = pin(compute_seasonal_profiles(quotes))
    peak_quarter = ceil(col("peak_month") / 3).cast("int")
    assignments = profiles.withColumns(
        {"cluster_id": peak_quarter, "distance": lit(0.0)}
    )
    centroid_history: list[Centroids] = [{}]
    while centroids := _update_centroids(
        _summarise_clusters(assignments), centroid_history[-1]
    ):
        if centroids in centroid_history:
            raise ArithmeticError(
                "Rounding errors keep the seasonal clusters going round in a circle"
            )
        centroid_history.append(centroids)
        assignments = profiles.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).select(*profiles.columns, "nearest.*")
    return assignments.select("name", "peak_month", "cluster_id", "distance")


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one row per non-empty cluster, with its mean profile and its farthest member."""
    mean = array(*[avg(col("profile")[month]) for month in range(MONTHS_PER_YEAR)])
    farthest = F.max(struct("distance", "profile"))
    return (
        assignments.groupBy("cluster_id")
        .agg(mean.alias("mean"), farthest.alias("farthest"))
        .collect()
    )


def _update_centroids(clusters: list[Row], centroids: Centroids) -> Centroids | None:
    """Return the new centroids. Once converged, reseed an empty cluster at the farthest profile, or return None."""
    means = {cluster.cluster_id: cluster.mean for cluster in clusters}
    if any(
        key not in centroids or math.dist(mean, centroids[key]) > _EPSILON
        for key, mean in means.items()
    ):
        return means
    empty_cluster_ids = set(range(1, NUM_CLUSTERS + 1)) - means.keys()
    distance, profile = max(
        (cluster.farthest for cluster in clusters), default=(0, None)
    )
    return (
        means | {min(empty_cluster_ids): profile}
        if empty_cluster_ids and distance > _EPSILON
        else None
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    def distance_to(centroid: list[float]) -> Column:
        return sqrt(
            _array_sum(zip_with("profile", lit(centroid), lambda x, y: (x - y) ** 2))
        )

    candidates = [
        struct(distance_to(centroid).alias("distance"), lit(key).alias("cluster_id"))
        for key, centroid in centroids.items()
    ]
    return array_min(array(*candidates))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
