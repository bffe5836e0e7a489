"""Cluster sensors by usage pattern: steady, mostly rejected, inactive or stuck."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.gate import is_reading, events_with_settings
from gaugeline.operators.timeline import previous
from gaugeline.session import materialize

SHARE_COLUMNS = ("accepted_share", "repeat_share", "active_share")
MAX_ATTEMPTS = 20


def usage_points(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the fractions of accepted readings, repeated values and active days for each sensor with readings."""
    value = F.col("raw_value")
    num_days = F.size(F.collect_set(F.to_date("arrival")))
    return (
        events_with_settings(readings, updates)
        .where(is_reading())
        .running(last_value=previous(value))
        .rows.groupBy("sensor_id")
        .agg(
            (F.count_if("enabled") / F.count("*")).alias("accepted_share"),
            (F.count_if(value == F.col("last_value")) / F.count("*")).alias(
                "repeat_share"
            ),
            num_days.alias("days"),
        )
        .withColumn("active_share", F.col("days") / readings.agg(num_days).scalar())
        .drop("days")
    )


def assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence and add ``cluster_no``. Clusters are non-empty given enough distinct points."""
    points = materialize(points, "usage-points")
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    distinct_points = materialize(
        points.groupBy(*SHARE_COLUMNS).count(), "distinct-points"
    ).withColumn("features", features)
    num_clusters = min(num_clusters, distinct_points.count())
    if num_clusters < 2:
        return points.withColumn("cluster_no", F.lit(0))

    # Poor initialization can leave a cluster empty. Retry with a new seed and more initialization steps.
    for attempt in range(MAX_ATTEMPTS):
        k_means = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster_no",
            tol=1e-9,
            maxIter=500,
        )
        model = k_means.setSeed(attempt).setInitSteps(2 + attempt).fit(distinct_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(f"k-means left a group empty in all of {MAX_ATTEMPTS} attempts")
