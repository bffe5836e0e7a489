"""Detect hot sensors (those with too many rows for one task) and handle the resulting join skew."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.ranges import MAX_RANGES, SAMPLE_SEED, SAMPLES_PER_RANGE
from gaugeline.sources.sizes import estimate_input_bytes

SEGMENT_ROWS_SETTING = "spark.gaugeline.segmentRows"
DEFAULT_SEGMENT_ROWS = 250_000
# Approximate size of a well-compressed log row in Parquet.
STORED_ROW_BYTES = 16


def get_segment_rows(spark: SparkSession) -> int:
    """Return the target segment size: how many consecutive rows of one sensor a task processes at a time."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def find_hot_sensors(df: DataFrame) -> dict[str | None, int]:
    """Return estimated row counts for the sensors that exceed twice the segment size.

    Only the top ``MAX_RANGES`` are returned; any sensor beyond that has a negligible share. Inputs
    whose files are too small to reach the threshold are not scanned. Marking a sensor as hot only
    affects the caller's query plan, never its results.
    """
    min_rows = 2 * get_segment_rows(df.sparkSession)
    if estimate_input_bytes(df) < min_rows * STORED_ROW_BYTES:
        return {}
    fraction = min(1.0, 2 * SAMPLES_PER_RANGE / min_rows)
    hot_counts_df = (
        df.sample(fraction, SAMPLE_SEED)
        .groupBy("sensor_id")
        .count()
        .where(F.col("count") > min_rows * fraction)
    )
    top_sensors = hot_counts_df.orderBy(F.desc("count"), "sensor_id").take(MAX_RANGES)
    return {sensor_id: round(count / fraction) for sensor_id, count in top_sensors}


def sensor_id_in(sensor_ids: Iterable[str | None]) -> Column:
    return F.col("sensor_id").isin(sorted(set(sensor_ids) - {None}))


def skew_join_on_sensor(
    df: DataFrame, lookup_df: DataFrame, how: str, like: DataFrame | None = None
) -> DataFrame:
    """Join a large ``df`` to ``lookup_df``, which must have at most one row per ``sensor_id``.

    Hot sensors use a broadcast join so that their rows are not shuffled. Spark chooses the join
    strategy for the rest. If ``df`` is expensive to compute, pass a similar DataFrame as ``like``
    to use for hot sensor detection. ``how`` must be an inner or left join type.
    """
    hot_sensors = find_hot_sensors(df if like is None else like)
    if not hot_sensors:
        return df.join(lookup_df, "sensor_id", how)
    is_hot = F.col("sensor_id").isNull() | sensor_id_in(hot_sensors)
    hot_joined_df = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), "sensor_id", how
    )
    return (
        df.where(~is_hot).join(lookup_df, "sensor_id", how).unionByName(hot_joined_df)
    )
