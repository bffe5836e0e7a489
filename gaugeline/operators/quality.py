"""Data quality reports: late readings, clock skew, stuck values and mistyped sensor ids."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import arrival_delay_ms, floor_div
from gaugeline.operators.gate import accepted
from gaugeline.operators.timeline import (
    Timeline,
    following,
    preceding_max,
    latest,
    place,
    previous,
    row_count,
)


def compute_delay_profile(readings: DataFrame) -> DataFrame:
    """Compute arrival delay statistics and out-of-order counts per sensor. The median is exact."""
    delays = readings.withColumn("delay", arrival_delay_ms())
    delay = F.col("delay")
    delay_stats = (
        Timeline.of(delays)
        .running(newest_so_far=preceding_max(F.col("timestamp_ms")))
        .rows.groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("timestamp_ms") < F.col("newest_so_far")).alias(
                "out_of_order"
            ),
            F.count_if(delay < 0).alias("from_future"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )
    medians = (
        Timeline.of(delays, order=("delay", "seq"))
        .running(place=place(), of=row_count())
        .rows.where(F.col("place") == floor_div(F.col("of") + 1, 2))
        .select("sensor_id", delay.alias("median_delay_ms"))
    )
    return delay_stats.join(medians, "sensor_id").select(
        "sensor_id",
        "readings",
        "out_of_order",
        "from_future",
        "min_delay_ms",
        "median_delay_ms",
        "max_delay_ms",
    )


def find_stuck_runs(
    readings: DataFrame, updates: DataFrame, min_timestamps: int
) -> DataFrame:
    """Find runs of two or more accepted readings with the same value and at least ``min_timestamps`` timestamps.

    Distinct device timestamps are counted instead of rows so that redeliveries alone do not form a run.
    """
    value = F.col("raw_value")
    equals_previous = F.col("value_before").eqNullSafe(value)
    equals_next = F.col("value_after").eqNullSafe(value)
    return (
        accepted(readings, updates)
        .running(value_before=previous(value), value_after=following(value))
        .where(equals_previous | equals_next)
        .running(first_seq=latest(F.when(~equals_previous, F.col("seq"))))
        .rows.groupBy("sensor_id", "first_seq")
        .agg(
            F.min(value).alias("raw_value"),
            F.count("*").alias("readings"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            F.count_distinct("timestamp_ms").alias("timestamps"),
        )
        .where(F.col("timestamps") >= min_timestamps)
        .drop("timestamps")
    )


def unannounced(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Senders that were never announced. ``likely_id`` differs only in outer spaces and ASCII case."""
    normalized_id = F.translate(
        F.trim("sensor_id"), ascii_uppercase, ascii_lowercase
    ).alias("loose_id")
    announced_ids = updates.select("sensor_id").distinct()
    reading_stats = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
    return (
        reading_stats.join(announced_ids, "sensor_id", "left_anti")
        .select("*", normalized_id)
        .join(
            announced_ids.groupBy(normalized_id).agg(
                F.min("sensor_id").alias("likely_id")
            ),
            "loose_id",
            "left",
        )
        .drop("loose_id")
    )
