"""Fleet-wide estimates from mergeable sketches. Only the sketches are shuffled, never the readings."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error within 0.07% at 99% confidence.
KLL_SIZE = 4_096


def estimate_active_sensors(readings: DataFrame) -> DataFrame:
    """Estimate the distinct sensor count per day and over a trailing seven-day window."""
    # Hash the id first: the sketch ignores empty strings, but an empty id is a valid sensor.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), HLL_LOG_REGISTERS)
    daily_sketches = readings.groupBy(F.to_date("arrival").alias("arrival_day")).agg(
        F.count("*").alias("readings"), sketch.alias("sketch")
    )
    # An unpartitioned window is safe here because there is only one row per day.
    trailing_week = Window.orderBy(F.unix_date("arrival_day")).rangeBetween(-6, 0)
    return daily_sketches.select(
        "arrival_day",
        "readings",
        F.hll_sketch_estimate("sketch").alias("day_sensors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_week)).alias(
            "week_sensors"
        ),
    )


def find_heavy_hitters(readings: DataFrame, min_share: float) -> DataFrame:
    """Return all sensors with at least ``min_share`` of a day's readings, and none with less than half that share.

    The frequent-items sketch's error is below 4 / ``max_tracked`` of the daily count, here a tenth of ``min_share``.
    A threshold of three quarters of ``min_share`` therefore satisfies both guarantees.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("sensor_id"), F.lit(k), F.lit(max_tracked)
    )
    return (
        readings.groupBy(F.to_date("arrival").alias("arrival_day"))
        .agg(top_k.alias("top"), F.count("*").alias("day_readings"))
        .select(
            "arrival_day",
            F.inline("top").alias("sensor_id", "readings"),
            "day_readings",
        )
        .where(F.col("readings") >= 0.75 * min_share * F.col("day_readings"))
    )


def estimate_quantiles(
    grouped: GroupedData, column: str, sql_type: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact ``readings`` count and one approximate quantile of ``column`` per named probability.

    Each estimate is an actual input value, even for a ``bigint`` that ``percentile_approx`` would round to a ``double``.
    """
    sketch = F.call_function(
        f"kll_sketch_agg_{sql_type}", F.col(column), F.lit(KLL_SIZE)
    )
    estimates = [
        F.call_function(
            f"kll_sketch_get_quantile_{sql_type}", sketch, F.lit(probability)
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return grouped.agg(F.count("*").alias("readings"), *estimates)
