"""Fit each sensor's daily cycle as a level plus a 24-hour sinusoid, excluding outliers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import arrival_delay_ms, epoch_millis
from gaugeline.operators.timeline import Timeline, overall_max, place, row_count

CYCLES_SCHEMA = "sensor_id string, readings bigint, level double, sine double, cosine double, noise double"
VALUE_ORDER = ("raw_value", "seq")

DAY_MS = 86_400_000
# A device timestamp is trusted if it is between four days before and one minute after the arrival time.
PLAUSIBLE_DELAY_MS = (-60_000, 4 * DAY_MS)
# Values further than this many interquartile ranges outside the quartiles are spikes or error codes.
OUTLIER_FENCE_FACTOR = 1.5
# Shrinks the amplitude towards zero for sensors with few readings.
RIDGE_PENALTY = 1.0


def estimated_event_time_ms() -> Column:
    """Return the device timestamp if it is plausible, otherwise the arrival time."""
    is_plausible = arrival_delay_ms().between(*PLAUSIBLE_DELAY_MS)
    return F.when(is_plausible, F.col("timestamp_ms")).otherwise(
        epoch_millis(F.col("arrival"))
    )


def swing() -> Column:
    """Return the seasonal component (the offset from the level) for a reading joined to its sensor's cycle."""
    return F.col("sine") * F.sin(_phase_angle()) + F.col("cosine") * F.cos(
        _phase_angle()
    )


def fit_cycles(readings: Timeline) -> DataFrame:
    """Fit one ``CYCLES_SCHEMA`` row per sensor from readings sorted by ``VALUE_ORDER``.

    ``noise`` is the residual standard deviation. The least-squares fit needs only sums, so it takes a single
    aggregation regardless of the number of sensors.
    """
    value = F.col("raw_value")

    def quantile(probability: float) -> Column:
        return F.when(F.col("place") == F.ceil(F.col("of") * probability), value)

    margin = OUTLIER_FENCE_FACTOR * (F.col("upper") - F.col("lower"))
    inliers = (
        readings.running(place=place(), of=row_count())
        .running(lower=overall_max(quantile(0.25)), upper=overall_max(quantile(0.75)))
        .rows.where(value.between(F.col("lower") - margin, F.col("upper") + margin))
        .select(
            "sensor_id",
            value.alias("y"),
            F.sin(_phase_angle()).alias("s"),
            F.cos(_phase_angle()).alias("c"),
        )
    )
    moments = inliers.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        *(F.avg(name).alias(name) for name in "ysc"),
        *(
            (F.covar_pop(*pair) * F.count("*")).alias(pair)
            for pair in ("ss", "cc", "sc", "sy", "cy", "yy")
        ),
    )

    y, s, c, ss, cc, sc, sy, cy, yy = map(
        F.col, ("y", "s", "c", "ss", "cc", "sc", "sy", "cy", "yy")
    )
    determinant = (ss + RIDGE_PENALTY) * (cc + RIDGE_PENALTY) - sc * sc
    coefficients = moments.withColumns(
        {
            "sine": ((cc + RIDGE_PENALTY) * sy - sc * cy) / determinant,
            "cosine": ((ss + RIDGE_PENALTY) * cy - sc * sy) / determinant,
        }
    )
    sine, cosine = F.col("sine"), F.col("cosine")
    residual_ss = (
        yy
        - 2 * (sine * sy + cosine * cy)
        + sine * sine * ss
        + 2 * sine * cosine * sc
        + cosine * cosine * cc
    )
    noise = F.sqrt(
        F.greatest(residual_ss, F.lit(0.0))
        / F.greatest(F.col("readings") - 3, F.lit(1))
    )
    level = y - sine * s - cosine * c
    return coefficients.select(
        "sensor_id",
        "readings",
        level.alias("level"),
        sine,
        cosine,
        noise.alias("noise"),
    )


def _phase_angle() -> Column:
    return F.pmod(estimated_event_time_ms(), DAY_MS) * (math.tau / DAY_MS)
