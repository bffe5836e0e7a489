"""Batch computation of the running average and its variants.

A sensor's average is an exponential moving average with alpha = 0.5, initialized to its first value,
so it is order-dependent. It is never reset, even when the sensor is disabled or its unit changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.smoothing import Smoother
from gaugeline.operators.gate import accepted
from gaugeline.operators.timeline import Timeline
from gaugeline.schemas import RESULT_COLUMNS

RAW_VALUE_SMOOTHER = Smoother("raw_value")


def running_average(readings: DataFrame) -> DataFrame:
    """Compute the average after each reading, without filtering on sensor settings."""
    averaged = (
        Timeline.of(readings).keep("raw_value").smoothed(average=RAW_VALUE_SMOOTHER)
    )
    return averaged.rows.select("seq", "sensor_id", "average")


def results(
    readings: DataFrame,
    updates: DataFrame,
    *extra_columns: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Filter, average and enrich ``readings``. Return one row per accepted reading, including ``extra_columns``."""
    averaged = (
        accepted(readings, updates, like)
        .keep("timestamp_ms", "raw_value", "unit", "sensor_name", *extra_columns)
        .smoothed(average=RAW_VALUE_SMOOTHER)
    )
    return averaged.rows.select(*RESULT_COLUMNS, *extra_columns)


def latest_average(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each sensor's average after its last accepted reading, even if the sensor is now disabled."""
    averaged = (
        accepted(readings, updates)
        .keep("raw_value")
        .smoothed(average=RAW_VALUE_SMOOTHER)
    )
    return (
        averaged.rows.groupBy("sensor_id")
        .agg(
            F.max(F.struct("arrival", "seq", "average")).alias("last"),
            F.count("*").alias("accepted"),
        )
        .select(
            "sensor_id",
            "last.average",
            "accepted",
            F.col("last.seq").alias("last_seq"),
            F.col("last.arrival").alias("last_arrival"),
        )
    )


def in_event_time(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the average in both arrival order (as published) and event-time order (by device timestamp)."""
    by_arrival = (
        accepted(readings, updates)
        .keep("timestamp_ms", "raw_value")
        .smoothed(arrival_average=RAW_VALUE_SMOOTHER)
    )
    by_event_time = by_arrival.reordered("timestamp_ms", "arrival", "seq").smoothed(
        event_average=RAW_VALUE_SMOOTHER
    )
    return by_event_time.rows.select(
        "seq", "sensor_id", "timestamp_ms", "arrival_average", "event_average"
    )


def first_deliveries(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the first delivery of each and adding a ``deliveries`` count."""
    return (
        readings.groupBy("sensor_id", "timestamp_ms", "raw_value")
        .agg(
            F.min(F.struct("arrival", "seq")).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select("first.*", "sensor_id", "timestamp_ms", "raw_value", "deliveries")
    )


def without_redeliveries(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the running average after deduplicating redelivered readings."""
    averaged = (
        accepted(first_deliveries(readings), updates, like=readings)
        .keep("timestamp_ms", "raw_value", "deliveries")
        .smoothed(average=RAW_VALUE_SMOOTHER)
    )
    return averaged.rows.select(
        "seq", "sensor_id", "timestamp_ms", "average", "deliveries"
    )


def in_celsius(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the running average in Celsius, ignoring readings whose unit is not C, F or K."""
    value, unit = F.col("raw_value"), F.col("unit")
    celsius = (
        F.when(unit == "C", value)
        .when(unit == "F", (value - 32) / 1.8)
        .when(unit == "K", value - 273.15)
    )
    averaged = (
        accepted(readings, updates)
        .with_columns(celsius=celsius)
        .where(F.col("celsius").isNotNull())
        .keep("unit", "celsius")
        .smoothed(average=Smoother("celsius"))
    )
    return averaged.rows.select("seq", "sensor_id", "unit", "celsius", "average")


def daily_rollup(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate by sensor, unit and day, including the arithmetic mean and the day's final running average."""
    averaged = (
        accepted(readings, updates)
        .keep("raw_value", "unit")
        .smoothed(average=RAW_VALUE_SMOOTHER)
    )
    return averaged.rows.groupBy(
        "sensor_id", "unit", F.to_date("arrival").alias("arrival_day")
    ).agg(
        F.count("*").alias("readings"),
        F.min("raw_value").alias("min_value"),
        F.max("raw_value").alias("max_value"),
        F.avg("raw_value").alias("mean_value"),
        F.max_by("average", F.struct("arrival", "seq")).alias("closing_average"),
    )
