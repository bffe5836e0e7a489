"""Fleet reports: settings history, sensor data quality and fleet size."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import gate, quality, settings, sketches
from gaugeline.operators.normal_range import compute_normal_ranges
from gaugeline.session import new_work_folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.tables import store


def sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's current settings, taken from its latest update."""
    return settings.get_current_settings(InputTables(spark, data_dir).updates()).drop(
        "updates"
    )


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each sensor's settings."""
    return store(
        settings.history(InputTables(spark, data_dir).updates()),
        new_work_folder(spark, "sensor-history"),
    )


def sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's enabled time, disabled time and switch count."""
    return settings.compute_uptime(InputTables(spark, data_dir).updates())


def enabled_sensors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known and enabled sensors per hour."""
    return settings.compute_hourly_fleet_size(InputTables(spark, data_dir).updates())


def config_race_readings(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Find readings that race with a settings change, so their outcome depends on how the two queues interleave."""
    return settings.find_readings_near_config_changes(
        *InputTables(spark, data_dir).logs(), within
    )


def unannounced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose readings are all dropped because they have no update, and suggest the likely intended id."""
    return quality.unannounced(*InputTables(spark, data_dir).logs())


def reading_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays and out-of-order readings per sensor, which exposes clock skew."""
    return quality.compute_delay_profile(InputTables(spark, data_dir).readings())


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_timestamps: int = 5
) -> DataFrame:
    """Find runs of consecutive identical values from an enabled sensor."""
    return quality.find_stuck_runs(*InputTables(spark, data_dir).logs(), min_timestamps)


def sensor_normal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation per sensor and unit, after sigma clipping spikes and error codes."""
    readings, updates = InputTables(spark, data_dir).logs()
    return compute_normal_ranges(gate.accepted(readings, updates).rows, like=readings)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sensors per day and per trailing week, for sizing the job's state."""
    return sketches.estimate_active_sensors(InputTables(spark, data_dir).readings())


def approx_hot_sensors(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each day's highest-volume sensors, which should be configured as hot in the streaming job."""
    return sketches.find_heavy_hitters(InputTables(spark, data_dir).readings(), share)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide quantiles of accepted values per unit and day, for choosing alert thresholds."""
    accepted_readings = gate.accepted(*InputTables(spark, data_dir).logs()).rows
    grouped = accepted_readings.groupBy(
        "unit", F.to_date("arrival").alias("arrival_day")
    )
    return sketches.estimate_quantiles(
        grouped, "raw_value", "double", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
