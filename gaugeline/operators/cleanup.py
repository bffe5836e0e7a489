"""State cleanup for retired sensors, and related reports.

A sensor is retired if it is on the deny list, regardless of its ``enabled`` flag. Null ids never match
on either side of the join. The deny list grows with the fleet, so joins on it never use a broadcast hint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.validity import all_not_null
from gaugeline.operators import settings
from gaugeline.operators.codec import sensor_payload
from gaugeline.operators.gate import accepted
from gaugeline.operators.skew import skew_join_on_sensor
from gaugeline.schemas import (
    AVERAGER_CONFIG,
    ENTRY_KINDS,
    FILTER_CONFIG,
    SETTINGS_COLUMNS,
)


def retired_sensors(deny_list: DataFrame) -> DataFrame:
    """Return one row per retired sensor, with its earliest non-null ``listed_at`` as ``listed_since``."""
    return (
        deny_list.dropna(subset="sensor_id")
        .groupBy("sensor_id")
        .agg(F.min("listed_at").alias("listed_since"))
    )


def with_retirement_status(df: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Add ``retired`` and ``listed_since`` to a DataFrame with few rows per sensor."""
    joined = df.join(
        retired_sensors(deny_list).withColumn("retired", F.lit(True)),
        "sensor_id",
        "left",
    )
    return joined.select(
        *df.columns, F.col("retired").isNotNull().alias("retired"), "listed_since"
    )


def drop_retired(df: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Drop retired sensors from a DataFrame with few rows per sensor."""
    return df.join(retired_sensors(deny_list), "sensor_id", "left_anti").select(
        df.columns
    )


def drop_retired_from_log(log: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Drop retired sensors from a log that may be skewed on ``sensor_id``."""
    return skew_join_on_sensor(log, retired_sensors(deny_list), "left_anti").select(
        log.columns
    )


def clean_entries(
    entries: DataFrame, deny_list: DataFrame, carry_config: bool
) -> DataFrame:
    """Remove the savepoint entries of retired sensors.

    Without ``carry_config``, the averager's copy of the settings is also removed. A job resumed from the result
    keeps its averages, but drops each sensor's readings until that sensor is announced again.
    """
    return drop_retired(
        entries if carry_config else entries.where(F.col("kind") != AVERAGER_CONFIG),
        deny_list,
    )


def dry_run(
    saved_entries: DataFrame, catalog: DataFrame, deny_list: DataFrame
) -> DataFrame:
    """Count the entries that a cleanup without ``carry_config`` would remove and keep, by savepoint and kind."""
    counts = (
        with_retirement_status(saved_entries, deny_list)
        .groupBy("savepoint_id", "kind")
        .agg(F.count("*").alias("entries"), F.count_if("retired").alias("retired"))
    )
    return (
        catalog.select(
            "savepoint_id", F.explode(F.lit(list(ENTRY_KINDS))).alias("kind")
        )
        .join(counts, ["savepoint_id", "kind"], "left")
        .fillna(0)
        .withColumn(
            "kept",
            F.when(F.col("kind") == AVERAGER_CONFIG, 0).otherwise(
                F.col("entries") - F.col("retired")
            ),
        )
    )


def candidates(
    saved_ids: DataFrame,
    readings: DataFrame,
    updates: DataFrame,
    deny_list: DataFrame,
    idle_timeout: timedelta,
) -> DataFrame:
    """Find non-retired sensors that have state but sent no reading within ``idle_timeout`` of the log's last one."""
    activity = (
        readings.select("sensor_id", F.col("arrival").alias("last_reading"))
        .unionByName(
            updates.select("sensor_id", F.col("arrival").alias("last_update")),
            allowMissingColumns=True,
        )
        .unionByName(
            saved_ids.select("sensor_id", F.lit(True).alias("saved")),
            allowMissingColumns=True,
        )
    )
    last_activity = activity.groupBy("sensor_id").agg(
        F.max("last_reading").alias("last_reading"),
        F.max("last_update").alias("last_update"),
        (F.count("saved") > 0).alias("in_savepoint"),
    )
    idle_cutoff = readings.agg(F.max("arrival") - F.lit(idle_timeout)).scalar()
    has_state = F.col("last_update").isNotNull() | F.col("in_savepoint")
    is_idle = F.col("last_reading").isNull() | (F.col("last_reading") < idle_cutoff)
    return drop_retired(last_activity.where(has_state & is_idle), deny_list)


def find_lost_readings(
    entries: DataFrame, readings: DataFrame, updates: DataFrame, deny_list: DataFrame
) -> DataFrame:
    """Summarize the readings each non-retired sensor loses if ``entries`` are cleaned without ``carry_config``."""
    kind = F.col("kind")
    enabled_configs = entries.where((kind == FILTER_CONFIG) & F.col("enabled"))
    affected = enabled_configs.join(
        entries.where(kind == AVERAGER_CONFIG), "sensor_id", "left_semi"
    )
    first_updates = updates.groupBy("sensor_id").agg(
        F.min("arrival").alias("announced_at")
    )
    awaiting_config = drop_retired(affected.select("sensor_id"), deny_list).join(
        first_updates, "sensor_id", "left"
    )
    return (
        skew_join_on_sensor(readings, awaiting_config, "inner")
        .where(
            F.col("announced_at").isNull() | (F.col("arrival") < F.col("announced_at"))
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("lost"),
            F.min("arrival").alias("first_lost"),
            F.max("arrival").alias("last_lost"),
            F.max("announced_at").alias("announced_at"),
        )
    )


def find_active_retired_sensors(
    readings: DataFrame, updates: DataFrame, deny_list: DataFrame
) -> DataFrame:
    """Find retired sensors with readings accepted since they were added to the deny list."""
    retired = retired_sensors(deny_list)
    post_retirement_readings = skew_join_on_sensor(readings, retired, "inner").where(
        F.col("listed_since").isNull() | (F.col("arrival") >= F.col("listed_since"))
    )
    enabled_flags = settings.get_current_settings(updates).select(
        "sensor_id", F.col("enabled").alias("enabled_now")
    )
    return (
        accepted(post_retirement_readings, updates, like=readings)
        .rows.groupBy("sensor_id", "listed_since")
        .agg(F.count("*").alias("accepted"), F.max("arrival").alias("last_accepted"))
        .join(enabled_flags, "sensor_id")
    )


def build_config_replay_messages(
    entries: DataFrame, deny_list: DataFrame, arrival: Column
) -> DataFrame:
    """Build sensor-queue messages that replay the filter's config to the averager for non-retired sensors.

    Their ``seq`` is negative, so a real update with the same ``arrival`` takes precedence.
    """
    complete_configs = entries.where(
        (F.col("kind") == FILTER_CONFIG) & all_not_null(*SETTINGS_COLUMNS)
    )
    return drop_retired(complete_configs, deny_list).select(
        (-1 - F.monotonically_increasing_id()).alias("seq"),
        arrival.alias("arrival"),
        sensor_payload().alias("payload"),
    )
