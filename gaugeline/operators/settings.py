"""Derive current settings, settings history, uptime and race conditions from the sensor update log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.clock import hour_start, to_micros, micros_between
from gaugeline.operators.gate import EVENT_ORDER, events, is_reading
from gaugeline.operators.timeline import Timeline, following, latest, place, previous
from gaugeline.schemas import SETTINGS_COLUMNS


def last_update() -> Column:
    """Aggregate a group's latest update as one struct, so that all fields come from the same row."""
    return F.max(F.struct("arrival", "seq", *SETTINGS_COLUMNS))


def get_current_settings(updates: DataFrame) -> DataFrame:
    """Return each sensor's latest update and update count. Also supports streaming in update output mode."""
    return (
        updates.groupBy("sensor_id")
        .agg(last_update().alias("last"), F.count("*").alias("updates"))
        .select(
            "sensor_id",
            *(f"last.{name}" for name in SETTINGS_COLUMNS),
            F.col("last.seq").alias("update_seq"),
            F.col("last.arrival").alias("updated_at"),
            "updates",
        )
    )


def changes(updates: Timeline) -> Timeline:
    """Keep each sensor's first update and every update whose settings differ from the previous one."""
    settings = F.struct(*SETTINGS_COLUMNS)
    return updates.running(before=previous(settings)).where(
        ~F.col("before").eqNullSafe(settings)
    )


def history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of sensor settings with contiguous validity periods; ``valid_to`` is exclusive."""
    last_per_timestamp = (
        Timeline.of(updates)
        .running(next_arrival=following(F.col("arrival")))
        .where(~F.col("next_arrival").eqNullSafe(F.col("arrival")))
    )
    versions = changes(last_per_timestamp).running(
        version_no=place(), valid_to=following(F.col("arrival"))
    )
    return versions.rows.select(
        "sensor_id",
        "version_no",
        *SETTINGS_COLUMNS,
        F.col("arrival").alias("valid_from"),
        "valid_to",
    )


def compute_uptime(updates: DataFrame) -> DataFrame:
    """Compute each sensor's enabled time, disabled time and switch count up to the log's last update."""
    enabled = F.col("enabled")
    log_end = updates.agg(F.max("arrival")).scalar()
    return (
        Timeline.of(updates)
        .running(until=following(F.col("arrival")), was_enabled=previous(enabled))
        .rows.withColumn(
            "held_us", micros_between(F.col("arrival"), F.coalesce("until", log_end))
        )
        .groupBy("sensor_id")
        .agg(
            F.sum(F.when(enabled, F.col("held_us")).otherwise(0)).alias("enabled_us"),
            F.sum(F.when(~enabled, F.col("held_us")).otherwise(0)).alias("disabled_us"),
            F.count_if(enabled != F.col("was_enabled")).alias("switches"),
            F.bool_or(enabled & F.col("until").isNull()).alias("enabled_now"),
        )
    )


def compute_hourly_fleet_size(updates: DataFrame) -> DataFrame:
    """Count the known and enabled sensors at the end of each hour that has an update.

    Updates are pre-aggregated into hourly deltas, so the running sum covers only one row per hour.
    """
    enabled_delta = F.col("enabled").cast("int") - F.coalesce(
        F.col("was_enabled").cast("int"), F.lit(0)
    )
    hourly_deltas = (
        Timeline.of(updates)
        .running(was_enabled=previous(F.col("enabled")))
        .rows.groupBy(hour_start(F.col("arrival")).alias("hour_start"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if(F.col("was_enabled").isNull()).alias("newly_known"),
            F.sum(enabled_delta).alias("enabled_change"),
        )
    )
    cumulative_window = Window.orderBy("hour_start")
    return hourly_deltas.select(
        "hour_start",
        "updates",
        F.sum("newly_known").over(cumulative_window).alias("known_sensors"),
        F.sum("enabled_change").over(cumulative_window).alias("enabled_sensors"),
    )


def find_readings_near_config_changes(
    readings: DataFrame, updates: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return readings within ``tolerance`` of a change to their sensor's settings, each with the nearest change.

    The nearest change is either the last one before the reading or the first one after it. Each change emits a
    marker row holding itself and the next change. A sensor's first change also emits one ``tolerance`` earlier.
    """
    arrival = F.col("arrival")
    change = F.struct("arrival", "seq", "enabled")
    first_per_timestamp = (
        changes(Timeline.of(updates))
        .running(previous_arrival=previous(arrival))
        .where(~F.col("previous_arrival").eqNullSafe(arrival))
        .running(next_change=following(change))
    )
    leading_marker = _change_marker(arrival - F.lit(tolerance), change, change)
    current_marker = _change_marker(arrival, change, F.coalesce("next_change", change))
    markers = F.array_compact(
        F.array(
            current_marker, F.when(F.col("previous_arrival").isNull(), leading_marker)
        )
    )
    readings_and_markers = events(
        readings, first_per_timestamp.rows.select("sensor_id", "seq", F.inline(markers))
    )

    candidates = [F.col("nearby.one"), F.col("nearby.other")]
    offsets = [
        micros_between(candidate["arrival"], arrival) for candidate in candidates
    ]
    ranking_keys = [
        F.struct(
            F.abs(offset),
            candidate["seq"].alias("update_seq"),
            candidate["enabled"],
            offset.alias("offset_us"),
        )
        for candidate, offset in zip(candidates, offsets)
    ]
    return (
        Timeline.of(readings_and_markers, EVENT_ORDER, like=events(readings, updates))
        .running(nearby=latest(F.col("nearby")))
        .rows.where(
            is_reading() & (F.least(*map(F.abs, offsets)) <= to_micros(tolerance))
        )
        .withColumn("nearest", F.least(*ranking_keys))
        .select(
            "seq",
            "sensor_id",
            "nearest.update_seq",
            "nearest.enabled",
            "nearest.offset_us",
        )
    )


def _change_marker(arrival: Column, change: Column, next_change: Column) -> Column:
    return F.struct(
        arrival.alias("arrival"),
        F.struct(change.alias("one"), next_change.alias("other")).alias("nearby"),
    )
