"""Batch computation of the job's state (each sensor's settings and average)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.smoothing import Smoother
from gaugeline.operators.gate import is_reading, events_with_settings
from gaugeline.schemas import SETTINGS_COLUMNS
from gaugeline.sources.tables import KeyedTable

STATE_SCHEMA = (
    "sensor_id string, sensor_name string, enabled boolean, unit string, "
    "average double, accepted bigint, touched_day date"
)


def compute_daily_state(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return an end-of-day snapshot of each announced sensor's state for every day with any input.

    State is computed only for the days on which it changed, then forward-filled until the next change.
    """
    day = F.to_date("arrival").alias("day")
    all_days = (
        readings.select(day)
        .union(updates.select(day))
        .agg(F.collect_set("day"))
        .scalar()
    )

    def is_valid_on(state_day: Column) -> Column:
        return (state_day >= F.col("day")) & F.coalesce(
            state_day < F.col("next_day"), F.lit(True)
        )

    return (
        _aggregate_state(
            _effective_events(readings, _with_initial_state(updates)).withColumn(
                "day", day
            ),
            "sensor_id",
            "day",
        )
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("sensor_id").orderBy("day")),
        )
        .withColumn("all_days", all_days)
        .select(
            F.explode(F.filter("all_days", is_valid_on)).alias("state_day"),
            "sensor_id",
            *SETTINGS_COLUMNS,
            "average",
        )
    )


def merge_day(
    table: KeyedTable, day: date, readings: DataFrame, updates: DataFrame
) -> bool:
    """Upsert one ``day``'s state changes into a ``STATE_SCHEMA`` table, unless it is already at or past that day.

    Each sensor's stored state is injected as an earlier, synthetic update that carries its average.
    Only the sensors that have rows on that day are read and written.
    """
    if day.toordinal() <= table.last_version():
        return False
    initial_state = table.rows_of(
        readings.select("sensor_id").union(updates.select("sensor_id"))
    ).select(
        F.lit(0).cast("bigint").alias("seq"),
        F.col("touched_day").cast("timestamp_ntz").alias("arrival"),
        "sensor_id",
        *SETTINGS_COLUMNS,
        F.col("average").alias("opening_average"),
        F.col("accepted").alias("opening_count"),
    )
    new_state = _aggregate_state(
        _effective_events(
            readings, _with_initial_state(updates).unionByName(initial_state)
        ),
        "sensor_id",
    )
    return table.upsert(new_state, day.toordinal())


def _with_initial_state(updates: DataFrame) -> DataFrame:
    return updates.withColumns(
        {"opening_average": F.lit(None).cast("double"), "opening_count": F.lit(0)}
    )


def _effective_events(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates and accepted readings, with the sensor's settings and average after each event."""
    return (
        events_with_settings(readings, updates)
        .where(~is_reading() | F.col("enabled"))
        .with_columns(
            value=F.coalesce("raw_value", "opening_average"),
            count=F.coalesce("opening_count", F.lit(1)),
        )
        .keep(*SETTINGS_COLUMNS, "value", "count")
        .smoothed(average=Smoother("value"))
        .rows
    )


def _aggregate_state(effective_events: DataFrame, *group_cols: str) -> DataFrame:
    state_cols = (*SETTINGS_COLUMNS, "average")
    return (
        effective_events.groupBy(*group_cols)
        .agg(
            F.max(F.struct("arrival", "kind", "seq", *state_cols)).alias("last"),
            F.sum("count").alias("accepted"),
        )
        .select(
            *group_cols,
            *(f"last.{name}" for name in state_cols),
            "accepted",
            F.to_date("last.arrival").alias("touched_day"),
        )
    )
