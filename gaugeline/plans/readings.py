"""Batch jobs on the typed readings: filtering, the running average and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.jobs import backfill
from gaugeline.operators import averages, gate, state
from gaugeline.operators.ranges import with_row_numbers
from gaugeline.session import new_work_folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.tables import KeyedTable, store


def gate_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose sensor is known and enabled at arrival time."""
    return gate.filter_accepted_readings(*InputTables(spark, data_dir).logs())


def enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings from known sensors, enabled or not, with their settings as of arrival time."""
    return gate.enrich_readings(*InputTables(spark, data_dir).logs())


def dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that the job silently drops, with the reason for each."""
    inputs = InputTables(spark, data_dir)
    return gate.get_dropped_readings(inputs.table("reading_log"), inputs.updates())


def merged_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of both logs, with all their fields, numbered in processing order."""
    numbered_events = with_row_numbers(
        gate.events(*InputTables(spark, data_dir).logs()), "replay_no", gate.EVENT_ORDER
    )
    replay_log = numbered_events.withColumn(
        "kind", F.when(gate.is_reading(), "reading").otherwise("update")
    )
    return store(replay_log, new_work_folder(spark, "replay-log")).select(
        "replay_no", "kind", "seq", "arrival", "sensor_id"
    )


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running average after every valid reading, regardless of its settings."""
    return averages.running_average(InputTables(spark, data_dir).readings())


def averaged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, average and enrich the typed readings, and write the results to a table."""
    return store(
        averages.results(*InputTables(spark, data_dir).logs()),
        new_work_folder(spark, "results"),
    )


def event_time_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published average with the event-time average to show the effect of late readings."""
    return averages.in_event_time(*InputTables(spark, data_dir).logs())


def deduplicated_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running average after deduplicating redelivered readings."""
    return averages.without_redeliveries(*InputTables(spark, data_dir).logs())


def celsius_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running average of temperatures after converting Fahrenheit and kelvin to Celsius."""
    return averages.in_celsius(*InputTables(spark, data_dir).logs())


def daily_sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the results to one row per sensor, unit and day."""
    return averages.daily_rollup(*InputTables(spark, data_dir).logs())


def average_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's latest average from history, without running the stream."""
    return averages.latest_average(*InputTables(spark, data_dir).logs())


def state_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day snapshots of the job's state, for auditing and for choosing a restore point."""
    return state.compute_daily_state(*InputTables(spark, data_dir).logs())


def daily_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job incrementally, merging one day at a time into a persisted state table."""
    state_table = KeyedTable(
        new_work_folder(spark, "daily-state"), state.STATE_SCHEMA, ["sensor_id"]
    )
    backfill.merge_pending_days(state_table, *InputTables(spark, data_dir).logs())
    return state_table.read()
