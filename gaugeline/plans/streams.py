"""Auxiliary streaming jobs, each run against the stored input tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.schemas import READING_SCHEMA
from gaugeline.session import new_work_folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.output import OutputLog
from gaugeline.sources.tables import KeyedTable
from gaugeline.streaming import jobs
from gaugeline.streaming.alerts import SilenceAlerts, SpikeAlerts
from gaugeline.streaming.averagers import (
    Averager,
    TimestampedAverager,
    ExpiringAverager,
)
from gaugeline.streaming.events import to_deny_list_events
from gaugeline.streaming.gate import EnabledSensorFilter
from gaugeline.streaming.holding import BufferingAverager
from gaugeline.streaming.processor import Processor
from gaugeline.streaming.query import Checkpoint
from gaugeline.streaming.redeliveries import RedeliveryFilter
from gaugeline.streaming.replay import Replay
from gaugeline.streaming.state import JobState


def ingest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both queues into a replayable archive, adding an ingestion timestamp to each message."""
    inputs = InputTables(spark, data_dir)
    work_folder = new_work_folder(spark, "archive")
    readings = inputs.table("reading_messages")
    updates = inputs.table("sensor_messages")
    replay = Replay.in_order(
        work_folder / "replay", "seq", readings=readings, updates=updates
    )
    archive = OutputLog(work_folder / "archive", jobs.ARCHIVE_SCHEMA)
    replay.run(
        jobs.build_archive_job(
            Checkpoint(work_folder / "checkpoint"), archive, **replay.streams()
        )
    )
    return archive.read().drop("run_no")


def stream_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the filter, routing accepted readings to one output and rejected ones, with a reason, to another."""
    inputs = InputTables(spark, data_dir)
    work_folder = new_work_folder(spark, EnabledSensorFilter.name)
    accepted, rejected = (
        OutputLog(work_folder / name, EnabledSensorFilter.output_schema)
        for name in ("accepted", "set-aside")
    )
    jobs.build_filter_job(
        JobState.open(EnabledSensorFilter(), work_folder / "checkpoint"),
        accepted,
        rejected,
        **_read_log_streams(inputs),
    ).drain()
    return accepted.read().unionByName(rejected.read()).drop("run_no")


def stream_sensor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order sensor updates into a table of current settings."""
    work_folder = new_work_folder(spark, "current-settings")
    replay = Replay.in_order(
        work_folder / "replay",
        "seq",
        updates=InputTables(spark, data_dir).table("sensor_log"),
    )
    table = KeyedTable(
        work_folder / "table", jobs.CURRENT_SETTINGS_SCHEMA, ["sensor_id"]
    )
    replay.run(
        jobs.build_current_settings_job(
            Checkpoint(work_folder / "checkpoint"), table, **replay.streams()
        )
    )
    return table.read()


def stream_average_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest published average into a table."""
    work_folder = new_work_folder(spark, "latest-results")
    table = KeyedTable(work_folder / "table", jobs.LATEST_RESULT_SCHEMA, ["sensor_id"])
    state = JobState.open(TimestampedAverager(), work_folder / "checkpoint")
    jobs.build_latest_results_job(
        state, table, **_read_log_streams(InputTables(spark, data_dir))
    ).drain()
    return table.read()


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, memory: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Deduplicate readings redelivered by the queue, using ``memory`` as the state TTL."""
    return _run(
        spark,
        RedeliveryFilter(memory),
        readings=InputTables(spark, data_dir).stream("reading_log"),
    )


def stream_hold_unannounced(
    spark: SparkSession, data_dir: str, patience: timedelta = timedelta(days=1)
) -> DataFrame:
    """Run the main job, buffering readings for up to ``patience`` until their sensor's first update arrives."""
    return _run(
        spark,
        BufferingAverager(patience),
        **_read_log_streams(InputTables(spark, data_dir)),
    )


def stream_average_expiry(
    spark: SparkSession, data_dir: str, idle: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Run the main job, expiring the averages of idle sensors without an offline cleanup."""
    return _run(
        spark, ExpiringAverager(idle), **_read_log_streams(InputTables(spark, data_dir))
    )


def stream_live_gc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with the deny list as a third stream. Each entry immediately clears its sensor's state."""
    inputs = InputTables(spark, data_dir)
    return _run(
        spark,
        Averager(),
        **_read_log_streams(inputs),
        listings=to_deny_list_events(inputs.stream("retired_sensors")),
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, silence: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Emit alerts for enabled sensors that have stopped reporting."""
    return _run(
        spark, SilenceAlerts(silence), **_read_log_streams(InputTables(spark, data_dir))
    )


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for readings whose deviation from the average far exceeds their sensor's typical deviation."""
    return _run(spark, SpikeAlerts(), **_read_log_streams(InputTables(spark, data_dir)))


def stream_hourly_windows(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Aggregate readings by sensor and event-time hour. Late or clock-skewed readings go to a side output."""
    work_folder = new_work_folder(spark, "hourly-summaries")
    replay = Replay.in_order(
        work_folder / "replay",
        "arrival",
        "seq",
        readings=InputTables(spark, data_dir).table("reading_log"),
    )
    table = KeyedTable(
        work_folder / "table", jobs.HOURLY_SUMMARY_SCHEMA, ["sensor_id", "hour_start"]
    )
    checkpoint = Checkpoint(work_folder / "checkpoint")
    side_output = OutputLog(work_folder / "set-aside", READING_SCHEMA)
    replay.run(
        jobs.hourly_summary_job(
            checkpoint, table, side_output, **replay.streams(), tolerance=tolerance
        )
    )
    return table.read()


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly quantiles of the delay between event time and ingestion time."""
    work_folder = new_work_folder(spark, "delay-monitor")
    replay = Replay.in_order(
        work_folder / "replay",
        "arrival",
        "seq",
        readings=InputTables(spark, data_dir).table("reading_log"),
    )
    table = KeyedTable(work_folder / "table", jobs.HOURLY_DELAY_SCHEMA, ["hour_start"])
    checkpoint = Checkpoint(work_folder / "checkpoint")
    side_output = OutputLog(work_folder / "set-aside", READING_SCHEMA)
    replay.run(
        jobs.delay_monitor_job(checkpoint, table, side_output, **replay.streams())
    )
    return table.read()


def _read_log_streams(inputs: InputTables) -> dict[str, DataFrame]:
    return {
        "readings": inputs.stream("reading_log"),
        "updates": inputs.stream("sensor_log"),
    }


def _run(spark: SparkSession, processor: Processor, **streams: DataFrame) -> DataFrame:
    work_folder = new_work_folder(spark, processor.name)
    output = OutputLog(work_folder / "output", processor.output_schema)
    jobs.build_typed_job(
        JobState.open(processor, work_folder / "checkpoint"), output, **streams
    ).drain()
    return output.read().drop("run_no")
