"""Streaming job builders. Each one connects input streams to outputs and returns a job that is ready to start."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugeline.functions.clock import (
    HOUR,
    arrival_delay_ms,
    epoch_micros,
    floor_div,
    to_utc_ntz,
    to_micros,
)
from gaugeline.functions.validity import is_valid_reading, is_valid_update
from gaugeline.operators import settings, sketches
from gaugeline.operators.codec import (
    QUARANTINE_SCHEMA,
    READING_FORMAT,
    SENSOR_FORMAT,
    parse_mixed_messages,
    to_published,
)
from gaugeline.operators.gate import is_reading
from gaugeline.schemas import PUBLISHED_SCHEMA, READING_COLUMNS, column_names
from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.inputs import spread_out
from gaugeline.sources.output import OutputLog, Sink
from gaugeline.sources.queues import with_ingestion_time
from gaugeline.sources.tables import KeyedTable
from gaugeline.streaming.events import conform_to_schema, is_update
from gaugeline.streaming.query import Checkpoint, StreamJob, batch_job_settings, fan_out
from gaugeline.streaming.state import JobState, ProcessedStep

ARCHIVE_SCHEMA = "queue string, seq bigint, payload string, ingested_at timestamp_ntz"
JOB_LOG_SCHEMA = "queue string, seq bigint, arrival timestamp_ntz, level string, sensor_id string, message string"
CURRENT_SETTINGS_SCHEMA = (
    "sensor_id string, sensor_name string, enabled boolean, unit string, "
    "update_seq bigint, updated_at timestamp_ntz, updates bigint"
)
LATEST_RESULT_SCHEMA = "sensor_id string, last_seq bigint, timestamp_ms bigint, average double, unit string, sensor_name string"
HOURLY_SUMMARY_SCHEMA = "sensor_id string, hour_start timestamp_ntz, readings bigint, min_value double, max_value double, mean_value double"
HOURLY_DELAY_SCHEMA = "hour_start timestamp_ntz, readings bigint, p50_ms bigint, p95_ms bigint, p99_ms bigint"


def build_message_output(folder: Folder) -> OutputLog:
    """Build the output queue: JSON lines, each holding a result ``message`` and its reading's ``seq``."""
    return OutputLog(folder, PUBLISHED_SCHEMA, "json")


def build_daily_message_output(folder: Folder) -> OutputLog:
    """Like ``build_message_output``, but partitioned by arrival date. Requires a ``TimestampedAverager``."""
    return OutputLog(
        folder, f"{PUBLISHED_SCHEMA}, arrival_day date", "json", ["arrival_day"]
    )


def build_quarantine_output(folder: Folder) -> OutputLog:
    return OutputLog(folder, QUARANTINE_SCHEMA)


def build_message_job(
    state: JobState,
    output: OutputLog,
    quarantine: OutputLog,
    readings: DataFrame,
    updates: DataFrame,
    log: OutputLog | None = None,
) -> StreamJob:
    """Build the main job, from two raw message streams to JSON results. Invalid messages never reach the state.

    If given, ``log`` (``JOB_LOG_SCHEMA``) receives a line per applied update and a warning per invalid message.
    """
    job_id = state.checkpoint.job_id()
    output_sink, quarantine_sink, log_sink = (
        target and target.begin_run(job_id) for target in (output, quarantine, log)
    )

    def publish(step: ProcessedStep) -> None:
        results = (
            step.output.withColumn("arrival_day", F.to_date("arrival"))
            if output.partition_by
            else step.output
        )
        output_sink(
            conform_to_schema(to_published(results), output.schema), step.number
        )
        if step.invalid is not None:
            quarantine_sink(
                conform_to_schema(_with_queue_name(step.invalid), QUARANTINE_SCHEMA),
                step.number,
            )
        if log_sink:
            log_sink(_build_log_lines(step), step.number)

    return state.job(publish, _decode_messages, readings=readings, updates=updates)


def build_typed_job(
    state: JobState, output: OutputLog, **streams: DataFrame
) -> StreamJob:
    """Build a job for any processor on typed ``readings``, ``updates`` and ``listings``; output is published as is."""
    output_sink = output.begin_run(state.checkpoint.job_id())
    return state.job(lambda step: output_sink(step.output, step.number), **streams)


def build_filter_job(
    state: JobState,
    accepted: OutputLog,
    set_aside: OutputLog,
    readings: DataFrame,
    updates: DataFrame,
) -> StreamJob:
    """Build an ``EnabledSensorFilter`` job. Every reading, valid or not, is written unchanged to exactly one output."""
    is_accepted = F.col("route") == "accepted"
    job_id = state.checkpoint.job_id()
    accepted_sink = accepted.begin_run(job_id)
    rejected_sink = set_aside.begin_run(job_id)

    def publish(step: ProcessedStep) -> None:
        rejected = step.output.where(~is_accepted)
        if step.invalid is not None:
            invalid = step.invalid.where(is_reading()).withColumn(
                "route", F.lit("invalid")
            )
            rejected = rejected.union(invalid.select(rejected.columns))
        accepted_sink(step.output.where(is_accepted), step.number)
        rejected_sink(rejected, step.number)

    return state.job(publish, readings=readings, updates=updates)


def build_latest_results_job(
    state: JobState, table: KeyedTable, readings: DataFrame, updates: DataFrame
) -> StreamJob:
    """Build a job that upserts each sensor's latest ``TimestampedAverager`` result (``LATEST_RESULT_SCHEMA``)."""
    upsert = state.checkpoint.upserts_into(table)

    def publish(step: ProcessedStep) -> None:
        result = F.struct(
            "arrival",
            F.col("seq").alias("last_seq"),
            "timestamp_ms",
            "average",
            "unit",
            "sensor_name",
        )
        latest_results = step.output.groupBy("sensor_id").agg(
            F.max(result).alias("last")
        )
        upsert(
            latest_results.select("sensor_id", "last.*").drop("arrival"), step.number
        )

    return state.job(publish, readings=readings, updates=updates)


def build_current_settings_job(
    checkpoint: Checkpoint, table: KeyedTable, updates: DataFrame
) -> StreamJob:
    """Build a job that maintains a ``CURRENT_SETTINGS_SCHEMA`` table. Updates may arrive out of order."""
    current_settings = settings.get_current_settings(updates.where(is_valid_update()))
    return StreamJob(
        "current-settings",
        current_settings,
        checkpoint.upserts_into(table),
        checkpoint,
        "update",
    )


def build_archive_job(
    checkpoint: Checkpoint, archive: OutputLog, readings: DataFrame, updates: DataFrame
) -> StreamJob:
    """Build a job that archives both queues' raw messages as ``ARCHIVE_SCHEMA`` rows with their ingestion time."""
    reading_rows, sensor_rows = (
        with_ingestion_time(messages).select(
            F.lit(message_format.queue).alias("queue"),
            "seq",
            "payload",
            F.col("arrival").alias("ingested_at"),
        )
        for message_format, messages in (
            (READING_FORMAT, readings),
            (SENSOR_FORMAT, updates),
        )
    )
    return StreamJob(
        "archive",
        reading_rows.union(sensor_rows),
        archive.begin_run(checkpoint.job_id()),
        checkpoint,
    )


def hourly_summary_job(
    checkpoint: Checkpoint,
    table: KeyedTable,
    set_aside: OutputLog,
    readings: DataFrame,
    tolerance: timedelta,
) -> StreamJob:
    """Build a job that maintains a ``HOURLY_SUMMARY_SCHEMA`` table, windowed by device time.

    Only readings with a device time within ``tolerance`` of their arrival are aggregated. One such reading can be
    that far ahead and a later one that far behind, so a window's state is evicted once device time has advanced
    twice the tolerance past it. Readings outside the tolerance never advance the watermark.
    """
    window_state = checkpoint.open_hours()
    if checkpoint.last_batch() is not None and not window_state.folder.exists():
        raise ValueError(
            f"{checkpoint.folder.path} has no table of open hours, so this job needs a new checkpoint"
        )
    valid_readings = readings.where(is_valid_reading())
    arrival = epoch_micros(F.col("arrival"))
    earliest_ms = -floor_div(to_micros(tolerance) - arrival, 1000)
    latest_ms = floor_div(arrival + to_micros(tolerance), 1000)
    is_within_tolerance = F.col("timestamp_ms").between(earliest_ms, latest_ms)
    with_event_time = valid_readings.withColumn(
        "time", F.when(is_within_tolerance, F.col("timestamp_ms") * 1000)
    )
    upsert = checkpoint.upserts_into(table)
    rejected_sink = set_aside.begin_run(checkpoint.job_id())
    batch_settings = batch_job_settings(readings)

    def process_batch(batch: DataFrame, batch_id: int) -> bool:
        def publish(summaries: DataFrame, rejected: DataFrame) -> None:
            upsert(conform_to_schema(summaries, table.schema), batch_id)
            rejected_sink(rejected.select(*READING_COLUMNS), batch_id)

        with session_settings(batch.sparkSession, batch_settings):
            window_state.advance(batch, batch_id, 2 * tolerance, publish)
        return True

    return StreamJob("hourly-summaries", with_event_time, process_batch, checkpoint)


def delay_monitor_job(
    checkpoint: Checkpoint,
    table: KeyedTable,
    set_aside: OutputLog,
    readings: DataFrame,
    lateness: timedelta = HOUR,
) -> StreamJob:
    """Build a job that maintains approximate quantiles of device-to-arrival delay (``HOURLY_DELAY_SCHEMA``)."""

    def summarize(hourly_groups: GroupedData) -> DataFrame:
        return sketches.estimate_quantiles(
            hourly_groups,
            "delay",
            "bigint",
            {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        )

    arrival_time = F.timestamp_micros(epoch_micros(F.col("arrival")))
    with_delays = readings.where(is_valid_reading()).withColumns(
        {"delay": arrival_delay_ms(), "time": arrival_time}
    )
    return _build_hourly_job(
        "delay-monitor", checkpoint, table, set_aside, with_delays, lateness, summarize
    )


def _build_hourly_job(
    name: str,
    checkpoint: Checkpoint,
    table: KeyedTable,
    set_aside: OutputLog,
    readings: DataFrame,
    lateness: timedelta,
    summarize: Callable[[GroupedData], DataFrame],
) -> StreamJob:
    """Aggregate by table key and hour of ``time``. Readings with a null time or closed window go to ``set_aside``."""
    watermarked = readings.where(F.col("time").isNotNull()).withWatermark(
        "time", f"{to_micros(lateness)} microseconds"
    )
    hourly_groups = watermarked.groupBy(
        *(column for column in table.key if column != "hour_start"),
        F.window("time", "1 hour"),
    )
    summaries = (
        summarize(hourly_groups)
        .withColumn("hour_start", to_utc_ntz(F.col("window.start")))
        .drop("window")
    )
    upsert = checkpoint.upserts_into(table)
    rejected_sink = set_aside.begin_run(checkpoint.job_id())
    is_summary = F.col("hour_start").isNotNull()

    def write_rejected(batch: DataFrame, batch_id: int) -> bool:
        first_open_hour = (
            checkpoint.late_before_ms(batch_id)
            * 1_000
            // to_micros(HOUR)
            * to_micros(HOUR)
        )
        is_rejected = F.col("time").isNull() | (F.unix_micros("time") < first_open_hour)
        return rejected_sink(
            batch.where(~is_summary & is_rejected).select(*READING_COLUMNS), batch_id
        )

    upsert_summaries = _sink_with_transform(
        lambda rows: rows.where(is_summary).select(*column_names(table.schema)), upsert
    )
    combined = summaries.unionByName(readings, allowMissingColumns=True)
    return StreamJob(
        name, combined, fan_out(upsert_summaries, write_rejected), checkpoint, "update"
    )


def _decode_messages(messages: DataFrame) -> DataFrame:
    return parse_mixed_messages(spread_out(messages, "seq"), is_reading())


def _with_queue_name(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "queue",
        F.when(is_reading(), READING_FORMAT.queue).otherwise(SENSOR_FORMAT.queue),
    )


def _build_log_lines(step: ProcessedStep) -> DataFrame:
    def to_log_lines(rows: DataFrame, level: str, message: Column) -> DataFrame:
        return conform_to_schema(
            _with_queue_name(rows).withColumns(
                {"level": F.lit(level), "message": message}
            ),
            JOB_LOG_SCHEMA,
        )

    # Operators' log searches and alerts depend on the exact wording of these three messages.
    applied_message = F.format_string(
        "Sensor %s set to enabled = %s", "sensor_name", "enabled"
    )
    reading_error = F.lit("Error parsing RawSensorReading")
    update_error = F.format_string(
        "Error parsing Sensor (%s)", F.coalesce("payload", F.lit(""))
    )

    update_lines = to_log_lines(step.events.where(is_update()), "INFO", applied_message)
    if step.invalid is None:
        return update_lines
    return update_lines.union(
        to_log_lines(
            step.invalid.drop("sensor_id"),
            "WARN",
            F.when(is_reading(), reading_error).otherwise(update_error),
        )
    )


def _sink_with_transform(
    transform: Callable[[DataFrame], DataFrame], sink: Sink
) -> Sink:
    return lambda batch, batch_id: sink(transform(batch), batch_id)
