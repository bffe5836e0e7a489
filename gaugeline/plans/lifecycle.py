"""Lifecycle scenarios for the main streaming job: runs, restarts, savepoints, state cleanup and restores.

Each job replays the stored tables through real streaming queries. Jobs that stop and resume do so just before
the arrival time ``cutover``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.clock import from_epoch_micros, timestamp_ntz_lit
from gaugeline.jobs import backfill, compaction, maintenance
from gaugeline.operators import entries
from gaugeline.operators.codec import from_published
from gaugeline.schemas import (
    AVERAGE,
    FILTER_CONFIG,
    PUBLISHED_SCHEMA,
    RESULT_COLUMNS,
    RESULT_SCHEMA,
    SETTINGS_COLUMNS,
)
from gaugeline.session import new_work_folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.output import OutputLog
from gaugeline.sources.savepoints import ExportedSavepoints, Savepoint, SavepointStore
from gaugeline.sources.tables import OverwriteTable, store
from gaugeline.streaming import jobs
from gaugeline.streaming.averagers import Averager, TimestampedAverager, PerUnitAverager
from gaugeline.streaming.query import StreamJob
from gaugeline.streaming.replay import Replay
from gaugeline.streaming.state import JobState

MAINTENANCE_WINDOW = datetime(2025, 3, 6)
READINGS_LAG = timedelta(days=2)
MAX_RESCALED_PARALLELISM = 128


class LogDeployment:
    """A deployment of an averaging job on the typed logs, with its own working directories.

    By default, the job streams directly from the stored tables. If ``pause_at`` is set, it streams from copies that
    initially contain only the records arriving before that time.
    """

    tables = {"readings": "reading_log", "updates": "sensor_log"}

    def __init__(
        self,
        inputs: InputTables,
        pause_at: datetime | None = None,
        processor: Averager | None = None,
    ) -> None:
        self.inputs = inputs
        self.processor = processor or Averager()
        self.replay = None
        self.folder = new_work_folder(inputs.spark, self.processor.name)
        self.checkpoints = self.folder / "checkpoints"
        self.savepoints = SavepointStore(self.folder / "savepoints")
        if pause_at is not None:
            sources = {name: inputs.table(table) for name, table in self.tables.items()}
            self.replay = Replay.around(self.folder / "replay", pause_at, **sources)
            self.replay.deliver(0)

    @property
    def output(self) -> OutputLog:
        return OutputLog(self.folder / "output", self.processor.output_schema)

    def streams(self) -> dict[str, DataFrame]:
        if self.replay:
            return self.replay.streams()
        return {name: self.inputs.stream(table) for name, table in self.tables.items()}

    def job(self, state: JobState) -> StreamJob:
        return jobs.build_typed_job(state, self.output, **self.streams())

    def first_state(self, **state_options) -> JobState:
        return JobState.open(
            self.processor, self.checkpoints / "initial", **state_options
        )

    def first_run(self, **state_options) -> JobState:
        """Start a new job and process all available input."""
        state = self.first_state(**state_options)
        self.job(state).drain()
        return state

    def go_on(self, state: JobState) -> JobState:
        """Process the remaining input, starting from ``state``."""
        if self.replay:
            self.replay.deliver(1)
        self.job(state).drain()
        return state

    def run_and_save(self, **state_options) -> Savepoint:
        return self.first_run(**state_options).take_savepoint(self.savepoints)

    def resume(
        self, savepoint: Savepoint, cutover: datetime | None = None, **state_options
    ) -> JobState:
        checkpoint = self.checkpoints / savepoint.folder.path.rpartition("/")[2]
        return self.go_on(
            JobState.resume(
                self.processor, checkpoint, savepoint, cutover, **state_options
            )
        )

    def clean_and_resume(self, savepoint: Savepoint, carry_config: bool) -> JobState:
        cleaned, checkpoint = maintenance.clean_savepoint(
            self.inputs.deny_list(),
            self.checkpoints.path,
            self.savepoints.folder.path,
            savepoint.id,
            carry_config,
        )
        return self.go_on(JobState.resume(self.processor, checkpoint, cleaned))


class MessageDeployment(LogDeployment):
    """A deployment that reads raw messages, writes JSON output and quarantines invalid messages."""

    tables = {"readings": "reading_messages", "updates": "sensor_messages"}

    @property
    def output(self) -> OutputLog:
        return jobs.build_message_output(self.folder / "output")

    def job(
        self,
        state: JobState,
        output: OutputLog | None = None,
        log: OutputLog | None = None,
    ) -> StreamJob:
        quarantine = jobs.build_quarantine_output(self.folder / "quarantine")
        return jobs.build_message_job(
            state, output or self.output, quarantine, **self.streams(), log=log
        )


def sensor_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: decode both queues, filter, average and enrich the readings, and publish them as JSON."""
    deployment = MessageDeployment(InputTables(spark, data_dir))
    deployment.first_run()
    return from_published(deployment.output.read()).drop("run_no")


def sensor_stream_restart(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Stop the main job and restart it from its checkpoint, without state loss or duplicate output."""
    deployment = MessageDeployment(InputTables(spark, data_dir), cutover)
    stopped_state = deployment.first_run()
    deployment.go_on(
        JobState.existing(deployment.processor, stopped_state.checkpoint.folder)
    )
    return from_published(deployment.output.read())


def sensor_stream_live_queues(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Run the main job on independently ordered queues, using ingestion-time timestamps.

    Each reading sees only the updates ingested so far, so the output depends on micro-batch timing.
    """
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "live-queues")
    readings = inputs.table("reading_messages")
    updates = inputs.table("sensor_messages")
    replay = Replay.in_order(
        work_dir / "replay",
        "seq",
        min_slices=min_batches,
        readings=readings,
        updates=updates,
    )
    state = JobState.open(Averager(), work_dir / "checkpoint", stamped=True)
    output = jobs.build_message_output(work_dir / "output")
    replay.run(
        jobs.build_message_job(
            state,
            output,
            jobs.build_quarantine_output(work_dir / "quarantine"),
            **replay.streams(),
        )
    )
    return from_published(output.read()).drop("run_no")


def stream_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return its operational log of applied updates and decoding failures."""
    deployment = MessageDeployment(InputTables(spark, data_dir))
    log = OutputLog(deployment.folder / "log", jobs.JOB_LOG_SCHEMA)
    deployment.job(deployment.first_state(), log=log).drain()
    return log.read().drop("run_no")


def compact_output(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Compact completed daily partitions at the cutover and at the end, and tag each result with its pass number."""
    deployment = MessageDeployment(
        InputTables(spark, data_dir), cutover, TimestampedAverager()
    )
    output = jobs.build_daily_message_output(deployment.folder / "output")
    for slice_no in (0, 1):
        deployment.replay.deliver(slice_no)
        deployment.job(deployment.first_state(), output).drain()
        compaction.compact(output)
    pass_by_day = F.from_json(
        F.lit(json.dumps(compaction.get_compacted_days(output))), "map<string, int>"
    )
    results = from_published(output.read()).drop("run_no")
    return results.withColumn(
        "pass_no", pass_by_day[F.col("arrival_day").cast("string")]
    )


def live_savepoint_restore(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Take a savepoint of a running ingestion-time job while its readings lag, and restore it on the same queues.

    The first run continues past the savepoint, so both runs publish the overlapping readings, with matching results.
    """
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "live-savepoint")
    is_after_cutover = F.col("arrival") >= timestamp_ntz_lit(cutover)
    is_lagging = F.col("arrival") >= timestamp_ntz_lit(cutover - READINGS_LAG)
    replay = Replay.of_slices(
        work_dir / "replay",
        updates=inputs.table("sensor_messages").withColumn(
            "slice", F.when(is_after_cutover, 4).otherwise(1)
        ),
        readings=inputs.table("reading_messages").withColumn(
            "slice", F.when(is_after_cutover, 5).when(is_lagging, 3).otherwise(2)
        ),
    )
    outputs = {
        run_no: OutputLog(
            work_dir / f"output-{run_no}",
            f"{PUBLISHED_SCHEMA}, arrival timestamp_ntz",
            "json",
        )
        for run_no in (1, 2)
    }

    def build_job(run_no: int, state: JobState) -> StreamJob:
        quarantine = jobs.build_quarantine_output(work_dir / f"quarantine-{run_no}")
        return jobs.build_message_job(
            state, outputs[run_no], quarantine, **replay.streams()
        )

    def replay_slices(
        slices: tuple[int, ...], process_available: Callable[[], None]
    ) -> None:
        for slice_no in slices:
            replay.deliver(slice_no)
            process_available()

    initial_state = JobState.open(
        TimestampedAverager(), work_dir / "checkpoint-1", stamped=True
    )
    with build_job(1, initial_state).running() as process_available:
        replay_slices((1, 2), process_available)
        savepoint = initial_state.take_savepoint(
            SavepointStore(work_dir / "savepoints")
        )
        replay_slices((3,), process_available)
    with build_job(
        2,
        JobState.resume(
            TimestampedAverager(), work_dir / "checkpoint-2", savepoint, stamped=True
        ),
    ).running() as process_available:
        replay_slices((3, 4, 5), process_available)

    combined_output = DataFrame.union(
        *(
            output.read().withColumn("run_no", F.lit(run_no))
            for run_no, output in outputs.items()
        )
    )
    return from_published(combined_output).select(
        "run_no", *RESULT_COLUMNS, F.col("arrival").alias("ingested_at")
    )


def checkpoint_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs by day and export each updated sensor's end-of-day state from the checkpoint's change feed."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "change-feed")
    epoch_day = F.unix_date(F.to_date("arrival"))
    sources = {
        name: inputs.table(table).withColumn("slice", epoch_day)
        for name, table in LogDeployment.tables.items()
    }
    replay = Replay.of_slices(work_dir / "replay", **sources)
    state = JobState.open(Averager(), work_dir / "checkpoint")
    replay.run(
        jobs.build_typed_job(
            state, OutputLog(work_dir / "output", RESULT_SCHEMA), **replay.streams()
        )
    )

    changes = (
        state.table()
        .changes()
        .withColumn("arrival_day", F.to_date(from_epoch_micros(F.col("clock"))))
    )
    by_day = changes.groupBy("arrival_day", "sensor_id")
    end_of_day_state = by_day.agg(
        F.max_by(F.struct(f"{FILTER_CONFIG}.*", "average"), "version").alias("last")
    )
    return store(
        end_of_day_state.select("arrival_day", "sensor_id", "last.*"), work_dir / "feed"
    )


def take_savepoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, write its state to a new savepoint, and return the savepoint's entries."""
    return MessageDeployment(InputTables(spark, data_dir)).run_and_save().entries()


def state_changes_since_savepoint(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Take a savepoint, process the remaining input, and return the state changes that a rollback would undo."""
    deployment = LogDeployment(InputTables(spark, data_dir), cutover)
    state = deployment.first_run()
    savepoint = state.take_savepoint(deployment.savepoints)
    return entries.diff_entries(savepoint.entries(), deployment.go_on(state).entries())


def resume_from_savepoint(
    spark: SparkSession, data_dir: str, savepoint_id: str | None = None
) -> DataFrame:
    """Restore the job from a stored savepoint (the latest by default) and process the logs from the beginning."""
    inputs = InputTables(spark, data_dir)
    savepoint = ExportedSavepoints(inputs).copy_to(
        SavepointStore(new_work_folder(spark, "savepoints")), savepoint_id
    )
    deployment = LogDeployment(inputs)
    deployment.resume(savepoint, cutover=datetime.min)
    return deployment.output.read().drop("run_no")


def resume_after_gc(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Run the job, then resume from a cleaned savepoint that retains settings. Only retired sensors are affected."""
    deployment = LogDeployment(InputTables(spark, data_dir), cutover)
    deployment.clean_and_resume(deployment.run_and_save(), carry_config=True)
    return deployment.output.read()


def resume_after_gc_drop_config(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Run the job, then resume from a cleaned savepoint without the averager's settings.

    Averages are retained, but each sensor's readings are dropped until its next update.
    """
    deployment = MessageDeployment(InputTables(spark, data_dir), cutover)
    deployment.clean_and_resume(deployment.run_and_save(), carry_config=False)
    return from_published(deployment.output.read())


def rollback_after_gc(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Roll back an incorrect cleanup: retract the output published since and reprocess from the original savepoint."""
    deployment = LogDeployment(InputTables(spark, data_dir), cutover)
    output = deployment.output
    pre_gc_savepoint = deployment.run_and_save()
    post_gc_job_id = deployment.clean_and_resume(
        pre_gc_savepoint, carry_config=True
    ).checkpoint.job_id()

    output.withdraw(post_gc_job_id, f"rolled back to savepoint {pre_gc_savepoint.id}")
    deployment.resume(pre_gc_savepoint)

    retracted = (
        output.withdrawn().read().select("seq", F.lit(True).alias("was_published"))
    )
    published = output.read()
    is_reprocessed = F.col("run_no") > 1
    reprocessed = published.where(is_reprocessed).join(retracted, "seq", "left")
    results = published.where(~is_reprocessed).unionByName(
        reprocessed, allowMissingColumns=True
    )
    is_restored = is_reprocessed & F.col("was_published").isNull()
    return results.select("seq", "sensor_id", "average", is_restored.alias("restored"))


def resume_rescaled(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Resume from a savepoint with double the parallelism, and compare the saved state with the final state."""
    deployment = LogDeployment(InputTables(spark, data_dir), cutover)
    initial_parallelism = max(
        1, min(spark.sparkContext.defaultParallelism, MAX_RESCALED_PARALLELISM) // 2
    )
    savepoint = deployment.run_and_save(parallelism=initial_parallelism)
    final_entries = deployment.resume(
        savepoint, parallelism=2 * initial_parallelism
    ).entries()

    saved_averages = (
        savepoint.entries()
        .where(F.col("kind") == AVERAGE)
        .withColumnRenamed("average", "average_at_stop")
    )
    return (
        final_entries.where(F.col("kind").isin(AVERAGE, FILTER_CONFIG))
        .unionByName(saved_averages, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*SETTINGS_COLUMNS, "average_at_stop", "average")
            )
        )
    )


def resume_composite_key(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Compute averages keyed by sensor and unit, preserving them across a savepoint and restore."""
    deployment = LogDeployment(InputTables(spark, data_dir), cutover, PerUnitAverager())
    deployment.resume(deployment.run_and_save())
    return deployment.output.read().drop("run_no")


def backfill_then_stream(
    spark: SparkSession, data_dir: str, cutover: datetime = MAINTENANCE_WINDOW
) -> DataFrame:
    """Backfill history in batch, then bootstrap the streaming job from the resulting state."""
    inputs = InputTables(spark, data_dir)
    deployment = LogDeployment(inputs)
    history = OverwriteTable(deployment.folder / "history", RESULT_SCHEMA)
    deployment.resume(
        backfill.bootstrap(*inputs.logs(), cutover, history, deployment.savepoints),
        cutover,
    )
    streamed = (
        deployment.output.read().drop("run_no").withColumn("origin", F.lit("stream"))
    )
    return history.read().withColumn("origin", F.lit("batch")).unionByName(streamed)
