"""Job state lifecycle: initialization, step processing, restarts, and taking and restoring savepoints."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import EPOCH, MICROSECOND, timestamp_ntz_lit
from gaugeline.operators.gate import is_reading
from gaugeline.session import scratch_folder, session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.queues import with_sequence_numbers, with_ingestion_time
from gaugeline.sources.savepoints import Savepoint, SavepointStore
from gaugeline.sources.tables import KeyedTable
from gaugeline.streaming.averagers import Averager
from gaugeline.streaming.events import (
    EVENT_SCHEMA,
    arrived,
    conform_to_schema,
    is_update,
    is_valid_event,
    union_feeds,
)
from gaugeline.streaming.processor import MIN_TIMESTAMP, Processor, StepInput
from gaugeline.streaming.query import (
    SHUFFLE_PARTITIONS_SETTING,
    Checkpoint,
    StreamJob,
    batch_job_settings,
)
from gaugeline.streaming.steps import (
    choose_shuffle_partitions,
    compute_step_boundaries,
    iter_steps_from,
)

logger = logging.getLogger(__name__)

SETUP_FILE = "setup.json"
# A step's cached data is read only a few times before it is unpersisted, so compression costs more than it saves.
STEP_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class StateProgress(NamedTuple):
    """The input covered by a state version: all micro-batches before ``batch``, plus its first ``steps`` steps."""

    batch: int = -1
    steps: int = 0
    clock: int = MIN_TIMESTAMP


class ProcessedStep(NamedTuple):
    """A step as passed to the publisher. ``number`` is stable across retries. ``invalid`` is None if all rows are valid."""

    number: int
    events: DataFrame
    invalid: DataFrame | None
    output: DataFrame


Publisher = Callable[[ProcessedStep], object]
Decoder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JobState:
    """A processor's checkpointed state.

    Each micro-batch consumes all new input from every queue, so no queue gets ahead of another. Large batches are
    processed in *steps*, in event order; step boundaries do not affect the results. Each step publishes
    its output and then commits the changed state rows together with its ``StateProgress``.

    The checkpoint also stores the job's initial settings, so restarting with different arguments cannot lose state:
    the number of shuffle partitions (the session's by default), whether messages are ``stamped`` with the
    ingestion time instead of carrying an arrival time, and an optional ``cutover`` before which input is ignored.
    """

    processor: Processor
    checkpoint: Checkpoint
    parallelism: int | None = None
    stamped: bool = False
    cutover: datetime | None = None

    @classmethod
    def open(
        cls,
        processor: Processor,
        folder: Folder,
        seed: DataFrame | None = None,
        **settings,
    ) -> JobState:
        """Load the state in ``folder``, or initialize it from ``settings`` and optional ``seed`` rows if absent."""
        if (folder / SETUP_FILE).exists():
            return cls.existing(processor, folder)
        return cls(processor, Checkpoint(folder), **settings)._set_up(
            seed, StateProgress(), {}
        )

    @classmethod
    def existing(cls, processor: Processor, folder: Folder) -> JobState:
        if not (folder / SETUP_FILE).exists():
            raise FileNotFoundError(f"no checkpoint in {folder.path}")
        setup = folder.read_json(SETUP_FILE)
        if setup["processor"] != processor.name:
            raise ValueError(
                f"{folder.path} holds the state of {setup['processor']}, not of {processor.name}"
            )
        cutover = setup["cutover"] and datetime.fromisoformat(setup["cutover"])
        return cls(
            processor,
            Checkpoint(folder),
            setup["parallelism"],
            setup["stamped"],
            cutover,
        )

    @classmethod
    def resume(
        cls,
        processor: Averager,
        folder: Folder,
        savepoint: Savepoint,
        cutover: datetime | None = None,
        **settings,
    ) -> JobState:
        """Restore ``savepoint`` into a new checkpoint, skipping input that the savepoint already covers.

        A streaming job's savepoint records its offset in each queue, and the new job resumes from exactly those
        offsets. Any other savepoint requires a ``cutover``: the first arrival time that it does not cover.
        """
        position = savepoint.position
        if position.get("input"):
            logger.info(
                "Savepoint %s has recorded positions, which take the place of a cutover time",
                savepoint.id,
            )
            cutover = position["cutover"] and datetime.fromisoformat(
                position["cutover"]
            )
            if not position["between_batches"] and position["stamped"] != settings.get(
                "stamped", False
            ):
                raise ValueError(
                    "this savepoint lies within a backlog, so the job must stamp arrivals as it did then"
                )
        elif cutover is None:
            raise ValueError(
                f"savepoint {savepoint.id} has no recorded positions, so resuming requires a cutover"
            )
        elif savepoint.last_arrival is not None and cutover <= savepoint.last_arrival:
            raise ValueError(
                f"the cutover must lie after {savepoint.last_arrival}, which the savepoint covers"
            )
        state = cls(processor, Checkpoint(folder), cutover=cutover, **settings)
        progress = StateProgress(**position.get("progress", {}))
        return state._set_up(
            processor.from_entries(savepoint.entries()),
            progress,
            position.get("input", {}),
        )

    def job(
        self, publish: Publisher, decode: Decoder = lambda df: df, **streams: DataFrame
    ) -> StreamJob:
        """Build a job that runs the processor on ``streams``. ``decode`` converts each step's rows to events."""
        df = union_feeds(streams)
        df = (
            df
            if self.cutover is None
            else df.where(F.col("arrival") >= timestamp_ntz_lit(self.cutover))
        )
        df = with_ingestion_time(df) if self.stamped else df
        settings = batch_job_settings(df) | STEP_SETTINGS
        if self.parallelism:
            settings[SHUFFLE_PARTITIONS_SETTING] = self.parallelism

        def process_batch(batch_df: DataFrame, batch_id: int) -> bool:
            with session_settings(batch_df.sparkSession, settings), scratch_folder(
                self.checkpoint.folder
            ):
                for step_index, step_df in self._open_steps(batch_df, batch_id):
                    with scratch_folder(self.checkpoint.folder):
                        self._take_step(decode(step_df), publish, batch_id, step_index)
            return True

        return StreamJob(self.processor.name, df, process_batch, self.checkpoint)

    def table(self, clock: int = MIN_TIMESTAMP) -> KeyedTable:
        """Return the state table with expiry evaluated at ``clock``. Each step is a version, and rows carry its clock."""
        processor = self.processor
        folder = self.checkpoint.folder / "keyed-state"
        schema = f"{processor.state_schema}, clock bigint"
        return KeyedTable(
            folder, schema, processor.key, alive=processor.is_alive(clock)
        )

    def progress(self, version: int) -> StateProgress:
        return (
            StateProgress(**self.table().notes(version))
            if version >= 0
            else StateProgress()
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the state as of a committed version, defaulting to the latest."""
        version = self.table().last_version() if version is None else version
        return self.table(self.progress(version).clock).read(version).drop("clock")

    def entries(self, version: int | None = None) -> DataFrame:
        """Return an averager's committed state as savepoint entries."""
        return self.processor.to_entries(self.read(version))

    def take_savepoint(self, store: SavepointStore) -> Savepoint:
        """Save an averager's last committed state and its source offsets. Safe to call while the job is running."""
        version = self.table().last_version()
        progress = self.progress(version)
        boundaries = (
            self.checkpoint.cuts(progress.batch, list) if progress.batch >= 0 else []
        )
        position = {
            **self._settings(),
            "between_batches": progress.steps > len(boundaries),
            "progress": progress._asdict(),
            "input": self.checkpoint.position(progress.batch),
            "last_arrival": (
                (EPOCH + progress.clock * MICROSECOND).isoformat()
                if progress.clock > MIN_TIMESTAMP
                else None
            ),
        }
        return store.write(
            self.entries(version), f"checkpoint {self.checkpoint.folder.path}", position
        )

    def _open_steps(
        self, batch_df: DataFrame, batch_id: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Return the steps of a micro-batch that have not been committed to the state yet."""
        progress = self.progress(self.table().last_version())
        first_step = progress.steps if progress.batch == batch_id else 0
        df = with_sequence_numbers(batch_df, batch_id)
        return iter_steps_from(
            first_step,
            df,
            self.checkpoint.cuts(
                batch_id, lambda: compute_step_boundaries(df, self.table().size())
            ),
        )

    def _take_step(
        self, step_df: DataFrame, publish: Publisher, batch_id: int, step_index: int
    ) -> None:
        with ExitStack() as stack:

            def cache_for_step(df: DataFrame) -> DataFrame:
                stack.callback(df.unpersist)
                return df.persist()

            step_df = cache_for_step(
                conform_to_schema(step_df, EVENT_SCHEMA, *step_df.columns).withColumn(
                    "valid", is_valid_event()
                )
            )
            is_valid = F.col("valid")
            version = self.table().last_version() + 1
            counts = map(
                F.count_if, (is_valid & is_reading(), is_valid & is_update(), ~is_valid)
            )
            num_readings, num_updates, num_invalid, max_arrival = step_df.agg(
                *counts, F.max(F.when(is_valid, arrived()))
            ).first()
            prev_clock = self.progress(version - 1).clock
            now = prev_clock if max_arrival is None else max(prev_clock, max_arrival)
            num_partitions = self.parallelism or choose_shuffle_partitions(
                step_df, num_readings + num_updates
            )
            stack.enter_context(
                session_settings(
                    step_df.sparkSession, {SHUFFLE_PARTITIONS_SETTING: num_partitions}
                )
            )

            events_df = conform_to_schema(step_df.where(is_valid), EVENT_SCHEMA)
            output_df, changes_df = self.processor.advance(
                StepInput(
                    events_df, self.table(prev_clock), cache_for_step, prev_clock, now
                )
            )
            output_df = conform_to_schema(output_df, self.processor.output_schema)
            publish(
                ProcessedStep(
                    version,
                    events_df,
                    step_df.where(~is_valid) if num_invalid else None,
                    output_df,
                )
            )
            changes_df = conform_to_schema(
                changes_df, self.processor.state_schema
            ).withColumn("clock", F.lit(now).cast("bigint"))
            self.table(now).upsert(
                changes_df,
                version,
                StateProgress(batch_id, step_index + 1, now)._asdict(),
            )
        summary = f"{self.processor.name} step {version}: {num_readings} readings, {num_updates} updates, {num_invalid} invalid"
        logger.log(logging.WARNING if num_invalid else logging.INFO, summary)

    def _set_up(
        self, seed: DataFrame | None, progress: StateProgress, position: dict[str, str]
    ) -> JobState:
        folder = self.checkpoint.folder
        if folder.names():
            raise FileExistsError(
                f"{folder.path} is in use, and new state needs a new checkpoint folder"
            )
        if seed is not None:
            initial_df = conform_to_schema(
                seed, self.processor.state_schema
            ).repartitionByRange(*self.processor.key)
            self.table().upsert(initial_df, 0, progress._asdict())
        self.checkpoint.start_at(position)
        folder.write_json(
            SETUP_FILE, {"processor": self.processor.name, **self._settings()}
        )
        return self

    def _settings(self) -> dict[str, object]:
        cutover = self.cutover and self.cutover.isoformat()
        return {
            "parallelism": self.parallelism,
            "stamped": self.stamped,
            "cutover": cutover,
        }
