"""Utilities for starting streaming queries and inspecting their checkpoints."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.output import Sink
from gaugeline.sources.tables import KeyedTable
from gaugeline.streaming.hours import HourlyWindowState

CHECKPOINT_INTERVAL = "5 seconds"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# RocksDB keeps state off-heap, and changelog checkpointing uploads only the changes on each commit.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Checkpoint:
    """A checkpoint directory that persists a job's state and source offsets across restarts."""

    folder: Folder

    def job_id(self) -> str:
        """Return this checkpoint's stable job ID. Recreating the checkpoint at the same path yields a new ID."""
        return self._remembered("job-id.json", lambda: str(uuid.uuid4()))

    def upserts_into(self, table: KeyedTable) -> Sink:
        """Return a sink that idempotently upserts each batch into ``table``, on top of earlier jobs' versions."""
        first_version = self._remembered(
            "first-version.json", lambda: table.last_version() + 1
        )
        return lambda batch_df, batch_id: table.upsert(
            batch_df, first_version + batch_id
        )

    def last_batch(self) -> int | None:
        """Return the ID of the last committed micro-batch, or None if there is none."""
        return max(
            (int(name) for name in (self.folder / "commits").names() if name.isdigit()),
            default=None,
        )

    def cuts(
        self, batch_id: int, compute_boundaries: Callable[[], list[str]]
    ) -> list[str]:
        """Return a micro-batch's step boundaries, persisting them on first use so that retries run the same steps."""
        return self._remembered(f"cuts/{batch_id}", compute_boundaries)

    def position(self, batch_id: int) -> dict[str, str]:
        """Return the checkpoint files recording each source's offsets when the batch started, keyed by file name."""
        if batch_id < 0:
            return {}
        sources = self.folder / "sources"
        names = [
            f"sources/{source}/{name}"
            for source in sources.names()
            for name in (sources / source).names()
        ]
        names += [f"offsets/{batch_id}", f"cuts/{batch_id}"]
        names += (
            [f"offsets/{batch_id - 1}", f"commits/{batch_id - 1}"] if batch_id else []
        )
        return {name: self.folder.read_text(name) for name in names}

    def start_at(self, position: Mapping[str, str]) -> None:
        """Initialize this new checkpoint to resume from ``position``, as the original would after a restart."""
        for name, text in position.items():
            self.folder.write_text(name, text)

    def late_before_ms(self, batch_id: int) -> int:
        """Return the previous batch's watermark, which Spark uses to drop late rows from this batch's aggregations."""
        if batch_id == 0:
            return 0
        _version, metadata, *_offsets = self.folder.read_text(
            f"offsets/{batch_id - 1}"
        ).splitlines()
        return json.loads(metadata)["batchWatermarkMs"]

    def open_hours(self) -> HourlyWindowState:
        return HourlyWindowState(self.folder / "open-hours")

    def read_state(self, batch_id: int, **options: str) -> DataFrame:
        """Read the aggregation state committed by the given batch. Safe to call while the job is running.

        Returns the ``open_hours`` state if present, otherwise the ``key`` and ``value`` rows of Spark's state store.
        """
        if self.open_hours().folder.exists():
            return self.open_hours().read(batch_id)
        # Loading state needs the state store coordinator, which only starts with the session's StreamingQueryManager.
        _ = self.folder.spark.streams
        return (
            self.folder.spark.read.format("statestore")
            .options(batchId=batch_id, **options)
            .load(self.folder.path)
        )

    def _remembered(self, name: str, default_factory: Callable[[], Any]) -> Any:
        if not (self.folder / name).exists():
            self.folder.write_json(name, default_factory())
        return self.folder.read_json(name)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. Aggregations use one partition per core, fixed on first start."""

    name: str
    rows: DataFrame
    sink: Sink
    checkpoint: Checkpoint
    output_mode: str = "append"

    def start(self, interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
        """Start the query in the background, processing and checkpointing one micro-batch per ``interval``."""
        spark = self.rows.sparkSession
        num_partitions = spark.sparkContext.defaultParallelism
        with session_settings(
            spark, {**STATE_STORE_SETTINGS, SHUFFLE_PARTITIONS_SETTING: num_partitions}
        ):
            return (
                self.rows.writeStream.queryName(
                    f"{self.name}-{self.checkpoint.job_id()}"
                )
                .outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint.folder.path)
                .trigger(processingTime=interval)
                .foreachBatch(self._write)
                .start()
            )

    def drain(self) -> None:
        """Process all available input with no trigger delay, then stop."""
        with self.running() as process_available:
            process_available()

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Run with no trigger delay until exit. Yields a function that blocks until available input is processed."""
        query = self.start("0 seconds")

        def process_available() -> None:
            # The first call may return after a source poll that started before the input arrived.
            query.processAllAvailable()
            query.processAllAvailable()

        try:
            yield process_available
        finally:
            query.stop()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.sink(batch_df, batch_id):
            # An earlier run published this batch but failed before committing it. The batch must still be
            # evaluated to update the state.
            batch_df.write.format("noop").mode("append").save()


def batch_job_settings(stream_df: DataFrame) -> dict[str, object]:
    """Return Spark settings that plan a micro-batch of ``stream_df`` like a batch job in the same session."""
    return {
        SHUFFLE_PARTITIONS_SETTING: stream_df.sparkSession.conf.get(
            SHUFFLE_PARTITIONS_SETTING
        ),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that writes each micro-batch to all ``sinks``, caching it to avoid recomputation."""

    def write_all(batch_df: DataFrame, batch_id: int) -> bool:
        batch_df.persist()
        try:
            written = [sink(batch_df, batch_id) for sink in sinks]
        finally:
            batch_df.unpersist()
        return any(written)

    return write_all
