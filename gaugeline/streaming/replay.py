"""Replay stored tables into queues, for jobs that need their input delivered incrementally.

The tables are staged once, partitioned by slice, and delivering a slice moves its files into the queues.
The staged files alone determine what is still pending, so another process can resume the replay.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.functions.clock import timestamp_ntz_lit
from gaugeline.operators.ranges import with_range_index
from gaugeline.sources.folder import Folder
from gaugeline.sources.queues import read_queue
from gaugeline.streaming.events import EVENT_KIND_BY_FEED, union_feeds
from gaugeline.streaming.query import StreamJob
from gaugeline.streaming.slices import (
    compute_slice_boundaries,
    list_slices,
    write_slices,
)


@dataclass(frozen=True)
class Replay:
    """Replays each feed into its own queue. Feeds are named as in ``EVENT_KIND_BY_FEED`` and have ``seq`` and ``arrival``."""

    folder: Folder
    schemas: Mapping[str, StructType]

    @classmethod
    def of_slices(cls, folder: Folder, expected: int = 1, **feeds: DataFrame) -> Replay:
        """Stage feeds that already have a ``slice`` column. ``expected`` is the approximate number of slices."""
        write_slices(union_feeds(feeds), folder / "staged", "kind", expected=expected)
        replay = cls(
            folder, {name: df.drop("slice").schema for name, df in feeds.items()}
        )
        for name in feeds:
            replay._queue(name).create()
        return replay

    @classmethod
    def around(cls, folder: Folder, cutover: datetime, **feeds: DataFrame) -> Replay:
        """Stage rows that arrive before ``cutover`` as slice 0 and the rest as slice 1."""
        slice_index = (F.col("arrival") >= timestamp_ntz_lit(cutover)).cast("int")
        return cls.of_slices(
            folder,
            **{name: df.withColumn("slice", slice_index) for name, df in feeds.items()},
        )

    @classmethod
    def in_order(
        cls, folder: Folder, *order: str, min_slices: int = 2, **feeds: DataFrame
    ) -> Replay:
        """Range-partition each feed independently by the ``order`` columns into slices of bounded size."""
        boundaries = {
            name: compute_slice_boundaries(df, order, min_slices)
            for name, df in feeds.items()
        }
        sliced_feeds = {
            name: with_range_index(df, "slice", order, boundaries[name])
            for name, df in feeds.items()
        }
        return cls.of_slices(
            folder, max(map(len, boundaries.values())) + 1, **sliced_feeds
        )

    def streams(self) -> dict[str, DataFrame]:
        return {
            name: read_queue(self._queue(name), schema)
            for name, schema in self.schemas.items()
        }

    def deliver(self, slice_index: int) -> None:
        """Move a slice into the queues, skipping any part that was already delivered."""
        for name in self.schemas:
            staging_folder = (
                self.folder
                / "staged"
                / f"slice={slice_index}"
                / f"kind={EVENT_KIND_BY_FEED[name]}"
            )
            if staging_folder.exists():
                staging_folder.move_to(self._queue(name) / str(slice_index))

    def run(self, job: StreamJob) -> None:
        """Deliver the slices in order, draining ``job`` after each one."""
        for slice_index in list_slices(self.folder / "staged"):
            self.deliver(slice_index)
            job.drain()

    def _queue(self, name: str) -> Folder:
        return self.folder / "queues" / name
