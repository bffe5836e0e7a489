"""Common interface for stateful jobs, which take events and a state table and return output and state changes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.gate import EVENT_ORDER
from gaugeline.operators.timeline import Timeline
from gaugeline.sources.tables import KeyedTable

STORED_STATE_KIND = -1
MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class StepInput:
    """A batch of valid events (``EVENT_SCHEMA``) and the ``state`` before they are applied.

    The job clock is the latest arrival time seen so far; these events advance it from ``since`` to ``now``.
    ``cached`` caches a DataFrame until the step is committed.
    """

    events: DataFrame
    state: KeyedTable
    cached: Callable[[DataFrame], DataFrame]
    since: int = MIN_TIMESTAMP
    now: int = MIN_TIMESTAMP

    def timeline(self, state_rows: DataFrame | None = None) -> Timeline:
        """Build a timeline of each sensor's events, preceded by its ``state_rows`` (by default, all of its state)."""
        state_rows = (
            self.state.rows_of(self.events.select("sensor_id"))
            if state_rows is None
            else state_rows
        )
        # State rows have a null arrival, so they sort first.
        rows = self.events.unionByName(
            state_rows.withColumn("kind", F.lit(STORED_STATE_KIND)),
            allowMissingColumns=True,
        )
        return Timeline.of(rows, EVENT_ORDER, like=self.events)

    def along(
        self,
        transform: Callable[[Timeline], DataFrame],
        state_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Transform the ``timeline`` and cache the result. Hot sensors are split out once and processed separately."""
        return self.cached(self.timeline(state_rows).in_parts(transform, self.cached))

    def touched_or_due(self) -> DataFrame:
        """Return the state rows of sensors that have events or whose ``due`` deadline passes in this step."""
        expiring = self.state.unmerged().where(
            (F.col("due") >= self.since) & (F.col("due") < self.now)
        )
        return self.state.rows_of(
            self.events.select("sensor_id").union(expiring.select("sensor_id"))
        )


class StepResult(NamedTuple):
    """A step's output and state changes. Either may have columns beyond its schema; missing ones are read as null."""

    output: DataFrame
    changes: DataFrame


class Processor(ABC):
    """Base class for the logic of a job that stores one ``state_schema`` row per ``key``."""

    name: ClassVar[str]
    output_schema: ClassVar[str]
    state_schema: ClassVar[str]
    key: ClassVar[Sequence[str]] = ("sensor_id",)

    @abstractmethod
    def advance(self, step: StepInput) -> StepResult:
        """Process the step's events and return the output and the changed state rows."""

    def is_alive(self, now: int) -> Column:
        """Return a predicate for state rows that are live at ``now``. Writing a row that fails it deletes its key."""
        return F.lit(True)


def is_stored_state() -> Column:
    return F.col("kind") == STORED_STATE_KIND
