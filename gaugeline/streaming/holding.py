"""Buffer readings that arrive before their sensor's first update instead of dropping them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import to_micros
from gaugeline.operators.gate import is_reading
from gaugeline.operators.timeline import Timeline, overall_min
from gaugeline.schemas import READING, READING_COLUMNS, READING_SCHEMA, RESULT_SCHEMA
from gaugeline.streaming.averagers import (
    CONFIG_COPIES_SCHEMA,
    Averager,
    config_copies_struct,
    averaged,
    is_accepted_reading,
    with_config_copies,
)
from gaugeline.streaming.events import (
    EVENT_SCHEMA,
    arrived,
    conform_to_schema,
    is_update,
)
from gaugeline.streaming.processor import StepResult, StepInput, is_stored_state


@dataclass
class BufferingAverager(Averager):
    """Also accepts an early reading if its sensor's first update arrives within ``patience`` and enables the sensor.

    Each buffered reading is stored as a state row and is read back only when its sensor receives an update. The
    sensor-level state row has a null ``seq``.
    """

    patience: timedelta

    name = "holding-averager"
    output_schema = f"{RESULT_SCHEMA}, held boolean"
    state_schema = (
        f"{READING_SCHEMA}, due bigint, average double, {CONFIG_COPIES_SCHEMA}"
    )
    key = ("sensor_id", "seq")

    def advance(self, step: StepInput) -> StepResult:
        is_buffered = F.col("seq").isNotNull()
        deadline = arrived() + to_micros(self.patience)
        sensor_state = step.state.rows_of(step.events.select("sensor_id")).where(
            ~is_buffered
        )
        released = step.cached(
            step.state.rows_of(
                step.events.where(is_update()).select("sensor_id")
            ).where(is_buffered)
        )
        events = step.events.union(
            conform_to_schema(released.withColumn("kind", F.lit(READING)), EVENT_SCHEMA)
        )

        update = F.when(
            is_update(),
            F.struct(
                arrived().alias("arrived"),
                "seq",
                config_copies_struct().alias("copies"),
            ),
        )
        backfilled_configs = F.when(
            is_reading() & (F.col("first.arrived") <= deadline), F.col("first.copies")
        )

        def average_or_buffer(timeline: Timeline) -> DataFrame:
            resolved = (
                with_config_copies(timeline)
                .running(first=overall_min(update))
                .with_columns(
                    held=F.col("copies").isNull(),
                    copies=F.coalesce("copies", backfilled_configs),
                )
                .with_columns(
                    waits=is_reading()
                    & F.col("held")
                    & F.col("first").isNull()
                    & (deadline >= step.now)
                )
                .where(is_accepted_reading() | F.col("waits") | ~is_reading())
            )
            return averaged(resolved, "held", "waits", "raw_value")

        rows = replace(step, events=events).along(average_or_buffer, sensor_state)
        processed = rows.where(~F.col("waits"))
        changes = (
            conform_to_schema(
                processed.where(F.col("closes") & ~is_stored_state()),
                Averager.state_schema,
            )
            .unionByName(
                rows.where("waits").select(*READING_COLUMNS, deadline.alias("due")),
                allowMissingColumns=True,
            )
            .unionByName(released.select(*self.key), allowMissingColumns=True)
        )
        return StepResult(processed.where(is_reading()), changes)

    def is_alive(self, now: int) -> Column:
        return super().is_alive(now) | (F.col("due") >= now)
