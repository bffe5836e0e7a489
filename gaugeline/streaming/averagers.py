"""The main job's stateful processor and its variants, with state conversion to and from savepoint entries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import to_micros
from gaugeline.functions.smoothing import Smoother
from gaugeline.operators import settings
from gaugeline.operators.entries import (
    CONFIG_KINDS,
    pivot_by_sensor,
    make_entry,
    explode_entries,
)
from gaugeline.operators.gate import EVENT_ORDER, is_reading
from gaugeline.operators.timeline import Timeline, following, latest, previous
from gaugeline.schemas import (
    AVERAGE,
    AVERAGER_CONFIG,
    FILTER_CONFIG,
    LISTING,
    RESULT_SCHEMA,
    SETTINGS_COLUMNS,
)
from gaugeline.streaming.events import arrived, is_update
from gaugeline.streaming.processor import (
    StepResult,
    Processor,
    StepInput,
    is_stored_state,
)

CONFIG_COPIES_SCHEMA = ", ".join(
    f"{kind} struct<sensor_name: string, enabled: boolean, unit: string>"
    for kind in CONFIG_KINDS
)


class Averager(Processor):
    """Filters readings, computes their running average and enriches them. A deny-list event clears a sensor's state.

    The state holds two copies of the settings. The filter's copy decides which readings are accepted. The averager's
    copy supplies the unit and name, and a sensor without it has all its readings dropped. An update overwrites both.
    """

    name = "reading-averager"
    output_schema = RESULT_SCHEMA
    state_schema = f"sensor_id string, average double, {CONFIG_COPIES_SCHEMA}"

    def advance(self, step: StepInput) -> StepResult:
        rows = step.along(
            lambda timeline: averaged(
                with_config_copies(timeline).where(
                    is_accepted_reading() | ~is_reading()
                )
            )
        )
        return StepResult(
            rows.where(is_reading()), rows.where(F.col("closes") & ~is_stored_state())
        )

    def is_alive(self, now: int) -> Column:
        return F.col("average").isNotNull() | F.coalesce(*CONFIG_KINDS).isNotNull()

    def from_entries(self, entries: DataFrame) -> DataFrame:
        """Convert savepoint entries to state rows."""
        return pivot_by_sensor(entries)

    def to_entries(self, state_rows: DataFrame) -> DataFrame:
        """Convert state rows to savepoint entries. This is the inverse of ``from_entries``."""
        entries = {
            kind: make_entry(kind, *(F.col(kind)[name] for name in SETTINGS_COLUMNS))
            for kind in CONFIG_KINDS
        }
        entries["average"] = self.average_entry()
        return explode_entries(
            state_rows,
            F.array(
                *(
                    F.when(F.col(name).isNotNull(), entry)
                    for name, entry in entries.items()
                )
            ),
        )

    def average_entry(self) -> Column:
        return make_entry(AVERAGE, average=F.col("average"))


class TimestampedAverager(Averager):
    """Includes the reading's arrival time in each result."""

    output_schema = f"{RESULT_SCHEMA}, arrival timestamp_ntz"


class PerUnitAverager(Averager):
    """Maintains one average per sensor and unit. Savepoint entries for these averages have ``unit`` set.

    Each sensor has one state row per ``scale`` it has used, plus one with a null scale for its settings.
    """

    name = "per-unit-averager"
    output_schema = "seq bigint, sensor_id string, unit string, average double"
    state_schema = f"{Averager.state_schema}, scale struct<unit: string>"
    key = ("sensor_id", "scale")

    def advance(self, step: StepInput) -> StepResult:
        results = step.along(self._per_unit)
        updated_settings = settings.get_current_settings(
            step.events.where(is_update())
        ).select("sensor_id", F.inline(F.array(config_copies_struct())))
        return StepResult(
            results,
            results.where("closes").unionByName(
                updated_settings, allowMissingColumns=True
            ),
        )

    def _per_unit(self, timeline: Timeline) -> DataFrame:
        scale = F.col("scale")
        configured_scale = F.struct(
            F.col("copies")[AVERAGER_CONFIG]["unit"].alias("unit")
        )
        per_unit = (
            with_config_copies(timeline)
            .where(is_accepted_reading() | scale.isNotNull())
            .with_columns(
                scale=F.coalesce(scale, configured_scale),
                value=F.coalesce("raw_value", "average"),
            )
            .keep("scale", "value")
            .reordered("scale", *EVENT_ORDER)
            .running(before=previous(scale), after=following(scale))
            .with_columns(
                opens=~scale.eqNullSafe(F.col("before")),
                closes=~scale.eqNullSafe(F.col("after")),
            )
            .keep("value", "opens", "closes")
            .smoothed(average=Smoother("value", restarts="opens"))
        )
        return per_unit.rows.where(is_reading()).withColumn("unit", scale["unit"])

    def from_entries(self, entries: DataFrame) -> DataFrame:
        return pivot_by_sensor(
            entries.withColumn(
                "scale", F.when(F.col("kind") == AVERAGE, F.struct("unit"))
            ),
            "scale",
        )

    def average_entry(self) -> Column:
        return make_entry(AVERAGE, unit=F.col("scale.unit"), average=F.col("average"))


@dataclass
class ExpiringAverager(Averager):
    """Expires an average after ``idle`` time without an accepted reading. Settings never expire."""

    idle: timedelta

    name = "expiring-averager"
    output_schema = "seq bigint, sensor_id string, average double, fresh boolean"
    state_schema = f"{Averager.state_schema}, due bigint"

    def advance(self, step: StepInput) -> StepResult:
        deadline = F.when(is_reading(), arrived() + to_micros(self.idle)).otherwise(
            F.col("due")
        )
        with_deadlines = (
            with_config_copies(step.timeline(step.touched_or_due()))
            .where(is_accepted_reading() | ~is_reading())
            .running(due=latest(deadline), was_due=previous(deadline))
            .with_columns(
                fresh=is_reading()
                & F.coalesce(F.col("was_due") < arrived(), F.lit(True))
            )
        )
        rows = step.cached(
            averaged(with_deadlines, "due", "fresh", restarts=F.col("fresh"))
        )
        unexpired = {
            name: F.when(F.col("due") >= step.now, F.col(name))
            for name in ("average", "due")
        }
        return StepResult(
            rows.where(is_reading()), rows.where("closes").withColumns(unexpired)
        )


def config_copies_struct() -> Column:
    """Build a struct with an update's settings as both the filter's and the averager's copy."""
    return F.struct(*(F.struct(*SETTINGS_COLUMNS).alias(kind) for kind in CONFIG_KINDS))


def with_config_copies(timeline: Timeline) -> Timeline:
    """Add a ``copies`` column with the settings in effect at each row; null until the sensor has settings."""
    sets_config = F.coalesce(*CONFIG_KINDS).isNotNull() | (F.col("kind") == LISTING)
    return timeline.running(
        copies=latest(
            F.when(is_update(), config_copies_struct()).when(
                sets_config, F.struct(*CONFIG_KINDS)
            )
        )
    )


def is_accepted_reading() -> Column:
    configs = F.col("copies")
    return (
        is_reading()
        & configs[FILTER_CONFIG]["enabled"]
        & configs[AVERAGER_CONFIG].isNotNull()
    )


def averaged(
    timeline: Timeline, *extra_columns: str, restarts: Column | None = None
) -> DataFrame:
    """Compute each row's result, keeping ``extra_columns``. A sensor's last row (``closes``) is also its state.

    The running average resets where ``restarts`` is true, which by default is at deny-list events.
    """
    configs = F.col("copies")
    is_last_row = F.col("next_kind").isNull()
    return (
        timeline.running(next_kind=following(F.col("kind")))
        .with_columns(
            closes=is_last_row,
            value=F.coalesce("raw_value", "average"),
            restarts=F.col("kind") == LISTING if restarts is None else restarts,
            **{
                name: configs[AVERAGER_CONFIG][name] for name in ("unit", "sensor_name")
            },
            **{kind: F.when(is_last_row, configs[kind]) for kind in CONFIG_KINDS},
        )
        .keep(
            "timestamp_ms",
            "unit",
            "sensor_name",
            "value",
            "restarts",
            "closes",
            *CONFIG_KINDS,
            *extra_columns,
        )
        .smoothed(average=Smoother("value", restarts="restarts"))
        .keep(
            "timestamp_ms",
            "unit",
            "sensor_name",
            "average",
            "closes",
            *CONFIG_KINDS,
            *extra_columns,
        )
        .rows
    )
