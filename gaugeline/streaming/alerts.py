"""Processors that monitor accepted readings and emit alerts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import from_epoch_micros, to_micros
from gaugeline.functions.smoothing import Smoother
from gaugeline.operators.gate import is_reading
from gaugeline.operators.timeline import Timeline, following, latest, total
from gaugeline.streaming.events import arrived
from gaugeline.streaming.gate import drop_rejected_readings
from gaugeline.streaming.processor import (
    StepResult,
    Processor,
    StepInput,
    is_stored_state,
)


@dataclass
class SilenceAlerts(Processor):
    """Alerts once when an accepted reading has no successor within ``silence``, if the sensor is enabled at timeout."""

    silence: timedelta

    name = "silence-alerts"
    output_schema = "sensor_id string, last_seq bigint, alert_at timestamp_ntz"
    state_schema = "sensor_id string, enabled boolean, last_seq bigint, due bigint"

    def advance(self, step: StepInput) -> StepResult:
        deadline = F.col("due")
        with_deadlines = drop_rejected_readings(
            step.timeline(step.touched_or_due())
        ).running(
            last_seq=latest(
                F.when(is_reading(), F.col("seq")).otherwise(F.col("last_seq"))
            ),
            due=latest(
                F.when(is_reading(), arrived() + to_micros(self.silence)).otherwise(
                    deadline
                )
            ),
            next_arrived=following(arrived()),
        )
        valid_until = F.coalesce("next_arrived", F.lit(step.now))
        is_alert = (
            F.col("enabled")
            & (is_stored_state() | (arrived() <= deadline))
            & (deadline < valid_until)
        )
        is_last_row = F.col("next_arrived").isNull()
        rows = step.cached(
            with_deadlines.rows.where(is_alert | is_last_row).withColumn(
                "alert_at", from_epoch_micros(deadline)
            )
        )
        return StepResult(
            rows.where(is_alert),
            rows.where(is_last_row).withColumn(
                "due", F.when(deadline >= step.now, deadline)
            ),
        )


@dataclass
class SpikeAlerts(Processor):
    """Alerts when a reading deviates from the average by more than ``factor`` times the sensor's spread.

    The spread is a running average of the absolute deviations. Alerts are suppressed for a sensor's first
    ``warm_up`` readings and for deviations of at most ``min_miss``. Spikes are included in both averages.
    """

    factor: float = 10.0
    warm_up: int = 5
    min_miss: float = 0.001

    name = "spike-alerts"
    output_schema = "seq bigint, sensor_id string, raw_value double, previous_average double, miss double"
    state_schema = "sensor_id string, enabled boolean, readings bigint, average double, spread double"

    def advance(self, step: StepInput) -> StepResult:
        rows = step.along(self._alerts_and_last_rows)
        return StepResult(rows.where("alerts"), rows.where("closes"))

    def _alerts_and_last_rows(self, timeline: Timeline) -> DataFrame:
        deviation = F.col("miss")
        with_stats = (
            drop_rejected_readings(timeline)
            .running(
                readings=total(F.coalesce("readings", is_reading().cast("long"))),
                next=following(F.col("kind")),
            )
            .with_columns(
                value=F.coalesce("raw_value", "average"), stored_spread=F.col("spread")
            )
            .keep("enabled", "readings", "next", "raw_value", "value", "stored_spread")
            .smoothed(
                previous_average=Smoother("value", lagged=True),
                average=Smoother("value"),
            )
            .with_columns(
                miss=F.coalesce(
                    F.abs(F.col("raw_value") - F.col("previous_average")),
                    "stored_spread",
                )
            )
            .smoothed(
                previous_spread=Smoother("miss", lagged=True), spread=Smoother("miss")
            )
        )
        is_warmed_up = F.col("readings") > self.warm_up
        is_alert = (
            is_reading()
            & is_warmed_up
            & (deviation > self.min_miss)
            & (deviation > self.factor * F.col("previous_spread"))
        )
        is_last_event = F.col("next").isNull() & ~is_stored_state()
        return with_stats.with_columns(
            alerts=is_alert, closes=is_last_event
        ).rows.where("alerts OR closes")
