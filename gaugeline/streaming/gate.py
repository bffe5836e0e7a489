"""The enabled-sensor filter as a stateful processor."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeline.operators import settings
from gaugeline.operators.gate import is_reading
from gaugeline.operators.timeline import Timeline, latest
from gaugeline.streaming.events import is_update
from gaugeline.streaming.processor import StepResult, Processor, StepInput


class EnabledSensorFilter(Processor):
    """Tags each reading with a ``route`` based on whether its sensor is known and enabled."""

    name = "reading-filter"
    output_schema = "seq bigint, sensor_id string, timestamp_ms bigint, raw_value double, route string"
    state_schema = "sensor_id string, enabled boolean"

    def advance(self, step: StepInput) -> StepResult:
        enabled = F.col("enabled")
        route = (
            F.when(enabled, "accepted")
            .when(~enabled, "disabled")
            .otherwise("unannounced")
        )
        readings = (
            step.timeline().running(enabled=latest(enabled)).rows.where(is_reading())
        )
        updated_settings = settings.get_current_settings(step.events.where(is_update()))
        return StepResult(
            step.cached(readings.withColumn("route", route)), updated_settings
        )


def drop_rejected_readings(timeline: Timeline, *fill_columns: str) -> Timeline:
    """Forward-fill ``enabled`` and any ``fill_columns``, then drop readings from disabled or unknown sensors."""
    filled = timeline.running(
        **{name: latest(F.col(name)) for name in ("enabled", *fill_columns)}
    )
    return filled.where(~is_reading() | F.col("enabled"))
