"""Score streaming readings against each sensor's fitted daily cycle.

A moving average tracks a drifting sensor and so masks the fault. A cycle fitted to historical data
is a fixed baseline, so drift shows up in the residuals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.smoothing import Smoother
from gaugeline.functions.validity import is_finite
from gaugeline.models.daily_cycle import VALUE_ORDER, fit_cycles, swing
from gaugeline.operators.gate import EVENT_ORDER, events, is_reading
from gaugeline.operators.settings import get_current_settings
from gaugeline.operators.timeline import (
    Timeline,
    following,
    latest,
    overall_max,
    previous,
    total,
)
from gaugeline.streaming.gate import drop_rejected_readings
from gaugeline.streaming.processor import (
    StepResult,
    Processor,
    StepInput,
    is_stored_state,
)

CYCLE_COLUMNS = ("cycle_unit", "readings", "level", "sine", "cosine", "noise")
REPEAT_COLUMNS = ("last_value", "equal_values", "next_kind")
MIN_HISTORY = 12


def fit_profiles(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each sensor's latest settings and the cycle fitted to its accepted readings in the latest unit, if any."""
    last_unit = overall_max(F.when(~is_reading(), F.struct("arrival", "seq", "unit")))

    def fit(timeline: Timeline) -> DataFrame:
        training_readings = (
            timeline.running(
                enabled=latest(F.col("enabled")),
                unit=latest(F.col("unit")),
                last=last_unit,
            )
            .where(
                is_reading() & F.col("enabled") & (F.col("unit") == F.col("last.unit"))
            )
            .keep("timestamp_ms", "raw_value")
        )
        return fit_cycles(training_readings.reordered(*VALUE_ORDER))

    cycles = Timeline.of(events(readings, updates), EVENT_ORDER).in_parts(fit)
    settings = get_current_settings(updates).select(
        "sensor_id", "enabled", "unit", F.col("unit").alias("cycle_unit")
    )
    return settings.join(cycles, "sensor_id", "left").withColumn("drift", F.lit(0.0))


@dataclass
class AnomalyScorer(Processor):
    """Emits one row per accepted reading, using sensor profiles as the initial state.

    ``z_score`` is a reading's residual from the cycle divided by the sensor's noise. ``drift_score`` is the
    exponential moving average of z-scores with weight ``drift_weight``, each clipped to ``spike_score`` so that one
    error code isn't mistaken for drift. ``fault`` is ``stuck``, ``drift``, ``spike`` or null, in order of precedence.

    Without a usable cycle, both scores are null and ``unscored`` gives the reason: ``no_history``,
    ``other_unit``, ``short_history`` or ``flat_history``. Such a sensor can still be flagged as stuck.
    """

    spike_score: float = 6.0
    drift_score: float = 3.0
    drift_weight: float = 0.2
    stuck_readings: int = 6

    name = "anomaly-scorer"
    output_schema = (
        "seq bigint, sensor_id string, raw_value double, expected double, z_score double, drift_score double, "
        "fault string, unscored string"
    )
    state_schema = (
        "sensor_id string, enabled boolean, unit string, cycle_unit string, readings bigint, level double, "
        "sine double, cosine double, noise double, drift double, last_value double, equal_values bigint"
    )

    def advance(self, step: StepInput) -> StepResult:
        scored = step.along(self._scored)
        return StepResult(
            scored.where(is_reading()),
            scored.where(F.col("next_kind").isNull() & ~is_stored_state()),
        )

    def _scored(self, timeline: Timeline) -> DataFrame:
        unscored_reason = (
            F.when(F.col("readings").isNull(), "no_history")
            .when(F.col("unit") != F.col("cycle_unit"), "other_unit")
            .when(F.col("readings") < MIN_HISTORY, "short_history")
            .when(~((F.col("noise") > 0) & is_finite(F.col("noise"))), "flat_history")
        )
        z_score = F.col("z_score")
        is_scored = F.col("z_score").isNotNull()
        clipped_z_score = F.least(
            F.greatest(z_score, F.lit(-self.spike_score)), F.lit(self.spike_score)
        )
        fault = (
            F.when(F.col("equal_values") >= self.stuck_readings, "stuck")
            .when(F.abs("drift_score") > self.drift_score, "drift")
            .when(F.abs(z_score) > self.spike_score, "spike")
        )
        scored = (
            _with_repeat_counts(
                drop_rejected_readings(timeline, "unit", *CYCLE_COLUMNS)
            )
            .with_columns(
                unscored=unscored_reason,
                expected=F.when(unscored_reason.isNull(), F.col("level") + swing()),
            )
            .with_columns(
                z_score=F.try_divide(F.col("raw_value") - F.col("expected"), "noise")
            )
            .with_columns(
                pull=F.when(is_scored, clipped_z_score).otherwise(F.col("drift"))
            )
            .keep(
                "enabled",
                "unit",
                *CYCLE_COLUMNS,
                *REPEAT_COLUMNS,
                "raw_value",
                "expected",
                "z_score",
                "unscored",
                "pull",
            )
            .smoothed(drift=Smoother.weighted("pull", self.drift_weight))
            .with_columns(drift_score=F.when(is_scored, F.col("drift")))
        )
        return scored.rows.withColumn("fault", fault)


def _with_repeat_counts(timeline: Timeline) -> Timeline:
    """Add ``REPEAT_COLUMNS``: the latest value, its run length in consecutive readings, and the next row's kind."""
    value = F.coalesce("raw_value", "last_value")
    with_counts = timeline.running(
        value_before=previous(value),
        last_value=latest(value),
        count=total(F.coalesce("equal_values", is_reading().cast("long"))),
        next_kind=following(F.col("kind")),
    )
    run_offset = F.when(F.col("raw_value") != F.col("value_before"), F.col("count") - 1)
    with_run_offsets = with_counts.running(before_run=latest(run_offset))
    return with_run_offsets.with_columns(
        equal_values=F.col("count") - F.zeroifnull("before_run")
    )
