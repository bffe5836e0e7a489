"""Forecast each sensor's next reading and tune the smoothing weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.smoothing import Smoother
from gaugeline.functions.validity import is_finite
from gaugeline.models.daily_cycle import VALUE_ORDER, fit_cycles, swing
from gaugeline.operators.skew import skew_join_on_sensor
from gaugeline.operators.timeline import Timeline, previous

CANDIDATE_WEIGHTS = [tenths / 10 for tenths in range(1, 11)]
# Scores within this factor of the best are tied. Ties resolve to the smallest weight.
TIE_TOLERANCE = 1.000001


def train(readings: DataFrame) -> DataFrame:
    """Fit the model and return it as a DataFrame with one daily cycle per sensor."""
    return fit_cycles(Timeline.of(readings, VALUE_ORDER))


def predict(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return ``predicted`` and a moving-average ``baseline`` for every reading after a sensor's first.

    A moving average lags the daily cycle, so readings are deseasonalised, passed through a three-point median
    filter to suppress single spikes, and smoothed. The seasonal component at the new reading's time is then
    added back. For a redelivery or a stuck sensor, the prediction is the previous value.
    A prediction never uses its own reading's value.
    """
    value = F.col("raw_value")
    adjusted = F.col("rest")
    deseasonalized = (
        skew_join_on_sensor(
            readings, cycles.select("sensor_id", "sine", "cosine"), "left"
        )
        .select(*readings.columns, F.coalesce(swing(), F.lit(0.0)).alias("swing"))
        .withColumn("rest", value - F.col("swing"))
    )
    lag1, lag2 = F.col("last"), F.col("before_last")
    is_redelivery = lag1.timestamp_ms == F.col("timestamp_ms")
    is_stuck = (lag1.raw_value == lag2.raw_value) & (
        lag1.timestamp_ms != lag2.timestamp_ms
    )
    smoothed = (
        Timeline.of(deseasonalized, like=readings)
        .running(last=previous(F.struct(value, adjusted, "timestamp_ms")))
        .running(before_last=previous(lag1))
        .with_columns(last_value=lag1.raw_value, repeats=is_redelivery | is_stuck)
        .with_columns(steady_rest=_median_of_three(adjusted, lag1.rest, lag2.rest))
        .keep("raw_value", "last_value", "swing", "steady_rest", "repeats")
        .smoothed(
            baseline=Smoother("raw_value", lagged=True),
            level=Smoother("steady_rest", lagged=True),
        )
    )
    expected = F.col("level") + F.col("swing")
    predicted = F.when(
        F.col("repeats") | ~is_finite(expected), F.col("last_value")
    ).otherwise(expected)
    return smoothed.rows.where(F.col("last_value").isNotNull()).select(
        "seq",
        "arrival",
        "sensor_id",
        "raw_value",
        "baseline",
        predicted.alias("predicted"),
    )


def fit_weights(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Select each sensor's best weight from ``CANDIDATE_WEIGHTS`` by one-step-ahead RMSE.

    ``rmse_half`` is the error at the job's fixed weight of 0.5, for comparison.
    """
    smoothers = {
        f"level_{index}": Smoother.weighted("raw_value", weight, lagged=True)
        for index, weight in enumerate(CANDIDATE_WEIGHTS)
    }
    rmse_exprs = [
        F.sqrt(F.avg((F.col("raw_value") - F.col(level_col)) ** 2))
        for level_col in smoothers
    ]
    scores = F.col("scores")
    best_position = F.array_position(
        F.transform(scores, lambda score: score <= F.array_min(scores) * TIE_TOLERANCE),
        True,
    ).cast("int")
    return (
        Timeline.of(readings)
        .keep("raw_value")
        .smoothed(**smoothers)
        .rows.groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), F.array(*rmse_exprs).alias("scores"))
        .where(F.col("readings") >= min_readings)
        .select(
            "sensor_id",
            "readings",
            F.element_at(F.lit(CANDIDATE_WEIGHTS), best_position).alias("weight"),
            F.element_at(scores, best_position).alias("rmse"),
            scores[CANDIDATE_WEIGHTS.index(0.5)].alias("rmse_half"),
        )
    )


def _median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three values, or ``first`` until all three are available."""
    median = F.greatest(
        F.least(first, second), F.least(F.greatest(first, second), third)
    )
    return F.when(third.isNull(), first).otherwise(median)
