"""Predict sensor retirement from sensor behaviour, using the deny list as labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import arrival_delay_ms, micros_between
from gaugeline.functions.validity import is_finite, is_valid_reading
from gaugeline.models.daily_cycle import PLAUSIBLE_DELAY_MS
from gaugeline.operators.cleanup import with_retirement_status
from gaugeline.operators.timeline import Timeline, previous
from gaugeline.sources.folder import Folder
from gaugeline.sources.tables import OverwriteTable

NUM_FOLDS = 5
MODEL_SCHEMA = "weights map<string, double>, intercept double"
FEATURES = (
    "log_readings",
    "invalid_share",
    "repeat_share",
    "jump_share",
    "wild_jump_share",
    "wrong_clock_share",
    "silent_share",
    "log_updates",
    "disabling_share",
    "disabled_now",
)


class RetirementModel(NamedTuple):
    """A logistic regression model with weights keyed by names from ``FEATURES``."""

    weights: dict[str, float]
    intercept: float = 0.0

    @classmethod
    def load(cls, folder: Folder) -> RetirementModel:
        return cls(*OverwriteTable(folder, MODEL_SCHEMA).read().first())

    def save(self, folder: Folder) -> None:
        OverwriteTable(folder, MODEL_SCHEMA).replace(
            folder.spark.createDataFrame([self], MODEL_SCHEMA).coalesce(1)
        )

    def likelihood(self) -> Column:
        """Return the predicted probability as a column expression, to avoid shipping a model to the executors."""
        weighted_features = (
            F.col(name) * weight for name, weight in sorted(self.weights.items())
        )
        return 1 / (1 + F.exp(-sum(weighted_features, F.lit(self.intercept))))


def build_training_set(
    reading_log: DataFrame, sensor_log: DataFrame, deny_list: DataFrame
) -> DataFrame:
    """Build ``FEATURES``, the ``retired`` label and a ``fold`` for each sensor with readings in the unfiltered logs."""
    # Fault rates are close to zero, so apply a square root transform to spread them out.
    features = [F.sqrt(F.coalesce(name, F.lit(0.0))).alias(name) for name in FEATURES]
    reading_features = _reading_features(reading_log.dropna(subset="sensor_id"))
    sensor_features = reading_features.join(
        _update_features(sensor_log), "sensor_id", "left"
    )
    return with_retirement_status(sensor_features, deny_list).select(
        "sensor_id", "fold", "retired", *features
    )


def train(sensors: DataFrame) -> RetirementModel:
    """Fit a model on the output of ``build_training_set``. Empty input gives a model that always scores 0.5."""
    training_data = sensors.select(
        F.col("retired").cast("double").alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    if sensors.isEmpty():
        return RetirementModel({})
    model = LogisticRegression(family="binomial", regParam=0.01).fit(training_data)
    return RetirementModel(
        dict(zip(FEATURES, model.coefficients.toArray().tolist())), model.intercept
    )


def train_and_score(sensors: DataFrame) -> tuple[RetirementModel, DataFrame]:
    """Return a model fitted on all ``sensors`` and each sensor's out-of-fold score, which avoids label leakage."""
    training_sets = [
        sensors,
        *(sensors.where(F.col("fold") != fold) for fold in range(NUM_FOLDS)),
    ]
    with ThreadPoolExecutor(len(training_sets)) as pool:
        model, *fold_models = pool.map(
            inheritable_thread_target(sensors.sparkSession)(train), training_sets
        )
    score = F.array(*map(RetirementModel.likelihood, fold_models))[F.col("fold")]
    return model, sensors.select("sensor_id", "retired", score.alias("score"))


def _reading_features(readings: DataFrame) -> DataFrame:
    value = F.when(is_finite(F.col("raw_value")), F.col("raw_value"))
    last_value = F.col("last_value")
    relative_change = F.try_divide(
        F.abs(value - last_value), F.abs(value) + F.abs(last_value)
    )
    span = readings.agg(
        F.struct(F.min("arrival").alias("start"), F.max("arrival").alias("end"))
    ).scalar()
    idle_fraction = F.try_divide(
        micros_between(F.col("last_arrival"), span["end"]),
        micros_between(span["start"], span["end"]),
    )
    return (
        Timeline.of(readings)
        .running(
            last_value=previous(value), last_timestamp=previous(F.col("timestamp_ms"))
        )
        .rows.groupBy("sensor_id")
        .agg(
            F.log(F.count("*")).alias("log_readings"),
            _fraction_where(~is_valid_reading()).alias("invalid_share"),
            _fraction_where(
                (value == last_value)
                & (F.col("timestamp_ms") != F.col("last_timestamp"))
            ).alias("repeat_share"),
            _fraction_where(relative_change > 0.2).alias("jump_share"),
            _fraction_where(relative_change > 0.9).alias("wild_jump_share"),
            _fraction_where(~arrival_delay_ms().between(*PLAUSIBLE_DELAY_MS)).alias(
                "wrong_clock_share"
            ),
            F.max("arrival").alias("last_arrival"),
            F.pmod(F.hash(F.min("seq")), NUM_FOLDS).alias("fold"),
        )
        .withColumn("silent_share", idle_fraction)
    )


def _update_features(updates: DataFrame) -> DataFrame:
    return updates.groupBy("sensor_id").agg(
        F.log1p(F.count("*")).alias("log_updates"),
        _fraction_where(~F.col("enabled")).alias("disabling_share"),
        F.max_by(~F.col("enabled"), F.struct("arrival", "seq"))
        .cast("double")
        .alias("disabled_now"),
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
