"""Machine learning jobs over the logs.

Jobs with a holdout set train on data that arrived before ``cutover``. Jobs that save a model write it to
``model_dir``, which defaults to a new working directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.clock import timestamp_ntz_lit
from gaugeline.models import anomalies, forecast, retirement, usage
from gaugeline.session import materialize, new_work_folder
from gaugeline.sources.folder import Folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.output import OutputLog
from gaugeline.sources.tables import store
from gaugeline.streaming.jobs import build_typed_job
from gaugeline.streaming.state import JobState

END_OF_HISTORY = datetime(2025, 3, 6)


def fit_average_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothing weight that best predicts each sensor's next reading, with the job's fixed 0.5 as a baseline."""
    return forecast.fit_weights(InputTables(spark, data_dir).readings())


def forecast_next_reading(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = END_OF_HISTORY,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save each sensor's daily seasonality, then forecast each holdout reading one step ahead."""
    readings = InputTables(spark, data_dir).readings()
    is_training = F.col("arrival") < timestamp_ntz_lit(cutover)
    seasonality = store(
        forecast.train(readings.where(is_training)),
        _resolve_model_folder(spark, "forecast", model_dir),
    )
    return forecast.predict(readings, seasonality).where(~is_training).drop("arrival")


def predict_retirement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each sensor's retirement likelihood from behavioural features only, and save the model for new sensors."""
    inputs = InputTables(spark, data_dir)
    training_df = retirement.build_training_set(
        inputs.table("reading_log"), inputs.table("sensor_log"), inputs.deny_list()
    )
    model, scores = retirement.train_and_score(
        materialize(training_df, "retirement-features")
    )
    model.save(_resolve_model_folder(spark, "retirement", model_dir))
    return scores


def cluster_sensors(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Cluster the sensors by usage pattern, so that cleanup rules can be set per cluster."""
    return usage.assign_clusters(
        usage.usage_points(*InputTables(spark, data_dir).logs()), groups
    )


def reading_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = END_OF_HISTORY,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save each sensor's baseline profile, then score the holdout readings for anomalies in a streaming job."""
    inputs = InputTables(spark, data_dir)
    readings, updates = inputs.logs()
    processor = anomalies.AnomalyScorer()
    work_dir = new_work_folder(spark, anomalies.AnomalyScorer.name)
    is_training = F.col("arrival") < timestamp_ntz_lit(cutover)
    profiles = anomalies.fit_profiles(
        readings.where(is_training), updates.where(is_training)
    )
    profiles = store(profiles, _resolve_model_folder(spark, "anomaly", model_dir))

    state = JobState.open(processor, work_dir / "checkpoint", profiles, cutover=cutover)
    output = OutputLog(work_dir / "scores", processor.output_schema)
    build_typed_job(
        state,
        output,
        readings=inputs.stream("reading_log"),
        updates=inputs.stream("sensor_log"),
    ).drain()
    return output.read().drop("run_no")


def _resolve_model_folder(
    spark: SparkSession, purpose: str, model_dir: str | None
) -> Folder:
    return (
        Folder(spark, model_dir)
        if model_dir
        else new_work_folder(spark, f"{purpose}-model")
    )
