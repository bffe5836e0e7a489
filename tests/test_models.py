"""Tests for the trained models, evaluated on held-out data."""

import math
import random
from collections import Counter
from statistics import median

import numpy as np
import pytest

from gaugeline.models import forecast, retirement
from gaugeline.models.anomalies import AnomalyScorer
from gaugeline.operators.skew import SEGMENT_ROWS_SETTING
from gaugeline.plans import learning, readings, savepoints
from gaugeline.plans.learning import END_OF_HISTORY
from gaugeline.session import session_settings
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.output import OutputLog
from gaugeline.streaming.jobs import build_typed_job
from gaugeline.streaming.slices import BATCH_BYTES_SETTING
from gaugeline.streaming.state import JobState
from tests.support import (
    EventScript,
    assert_same_rows,
    at,
    epoch_ms,
    rows_of,
    write_tables,
)

CUTOVER = at(days=3)
FAULTS = {
    "healthy": lambda value, hours: value,
    "drifting": lambda value, hours: value + 0.2 * hours,
    "stuck": lambda value, hours: 20.0,
    "spiking": lambda value, hours: -9999.0 if hours == 10 else value,
}


def make_seasonal_fleet(folder, faults):
    """Write four days of hourly readings with daily seasonality. Each sensor's fault applies from the cutover."""
    rng, script = random.Random(4), EventScript()
    for sensor, inject_fault in faults.items():
        script.update(sensor, when=at(0))
        for hour in range(96):
            value = (
                65535.0
                if hour == 30
                else 20 + 5 * math.sin(math.tau * hour / 24 + 1) + rng.gauss(0, 0.2)
            )
            value = inject_fault(value, hour - 72) if hour >= 72 else value
            script.read(
                value,
                None,
                sensor=sensor,
                timestamp=epoch_ms(at(hours=hour)),
                when=at(hours=hour),
            )
    return write_tables(folder, reading_log=script.readings, sensor_log=script.updates)


def area_under_curve(rows):
    positives, negatives = (
        np.array([row.score for row in rows if row.retired == label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_forecast_outperforms_running_average_on_held_out_readings(spark, data_root):
    rows = learning.forecast_next_reading(spark, str(data_root / "sf0.01")).collect()
    errors = {
        name: median(abs(row[name] - row.raw_value) for row in rows)
        for name in ("predicted", "baseline")
    }
    assert errors["predicted"] <= 0.75 * errors["baseline"]


def test_forecast_has_no_target_leakage(spark, tmp_path_factory):
    def get_predictions(fault):
        data_dir = make_seasonal_fleet(
            tmp_path_factory.mktemp(fault), {"s": FAULTS[fault]}
        )
        return sorted(
            rows_of(
                learning.forecast_next_reading(spark, data_dir, CUTOVER),
                "seq",
                "predicted",
            )
        )

    assert_same_rows(
        get_predictions("spiking")[:11],
        get_predictions("healthy")[:11],
        tolerance=1e-12,
    )


def test_held_out_readings_get_finite_forecast_and_previous_average_as_baseline(
    spark, awkward_dir
):
    averages = dict(
        rows_of(readings.running_average(spark, awkward_dir), "seq", "average")
    )
    last_average = {}
    expected = []
    for arrival, seq, sensor in sorted(
        rows_of(
            InputTables(spark, awkward_dir).readings(), "arrival", "seq", "sensor_id"
        )
    ):
        if arrival >= END_OF_HISTORY and sensor in last_average:
            expected.append((seq, last_average[sensor], True))
        last_average[sensor] = averages[seq]
    forecasts = learning.forecast_next_reading(spark, awkward_dir).collect()
    assert_same_rows(
        [(row.seq, row.baseline, math.isfinite(row.predicted)) for row in forecasts],
        expected,
    )


def test_classifies_each_fault_type(spark, tmp_path):
    scores_df = learning.reading_anomaly_scores(
        spark, make_seasonal_fleet(tmp_path, FAULTS), CUTOVER
    )
    fault_counts = Counter(rows_of(scores_df, "sensor_id", "fault"))
    assert fault_counts["healthy", None] == 24
    assert (fault_counts["spiking", "spike"], fault_counts["spiking", None]) == (1, 23)
    assert (
        fault_counts["drifting", "drift"] >= 12 and fault_counts["stuck", "stuck"] >= 18
    )


def test_anomaly_output_includes_accepted_readings_without_usable_history(
    spark, tmp_path
):
    script = EventScript()
    for sensor, values in {
        "flat": [5] * 20,
        "short": [1, 2],
        "converted": range(20),
        "off": [1],
        "silent": [],
    }.items():
        script.update(sensor, enabled=sensor != "off").read(*values, sensor=sensor)
    script.update("new", when=CUTOVER).update("converted", unit="F").read(
        1, *[7] * 6, sensor="new"
    )
    for sensor in ("flat", "short", "converted", "off", "silent", "stranger"):
        script.read(5, sensor=sensor)
    data_dir = write_tables(
        tmp_path, reading_log=script.readings, sensor_log=script.updates
    )

    scores = sorted(learning.reading_anomaly_scores(spark, data_dir, CUTOVER).collect())
    accepted = sorted(
        row.seq
        for row in readings.gate_enabled(spark, data_dir).collect()
        if row.arrival >= CUTOVER
    )
    assert [row.seq for row in scores] == accepted
    reasons = {
        "flat": "flat_history",
        "short": "short_history",
        "converted": "other_unit",
    }
    assert all(
        row.unscored == reasons.get(row.sensor_id, "no_history") and row.z_score is None
        for row in scores
    )
    assert [row.fault for row in scores[:7]] == [None] * 6 + ["stuck"]


def test_segmented_streaming_with_saved_profiles_matches_batch_scores(
    spark, tmp_path, folder
):
    data_dir = make_seasonal_fleet(tmp_path, FAULTS)
    model_dir = (folder / "model").path
    expected = rows_of(
        learning.reading_anomaly_scores(spark, data_dir, CUTOVER, model_dir)
    )
    state = JobState.open(
        AnomalyScorer(),
        folder / "checkpoint",
        spark.read.parquet(model_dir),
        cutover=CUTOVER,
    )
    inputs = InputTables(spark, data_dir)
    output = OutputLog(folder / "scores", AnomalyScorer.output_schema)
    with session_settings(
        spark, {SEGMENT_ROWS_SETTING: 2, BATCH_BYTES_SETTING: 10_000}
    ):
        build_typed_job(
            state,
            output,
            readings=inputs.stream("reading_log"),
            updates=inputs.stream("sensor_log"),
        ).drain()
    assert state.table().last_version() > 1
    assert_same_rows(rows_of(output.read().drop("run_no")), expected, tolerance=1e-12)


def test_saved_seasonal_model_reproduces_forecasts(spark, tmp_path):
    data_dir = make_seasonal_fleet(tmp_path, FAULTS)
    model_dir = str(tmp_path / "model")
    expected = rows_of(
        learning.forecast_next_reading(spark, data_dir, CUTOVER, model_dir),
        "seq",
        "predicted",
    )
    forecasts_df = forecast.predict(
        InputTables(spark, data_dir).readings(), spark.read.parquet(model_dir)
    )
    assert set(expected) < set(rows_of(forecasts_df, "seq", "predicted"))


def test_saved_retirement_model_overwrites_previous_and_scores_another_fleet(
    spark, data_root, folder
):
    retirement.RetirementModel({}).save(folder)
    learning.predict_retirement(spark, str(data_root / "sf0.1"), folder.path)
    inputs = InputTables(spark, str(data_root / "sf0.01"))
    features_df = retirement.build_training_set(
        inputs.table("reading_log"), inputs.table("sensor_log"), inputs.deny_list()
    )
    scored_df = features_df.withColumn(
        "score", retirement.RetirementModel.load(folder).likelihood()
    )
    assert area_under_curve(scored_df.collect()) >= 0.7


def test_retirement_scores_rank_held_out_sensors(spark, data_root):
    assert (
        area_under_curve(
            learning.predict_retirement(spark, str(data_root / "sf0.1")).collect()
        )
        >= 0.7
    )


def test_retirement_scores_are_deterministic_and_cover_all_reporting_sensors(
    spark, awkward_dir
):
    first_run = rows_of(learning.predict_retirement(spark, awkward_dir))
    savepoints.resolve_renamed_ids(spark, awkward_dir)
    sensor_ids_df = (
        InputTables(spark, awkward_dir)
        .table("reading_log")
        .select("sensor_id")
        .dropna()
        .distinct()
    )
    assert_same_rows(
        [(sensor,) for sensor, _, score in first_run if 0 <= score <= 1],
        rows_of(sensor_ids_df),
    )
    assert_same_rows(
        rows_of(learning.predict_retirement(spark, awkward_dir)),
        first_run,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_assigns_each_sensor_to_nearest_centroid(spark, request, tables):
    rows = rows_of(learning.cluster_sensors(spark, request.getfixturevalue(tables)))
    points = np.array([row[1:4] for row in rows])
    clusters = np.array([row[4] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).all()


def test_identical_sensors_share_cluster_and_k_is_capped_at_distinct_points(
    spark, tmp_path
):
    script = (
        EventScript()
        .read(1, sensor="a")
        .read(2, sensor="b")
        .read(5)
        .update()
        .read(5, 5)
        .wait(days=1)
        .read(6, None)
    )
    data_dir = write_tables(
        tmp_path, reading_log=script.readings, sensor_log=script.updates
    )
    a, b, s = sorted(rows_of(learning.cluster_sensors(spark, data_dir)))
    assert (a[1:4], s[1:4]) == ((0, 0, 0.5), (0.75, 0.5, 1))
    assert a[1:] == b[1:] and {a[4], s[4]} == {0, 1}
