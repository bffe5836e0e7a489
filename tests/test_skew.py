"""Skew handling distributes hot sensors across tasks without changing results."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.smoothing import Smoother
from gaugeline.operators import timeline
from gaugeline.operators.normal_range import compute_normal_ranges
from gaugeline.operators.ranges import with_range_index, with_row_numbers
from gaugeline.operators.skew import (
    SEGMENT_ROWS_SETTING,
    find_hot_sensors,
    skew_join_on_sensor,
)
from gaugeline.operators.timeline import Timeline
from gaugeline.session import materialize, session_settings
from tests.support import assert_same_rows, make_dataframe, rows_of

ROWS, SEGMENT_ROWS = 6_000, 100


@pytest.fixture(scope="module")
def log(spark):
    """Build a skewed log in which two sensors each have a third of the rows, one with a single arrival time."""
    seq, noise = F.col("id"), F.xxhash64("id")
    sensor = (
        F.when(seq % 3 == 0, "steady")
        .when(seq % 3 == 1, "")
        .otherwise(F.concat(F.lit("cold"), seq % 100))
    )
    df = spark.range(ROWS).select(
        seq.alias("seq"),
        F.when(sensor == "", 0).otherwise(noise % 500).alias("arrival"),
        sensor.alias("sensor_id"),
        F.when(noise % 7 != 0, noise % 1000 / 8).alias("value"),
        F.when(seq % 1_499 == 0, seq).alias("rare"),
    )
    return materialize(df, "log")


@pytest.fixture(autouse=True)
def small_segments(spark):
    settings = {
        SEGMENT_ROWS_SETTING: SEGMENT_ROWS,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with session_settings(
        spark, settings | {"spark.sql.execution.arrow.maxBytesPerBatch": 2_000}
    ):
        yield


def test_finds_hot_sensors_and_estimates_row_counts(log):
    assert find_hot_sensors(log) == pytest.approx(
        {"steady": ROWS / 3, "": ROWS / 3}, rel=0.2
    )


def test_groups_stay_below_twice_the_segment_size(log):
    segmented = Timeline.of(log)
    assert (
        max(
            count
            for (count,) in rows_of(
                segmented.rows.groupBy(*segmented.key).count(), "count"
            )
        )
        < 2 * SEGMENT_ROWS
    )


def test_running_columns_match_unsegmented_results(log):
    columns = {
        "latest": timeline.latest(F.col("rare")),
        "previous": timeline.previous(F.col("value")),
        "following": timeline.following(F.col("seq")),
        "greatest": timeline.preceding_max(F.col("value")),
        "overall": timeline.overall_max(F.col("rare")),
        "place": timeline.place(),
        "rows": timeline.row_count(),
    }
    actual_df, expected_df = (
        t.running(**columns).rows
        for t in (Timeline.of(log), Timeline(log, ("arrival", "seq")))
    )
    assert_same_rows(
        rows_of(actual_df, "seq", *columns), rows_of(expected_df, "seq", *columns)
    )


def test_smoothing_continues_across_segments_and_batches(log):
    expected, levels = [], {}
    for sensor, _, seq, value in sorted(
        rows_of(log, "sensor_id", "arrival", "seq", "value")
    ):
        half, slow = levels.get(sensor, (None, None))
        if value is not None:
            levels[sensor] = (
                (value, value)
                if half is None
                else ((value + half) / 2, slow + 0.01 * (value - slow))
            )
        expected.append((seq, levels.get(sensor, [None])[0], slow))

    smoothed = Timeline.of(log).smoothed(
        half=Smoother("value"), slow=Smoother.weighted("value", 0.01, lagged=True)
    )
    assert_same_rows(
        rows_of(smoothed.rows, "seq", "half", "slow"), expected, tolerance=1e-12
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_regular_join(spark, log, how):
    log = log.withColumn("sensor_id", F.nullif("sensor_id", F.lit("cold5")))
    dim_df = make_dataframe(
        spark,
        [("steady", 1), ("cold2", 2), ("absent", 3), (None, 4)],
        "sensor_id string, fact int",
    )
    assert_same_rows(
        rows_of(skew_join_on_sensor(log, dim_df, how)),
        rows_of(log.join(dim_df, "sensor_id", how)),
    )


@pytest.mark.parametrize(
    "cuts", [[], [5], [0, 3, 4], [1, 2, 3, 7], list(range(0, 40, 3))]
)
def test_range_index_counts_boundaries_at_or_below_row(spark, cuts):
    df = spark.range(-1, 42)
    indexed_df = with_range_index(
        df, "range", ["id"], [f'{{"id": {boundary}}}' for boundary in cuts]
    )
    assert rows_of(indexed_df) == [
        (number, bisect_right(cuts, number)) for number in range(-1, 42)
    ]


def test_global_row_numbers_have_no_gaps(log):
    numbered = sorted(
        rows_of(
            with_row_numbers(log, "number", ["arrival", "seq"]),
            "arrival",
            "seq",
            "number",
        )
    )
    assert [number for *_, number in numbered] == list(range(1, ROWS + 1))


@pytest.mark.parametrize(
    ("zeros", "kept", "rounds", "deviation"), [(17, 19, 0, 1), (18, 18, 1, 0)]
)
def test_normal_range_excludes_only_values_beyond_three_sigma(
    spark, segmenting, zeros, kept, rounds, deviation
):
    values = [("s", "C", value) for value in (-3.0, 3.0, *[0.0] * zeros)]
    summary_df = compute_normal_ranges(
        make_dataframe(spark, values, "sensor_id string, unit string, raw_value double")
    )
    assert rows_of(summary_df) == [("s", "C", zeros + 2, kept, rounds, 0, deviation)]
