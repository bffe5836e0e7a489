"""Batch tests for the main job's filtering and averaging rules, using small inputs."""

import pytest

from gaugeline.operators import averages, gate
from tests.support import EventScript, at, collect_in_seq_order, rows_of

pytestmark = pytest.mark.usefixtures("segmenting")


def published(spark, script, column="average"):
    return collect_in_seq_order(averages.results(*script.frames(spark)), column)


def test_average_is_mean_of_previous_average_and_new_value(spark):
    assert published(spark, EventScript().update().read(10, 20, 40, 0.5, 14)) == [
        10,
        15,
        27.5,
        14,
        14,
    ]


def test_drops_readings_before_first_update(spark):
    assert published(spark, EventScript().read(10, 11).update().read(20, 30)) == [
        20,
        25,
    ]


def test_disabling_pauses_the_average_without_resetting_it(spark):
    assert published(
        spark,
        EventScript()
        .update()
        .read(10)
        .update(enabled=False)
        .read(99)
        .update()
        .read(20),
    ) == [10, 15]


def test_results_use_unit_as_of_arrival_without_converting_values(spark):
    results_df = averages.results(
        *EventScript()
        .update(unit="C")
        .read(10)
        .update(unit="F")
        .read(20, 30)
        .frames(spark)
    )
    assert sorted(rows_of(results_df, "average", "unit")) == [
        (10, "C"),
        (15, "F"),
        (22.5, "F"),
    ]


def test_last_update_applies_to_all_readings_with_same_arrival_time(spark):
    script = (
        EventScript()
        .read(10, when=at(1))
        .update(enabled=False, when=at(1))
        .update(when=at(1))
        .read(20, when=at(1))
    )
    assert published(
        spark, script.read(99, when=at(2)).update(enabled=False, when=at(2))
    ) == [10, 15]


def test_arrival_order_takes_precedence_over_seq_and_device_time(spark):
    script = (
        EventScript()
        .update()
        .read(40, when=at(9))
        .read(10, when=at(3))
        .read(20, 15, when=at(5))
    )
    assert published(spark, script) == [27.5, 10, 15, 15]


def test_sensor_ids_are_matched_without_normalization(spark):
    script = EventScript().update("café").update("")
    for value, sensor in enumerate(("café", "cafe\u0301", "Café", "café ", "", " ")):
        script.read(value, sensor=sensor)
    assert published(spark, script, "sensor_id") == ["café", ""]


def test_average_stays_infinite_after_overflow(spark):
    infinity = float("inf")
    assert published(spark, EventScript().update().read(1e308, 1e308, *[1] * 6)) == [
        1e308,
        *[infinity] * 7,
    ]


def test_dropped_readings_include_reason(spark):
    script = (
        EventScript()
        .read(1)
        .read(2, sensor="other")
        .update(enabled=False)
        .read(3)
        .update()
        .read(4, None, "nan")
    )
    reasons = collect_in_seq_order(
        gate.get_dropped_readings(*script.frames(spark)), "reason"
    )
    assert reasons == [
        "not_yet_announced",
        "never_announced",
        "disabled",
        "invalid",
        "invalid",
    ]
