"""Tests for physical plan properties that affect performance at scale."""

import pytest

from gaugeline.operators import averages
from gaugeline.plans import fleet, messages, readings
from gaugeline.sources.inputs import InputTables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_filter_average_and_enrichment_share_one_shuffle_and_one_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(averages.results(*InputTables(spark, sample_dir).logs()))
    assert (plan.count(") Exchange"), plan.count(") Sort"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_reading_filter_uses_predicate_pushdown_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(readings.gate_enabled(spark, sample_dir))
    assert (
        "LessThan(raw_value,Infinity)" in plan
        and "Python" not in plan
        and "InArrow" not in plan
    )


def test_message_is_matched_once_and_parsed_at_most_once(spark, sample_dir, plan_of):
    plan = plan_of(messages.decode_readings(spark, sample_dir))
    assert (plan.count("split("), plan.count("from_json("), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_sensor_state_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "partial_max" in plan_of(fleet.sensor_state(spark, sample_dir))
