"""Sketch estimates stay within their stated error bounds of the exact values."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from gaugeline.operators import gate
from gaugeline.plans import fleet, streams
from gaugeline.sources.inputs import InputTables
from tests.support import EventScript, at, epoch_ms, rows_of, write_tables


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def inputs(request, spark, awkward_dir, tmp_path_factory):
    """Provide the edge-case dataset and a dataset whose daily cardinality exceeds the capacity of every sketch."""
    if request.param == "awkward":
        return InputTables(spark, awkward_dir)
    rng = random.Random(2)
    script = EventScript().update("1", when=at(0)).update("2", unit="", when=at(0))
    for day, count in ((0, 40_000), (1, 300), (6, 3_000), (7, 50)):
        for _ in range(count):
            sensor = (
                int(rng.paretovariate(1))
                if rng.random() < 0.6
                else rng.randrange(10**6)
            )
            script.read(
                rng.expovariate(1),
                sensor=str(sensor),
                when=at(rng.random() * 7_200, days=day),
            )
    data_dir = write_tables(
        tmp_path_factory.mktemp("crowded"),
        reading_log=script.readings,
        sensor_log=script.updates,
    )
    return InputTables(spark, data_dir)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def group_sensors_by_day(inputs):
    return group_by_key(
        (row.arrival.date(), row.sensor_id) for row in inputs.readings().collect()
    )


def assert_quantiles(result_df, groups, probabilities):
    rows = rows_of(result_df)
    assert len(rows) == len(groups)
    for *key, count, low, middle, high in rows:
        values = groups[tuple(key)]
        assert count == len(values)
        for probability, estimate in zip(probabilities, (low, middle, high)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * count
            )


def test_active_sensors(spark, inputs):
    sensors_by_day = group_sensors_by_day(inputs)
    rows = rows_of(fleet.approx_active_sensors(spark, inputs.data_dir))
    assert len(rows) == len(sensors_by_day)
    for day, reading_count, *estimates in rows:
        weekly_sensors = {
            sensor
            for lag in range(7)
            for sensor in sensors_by_day.get(day - timedelta(days=lag), [])
        }
        assert reading_count == len(sensors_by_day[day])
        assert estimates == pytest.approx(
            [len(set(sensors_by_day[day])), len(weekly_sensors)], rel=0.03
        )


def test_hot_sensors(spark, inputs):
    reported = group_by_key(
        (row.arrival_day, row)
        for row in fleet.approx_hot_sensors(spark, inputs.data_dir).collect()
    )
    for day, sensor_ids in group_sensors_by_day(inputs).items():
        counts, total = Counter(sensor_ids), len(sensor_ids)
        hot_sensors = {
            sensor for sensor, count in counts.items() if count >= 0.01 * total
        }
        assert hot_sensors <= {row.sensor_id for row in reported[day]}
        for row in reported[day]:
            assert row.day_readings == total and counts[row.sensor_id] >= 0.005 * total
            assert abs(row.readings - counts[row.sensor_id]) <= 0.005 * total


def test_value_quantiles(spark, inputs):
    accepted = gate.accepted(*inputs.logs()).rows.collect()
    groups = group_by_key(
        ((row.unit, row.arrival.date()), row.raw_value) for row in accepted
    )
    assert_quantiles(
        fleet.approx_value_quantiles(spark, inputs.data_dir), groups, (0.05, 0.5, 0.95)
    )


def test_delay_quantiles(spark, inputs):
    def get_hour_and_delay(row):
        return (row.arrival.replace(minute=0, second=0, microsecond=0),), epoch_ms(
            row.arrival
        ) - row.timestamp_ms

    groups = group_by_key(map(get_hour_and_delay, inputs.readings().collect()))
    assert_quantiles(
        streams.approx_delay_quantiles(spark, inputs.data_dir),
        groups,
        (0.5, 0.95, 0.99),
    )
