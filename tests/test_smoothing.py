from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.functions.smoothing import Smoother, smooth_runs, summarize_runs
from gaugeline.models.forecast import CANDIDATE_WEIGHTS

SCHEMA = pa.schema({"run": pa.int64(), "value": pa.float64()})


def make_record_batches(rows, size):
    return pa.Table.from_arrays(list(zip(*rows)), schema=SCHEMA).to_batches(size)


def smoothed(rows, smoother, size):
    return pa.Table.from_batches(
        smooth_runs(make_record_batches(rows, size), ["run"], {"level": smoother})
    )["level"].to_pylist()


def make_runs_with_faults(faults):
    rng = Random(1)
    rows = [
        (run, rng.uniform(10, 30))
        for run, length in enumerate([1, 2, 3, 64, 65, 3_000])
        for _ in range(length)
    ]
    for index, fault in enumerate(faults, 200):
        rows[index] = (rows[index][0], fault)
    return rows


@pytest.mark.parametrize(
    "faults", [(), (3.4e38, -9999.0), (None,), (1.7e308, -1.7e308), (float("nan"),)]
)
@pytest.mark.parametrize("lagged", [False, True])
@pytest.mark.parametrize("weight", [0.01, 0.5, 0.9])
def test_weighted_smoothing_matches_sequential_computation(weight, lagged, faults):
    rows, smoother, expected = (
        make_runs_with_faults(faults),
        Smoother.weighted("value", weight, lagged),
        [],
    )
    for _, run in groupby(rows, lambda row: row[0]):
        levels = smoother.levels(None, [value for _, value in run])
        expected += levels[:-1] if lagged else levels[1:]
    for size in (67, 10_000):
        actual = smoothed(rows, smoother, size)
        assert [level is None for level in actual] == [
            level is None for level in expected
        ]
        np.testing.assert_allclose(
            np.array(actual, float), np.array(expected, float), rtol=1e-12
        )


@pytest.mark.parametrize("weight", CANDIDATE_WEIGHTS)
def test_constant_series_is_smoothed_exactly_without_sequential_fallback(
    weight, monkeypatch
):
    monkeypatch.delattr(Smoother, "levels")
    rows = [(0, 3.4e38)] * 5 + [(1, 21.7)] * 500
    assert smoothed(rows, Smoother.weighted("value", weight), 128) == [
        value for _, value in rows
    ]


def test_skip_ahead_computes_final_level_from_run_summary():
    values = [None] * 60 + [value for _, value in make_runs_with_faults(())[:150]]
    smoother = Smoother.weighted("value", 0.01)
    (summary,) = summarize_runs(
        make_record_batches([(0, value) for value in values], 50),
        ["run"],
        {"level": smoother},
    )
    assert smoother.skip_ahead(5.0, **summary["level"][0].as_py()) == pytest.approx(
        smoother.levels(5.0, values)[-1]
    )
