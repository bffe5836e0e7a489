"""Every job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from gaugeline.operators.skew import SEGMENT_ROWS_SETTING
from gaugeline.plans.catalog import JOBS
from gaugeline.session import session_settings
from gaugeline.streaming.slices import BATCH_BYTES_SETTING
from tests.support import assert_same_rows, connect_duckdb, rows_of

# Low limits make the edge-case dataset exercise the large-input code paths: segmentation and multi-step backlogs.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {SEGMENT_ROWS_SETTING: 30, BATCH_BYTES_SETTING: 16_000},
}


def get_sql_definition(name):
    return getattr(import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None)


def compare(spark, settings, name, data_dir):
    with session_settings(spark, settings):
        actual_df = JOBS[name](spark, data_dir)
        expected = connect_duckdb(data_dir).execute(get_sql_definition(name))
        assert actual_df.columns == [column[0] for column in expected.description]
        assert_same_rows(rows_of(actual_df), expected.fetchall(), tolerance=1e-11)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently and yield their futures. A single job this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, tables in ((case["name"], case["tables"]) for case in cases):
        data_dir = request.getfixturevalue(tables)
        futures[name, tables] = pool.submit(
            compare, spark.newSession(), SETTINGS[tables], name, data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", [name for name in JOBS if get_sql_definition(name)])
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
