"""Helpers for building small inputs and comparing results."""

import math
import uuid
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.sources.inputs import TABLE_SCHEMAS
from gaugeline.sources.queues import read_queue

START = datetime(2025, 3, 9)


def at(seconds=0, **timedelta_kwargs):
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def epoch_ms(time):
    return (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


class EventScript:
    """Builder for readings and sensor updates in arrival order, one second apart by default."""

    def __init__(self):
        self.readings = []
        self.updates = []
        self.now = START

    def update(self, sensor="s", enabled=True, unit="C", name="Probe", when=None):
        self.updates.append(
            (len(self.updates) + 1, self._arrival(when), sensor, name, enabled, unit)
        )
        return self

    def read(self, *values, sensor="s", timestamp=None, when=None):
        for value in values:
            seq = len(self.readings) + 1
            value = None if value is None else float(value)
            self.readings.append(
                (
                    seq,
                    self._arrival(when),
                    sensor,
                    seq if timestamp is None else timestamp,
                    value,
                )
            )
        return self

    def wait(self, **timedelta_kwargs):
        self.now += timedelta(**timedelta_kwargs)
        return self

    def frames(self, spark):
        return make_dataframe(
            spark, self.readings, schemas.READING_SCHEMA
        ), make_dataframe(spark, self.updates, schemas.UPDATE_SCHEMA)

    def _arrival(self, when):
        self.now = when or self.now + timedelta(seconds=1)
        return self.now


class InputQueues:
    """Reading and update queues. Each ``streams()`` call enqueues the events scripted since the previous call."""

    def __init__(self, folder):
        self.folder = folder
        self.script = EventScript()
        self.sent = {"readings": 0, "updates": 0}

    def streams(self):
        queue_schemas = {
            "readings": schemas.READING_SCHEMA,
            "updates": schemas.UPDATE_SCHEMA,
        }
        for name, schema in queue_schemas.items():
            rows = getattr(self.script, name)
            enqueue((self.folder / name).path, rows[self.sent[name] :], schema)
            self.sent[name] = len(rows)
        return {
            name: read_queue(self.folder / name, schema)
            for name, schema in queue_schemas.items()
        }


def run_with_failure_and_restart(make_job):
    """Inject a failure after the job writes its first batch but before it commits, then restart the job."""
    job = make_job()

    def write_then_fail(batch_df, batch_id):
        job.sink(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, sink=write_then_fail).drain()
    make_job().drain()


def enqueue(queue_dir, rows, schema):
    Path(queue_dir).mkdir(parents=True, exist_ok=True)
    if rows:
        pq.write_table(
            make_arrow_table(rows, schema), Path(queue_dir, f"{uuid.uuid4()}.parquet")
        )


def write_tables(folder, **rows_by_table):
    """Write all input tables into ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def make_arrow_table(rows, schema):
    """Build an Arrow table with the rows reversed, so that tests cannot rely on input order."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in reversed(rows)], schema
    )


def make_dataframe(spark, rows, schema):
    """Build a DataFrame without size statistics, so that no operator treats it as a small input."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows[::-1], 2), schema)


def rows_of(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_in_seq_order(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.seq)]


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that the rows match in any order. NaN equals NaN, and floats may differ within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        ), (left, right)
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def snapshot_files(path):
    """Return the contents of every file under ``path``, keyed by file path."""
    return {
        str(file): file.read_bytes() for file in Path(path).rglob("*") if file.is_file()
    }


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
