"""Tests for restarts, failure recovery, savepoints and resumes using real streaming queries."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline import schemas
from gaugeline.schemas import AVERAGE, AVERAGER_CONFIG, FILTER_CONFIG
from gaugeline.session import session_settings
from gaugeline.sources.output import OutputLog
from gaugeline.sources.savepoints import SavepointStore
from gaugeline.streaming import jobs
from gaugeline.streaming.alerts import SilenceAlerts
from gaugeline.streaming.averagers import Averager, ExpiringAverager, PerUnitAverager
from gaugeline.streaming.gate import EnabledSensorFilter
from gaugeline.streaming.holding import BufferingAverager
from gaugeline.streaming.redeliveries import RedeliveryFilter
from gaugeline.streaming.slices import BATCH_BYTES_SETTING
from gaugeline.streaming.state import JobState
from tests.support import (
    InputQueues,
    assert_same_rows,
    at,
    snapshot_files,
    make_dataframe,
    collect_in_seq_order,
    rows_of,
    run_with_failure_and_restart,
)

HOUR = timedelta(hours=1)


class StreamHarness:
    """Wrap a processor with its queues, checkpoint and output. Each ``run`` starts a new query from that checkpoint."""

    def __init__(self, folder, processor):
        self.queues = InputQueues(folder / "queues")
        self.script = self.queues.script
        self.state = JobState.open(processor, folder / "checkpoint")
        self.output = OutputLog(folder / "output", processor.output_schema)

    def job(self):
        state = JobState.existing(self.state.processor, self.state.checkpoint.folder)
        return jobs.build_typed_job(state, self.output, **self.queues.streams())

    def run(self):
        self.job().drain()
        return self.output.read()


@pytest.fixture
def store(folder):
    return SavepointStore(folder / "savepoints")


def test_batch_failing_after_publish_is_replayed_without_duplicate_output(folder):
    harness = StreamHarness(folder, Averager())
    harness.script.update().read(10, 20)
    run_with_failure_and_restart(harness.job)
    harness.script.read(40)
    assert sorted(rows_of(harness.run(), "average", "run_no")) == [
        (10, 1),
        (15, 1),
        (27.5, 3),
    ]
    assert harness.run().count() == 3


def test_savepoint_records_position_and_leaves_checkpoint_usable(folder, store):
    harness = StreamHarness(folder, Averager())
    harness.script.update().read(10, 20)
    harness.run()
    savepoint = store.load(harness.state.take_savepoint(store).id)
    assert (savepoint.last_arrival, savepoint.position["progress"]["batch"]) == (
        at(3),
        0,
    )
    saved = dict(rows_of(savepoint.entries(), "kind", "average"))
    assert saved == {AVERAGE: 15, FILTER_CONFIG: None, AVERAGER_CONFIG: None}

    harness.script.read(40)
    assert collect_in_seq_order(harness.run(), "average") == [10, 15, 27.5]

    harness.state = JobState.resume(
        Averager(), folder / "resumed", savepoint, parallelism=3
    )
    assert rows_of(harness.run().where("run_no = 3"), "average") == [(27.5,)]


def test_resume_processes_readings_from_queue_that_lagged_at_savepoint(folder, store):
    harness = StreamHarness(folder, Averager())
    harness.script.update().read(10)
    harness.run()
    harness.script.update("other", when=at(hours=1))
    harness.run()
    savepoint = harness.state.take_savepoint(store)
    harness.script.read(20, when=at(3)).read(40, when=at(hours=2))
    harness.state = JobState.resume(Averager(), folder / "resumed", savepoint)
    harness.state = JobState.resume(
        Averager(), folder / "resumed again", harness.state.take_savepoint(store)
    )
    assert collect_in_seq_order(harness.run(), "average") == [10, 15, 27.5]


@pytest.mark.parametrize("by_savepoint", [False, True])
def test_partially_processed_backlog_resumes_at_failed_step(
    spark, folder, store, by_savepoint
):
    harness = StreamHarness(folder, Averager())
    harness.script.update().read(10, 20, 40, 0.5)
    publish = harness.output.begin_run(harness.state.checkpoint.job_id())

    def fail_on_third_step(step):
        # A restart must also handle a step that was published but not committed.
        if step.number < 2 or not by_savepoint:
            publish(step.output, step.number)
        assert step.number < 2, "power cut"

    with session_settings(spark, {BATCH_BYTES_SETTING: 1}), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        harness.state.job(fail_on_third_step, **harness.queues.streams()).drain()
    assert rows_of(harness.state.read(), "average") == [(10,)]
    if by_savepoint:
        savepoint = harness.state.take_savepoint(store)
        with pytest.raises(ValueError, match="within a backlog"):
            JobState.resume(Averager(), folder / "resumed", savepoint, stamped=True)
        harness.state = JobState.resume(Averager(), folder / "resumed", savepoint)
    assert collect_in_seq_order(harness.run(), "average") == [10, 15, 27.5, 14]


def test_checkpoint_growth_is_proportional_to_updated_sensors(spark, folder):
    config_expr = (
        "named_struct('sensor_name', md5(string(id)), 'enabled', true, 'unit', 'C')"
    )
    config_columns = [
        f"{config_expr} AS {kind}" for kind in (FILTER_CONFIG, AVERAGER_CONFIG)
    ]
    state_df = spark.range(400_000).selectExpr(
        "string(id) AS sensor_id", "double(id) AS average", *config_columns
    )
    initial_size = JobState.open(
        Averager(), folder / "checkpoint", state_df
    ).checkpoint.folder.size()
    harness = StreamHarness(folder, Averager())
    sensors = range(0, 400_000, 10_000)
    for sensor in sensors:
        harness.script.read(0, sensor=str(sensor))
    assert collect_in_seq_order(harness.run(), "average") == [
        sensor / 2 for sensor in sensors
    ]
    assert (
        harness.state.checkpoint.folder.size() - initial_size
        < 50_000
        < initial_size / 100
    )


def test_resume_applies_filter_and_averager_configs_and_preserves_idle_sensor_state(
    spark, folder, store
):
    entries = [
        (FILTER_CONFIG, "s", "ignored", True, "ignored", None),
        (AVERAGER_CONFIG, "s", None, False, "K", None),
        (AVERAGE, "s", None, None, None, math.nan),
        (FILTER_CONFIG, "filter only", "n", True, "C", None),
        (AVERAGER_CONFIG, "averager only", None, None, None, None),
        (AVERAGE, "", None, None, None, -math.inf),
    ]
    savepoint = store.write(
        make_dataframe(spark, entries, schemas.ENTRY_SCHEMA), "test", {}
    )
    files_before = snapshot_files(savepoint.folder.path)
    harness = StreamHarness(folder, Averager())
    harness.state = JobState.resume(Averager(), folder / "resumed", savepoint, at(0))
    assert_same_rows(rows_of(harness.state.entries()), entries)

    harness.script.read(1).read(2, sensor="filter only").read(3, sensor="averager only")
    assert_same_rows(
        rows_of(harness.run(), "sensor_id", "average", "unit", "sensor_name"),
        [("s", math.nan, "K", None)],
    )
    assert_same_rows(rows_of(harness.state.entries()), entries)
    assert snapshot_files(savepoint.folder.path) == files_before


def test_resume_rejects_arguments_that_would_double_count_input(spark, folder, store):
    savepoint = store.write(
        make_dataframe(spark, [], schemas.ENTRY_SCHEMA),
        "test",
        {"last_arrival": at(5).isoformat()},
    )
    for cutover in (None, at(5)):
        with pytest.raises(ValueError, match="cutover"):
            JobState.resume(Averager(), folder / "new", savepoint, cutover)
    JobState.open(Averager(), folder / "used")
    with pytest.raises(FileExistsError):
        JobState.resume(Averager(), folder / "used", savepoint, at(6))


def test_checkpoint_retains_parallelism_and_rejects_different_processor(folder):
    JobState.open(Averager(), folder / "checkpoint", parallelism=2)
    assert (
        JobState.open(Averager(), folder / "checkpoint", parallelism=7).parallelism == 2
    )
    with pytest.raises(ValueError, match="reading-averager"):
        JobState.open(EnabledSensorFilter(), folder / "checkpoint")


def test_savepoint_keys_per_unit_averages_by_sensor_and_unit(folder, store):
    harness = StreamHarness(folder, PerUnitAverager())
    harness.script.update(unit="C").read(10).update(unit="F").read(50).update(
        unit="C"
    ).read(20)
    harness.run()
    saved_df = (
        harness.state.take_savepoint(store).entries().where(f"kind = '{AVERAGE}'")
    )
    assert sorted(rows_of(saved_df, "sensor_id", "unit", "average")) == [
        ("s", "C", 15),
        ("s", "F", 50),
    ]


def test_idle_sensor_average_is_evicted_from_state(folder):
    harness = StreamHarness(folder, ExpiringAverager(HOUR))
    harness.script.update().update("other").read(10).wait(hours=2).read(
        5, sensor="other"
    )
    harness.run()
    states = rows_of(
        harness.state.read(), "sensor_id", f"{FILTER_CONFIG}.enabled", "average"
    )
    assert sorted(states) == [("other", True, 5), ("s", True, None)]


def test_late_reading_is_not_dropped(folder):
    harness = StreamHarness(folder, ExpiringAverager(HOUR))
    harness.script.update().update("other", when=datetime(9999, 12, 31))
    harness.run()
    harness.script.read(10, when=at(2))
    assert rows_of(harness.run(), "average") == [(10,)]


def test_alert_deadline_survives_restart_with_microsecond_precision(folder):
    harness = StreamHarness(folder, SilenceAlerts(HOUR))
    harness.script.update().read(10, when=at(2)).update("other", when=at(2, hours=1))
    assert harness.run().isEmpty()
    harness.script.update("other", when=at(2, hours=1, microseconds=1))
    assert rows_of(harness.run(), "sensor_id", "alert_at") == [("s", at(2, hours=1))]


def test_deduplication_state_survives_restart_and_expires_after_ttl(folder):
    harness = StreamHarness(folder, RedeliveryFilter(HOUR))
    harness.script.read(10, timestamp=7)
    harness.run()
    harness.script.read(10, timestamp=7).wait(hours=2).read(11)
    assert collect_in_seq_order(harness.run(), "seq") == [1, 3]
    assert rows_of(harness.state.read(), "raw_value") == [(11,)]


def test_buffered_readings_survive_restart_and_expire_after_ttl(folder):
    harness = StreamHarness(folder, BufferingAverager(HOUR))
    harness.script.read(99, 10, 20, 40).read(1, sensor="never announced")
    assert harness.run().isEmpty()
    harness.script.update(when=at(2, hours=1)).wait(hours=1).read(12.5)
    published = rows_of(harness.run(), "seq", "average", "held")
    assert sorted(published) == [
        (2, 10, True),
        (3, 15, True),
        (4, 27.5, True),
        (6, 20, False),
    ]
    assert rows_of(harness.state.read(), "sensor_id", "seq") == [("s", None)]
