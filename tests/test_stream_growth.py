"""Tests for the optimizations that keep streaming job cost proportional to input size."""

import re
from contextlib import contextmanager
from datetime import timedelta

from gaugeline import schemas
from gaugeline.jobs import backfill
from gaugeline.models import anomalies
from gaugeline.operators.skew import SEGMENT_ROWS_SETTING
from gaugeline.session import scratch_folder, session_settings
from gaugeline.sources.output import OutputLog
from gaugeline.sources.savepoints import SavepointStore
from gaugeline.sources.sizes import estimate_input_bytes
from gaugeline.sources.tables import KeyedTable, OverwriteTable
from gaugeline.streaming import jobs, slices, steps
from gaugeline.streaming.alerts import SpikeAlerts
from gaugeline.streaming.averagers import Averager, PerUnitAverager
from gaugeline.streaming.events import EVENT_SCHEMA, conform_to_schema, union_feeds
from gaugeline.streaming.holding import BufferingAverager
from gaugeline.streaming.processor import StepInput
from gaugeline.streaming.query import SHUFFLE_PARTITIONS_SETTING, Checkpoint
from gaugeline.streaming.redeliveries import RedeliveryFilter
from gaugeline.streaming.state import JobState
from tests.support import (
    InputQueues,
    EventScript,
    at,
    epoch_ms,
    collect_in_seq_order,
    rows_of,
    run_with_failure_and_restart,
)


@contextmanager
def stages_run(spark, group):
    """Yield a list that is populated with the block's Spark stage IDs on exit. Each shuffle adds a stage."""
    sc, stage_ids = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield stage_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    for job_id in sc.statusTracker().getJobIdsForGroup(group):
        stage_ids += sc.statusTracker().getJobInfo(job_id).stageIds


def test_writing_few_slices_avoids_shuffle(spark, folder):
    df = spark.range(90).selectExpr("id AS seq", "id AS arrival", "id % 3 AS slice")
    with stages_run(spark, folder.path) as stage_ids:
        slices.write_slices(df, folder / "slices")
    assert len(stage_ids) == 1
    written_df = spark.read.parquet((folder / "slices").path)
    assert sorted(rows_of(written_df)) == [(seq, seq, seq % 3) for seq in range(90)]


def test_hourly_state_stores_only_open_windows_and_survives_batch_replay(spark, folder):
    queues = InputQueues(folder)
    checkpoint = Checkpoint(folder / "checkpoint")
    table = KeyedTable(
        folder / "table", jobs.HOURLY_SUMMARY_SCHEMA, ["sensor_id", "hour_start"]
    )
    side_output = OutputLog(folder / "set-aside", schemas.READING_SCHEMA)

    def build_job():
        return jobs.hourly_summary_job(
            checkpoint,
            table,
            side_output,
            queues.streams()["readings"],
            timedelta(minutes=5),
        )

    for hours in ((0, 1, 2, 3.25), (3.75, 4.5)):
        for hour in hours:
            queues.script.read(
                hour, timestamp=epoch_ms(at(hours=hour)), when=at(hours=hour)
            )
        run_with_failure_and_restart(build_job)
    single_reading_hours = [
        ("s", at(hours=int(hour)), 1, hour, hour, hour) for hour in (0, 1, 2, 4.5)
    ]
    assert sorted(rows_of(table.read())) == sorted(
        [*single_reading_hours, ("s", at(hours=3), 2, 3.25, 3.75, 3.5)]
    )
    state_history_df = spark.read.parquet(checkpoint.open_hours().folder.path)
    assert sorted(rows_of(state_history_df, "total")) == [(3.25,), (4.5,)]


def test_reading_that_expires_within_its_step_is_not_written_to_state(folder):
    queues = InputQueues(folder)
    state = JobState.open(RedeliveryFilter(timedelta(hours=1)), folder / "checkpoint")
    output = OutputLog(folder / "output", schemas.READING_SCHEMA)
    queues.script.read(1, 2, 3).read(4, timestamp=7, when=at(hours=2))
    jobs.build_typed_job(state, output, **queues.streams()).drain()
    assert rows_of(state.table().unmerged(), "raw_value") == [(4,)]

    queues.script.read(4, timestamp=7, when=at(hours=3)).read(
        4, timestamp=7, when=at(hours=4, microseconds=1)
    )
    jobs.build_typed_job(state, output, **queues.streams()).drain()
    assert collect_in_seq_order(output.read(), "seq") == [1, 2, 3, 4, 6]


def make_backlog(num_batches, folder, monkeypatch):
    """Return a backlog of events, patching the batch size so that it spans ``num_batches`` batches."""
    spark = folder.spark
    path = (folder / "backlog").path
    spark.range(50_000).selectExpr(
        "id AS seq", "id AS arrival", "2 AS kind"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    bytes_per_core = estimate_input_bytes(df) // (
        num_batches * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(slices, "BATCH_BYTES_PER_CORE", bytes_per_core)
    return df


def test_step_count_grows_by_one_when_backlog_quadruples(folder, monkeypatch):
    df = make_backlog(40, folder, monkeypatch)
    step_seqs = [
        collect_in_seq_order(step_df, "seq")
        for _, step_df in steps.iter_steps_from(
            0, df, steps.compute_step_boundaries(df)
        )
    ]
    assert len(step_seqs) == 3 and sum(step_seqs, []) == list(range(50_000))


def test_keys_are_deduplicated_before_lookup(spark, folder, capsys):
    table = KeyedTable(folder, "id bigint", ["id"])
    table.upsert(spark.range(1_000), 0)
    matched_df = table.rows_of(spark.range(9_000).selectExpr("id % 300 AS id"))
    matched_df.explain()
    assert "HashAggregate" in capsys.readouterr().out
    assert sorted(rows_of(matched_df)) == [(key,) for key in range(300)]


def test_backlog_steps_are_no_smaller_than_state_size(folder, monkeypatch):
    df = make_backlog(40, folder, monkeypatch)
    assert [
        len(steps.compute_step_boundaries(df, estimate_input_bytes(df) // divisor))
        for divisor in (2, 8)
    ] == [0, 1]


def test_backlog_with_few_steps_skips_staging_and_keeps_configured_parallelism(
    spark, folder
):
    queues = InputQueues(folder)
    state = JobState.open(Averager(), folder / "checkpoint", parallelism=3)
    captured = []
    queues.script.update().read(10, 20)

    def capture_step(step):
        staging_dirs = state.checkpoint.folder.matching("_scratch-*/steps-*")
        partitions = step.events.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
        captured.extend(
            (row.average, partitions, staging_dirs) for row in step.output.collect()
        )

    with session_settings(spark, {slices.BATCH_BYTES_SETTING: 1}):
        state.job(capture_step, **queues.streams()).drain()
    assert (
        captured == [(10, "3", []), (15, "3", [])] and state.table().last_version() > 1
    )


@contextmanager
def with_a_hot_sensor(folder):
    """Yield readings and updates for one cold and one hot sensor, with scratch folders under ``folder``."""
    script = (
        EventScript()
        .update("quiet")
        .update("hot")
        .read(10, 20, sensor="quiet")
        .read(*[8] * 12, 88, sensor="hot")
    )
    with session_settings(folder.spark, {SEGMENT_ROWS_SETTING: 2}), scratch_folder(
        folder
    ):
        yield script.frames(folder.spark)


def run_first_step(processor, folder, readings_df, updates_df):
    events_df = conform_to_schema(
        union_feeds({"readings": readings_df, "updates": updates_df}), EVENT_SCHEMA
    )
    empty_state = KeyedTable(folder / "state", processor.state_schema, processor.key)
    return processor.advance(StepInput(events_df, empty_state, lambda df: df)).output


def read_reordered_sensor_ids(folder):
    paths = [(folder / name).path for name in folder.matching("_scratch-*/reordered-*")]
    return set(rows_of(folder.spark.read.parquet(*paths), "sensor_id"))


def test_per_unit_averager_materializes_only_hot_sensors(folder):
    with with_a_hot_sensor(folder) as logs:
        output_df = run_first_step(PerUnitAverager(), folder, *logs)
        assert collect_in_seq_order(output_df, "average") == [10, 15, *[8] * 12, 48]
        assert read_reordered_sensor_ids(folder) == {("hot",)}


def has_unsegmented_window(df, capsys):
    """Return whether the query plan has an arrival-ordered window partitioned by sensor only, with no segment key."""
    df.explain()
    return bool(
        re.search(
            r"windowspecdefinition\(sensor_id#\d+, arrival#", capsys.readouterr().out
        )
    )


def test_averager_uses_unsegmented_window_for_cold_sensors_under_skew(folder, capsys):
    with with_a_hot_sensor(folder) as logs:
        output_df = run_first_step(Averager(), folder, *logs)
        assert has_unsegmented_window(output_df, capsys)
        assert collect_in_seq_order(output_df, "average") == [10, 15, *[8] * 12, 48]


def test_buffering_averager_uses_unsegmented_window_for_cold_sensors_under_skew(
    folder, capsys
):
    with with_a_hot_sensor(folder) as logs:
        output_df = run_first_step(BufferingAverager(timedelta(days=1)), folder, *logs)
        assert has_unsegmented_window(output_df, capsys)
        assert collect_in_seq_order(output_df, "average") == [10, 15, *[8] * 12, 48]


def test_spike_alerts_compute_average_and_deviation_in_one_shuffle(
    spark, folder, capsys
):
    output_df = run_first_step(
        SpikeAlerts(), folder, *EventScript().update().read(*[8] * 6, 88).frames(spark)
    )
    output_df.explain("formatted")
    assert capsys.readouterr().out.count(") Exchange") == 1
    assert rows_of(output_df, "seq", "previous_average", "miss") == [(7, 8, 80)]


def test_large_backfill_scales_sort_partitions_beyond_session_setting(
    spark, folder, monkeypatch
):
    script = EventScript()
    output = OverwriteTable(folder / "output", schemas.RESULT_SCHEMA)
    for sensor in range(40):
        script.update(str(sensor)).read(sensor, sensor=str(sensor))
    monkeypatch.setattr(steps, "EVENTS_PER_PARTITION", 20)
    settings = {
        SHUFFLE_PARTITIONS_SETTING: 1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), scratch_folder(folder):
        backfill.bootstrap(
            *script.frames(spark),
            at(hours=1),
            output,
            SavepointStore(folder / "savepoints"),
        )
        assert len(folder.matching("_scratch-*/history-*/*.parquet")) == 4
    assert collect_in_seq_order(output.read(), "average") == list(range(40))


def test_fit_profiles_materializes_only_hot_sensors(folder):
    with with_a_hot_sensor(folder) as logs:
        profiles_df = anomalies.fit_profiles(*logs)
        assert sorted(rows_of(profiles_df, "sensor_id", "readings")) == [
            ("hot", 12),
            ("quiet", 2),
        ]
        assert read_reordered_sensor_ids(folder) == {("hot",)}
