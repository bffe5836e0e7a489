"""Tests for the tables and side outputs written by the auxiliary streaming jobs."""

from datetime import datetime, timedelta, timezone

import pytest

from gaugeline import schemas
from gaugeline.jobs import compaction
from gaugeline.operators.codec import READING_FORMAT, SENSOR_FORMAT
from gaugeline.plans import lifecycle, streams
from gaugeline.sources.folder import Folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.output import OutputLog
from gaugeline.sources.queues import read_queue
from gaugeline.sources.savepoints import SavepointStore
from gaugeline.sources.tables import KeyedTable
from gaugeline.streaming import jobs
from gaugeline.streaming.averagers import Averager, TimestampedAverager
from gaugeline.streaming.gate import EnabledSensorFilter
from gaugeline.streaming.query import Checkpoint
from gaugeline.streaming.state import JobState
from tests.support import (
    InputQueues,
    assert_same_rows,
    at,
    enqueue,
    epoch_ms,
    collect_in_seq_order,
    rows_of,
    run_with_failure_and_restart,
)


def test_message_job_reads_queues_once_for_results_and_quarantine(folder):
    # The payloads are synthetic, and the last is deliberately malformed.
    update = '{"id":"s","name":"n","enabled":true,"unit":"C"}'
    reading = '{"id":"s","timestamp":1,"value":2}'
    enqueue((folder / "sensors").path, [(1, at(0), update)], schemas.MESSAGE_SCHEMA)
    enqueue(
        (folder / "readings").path,
        [(1, at(1), reading), (2, at(2), reading[:9])],
        schemas.MESSAGE_SCHEMA,
    )
    output = jobs.build_message_output(folder / "output")
    quarantine = jobs.build_quarantine_output(folder / "quarantine")
    queues = (
        read_queue(folder / name, schemas.MESSAGE_SCHEMA)
        for name in ("readings", "sensors")
    )

    query = jobs.build_message_job(
        JobState.open(Averager(), folder / "state"), output, quarantine, *queues
    ).start()
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert rows_of(output.read(), "message.value") == [(2,)]
    assert rows_of(quarantine.read(), "queue", "payload", "reason") == [
        ("readings", reading[:9], "malformed")
    ]


def test_filter_job_writes_each_reading_once_to_accepted_or_rejected(folder):
    queues = InputQueues(folder)
    state = JobState.open(EnabledSensorFilter(), folder / "checkpoint")
    accepted, rejected = (
        OutputLog(folder / name, EnabledSensorFilter.output_schema)
        for name in ("accepted", "set-aside")
    )
    queues.script.read(1).update().read(2, None).update(enabled=False).read(3)
    run_with_failure_and_restart(
        lambda: jobs.build_filter_job(state, accepted, rejected, **queues.streams())
    )
    assert rows_of(accepted.read(), "raw_value") == [(2,)]
    assert collect_in_seq_order(rejected.read(), "route") == [
        "unannounced",
        "invalid",
        "disabled",
    ]


def test_latest_results_are_correct_after_batch_replay_and_savepoint_restore(folder):
    queues = InputQueues(folder)
    state = JobState.open(TimestampedAverager(), folder / "checkpoint")
    table = KeyedTable(folder / "table", jobs.LATEST_RESULT_SCHEMA, ["sensor_id"])
    queues.script.update().read(10, 20)
    run_with_failure_and_restart(
        lambda: jobs.build_latest_results_job(state, table, **queues.streams())
    )
    queues.script.read(40).update(unit="F")
    jobs.build_latest_results_job(state, table, **queues.streams()).drain()
    assert rows_of(table.read(), "last_seq", "average", "unit") == [(3, 27.5, "C")]

    savepoint = state.take_savepoint(SavepointStore(folder / "savepoints"))
    restored_state = JobState.resume(
        TimestampedAverager(), folder / "resumed", savepoint
    )
    queues.script.read(0.5, when=at(hours=1))
    jobs.build_latest_results_job(restored_state, table, **queues.streams()).drain()
    assert rows_of(table.read(), "last_seq", "average", "unit") == [(4, 14, "F")]


def test_current_settings_ignore_late_updates_and_replayed_batches(folder):
    queues = InputQueues(folder)
    checkpoint = Checkpoint(folder / "checkpoint")
    table = KeyedTable(folder / "table", jobs.CURRENT_SETTINGS_SCHEMA, ["sensor_id"])
    queues.script.update(unit="new", when=at(9))
    run_with_failure_and_restart(
        lambda: jobs.build_current_settings_job(
            checkpoint, table, queues.streams()["updates"]
        )
    )
    queues.script.update(unit="old", when=at(1))
    jobs.build_current_settings_job(
        checkpoint, table, queues.streams()["updates"]
    ).drain()
    assert rows_of(table.read(), "unit", "updates") == [("new", 2)]


def test_hourly_summary_rejects_invalid_timestamps_and_evicts_closed_windows(folder):
    queues = InputQueues(folder)
    checkpoint = Checkpoint(folder / "checkpoint")
    table = KeyedTable(
        folder / "table", jobs.HOURLY_SUMMARY_SCHEMA, ["sensor_id", "hour_start"]
    )
    rejected = OutputLog(folder / "set-aside", schemas.READING_SCHEMA)
    queues.script.read(1, 3, timestamp=epoch_ms(at(0))).read(9, timestamp=2**63 - 1)
    queues.script.read(5, timestamp=epoch_ms(at(hours=2)), when=at(hours=2))
    jobs.hourly_summary_job(
        checkpoint, table, rejected, queues.streams()["readings"], timedelta(minutes=10)
    ).drain()
    assert sorted(rows_of(table.read(), "hour_start", "mean_value")) == [
        (at(0), 2),
        (at(hours=2), 5),
    ]
    assert rows_of(rejected.read(), "raw_value") == [(9,)]
    assert checkpoint.read_state(checkpoint.last_batch()).count() == 1


@pytest.mark.parametrize(
    ("make_job", "schema", "key"),
    [
        (
            jobs.hourly_summary_job,
            jobs.HOURLY_SUMMARY_SCHEMA,
            ["sensor_id", "hour_start"],
        ),
        (jobs.delay_monitor_job, jobs.HOURLY_DELAY_SCHEMA, ["hour_start"]),
    ],
)
def test_late_readings_are_rejected_after_window_closes(folder, make_job, schema, key):
    queues = InputQueues(folder)
    checkpoint = Checkpoint(folder / "checkpoint")
    table = KeyedTable(folder / "table", schema, key)
    rejected = OutputLog(folder / "set-aside", schemas.READING_SCHEMA)
    for hours in ((0, 5), (0, 3.9, 4)):
        for hour in hours:
            queues.script.read(
                hour, timestamp=epoch_ms(at(hours=hour)), when=at(hours=hour)
            )
        make_job(
            checkpoint,
            table,
            rejected,
            queues.streams()["readings"],
            timedelta(minutes=30),
        ).drain()
    assert sorted(rows_of(table.read(), "hour_start", "readings")) == [
        (at(hours=hour), 1) for hour in (0, 4, 5)
    ]
    assert collect_in_seq_order(rejected.read(), "seq") == [3, 4]


def test_archive_contains_every_message_timestamped_in_delivery_order(
    spark, awkward_dir
):
    start = datetime.now(timezone.utc)
    archive = sorted(rows_of(streams.ingest_arrival(spark, awkward_dir)))
    end = datetime.now(timezone.utc)
    for queue, messages in zip(
        ("readings", "sensors"), InputTables(spark, awkward_dir).messages()
    ):
        assert_same_rows(
            [row[1:3] for row in archive if row[0] == queue],
            rows_of(messages, "seq", "payload"),
        )
        timestamps = [
            start,
            *(
                row[3].replace(tzinfo=timezone.utc)
                for row in archive
                if row[0] == queue
            ),
            end,
        ]
        assert timestamps == sorted(timestamps)


def test_job_restored_from_live_savepoint_matches_original_job(spark, awkward_dir):
    cutover = lifecycle.MAINTENANCE_WINDOW
    inputs = InputTables(spark, awkward_dir)
    readings, updates = inputs.messages()
    deliveries = [
        (4 if row.arrival >= cutover else 1, row)
        for row in SENSOR_FORMAT.decode(updates).collect()
    ] + [
        (
            (
                5
                if row.arrival >= cutover
                else 3 if row.arrival >= cutover - lifecycle.READINGS_LAG else 2
            ),
            row,
        )
        for row in READING_FORMAT.decode(readings).collect()
    ]
    enabled, averages, expected = {}, {}, []
    for phase, row in sorted(deliveries):
        if phase in (1, 4):
            enabled[row.sensor_id] = row.enabled
        elif enabled.get(row.sensor_id):
            averages[row.sensor_id] = (
                row.raw_value + averages.get(row.sensor_id, row.raw_value)
            ) / 2
            expected += [
                (run, row.seq, averages[row.sensor_id])
                for run in {2: [1], 3: [1, 2], 5: [2]}[phase]
            ]
    published = lifecycle.live_savepoint_restore(spark, awkward_dir).where(
        "ingested_at IS NOT NULL"
    )
    assert_same_rows(rows_of(published, "run_no", "seq", "average"), expected)


def test_interrupted_compaction_is_completed_by_next_run(spark, folder, monkeypatch):
    output = OutputLog(folder, "seq bigint, arrival_day date", "json", ["arrival_day"])
    publish = output.begin_run("job")
    for batch_id in range(3):
        batch_df = spark.range(batch_id, 30, 3).selectExpr(
            "id AS seq", "make_date(2025, 3, 1 + id DIV 10) AS arrival_day"
        )
        publish(batch_df, batch_id)
    original_move_to = Folder.move_to

    def failing_move_to(source, target):
        if "replaced/job=job/batch=1" in target.path:
            raise OSError("power cut")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move_to", failing_move_to)
        compaction.compact(output)
    assert compaction.compact(output) == [] and not publish(spark.range(1), 0)
    assert compaction.get_compacted_days(output) == {"2025-03-01": 1, "2025-03-02": 1}
    output_df = spark.read.json(folder.path)
    assert collect_in_seq_order(output_df, "seq") == list(range(30))
    assert sum("2025-03-03" not in path for path in output_df.inputFiles()) == 2


def test_accepted_readings_from_live_queues_are_averaged_in_delivery_order(
    spark, awkward_dir
):
    decoded = READING_FORMAT.decode(
        InputTables(spark, awkward_dir).table("reading_messages")
    )
    values_by_seq = dict(rows_of(decoded, "seq", "raw_value"))
    averages = {}
    published = sorted(
        rows_of(
            lifecycle.sensor_stream_live_queues(spark, awkward_dir),
            "seq",
            "sensor_id",
            "average",
        )
    )
    for seq, sensor_id, average in published:
        averages[sensor_id] = (
            (values_by_seq[seq] + averages[sensor_id]) / 2
            if sensor_id in averages
            else values_by_seq[seq]
        )
        assert average == averages[sensor_id]
    assert len(published) > len(values_by_seq) / 3 and "stranger" not in averages
