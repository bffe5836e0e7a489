"""End-to-end CLI tests of the maintenance cycle, using synthetic messages."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from gaugeline import schemas
from gaugeline.cli import main
from gaugeline.operators.codec import from_published
from gaugeline.plans.messages import sensor_batch_job
from gaugeline.plans.savepoints import reannounce_sensors
from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.savepoints import ExportedSavepoints, SavepointStore
from tests.support import assert_same_rows, at, enqueue, rows_of, write_tables


class CliEnvironment:
    def __init__(self, root, capsys):
        self.root = root
        self.capsys = capsys
        self.clock = 0
        self.folders = {
            name: root / name
            for name in ("readings", "sensors", "output", "quarantine")
        }

    def send(self, queue, *messages):
        rows = [
            (seq, at(seq), json.dumps(message))
            for seq, message in enumerate(messages, self.clock)
        ]
        enqueue(self.folders[queue], rows, schemas.MESSAGE_SCHEMA)
        self.clock += len(rows)

    def announce(self, *sensors):
        self.send(
            "sensors",
            *(
                {"id": sensor, "name": "Probe", "enabled": True, "unit": "C"}
                for sensor in sensors
            ),
        )

    def read(self, **values):
        self.send(
            "readings",
            *(
                {"id": sensor, "timestamp": 1, "value": value}
                for sensor, value in values.items()
            ),
        )

    def run(self, command, *flags, **options):
        main(
            [
                command,
                *flags,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return dict(
            line.split(": ") for line in self.capsys.readouterr().out.splitlines()
        )

    def published(self, folder=None):
        output_df = SparkSession.active().read.json(
            str(folder or self.folders["output"]), schema=schemas.PUBLISHED_SCHEMA
        )
        return [row.message.asDict() for row in output_df.orderBy("seq").collect()]


@pytest.fixture
def site(spark, tmp_path, capsys):
    site = CliEnvironment(tmp_path, capsys)
    site.announce("wanted", "retired")
    site.read(wanted=10, retired=100, broken="not a number")
    return site


def test_stream_resumes_after_savepoint_gc_and_restore(spark, site):
    checkpoint = site.root / "checkpoints" / "first"
    savepoint_arg = f"--savepoint-dir={site.root / 'savepoints'}"
    site.run("stream", "--drain", checkpoint_dir=checkpoint, **site.folders)
    saved_id = site.run("savepoint", savepoint_arg, checkpoint_dir=checkpoint)[
        "savepoint_id"
    ]
    gc_report = site.run(
        "gc",
        savepoint_arg,
        checkpoint_dir=checkpoint.parent,
        savepoint_id=saved_id,
        retire="retired",
    )
    checkpoint = gc_report["checkpoint_dir"]
    cleaned_id = gc_report["savepoint_id"]

    audit_report = site.run("audit", savepoint_arg, "--repair", savepoint_id=cleaned_id)
    assert audit_report["missing_in_averager"] == "1"
    assert (
        site.run("audit", savepoint_arg, savepoint_id=audit_report["savepoint_id"])
        == {}
    )

    site.run(
        "restore", savepoint_arg, checkpoint_dir=checkpoint, savepoint_id=cleaned_id
    )
    site.read(wanted=999)
    site.announce("wanted", "retired")
    site.read(wanted=30, retired=300)
    site.run("stream", "--drain", checkpoint_dir=checkpoint, **site.folders)
    assert [message["value"] for message in site.published()] == [10, 100, 20, 300]
    assert spark.read.parquet(str(site.folders["quarantine"])).count() == 1


@pytest.mark.parametrize(
    ("batch_bytes", "fewest_steps"), [(10**9, 2), (45_000, 3), (28_000, 5)]
)
def test_streamed_backlog_matches_batch_job_at_any_batch_size(
    spark, tmp_path, capsys, sample_dir, batch_bytes, fewest_steps
):
    site = CliEnvironment(tmp_path, capsys)
    for days in (range(1, 6), range(6, 12)):
        for queue, table in (
            ("readings", "reading_messages"),
            ("sensors", "sensor_messages"),
        ):
            rows = [
                tuple(row.values())
                for row in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
            ]
            for day in reversed(days):
                enqueue(
                    site.folders[queue],
                    [row for row in rows if row[1].day == day],
                    schemas.MESSAGE_SCHEMA,
                )
        site.run(
            "stream",
            "--drain",
            checkpoint_dir=tmp_path / "checkpoint",
            batch_bytes=batch_bytes,
            **site.folders,
        )
    published_df = spark.read.json(
        str(site.folders["output"]), schema=schemas.PUBLISHED_SCHEMA
    )
    expected = rows_of(sensor_batch_job(spark, sample_dir), *schemas.RESULT_COLUMNS)
    assert_same_rows(
        rows_of(from_published(published_df), *schemas.RESULT_COLUMNS), expected
    )
    assert published_df.select("batch").distinct().count() >= fewest_steps


def test_restore_with_stamp_arrival_resumes_same_queues_after_reannounce(site):
    checkpoint = site.root / "checkpoints" / "first"
    savepoint_arg = f"--savepoint-dir={site.root / 'savepoints'}"
    site.run(
        "stream",
        "--drain",
        "--stamp-arrival",
        checkpoint_dir=checkpoint,
        **site.folders,
    )
    saved_id = site.run("savepoint", savepoint_arg, checkpoint_dir=checkpoint)[
        "savepoint_id"
    ]
    gc_report = site.run(
        "gc",
        savepoint_arg,
        checkpoint_dir=checkpoint.parent,
        savepoint_id=saved_id,
        retire="retired",
    )
    checkpoint = gc_report["checkpoint_dir"]
    site.read(wanted=30, retired=300)
    site.run(
        "restore",
        savepoint_arg,
        "--stamp-arrival",
        checkpoint_dir=checkpoint,
        savepoint_id=gc_report["savepoint_id"],
    )
    site.run("reannounce", checkpoint_dir=checkpoint, sensors=site.folders["sensors"])
    site.run("stream", "--drain", checkpoint_dir=checkpoint, **site.folders)
    assert [message["value"] for message in site.published()] == [10, 100, 20]


def test_active_sensors_lose_no_readings_after_export_gc_and_reannounce(
    spark, tmp_path, capsys
):
    sensors = ("wanted", "retired")
    operators = ("reading-filter", "reading-averager")
    data_dir = write_tables(
        tmp_path,
        savepoints=[("old", at(days=-9))],
        saved_averages=[("old", sensor, 10.0) for sensor in sensors],
        saved_sensors=[
            ("old", uid, sensor, (sensor, "Probe", True, "C"))
            for sensor in sensors
            for uid in operators
        ],
        retired_sensors=[("retired", None)],
    )
    site = CliEnvironment(tmp_path, capsys)
    store = SavepointStore(Folder(spark, str(tmp_path / "store")))
    ExportedSavepoints(InputTables(spark, data_dir)).copy_to(store)
    savepoint_arg = f"--savepoint-dir={store.folder.path}"
    gc_report = site.run(
        "gc",
        savepoint_arg,
        checkpoint_dir=tmp_path,
        savepoint_id="old",
        retire="retired",
    )
    checkpoint = gc_report["checkpoint_dir"]
    cutover = f"{at(1, hours=2).isoformat()}+02:00"
    site.run(
        "restore",
        savepoint_arg,
        checkpoint_dir=checkpoint,
        savepoint_id=gc_report["savepoint_id"],
        cutover=cutover,
    )
    reannounce_sensors(spark, data_dir, at(1), str(site.folders["sensors"]))
    site.read(wanted=999)
    site.read(wanted=30, retired=300)
    site.run("stream", "--drain", checkpoint_dir=checkpoint, **site.folders)
    assert [(message["id"], message["value"]) for message in site.published()] == [
        ("wanted", 20)
    ]


def test_savepoint_command_works_in_fresh_process(spark, site):
    checkpoint = site.root / "checkpoint"
    savepoint_dir = site.root / "savepoints"
    site.run(
        "stream",
        "--drain",
        "--parallelism=1",
        checkpoint_dir=checkpoint,
        **site.folders,
    )
    command = [
        "-m",
        "gaugeline",
        "savepoint",
        f"--checkpoint-dir={checkpoint}",
        f"--savepoint-dir={savepoint_dir}",
    ]
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"
    }
    subprocess.run(
        [sys.executable, *command],
        cwd=Path(__file__).parents[1],
        env=env,
        check=True,
        timeout=300,
    )
    assert spark.read.parquet(f"{savepoint_dir}/savepoint-*/entries").count() == 6


def test_stamp_arrival_uses_ingestion_time_instead_of_queue_time(site):
    site.read(latecomer=5)
    site.announce("latecomer")
    site.run(
        "stream",
        "--drain",
        "--stamp-arrival",
        checkpoint_dir=site.root / "checkpoint",
        **site.folders,
    )
    assert [message["id"] for message in site.published()] == [
        "wanted",
        "retired",
        "latecomer",
    ]


def test_lines_format_orders_by_file_mtime_then_line_number(tmp_path, spark, capsys):
    site = CliEnvironment(tmp_path, capsys)
    format_reading = '{{"id": "s", "timestamp": 1, "value": {}}}'.format
    files = {
        "readings/too-early": format_reading(999),
        "sensors/announcement": '{"id": "s", "name": "Probe", "enabled": true, "unit": "C"}\n',
        "readings/b": f"{format_reading(10)}\r\n\njunk\n{format_reading(20)}\n",
        "readings/a": format_reading(40),
    }
    for mtime, (name, text) in enumerate(files.items(), start=1_740_000_000):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (mtime, mtime))

    site.run(
        "stream",
        "--drain",
        queue_format="lines",
        checkpoint_dir=tmp_path / "checkpoint",
        **site.folders,
    )
    assert [message["value"] for message in site.published()] == [10, 15, 27.5]
    backfill_folders = site.folders | {
        "output": tmp_path / "batch",
        "quarantine": tmp_path / "rejected",
    }
    report = site.run("backfill", queue_format="lines", **backfill_folders)
    assert site.published(report["output"]) == site.published()
    for quarantine_dir in (str(site.folders["quarantine"]), report["quarantine"]):
        rejected_df = spark.read.parquet(quarantine_dir).orderBy("seq")
        assert rows_of(rejected_df, "payload", "reason") == [
            ("", "empty"),
            ("junk", "malformed"),
        ]


def test_lines_format_breaks_mtime_ties_by_path_and_line_number(
    tmp_path, spark, capsys
):
    site = CliEnvironment(tmp_path, capsys)
    format_line = '{{"id": "s", "timestamp": {}, "value": 1}}\n'.format
    files = {
        f"readings/{file_no}": "".join(
            format_line(20 * file_no + line_no) for line_no in range(20)
        )
        for file_no in range(6)
    }
    announcement = (
        "sensors/0",
        '{"id": "s", "name": "Probe", "enabled": true, "unit": "C"}',
    )
    for file_batch in (
        [announcement, *list(files.items())[:5]],
        list(files.items())[5:],
    ):
        for name, text in file_batch:
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_text(text)
            os.utime(tmp_path / name, (1_740_000_000, 1_740_000_000))
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
            site.run(
                "stream",
                "--drain",
                queue_format="lines",
                checkpoint_dir=tmp_path / "checkpoint",
                **site.folders,
            )
    assert [message["timestamp"] for message in site.published()] == list(range(120))
    assert (
        spark.read.json(str(site.folders["output"])).select("seq").distinct().count()
        == 120
    )


def test_backfill_rerun_overwrites_previous_output(spark, site):
    site.run("backfill", **site.folders)
    site.run("backfill", **site.folders)
    assert [json.dumps(message) for message in site.published()] == [
        '{"id": "wanted", "timestamp": 1, "value": 10.0, "unit": "C", "name": "Probe"}',
        '{"id": "retired", "timestamp": 1, "value": 100.0, "unit": "C", "name": "Probe"}',
    ]
    assert spark.read.parquet(str(site.folders["quarantine"])).count() == 1


def test_runs_builtin_job_by_name(spark, site, awkward_dir):
    report = site.run(
        "run", "gc_dry_run", data_dir=awkward_dir, output=site.root / "report"
    )
    assert spark.read.parquet(report["output"]).count() == 9


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["stream", "--readings=r", "--sensors=s", "--output=o", "--quarantine=q"],
            "required: --checkpoint-dir",
        ),
        (["gc"], "required: --checkpoint-dir, --savepoint-dir, --savepoint-id"),
        (
            ["gc", "--checkpoint-dir=c", "--savepoint-dir=s", "--savepoint-id="],
            "--savepoint-id: must not be empty",
        ),
        (
            ["gc", "--checkpoint-dir=c", "--savepoint-dir=s", "--savepoint-id=absent"],
            "no savepoint 'absent'",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code and complaint in capsys.readouterr().err
