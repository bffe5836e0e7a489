"""Tests for result tables, the output log and the shared working folder."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugeline.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    new_work_folder,
)
from gaugeline.sources.output import OutputLog
from gaugeline.sources.tables import KeyedTable, OverwriteTable
from tests.support import make_dataframe, rows_of

KEY_VALUE_SCHEMA = "key string, value int"


def test_overwrite_replaces_table_only_on_success(spark, folder):
    table = OverwriteTable(folder, "id bigint")
    table.replace(spark.range(5))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "disk full").isNull())
        )
    assert (
        rows_of(table.read())
        == rows_of(spark.read.parquet(folder.path), "id")
        == [(0,)]
    )


def test_upserts_keep_latest_row_per_key_across_compactions(spark, folder):
    table = KeyedTable(
        folder, KEY_VALUE_SCHEMA, ["key"], max_layers=2, retained_versions=2
    )
    assert table.read().isEmpty()
    for version, key in enumerate("abaca"):
        assert table.upsert(
            make_dataframe(spark, [(key, version)], KEY_VALUE_SCHEMA),
            version,
            {"key": key},
        )
    assert not table.upsert(make_dataframe(spark, [("b", 99)], KEY_VALUE_SCHEMA), 4)
    assert sorted(rows_of(table.read())) == [("a", 4), ("b", 1), ("c", 3)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2
    assert (sorted(rows_of(table.read(2))), table.notes(2)) == (
        [("a", 2), ("b", 1)],
        {"key": "a"},
    )
    assert (folder / "_superseded").exists()
    assert sorted(rows_of(table.changes(), "version", "key")) == list(
        enumerate("abaca")
    )


def test_small_changes_and_deletions_do_not_rewrite_a_large_table(spark, folder):
    table = KeyedTable(
        folder, "id bigint, kept boolean", ["id"], max_layers=2, alive=F.col("kept")
    )
    table.upsert(spark.range(100_000).withColumn("kept", F.lit(True)), 0)
    initial_size = folder.size()
    for version in range(1, 5):
        table.upsert(
            spark.range(version, version + 1).withColumn("kept", F.lit(False)), version
        )
    assert folder.size() < 1.1 * initial_size
    assert [
        table.rows_of(spark.range(num_keys)).count() for num_keys in (10, 1_000)
    ] == [6, 996]


def test_scratch_folder_removes_only_temporary_data_on_exit(spark, folder, tmp_path):
    folder.write_text("mine", "stays")
    with scratch_folder(folder):
        assert materialize(spark.range(3), "numbers").count() == 3 and list(
            tmp_path.glob("*/numbers-*")
        )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["mine"]


def test_jobs_share_an_output_log_and_can_be_withdrawn(spark, folder):
    log = OutputLog(folder, KEY_VALUE_SCHEMA)
    for job_id, is_new in (("first", True), ("first", False), ("second", True)):
        assert (
            log.begin_run(job_id)(
                make_dataframe(spark, [(job_id, 0)], KEY_VALUE_SCHEMA), 0
            )
            == is_new
        )
    assert sorted(rows_of(log.read(), "key", "run_no")) == [("first", 1), ("second", 3)]
    log.withdraw("second", "a mistake")
    assert (
        rows_of(log.read(), "key")
        == rows_of(spark.read.parquet(folder.path), "key")
        == [("first",)]
    )
    assert rows_of(log.withdrawn().read(), "key") == [("second",)]


def test_cluster_work_folder_requires_shared_storage():
    cluster_context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert new_work_folder(configured_session, "results").path.startswith(
        "hdfs:///shared/results-"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_work_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "results"
        )
