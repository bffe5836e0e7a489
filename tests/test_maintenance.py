"""Tests for offline savepoint maintenance and idempotent batch jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.jobs import backfill, maintenance
from gaugeline.operators import renames, state
from gaugeline.operators.entries import audit
from gaugeline.plans import lifecycle, savepoints
from gaugeline.schemas import AVERAGE, AVERAGER_CONFIG, FILTER_CONFIG
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.savepoints import SavepointStore, SavepointNotFoundError
from gaugeline.sources.tables import KeyedTable
from tests.support import (
    START,
    EventScript,
    assert_same_rows,
    snapshot_files,
    make_dataframe,
    rows_of,
)

RETAINED_STATE_ROWS = [
    (AVERAGE, "disabled", None, None, None, 1.5),
    (AVERAGE, "Retired", None, None, None, float("nan")),
    (FILTER_CONFIG, "disabled", None, False, "C", None),
]
AVERAGER_CONFIG_ROWS = [(AVERAGER_CONFIG, "disabled", "n", True, "F", None)]
RETIRED_STATE_ROWS = [
    (AVERAGE, "retired", None, None, None, 2.5),
    (FILTER_CONFIG, "retired", "n", True, "C", None),
]


@pytest.fixture
def deny_list(spark):
    return make_dataframe(
        spark,
        [("retired", None), ("retired", START), (None, START)],
        schemas.DENY_LIST_SCHEMA,
    )


@pytest.mark.parametrize(
    ("carry_config", "kept"),
    [(False, RETAINED_STATE_ROWS), (True, RETAINED_STATE_ROWS + AVERAGER_CONFIG_ROWS)],
)
def test_cleanup_writes_new_savepoint_and_is_idempotent(
    spark, folder, deny_list, carry_config, kept
):
    entries_df = make_dataframe(
        spark,
        RETAINED_STATE_ROWS + AVERAGER_CONFIG_ROWS + RETIRED_STATE_ROWS,
        schemas.ENTRY_SCHEMA,
    )
    original = SavepointStore(folder).write(entries_df, "test", {"batch": 4})
    original_files = snapshot_files(original.folder.path)
    cleaned_once, _ = maintenance.clean_savepoint(
        deny_list, "checkpoints", folder.path, original.id, carry_config
    )
    cleaned_twice, _ = maintenance.clean_savepoint(
        deny_list, "checkpoints", folder.path, cleaned_once.id, carry_config
    )

    assert_same_rows(rows_of(cleaned_once.entries()), kept)
    assert_same_rows(rows_of(cleaned_twice.entries()), kept)
    assert (
        len({original.id, cleaned_once.id, cleaned_twice.id}) == 3
        and cleaned_twice.position == original.position
    )
    assert snapshot_files(original.folder.path) == original_files


def test_cleanup_error_lists_all_missing_arguments(deny_list):
    with pytest.raises(ValueError, match="checkpoint_dir, savepoint_id$"):
        maintenance.clean_savepoint(deny_list, "", "savepoints", "")


def test_unknown_savepoint_raises_not_found(spark, folder, awkward_dir):
    with pytest.raises(SavepointNotFoundError):
        SavepointStore(folder).load("../elsewhere")
    with pytest.raises(SavepointNotFoundError):
        lifecycle.resume_from_savepoint(spark, awkward_dir, "uncatalogued")


def test_repair_fixes_all_problems_except_averages_without_config(spark, awkward_dir):
    assert (
        savepoints.savepoint_audit(spark, awkward_dir)
        .select("problem")
        .distinct()
        .count()
        == 6
    )
    repaired_df = savepoints.repair_savepoint(spark, awkward_dir, "a")
    assert set(rows_of(audit(repaired_df), "problem")) <= {("average_without_config",)}


def test_resolve_renames_follows_long_chains_and_detects_cycles(spark):
    edges = [(str(i), str(i + 1)) for i in range(300)] + [
        ("lead", "x"),
        ("x", "y"),
        ("y", "x"),
    ]
    resolved_df = renames.resolve_renames(
        make_dataframe(spark, [(*edge, START) for edge in edges], schemas.RENAME_SCHEMA)
    )
    expected = [(str(i), "300", 300 - i, False) for i in range(300)]
    assert_same_rows(
        rows_of(resolved_df),
        expected + [(old_id, None, None, True) for old_id in ("lead", "x", "y")],
    )


def test_daily_merge_resumes_from_first_pending_day(spark, folder):
    script = (
        EventScript()
        .update("idle")
        .update()
        .read(10)
        .wait(days=1)
        .read(20)
        .wait(days=2)
        .read(40)
    )
    readings_df, updates_df = script.frames(spark)
    table = KeyedTable(folder, state.STATE_SCHEMA, ["sensor_id"])
    assert (
        len(
            backfill.merge_pending_days(table, readings_df.where("seq < 3"), updates_df)
        )
        == 2
    )
    assert backfill.merge_pending_days(table, readings_df, updates_df) == [
        date(2025, 3, 12)
    ]
    assert not state.merge_day(
        table, date(2025, 3, 12), readings_df.where("seq = 3"), updates_df.limit(0)
    )
    assert sorted(
        rows_of(table.read(), "sensor_id", "average", "accepted", "touched_day")
    ) == [
        ("idle", None, 0, date(2025, 3, 9)),
        ("s", 27.5, 3, date(2025, 3, 12)),
    ]


def test_merging_recovered_readings_is_idempotent(spark, folder, awkward_dir):
    decoded = backfill.decode_queues(*InputTables(spark, awkward_dir).messages())
    output = backfill.keyed_results_table(folder / "results")
    quarantine = backfill.quarantine_table(folder / "quarantine")
    backfill.publish_keyed_results(decoded, output, quarantine)
    backfill.merge_recovered(decoded, output, quarantine)
    first_merge_rows = rows_of(output.read())
    backfill.merge_recovered(decoded, output, quarantine)
    assert_same_rows(rows_of(output.read()), first_merge_rows)
    assert not output.read().where(F.col("recovered")).isEmpty()
