"""Offline jobs on stored savepoints: state cleanup, related reports, and other rewrites.

Jobs that accept a ``savepoint_id`` default to the latest savepoint.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.clock import timestamp_ntz_lit
from gaugeline.jobs import maintenance
from gaugeline.operators import cleanup, entries, renames
from gaugeline.operators.codec import SENSOR_FORMAT
from gaugeline.plans.lifecycle import MAINTENANCE_WINDOW
from gaugeline.schemas import AVERAGE, SETTINGS_COLUMNS
from gaugeline.session import new_work_folder
from gaugeline.sources.folder import Folder
from gaugeline.sources.inputs import InputTables
from gaugeline.sources.savepoints import ExportedSavepoints, Savepoint, SavepointStore
from gaugeline.sources.tables import store


def state_gc_job(
    spark: SparkSession, data_dir: str, savepoint_id: str | None = None
) -> DataFrame:
    """Remove retired sensors and the averager's copy of all settings from a savepoint."""
    _, cleaned = _clean_savepoint(
        InputTables(spark, data_dir), savepoint_id, carry_config=False
    )
    return cleaned.entries()


def state_gc_carry_config(
    spark: SparkSession, data_dir: str, savepoint_id: str | None = None
) -> DataFrame:
    """Remove only retired sensors from a savepoint, so that a resumed job loses no readings from other sensors."""
    _, cleaned = _clean_savepoint(
        InputTables(spark, data_dir), savepoint_id, carry_config=True
    )
    return cleaned.entries()


def gc_receipt(
    spark: SparkSession, data_dir: str, savepoint_id: str | None = None
) -> DataFrame:
    """Clean a savepoint and diff the stored result against the original, flagging removals due to the deny list."""
    inputs = InputTables(spark, data_dir)
    original, cleaned = _clean_savepoint(inputs, savepoint_id, carry_config=False)
    return cleanup.with_retirement_status(
        entries.diff_entries(original.entries(), cleaned.entries()), inputs.deny_list()
    )


def gc_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much state ``state_gc_job`` would remove from each savepoint, without writing anything."""
    inputs = InputTables(spark, data_dir)
    exported = ExportedSavepoints(inputs)
    return cleanup.dry_run(exported.saved(), exported.catalog(), inputs.deny_list())


def gc_candidates(
    spark: SparkSession, data_dir: str, idle: timedelta = timedelta(days=3)
) -> DataFrame:
    """Find deny list candidates: sensors that have state but have stopped reporting."""
    inputs = InputTables(spark, data_dir)
    exported = ExportedSavepoints(inputs)
    return cleanup.candidates(
        exported.sensor_ids(exported.newest()), *inputs.logs(), inputs.deny_list(), idle
    )


def gc_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings from non-retired sensors that are dropped between ``state_gc_job`` and the sensor's next update."""
    inputs = InputTables(spark, data_dir)
    exported = ExportedSavepoints(inputs)
    return cleanup.find_lost_readings(
        exported.entries(exported.newest()), *inputs.logs(), inputs.deny_list()
    )


def retired_still_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retired sensors that have not been disabled, so their readings still pass the filter."""
    inputs = InputTables(spark, data_dir)
    return cleanup.find_active_retired_sensors(*inputs.logs(), inputs.deny_list())


def reannounce_sensors(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = MAINTENANCE_WINDOW,
    queue_dir: str | None = None,
) -> DataFrame:
    """Write a sensor queue that replays all non-retired sensors' settings, for a job that resumes at ``cutover``."""
    inputs = InputTables(spark, data_dir)
    exported = ExportedSavepoints(inputs)
    messages = cleanup.build_config_replay_messages(
        exported.entries(exported.newest()),
        inputs.deny_list(),
        timestamp_ntz_lit(cutover),
    )
    queue = store(
        messages,
        (
            Folder(spark, queue_dir)
            if queue_dir
            else new_work_folder(spark, "sensor-queue")
        ),
    )
    return SENSOR_FORMAT.inspect(queue).select(
        "sensor_id", *SETTINGS_COLUMNS, "payload"
    )


def purge_retired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reading log without retired sensors, so that a replay cannot rebuild their state."""
    inputs = InputTables(spark, data_dir)
    return store(
        cleanup.drop_retired_from_log(inputs.table("reading_log"), inputs.deny_list()),
        new_work_folder(spark, "purged-readings"),
    )


def savepoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues that would affect a restore: invalid or orphaned averages, incomplete or inconsistent settings."""
    return entries.audit(
        ExportedSavepoints(InputTables(spark, data_dir)).saved(), "savepoint_id"
    )


def repair_savepoint(
    spark: SparkSession, data_dir: str, savepoint_id: str | None = None
) -> DataFrame:
    """Rewrite a savepoint, dropping invalid averages and making both copies of the settings complete and consistent."""
    return maintenance.repair(
        *_import_savepoint(InputTables(spark, data_dir), savepoint_id)
    ).entries()


def savepoint_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entries added, removed or changed between consecutive savepoints."""
    exported = ExportedSavepoints(InputTables(spark, data_dir))
    return entries.diff_savepoints(exported.saved(), exported.catalog())


def merge_savepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all savepoints into a new one to recover non-retired sensors' state removed by earlier cleanups."""
    inputs = InputTables(spark, data_dir)
    exported = ExportedSavepoints(inputs)
    savepoints = SavepointStore(new_work_folder(spark, "savepoints"))
    merged = maintenance.merge(
        exported.saved(), exported.catalog(), inputs.deny_list(), savepoints
    )
    return merged.annotated_entries().withColumn(
        "restored", F.col("from_savepoint") != exported.newest()
    )


def resolve_renamed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former sensor id to its current id, following rename chains of any length."""
    return renames.resolve_renames(InputTables(spark, data_dir).table("sensor_renames"))


def migrate_renamed_state(
    spark: SparkSession, data_dir: str, savepoint_id: str | None = None
) -> DataFrame:
    """Migrate a savepoint to the current sensor ids, and return its averages with their lineage."""
    inputs = InputTables(spark, data_dir)
    original, savepoints = _import_savepoint(inputs, savepoint_id)
    migrated_entries = maintenance.migrate_savepoint(
        original, inputs.table("sensor_renames"), savepoints
    ).annotated_entries()
    return migrated_entries.where(F.col("kind") == AVERAGE).select(
        "sensor_id", "average", "source_id", "hops", "merged"
    )


def _import_savepoint(
    inputs: InputTables, savepoint_id: str | None
) -> tuple[Savepoint, SavepointStore]:
    savepoints = SavepointStore(new_work_folder(inputs.spark, "savepoints"))
    return ExportedSavepoints(inputs).copy_to(savepoints, savepoint_id), savepoints


def _clean_savepoint(
    inputs: InputTables, savepoint_id: str | None, carry_config: bool
) -> tuple[Savepoint, Savepoint]:
    (original, savepoints), checkpoints = _import_savepoint(
        inputs, savepoint_id
    ), new_work_folder(inputs.spark, "checkpoints")
    cleaned, _ = maintenance.clean_savepoint(
        inputs.deny_list(),
        checkpoints.path,
        savepoints.folder.path,
        original.id,
        carry_config,
    )
    return original, cleaned
