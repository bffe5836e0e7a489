"""Offline savepoint maintenance. Each job writes a savepoint with a new ID and leaves existing ones unchanged."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugeline.operators import cleanup, entries, renames
from gaugeline.session import materialize
from gaugeline.sources.folder import Folder
from gaugeline.sources.savepoints import Savepoint, SavepointStore


class CleanupResult(NamedTuple):
    savepoint: Savepoint
    checkpoint_folder: Folder


class MigrationResult(NamedTuple):
    """A new savepoint and the ``provenance`` of each of its entries, keyed by ``kind`` and ``sensor_id``."""

    savepoint: Savepoint
    provenance: DataFrame

    def annotated_entries(self) -> DataFrame:
        return self.savepoint.entries().join(self.provenance, ["kind", "sensor_id"])


def clean_savepoint(
    deny_list: DataFrame,
    checkpoint_dir: str,
    savepoint_dir: str,
    savepoint_id: str,
    carry_config: bool = False,
) -> CleanupResult:
    """Write a copy of a savepoint without the state of retired sensors; see ``cleanup.clean_entries``.

    Resuming from the copy requires a new checkpoint, so this also returns an unused checkpoint
    directory under ``checkpoint_dir``.
    """
    required = {
        "checkpoint_dir": checkpoint_dir,
        "savepoint_dir": savepoint_dir,
        "savepoint_id": savepoint_id,
    }
    missing = [name for name, value in required.items() if not value]
    if missing:
        raise ValueError(f"missing required arguments: {', '.join(missing)}")

    spark = deny_list.sparkSession
    store = SavepointStore(Folder(spark, savepoint_dir))
    source = store.load(savepoint_id)
    cleaned = store.write(
        cleanup.clean_entries(source.entries(), deny_list, carry_config),
        f"clean-up of {source.id}",
        source.position,
    )
    return CleanupResult(cleaned, Folder(spark, checkpoint_dir) / cleaned.id)


def repair(savepoint: Savepoint, store: SavepointStore) -> Savepoint:
    """Write a repaired copy of ``savepoint`` that is safe to resume from; see ``entries.repair``."""
    return store.write(
        entries.repair(savepoint.entries()),
        f"repair of {savepoint.id}",
        savepoint.position,
    )


def merge(
    saved_entries: DataFrame,
    catalog: DataFrame,
    deny_list: DataFrame,
    store: SavepointStore,
) -> MigrationResult:
    """Merge savepoints into one, keeping the latest entries for each sensor that is not on the deny list."""
    merged_entries = materialize(
        entries.get_latest_entries(
            cleanup.drop_retired(saved_entries, deny_list), catalog
        ),
        "merged-entries",
    )
    return MigrationResult(
        store.write(merged_entries, "merge of savepoints", {}),
        merged_entries.drop(*entries.CONTENT_COLUMNS),
    )


def migrate_savepoint(
    savepoint: Savepoint, sensor_renames: DataFrame, store: SavepointStore
) -> MigrationResult:
    """Write a copy of ``savepoint`` with every entry rekeyed to its sensor's current ID."""
    migrated_entries = materialize(
        renames.migrate_entries(
            savepoint.entries(), renames.resolve_renames(sensor_renames)
        ),
        "moved-entries",
    )
    new_savepoint = store.write(
        migrated_entries, f"migration of {savepoint.id}", savepoint.position
    )
    return MigrationResult(
        new_savepoint, migrated_entries.drop(*entries.CONTENT_COLUMNS)
    )
