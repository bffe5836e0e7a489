"""Savepoints: snapshots of job state that are independent of the checkpoint layout.

A savepoint is immutable and consists of a Parquet table with ``ENTRY_SCHEMA`` and a small manifest.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.schemas import (
    AVERAGE,
    AVERAGER_CONFIG,
    ENTRY_SCHEMA,
    ENTRY_COLUMNS,
    FILTER_CONFIG,
)
from gaugeline.sources.folder import Folder
from gaugeline.sources.inputs import InputTables

logger = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"

# Exported savepoints store a copy of the sensor settings under each of these operator ids.
ENTRY_KIND_BY_OPERATOR = {
    "reading-filter": FILTER_CONFIG,
    "reading-averager": AVERAGER_CONFIG,
}


class SavepointNotFoundError(LookupError):
    """Raised when the requested savepoint does not exist."""


@dataclass(frozen=True)
class Savepoint:
    """A stored state snapshot. ``position`` identifies the input the state covers, and is empty if unknown."""

    id: str
    folder: Folder
    position: Mapping[str, Any]

    @classmethod
    def at(cls, folder: Folder) -> Savepoint:
        manifest = folder.read_json(MANIFEST_FILE)
        return cls(manifest["id"], folder, manifest["position"])

    @property
    def last_arrival(self) -> datetime | None:
        """The latest arrival time included in the state."""
        iso_timestamp = self.position.get("last_arrival")
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def entries(self) -> DataFrame:
        return self.folder.spark.read.schema(ENTRY_SCHEMA).parquet(
            (self.folder / "entries").path
        )


@dataclass(frozen=True)
class SavepointStore:
    """A folder of savepoints."""

    folder: Folder

    def load(self, savepoint_id: str) -> Savepoint:
        if not (self._location(savepoint_id) / MANIFEST_FILE).exists():
            raise SavepointNotFoundError(
                f"no savepoint {savepoint_id!r} in {self.folder.path}"
            )
        return Savepoint.at(self._location(savepoint_id))

    def write(
        self,
        entries: DataFrame,
        origin: str,
        position: Mapping[str, Any],
        savepoint_id: str | None = None,
    ) -> Savepoint:
        """Write a savepoint, using a random UUID as the default id. ``origin`` records its provenance."""
        savepoint_id = str(uuid.uuid4()) if savepoint_id is None else savepoint_id
        location = self._location(savepoint_id)
        written_at = datetime.now(timezone.utc).isoformat()
        manifest = {
            "id": savepoint_id,
            "written_at": written_at,
            "origin": origin,
            "position": dict(position),
        }
        with location.staged() as staging:
            entries.select(*ENTRY_COLUMNS).write.parquet((staging / "entries").path)
            staging.write_json(MANIFEST_FILE, manifest)
        logger.info("Wrote savepoint %s to %s", savepoint_id, location.path)
        return Savepoint(savepoint_id, location, position)

    def _location(self, savepoint_id: str) -> Folder:
        return self.folder / f"savepoint-{quote(savepoint_id, safe='')}"


@dataclass(frozen=True)
class ExportedSavepoints:
    """Savepoints exported to the tables ``savepoints``, ``saved_averages`` and ``saved_sensors``."""

    inputs: InputTables

    def catalog(self) -> DataFrame:
        return self.inputs.table("savepoints")

    def newest(self, column: str = "savepoint_id") -> Column:
        """Return ``column`` of the latest catalog row as a scalar subquery, which is null if the catalog is empty."""
        return self._newest_row().select(column).scalar()

    def newest_id(self) -> str:
        latest_row = self._newest_row().first()
        if latest_row is None:
            raise SavepointNotFoundError("the catalog lists no savepoint")
        return latest_row.savepoint_id

    def saved(self) -> DataFrame:
        """Return all entries with their ``savepoint_id``, deduplicating settings that the export repeats per worker."""
        kind_by_operator = F.create_map(
            *(F.lit(item) for pair in ENTRY_KIND_BY_OPERATOR.items() for item in pair)
        )
        settings = (
            self.inputs.table("saved_sensors")
            .where(F.col("operator_uid").isin(*ENTRY_KIND_BY_OPERATOR))
            .select(
                "savepoint_id",
                kind_by_operator[F.col("operator_uid")].alias("kind"),
                "sensor_id",
                F.col("sensor.name").alias("sensor_name"),
                "sensor.enabled",
                "sensor.unit",
            )
            .distinct()
        )
        averages = self.inputs.table("saved_averages").withColumn(
            "kind", F.lit(AVERAGE)
        )
        return settings.unionByName(averages, allowMissingColumns=True)

    def entries(self, savepoint_id: Column | str) -> DataFrame:
        return (
            self.saved()
            .where(F.col("savepoint_id") == savepoint_id)
            .select(*ENTRY_COLUMNS)
        )

    def sensor_ids(self, savepoint_id: Column | str) -> DataFrame:
        """Return the ids of sensors with state under any operator in the savepoint, including duplicates."""
        averages, settings = (
            self.inputs.table(name)
            .where(F.col("savepoint_id") == savepoint_id)
            .select("sensor_id")
            for name in ("saved_averages", "saved_sensors")
        )
        return averages.union(settings)

    def copy_to(
        self, store: SavepointStore, savepoint_id: str | None = None
    ) -> Savepoint:
        """Copy a savepoint (the latest by default) to ``store`` under the same id, for cleanup or to resume a job."""
        if savepoint_id is None:
            savepoint_id = self.newest_id()
        elif self.catalog().where(F.col("savepoint_id") == savepoint_id).isEmpty():
            raise SavepointNotFoundError(
                f"no savepoint {savepoint_id!r} in the catalog"
            )
        return store.write(
            self.entries(savepoint_id),
            f"export in {self.inputs.data_dir}",
            {},
            savepoint_id,
        )

    def _newest_row(self) -> DataFrame:
        return (
            self.catalog().orderBy(F.desc("taken_at"), F.desc("savepoint_id")).limit(1)
        )
