"""Versioned result tables stored as plain files.

Each write commits a numbered version with a single rename, so a job that fails midway leaves the table unchanged.
Obsolete data is moved to the table's ``_superseded`` folder, to be deleted by the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.sources.folder import Folder

METADATA_FILE = "_notes.json"
SUPERSEDED_MARKER = "_superseded"
MAX_LISTED_KEYS = 256


@dataclass(frozen=True)
class OverwriteTable:
    """A table that is fully overwritten on each run. Standard Spark readers see only the current version."""

    folder: Folder
    schema: StructType | str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def replace(self, rows: DataFrame) -> None:
        old_versions = self._versions()
        version = (
            int(old_versions[-1].removeprefix("version=")) + 1 if old_versions else 1
        )
        with (self.folder / f"version={version:010d}").staged() as staging:
            rows.write.format(self.file_format).partitionBy(*self.partition_by).save(
                staging.path
            )
        for name in old_versions:
            (self.folder / name).move_to(self.folder / SUPERSEDED_MARKER / name)

    def location(self) -> str:
        """Return the path of the current version."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return (self.folder / versions[-1]).path

    def read(self) -> DataFrame:
        return (
            self.folder.spark.read.format(self.file_format)
            .schema(self.schema)
            .load(self.location())
        )

    def _versions(self) -> list[str]:
        return [name for name in self.folder.names() if name.startswith("version=")]


def store(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``rows`` and read it back."""
    table = OverwriteTable(folder, rows.schema)
    table.replace(rows)
    return table.read()


class UpsertLayer(NamedTuple):
    """A layer holding the latest row for each key changed by upserts ``first`` through ``version``."""

    version: int
    first: int

    @property
    def name(self) -> str:
        return f"layer={self.version:012d}-{self.first:012d}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``. Rows that fail the ``alive`` predicate are tombstones.

    Each upsert writes only its own rows as a new layer, and reads take the latest row per key. Once there are more
    than ``max_layers``, the newest layers are compacted, stopping at a layer larger than their combined size. Small
    changes therefore never rewrite a large table, and each row is rewritten a logarithmic number of times. The last
    ``retained_versions`` versions remain readable.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    max_layers: int = 12
    alive: Column | None = None
    retained_versions: int = 200

    def last_version(self) -> int:
        """Return the version of the latest upsert, or -1 for an empty table."""
        return max((layer.version for layer in self._all_layers()), default=-1)

    def size(self) -> int:
        """Return the total size in bytes of the layers in the current version."""
        return sum((self.folder / layer.name).size() for layer in self._layers())

    def upsert(
        self, rows: DataFrame, version: int, metadata: Mapping[str, Any] | None = None
    ) -> bool:
        """Upsert ``rows`` (one per key) unless the table has reached ``version``. Return whether they were written."""
        last_version = self.last_version()
        if version <= last_version:
            return False
        self._write(rows, UpsertLayer(version, last_version + 1), metadata)
        if len(layers := self._layers()) > self.max_layers:
            self._merge(layers, metadata)
            self._retire_before(version - self.retained_versions)
        return True

    def notes(self, version: int) -> dict[str, Any]:
        """Return the metadata committed with ``version``."""
        return (self.folder / self._layers(version)[0].name).read_json(METADATA_FILE)

    def read(self, version: int | None = None) -> DataFrame:
        layers = self._layers(version)
        return self._living(self._newest(self._read(layers), layers))

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the rows matching ``keys``, whose columns must be a prefix of the table's key.

        Layers are sorted by key, so a lookup of a few keys skips most pages of a large table. Larger key sets are
        deduplicated before the join, so that only one row per key is shuffled.
        """
        layers = self._layers()
        if not layers:
            return self.read()
        rows = self._read(layers)
        key_values = [row[0] for row in keys.take(MAX_LISTED_KEYS + 1)]
        if len(key_values) <= MAX_LISTED_KEYS:
            rows, keys = rows.where(
                F.col(self.key[0]).isin(set(key_values))
            ), F.broadcast(keys)
        else:
            keys = keys.distinct()
        return self._living(
            self._newest(rows.join(keys, keys.columns, "left_semi"), layers)
        )

    def unmerged(self) -> DataFrame:
        """Return the current rows along with some stale ones. Unlike ``read``, this lets any filter be pushed down."""
        return self._read(self._layers()).drop("layer")

    def changes(self) -> DataFrame:
        """Return the change log: the rows of every upsert still in storage, tagged with its ``version``."""
        tables = self, self._superseded()
        table_by_layer = {
            layer: table for table in tables for layer in table._all_layers()
        }
        upserts = {layer.version: layer for layer in sorted(table_by_layer)}.values()
        rows = DataFrame.union(
            *(
                table._read(
                    [layer for layer in upserts if table_by_layer[layer] is table]
                )
                for table in tables
            )
        )
        return rows.withColumn(
            "version", F.substring_index("layer", "-", 1).cast("bigint")
        ).drop("layer")

    def _superseded(self) -> KeyedTable:
        return replace(self, folder=self.folder / SUPERSEDED_MARKER / "layers")

    def _retire_before(self, version: int) -> None:
        for layer in {
            candidate
            for candidate in self._all_layers()
            if candidate.version <= version
        } - set(self._layers(version)):
            (self.folder / layer.name).move_to(self._superseded().folder / layer.name)

    def _all_layers(self) -> list[UpsertLayer]:
        return [
            UpsertLayer(*map(int, name.removeprefix("layer=").split("-")))
            for name in self.folder.names()
        ]

    def _layers(self, version: int | None = None) -> list[UpsertLayer]:
        """Return the minimal set of layers that make up ``version``, newest first."""
        selected: list[UpsertLayer] = []
        for layer in sorted(
            self._all_layers(), key=lambda layer: (-layer.version, layer.first)
        ):
            if (
                layer.version < selected[-1].first
                if selected
                else version is None or layer.version <= version
            ):
                selected.append(layer)
        return selected

    def _merge(
        self, layers: list[UpsertLayer], metadata: Mapping[str, Any] | None
    ) -> None:
        sizes = [(self.folder / layer.name).size() for layer in layers]
        merge_count = self.max_layers // 2 + 1
        while merge_count < len(layers) and sizes[merge_count] <= sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        rows = self._newest(
            self._read(layers[:merge_count]).repartitionByRange(*self.key), layers
        )
        # Tombstones must be retained while an older layer may still hold a live row for the same key.
        rows = self._living(rows) if merge_count == len(layers) else rows
        self._write(
            rows,
            UpsertLayer(layers[0].version, layers[merge_count - 1].first),
            metadata,
        )

    def _write(
        self, rows: DataFrame, layer: UpsertLayer, metadata: Mapping[str, Any] | None
    ) -> None:
        with (self.folder / layer.name).staged() as staging:
            rows.sortWithinPartitions(*self.key).write.parquet(staging.path)
            staging.write_json(METADATA_FILE, metadata or {})

    def _read(self, layers: list[UpsertLayer]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, layer string"
        if not layers:
            return create_empty_df(spark, schema)
        paths = [(self.folder / layer.name).path for layer in layers]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _newest(self, rows: DataFrame, layers: list[UpsertLayer]) -> DataFrame:
        if len(layers) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("layer"))
            )
            rows = rows.withColumn("_place", row_number).where(F.col("_place") == 1)
        return rows.drop("layer", "_place")

    def _living(self, rows: DataFrame) -> DataFrame:
        return rows if self.alive is None else rows.where(self.alive)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one from ``createDataFrame``."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
