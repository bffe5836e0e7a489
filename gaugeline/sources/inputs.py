"""Readers for the input tables, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.functions.validity import is_valid_reading, is_valid_update
from gaugeline.sources.sizes import estimate_input_bytes

MIN_SPLIT_BYTES = 4 * 2**20

TABLE_SCHEMAS = {
    "reading_messages": schemas.MESSAGE_SCHEMA,
    "sensor_messages": schemas.MESSAGE_SCHEMA,
    "reading_log": schemas.READING_SCHEMA,
    "sensor_log": schemas.UPDATE_SCHEMA,
    "savepoints": schemas.SAVEPOINT_CATALOG_SCHEMA,
    "saved_averages": schemas.SAVED_AVERAGE_SCHEMA,
    "saved_sensors": schemas.SAVED_SENSOR_SCHEMA,
    "retired_sensors": schemas.DENY_LIST_SCHEMA,
    "sensor_renames": schemas.RENAME_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Input tables stored in ``data_dir``, each as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table in place as a stream. Spark requires a glob pattern to stream a single file."""
        return self.spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{{{name}}}.parquet"
        )

    def readings(self) -> DataFrame:
        """Return the typed readings, excluding rows with null, NaN or infinite values."""
        return self.table("reading_log").where(is_valid_reading())

    def updates(self) -> DataFrame:
        """Return the typed sensor updates, excluding rows with null values."""
        return self.table("sensor_log").where(is_valid_update())

    def logs(self) -> tuple[DataFrame, DataFrame]:
        """Return the valid readings and valid updates."""
        return self.readings(), self.updates()

    def messages(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw messages from the reading and sensor queues, partitioned for parallel parsing."""
        return self.spread_out("reading_messages"), self.spread_out("sensor_messages")

    def spread_out(self, name: str) -> DataFrame:
        return spread_out(self.table(name), "seq")

    def deny_list(self) -> DataFrame:
        return self.table("retired_sensors")


def spread_out(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` across all cores, but only if its input files are too small for one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if estimate_input_bytes(df) < parallelism * MIN_SPLIT_BYTES
        else df
    )
