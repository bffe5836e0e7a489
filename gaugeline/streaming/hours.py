"""Hourly per-sensor aggregates that keep state only for open windows.

A streaming aggregation writes every group to the state store and later evicts it. Sensors report about once an
hour, so that costs a round trip per reading, even though most windows in a backlog close in the batch that opens them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import HOUR, floor_div, from_epoch_micros, to_micros
from gaugeline.sources.folder import Folder
from gaugeline.sources.tables import KeyedTable

HOURLY_AGGREGATE_SCHEMA = "hour bigint, sensor_id string, readings bigint, min_value double, max_value double, total double"
HOURLY_KEY = ("hour", "sensor_id")
NO_HOUR = -(2**63)


class HourRange(NamedTuple):
    """The ``first`` open hour and the ``last`` hour with a reading, in hours since the epoch."""

    first: int = NO_HOUR
    last: int = NO_HOUR


@dataclass(frozen=True)
class HourlyWindowState:
    """Partial aggregates (``HOURLY_AGGREGATE_SCHEMA``) for open hourly windows, versioned by micro-batch ID."""

    folder: Folder

    def read(self, batch_id: int) -> DataFrame:
        return self._table(self._span(batch_id)).read(batch_id)

    def advance(
        self,
        readings: DataFrame,
        batch_id: int,
        lateness: timedelta,
        publish: Callable[[DataFrame, DataFrame], object],
    ) -> None:
        """Aggregate a micro-batch idempotently, windowing readings by ``time`` in epoch microseconds.

        ``publish`` receives the updated summaries and the readings whose time is null or whose window is closed.
        A window closes after a batch once the maximum time seen is at least ``lateness`` past the window's end.
        """
        if self._table().last_version() >= batch_id:
            return
        old_range = new_range = self._span(batch_id - 1)
        if (max_time := readings.agg(F.max("time")).first()[0]) is not None:
            first_hour = (max_time - to_micros(lateness)) // to_micros(HOUR)
            last_hour = max_time // to_micros(HOUR)
            new_range = HourRange(
                max(old_range.first, first_hour), max(old_range.last, last_hour)
            )

        hour = F.col("hour")
        readings = readings.withColumn(
            "hour", floor_div(F.col("time"), to_micros(HOUR))
        )
        value_columns = (
            F.col("raw_value").alias(name)
            for name in ("min_value", "max_value", "total")
        )
        batch_partials = readings.where(hour >= old_range.first).select(
            *HOURLY_KEY, F.lit(1).alias("readings"), *value_columns
        )
        partials = batch_partials.unionByName(
            self._table(old_range).rows_of(
                batch_partials.where(hour <= old_range.last).select(*HOURLY_KEY)
            )
        )

        summaries = _merge_partial_aggregates(partials).withColumns(
            {
                "hour_start": from_epoch_micros(hour * to_micros(HOUR)),
                "mean_value": F.col("total") / F.col("readings"),
            }
        )
        publish(summaries, readings.where(hour.isNull() | (hour < old_range.first)))
        self._table(new_range).upsert(
            _merge_partial_aggregates(partials.where(hour >= new_range.first)),
            batch_id,
            new_range._asdict(),
        )

    def _table(self, hour_range: HourRange = HourRange()) -> KeyedTable:
        return KeyedTable(
            self.folder,
            HOURLY_AGGREGATE_SCHEMA,
            HOURLY_KEY,
            alive=F.col("hour") >= hour_range.first,
        )

    def _span(self, batch_id: int) -> HourRange:
        return (
            HourRange(**self._table().notes(batch_id)) if batch_id >= 0 else HourRange()
        )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*HOURLY_KEY).agg(
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
    )
