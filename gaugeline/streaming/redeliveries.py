"""Streaming deduplication of readings redelivered by a queue.

Spark's ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary duplicate within a
micro-batch, and measures state expiry from the first occurrence instead of the latest.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from gaugeline.functions.clock import floor_div, to_micros
from gaugeline.operators.gate import is_reading
from gaugeline.schemas import READING_SCHEMA
from gaugeline.streaming.events import arrived
from gaugeline.streaming.processor import StepResult, Processor, StepInput


@dataclass
class RedeliveryFilter(Processor):
    """Drops a reading if an identical one, whether emitted or dropped, arrived at most ``memory`` (the TTL) earlier."""

    memory: timedelta

    name = "redelivery-filter"
    output_schema = READING_SCHEMA
    state_schema = "sensor_id string, timestamp_ms bigint, raw_value double, due bigint"
    key = ("sensor_id", "timestamp_ms", "raw_value")

    def advance(self, step: StepInput) -> StepResult:
        # Within a TTL-sized time bucket, only the first occurrence can be emitted and only the last sets the
        # expiry. Partial aggregation therefore reduces even a large burst to a few rows before the shuffle.
        ttl_us = to_micros(self.memory)
        readings_df = step.events.where(is_reading())
        buckets_df = (
            readings_df.groupBy(*self.key, floor_div(arrived(), max(1, ttl_us)))
            .agg(
                F.min(F.struct("arrival", "seq", "raw_value")).alias("first"),
                F.max(arrived() + ttl_us).alias("due"),
            )
            .select("sensor_id", "timestamp_ms", "first.*", "due")
        )
        # Only readings that arrive by the latest stored expiry can be duplicates of a row in the state.
        max_expiry = step.state.unmerged().agg(F.max("due")).first()[0]
        state_df = step.state.rows_of(
            readings_df.where(arrived() <= F.lit(max_expiry)).select(*self.key)
        )
        key_window = Window.partitionBy(*self.key).orderBy("arrival")
        # A reading that expires within this step is stored only if it must overwrite an unexpired state row.
        is_unexpired = (
            F.max("due").over(key_window.rowsBetween(Window.unboundedPreceding, 0))
            >= step.now
        )
        should_store = F.lead("due").over(key_window).isNull() & is_unexpired
        df = step.cached(
            buckets_df.unionByName(state_df, allowMissingColumns=True)
            .withColumns(
                {"was_due": F.lag("due").over(key_window), "to_store": should_store}
            )
            .where(F.col("seq").isNotNull())
        )
        return StepResult(
            df.where(F.col("was_due").isNull() | (F.col("was_due") < arrived())),
            df.where("to_store"),
        )

    def is_alive(self, now: int) -> Column:
        return F.col("due") >= now
