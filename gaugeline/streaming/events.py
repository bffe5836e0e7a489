"""Combine readings, updates and deny-list entries into a single event stream."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.functions.clock import epoch_micros
from gaugeline.functions.validity import all_not_null, is_valid_reading, is_valid_update
from gaugeline.operators.gate import is_reading
from gaugeline.schemas import LISTING, READING, READING_SCHEMA, UPDATE

# Order matters: a checkpoint identifies its sources by position.
EVENT_KIND_BY_FEED = {"readings": READING, "updates": UPDATE, "listings": LISTING}
EVENT_SCHEMA = (
    f"kind int, {READING_SCHEMA}, sensor_name string, enabled boolean, unit string"
)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``feeds``, keyed as in ``EVENT_KIND_BY_FEED``, tagging each row with its ``kind``."""
    tagged_feeds = (
        feeds[name].withColumn("kind", F.lit(kind))
        for name, kind in EVENT_KIND_BY_FEED.items()
        if name in feeds
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_feeds
    )


def to_deny_list_events(deny_list: DataFrame) -> DataFrame:
    """Convert the deny list to an event log. Entries with the same timestamp have no defined order."""
    return deny_list.select(
        F.lit(0).cast("bigint").alias("seq"),
        F.col("listed_at").alias("arrival"),
        "sensor_id",
    )


def conform_to_schema(rows: DataFrame, schema: str, *extra_columns: str) -> DataFrame:
    """Select the columns in ``schema``, filling missing ones with nulls, followed by any ``extra_columns``."""
    existing_columns = set(rows.columns)
    field_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    columns = (
        name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in field_types.items()
    )
    return rows.selectExpr(
        *columns, *(name for name in extra_columns if name not in field_types)
    )


def is_update() -> Column:
    return F.col("kind") == UPDATE


def is_valid_event() -> Column:
    is_valid = F.when(is_reading(), is_valid_reading()).when(
        is_update(), is_valid_update()
    )
    return is_valid.otherwise(all_not_null("sensor_id", "arrival"))


def arrived() -> Column:
    """Return the arrival time in epoch microseconds, the unit used for deadlines and the job clock."""
    return epoch_micros(F.col("arrival"))
