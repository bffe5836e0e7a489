"""Batch versions of the main job: full backfills, corrections to published results, and daily incremental loads."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.clock import MICROSECOND, timestamp_ntz_lit
from gaugeline.operators import averages, state
from gaugeline.operators.codec import (
    QUARANTINE_SCHEMA,
    READING_FORMAT,
    SENSOR_FORMAT,
    repair_readings,
    to_published,
)
from gaugeline.operators.gate import events, is_reading
from gaugeline.operators.skew import skew_join_on_sensor
from gaugeline.schemas import (
    PUBLISHED_SCHEMA,
    READING_COLUMNS,
    RESULT_COLUMNS,
    RESULT_SCHEMA,
    UPDATE_COLUMNS,
)
from gaugeline.session import materialize, session_settings, new_work_folder
from gaugeline.sources.folder import Folder
from gaugeline.sources.savepoints import Savepoint, SavepointStore
from gaugeline.sources.tables import KeyedTable, OverwriteTable
from gaugeline.streaming.averagers import Averager
from gaugeline.streaming.events import EVENT_SCHEMA, conform_to_schema
from gaugeline.streaming.processor import StepInput
from gaugeline.streaming.query import SHUFFLE_PARTITIONS_SETTING
from gaugeline.streaming.steps import choose_shuffle_partitions


class DecodedMessages(NamedTuple):
    readings: DataFrame
    updates: DataFrame
    rejects: DataFrame


def decode_queues(
    reading_messages: DataFrame, sensor_messages: DataFrame
) -> DecodedMessages:
    """Parse both queues in a single pass and materialize the result for reuse."""
    parsed_readings, parsed_updates = (
        message_format.sift(messages).withColumn("queue", F.lit(message_format.queue))
        for message_format, messages in (
            (READING_FORMAT, reading_messages),
            (SENSOR_FORMAT, sensor_messages),
        )
    )
    decoded = materialize(
        parsed_readings.unionByName(parsed_updates, allowMissingColumns=True), "decoded"
    )
    readings, updates = (
        decoded.where(F.col("queue") == fmt.queue)
        for fmt in (READING_FORMAT, SENSOR_FORMAT)
    )
    rejects = READING_FORMAT.invalid(readings).unionByName(
        SENSOR_FORMAT.invalid(updates)
    )
    return DecodedMessages(
        READING_FORMAT.valid(readings), SENSOR_FORMAT.valid(updates), rejects
    )


def daily_messages_table(folder: Folder) -> OverwriteTable:
    """Return a JSON Lines table in the streaming job's output format, partitioned by arrival day."""
    return OverwriteTable(
        folder, f"{PUBLISHED_SCHEMA}, arrival_day date", "json", ["arrival_day"]
    )


def quarantine_table(folder: Folder) -> OverwriteTable:
    return OverwriteTable(folder, QUARANTINE_SCHEMA)


def keyed_results_table(folder: Folder) -> KeyedTable:
    return KeyedTable(folder, f"{RESULT_SCHEMA}, recovered boolean", ["seq"])


def publish_messages(
    decoded: DecodedMessages, output: OverwriteTable, quarantine: OverwriteTable
) -> None:
    """Overwrite ``daily_messages_table`` and the quarantine table with the main job's output."""
    quarantine.replace(decoded.rejects)
    results = averages.results(decoded.readings, decoded.updates, "arrival")
    output.replace(
        to_published(
            results.withColumn("arrival_day", F.to_date("arrival")).drop("arrival")
        )
    )


def publish_keyed_results(
    decoded: DecodedMessages, output: KeyedTable, quarantine: OverwriteTable
) -> None:
    """Run the initial load of ``keyed_results_table`` and the quarantine table."""
    quarantine.replace(decoded.rejects)
    output.upsert(
        averages.results(decoded.readings, decoded.updates).withColumn(
            "recovered", F.lit(False)
        ),
        0,
    )


def merge_recovered(
    decoded: DecodedMessages, output: KeyedTable, quarantine: OverwriteTable
) -> None:
    """Repair quarantined readings where possible and upsert the results into ``keyed_results_table``.

    Only affected sensors are recomputed, and only rows at or after a sensor's first repaired reading are rewritten.
    The rows depend only on the input, so the operation is idempotent.
    """
    repaired = repair_readings(
        quarantine.read().where(F.col("queue") == READING_FORMAT.queue)
    )
    repaired = materialize(
        repaired.select(*READING_COLUMNS, F.lit(True).alias("recovered")), "repaired"
    )
    affected_sensors = repaired.groupBy("sensor_id").agg(
        F.min("arrival").alias("first_repair")
    )

    all_readings = decoded.readings.withColumn("recovered", F.lit(False)).unionByName(
        repaired
    )
    readings = skew_join_on_sensor(all_readings, affected_sensors, "inner")
    recomputed = averages.results(
        readings,
        decoded.updates,
        "recovered",
        "arrival",
        "first_repair",
        like=all_readings,
    )
    changes = recomputed.where(F.col("arrival") >= F.col("first_repair")).select(
        *RESULT_COLUMNS, "recovered"
    )
    output.upsert(changes, output.last_version() + 1)


def bootstrap(
    readings: DataFrame,
    updates: DataFrame,
    cutover: datetime,
    output: OverwriteTable,
    store: SavepointStore,
) -> Savepoint:
    """Backfill results for events that arrived before ``cutover`` and write a savepoint for a stream to resume from."""
    history = conform_to_schema(
        events(readings, updates).where(F.col("arrival") < timestamp_ntz_lit(cutover)),
        EVENT_SCHEMA,
    )
    averager = Averager()
    empty_state = KeyedTable(
        new_work_folder(history.sparkSession, "no-state"),
        averager.state_schema,
        averager.key,
    )
    with session_settings(
        history.sparkSession,
        {
            SHUFFLE_PARTITIONS_SETTING: choose_shuffle_partitions(
                history, history.count()
            )
        },
    ):
        results, final_state = averager.advance(
            StepInput(history, empty_state, partial(materialize, purpose="history"))
        )
    output.replace(results.select(*RESULT_COLUMNS))
    position = {"last_arrival": (cutover - MICROSECOND).isoformat()}
    return store.write(averager.to_entries(final_state), "batch backfill", position)


def merge_pending_days(
    table: KeyedTable, readings: DataFrame, updates: DataFrame
) -> list[date]:
    """Merge each unprocessed day into a ``STATE_SCHEMA`` table, oldest first, and return the merged days.

    The logs are partitioned by day up front so that each daily merge reads only its own partition.
    """
    spark, day_col = table.folder.spark, F.col("day")
    pending = events(readings, updates).withColumn("day", F.to_date("arrival"))
    if table.last_version() > 0:
        pending = pending.where(day_col > F.lit(date.fromordinal(table.last_version())))
    staging = new_work_folder(spark, "logs-by-day")
    pending.write.partitionBy("day").parquet(staging.path)

    days = [date.fromisoformat(name.removeprefix("day=")) for name in staging.names()]
    for day in days:
        day_events = spark.read.schema(pending.drop("day").schema).parquet(
            (staging / f"day={day}").path
        )
        day_readings = day_events.where(is_reading())
        day_updates = day_events.where(~is_reading())
        state.merge_day(
            table,
            day,
            day_readings.select(*READING_COLUMNS),
            day_updates.select(*UPDATE_COLUMNS),
        )
    return days
