"""Batch jobs that process raw JSON messages and encode records for the queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import backfill
from gaugeline.operators import averages, codec, gate
from gaugeline.operators.codec import READING_FORMAT, SENSOR_FORMAT
from gaugeline.schemas import SETTINGS_COLUMNS
from gaugeline.session import new_work_folder
from gaugeline.sources.inputs import InputTables


def sensor_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job as a backfill over stored messages, writing JSON results partitioned by day."""
    work_dir = new_work_folder(spark, "batch-job")
    output = backfill.daily_messages_table(work_dir / "output")
    decoded = backfill.decode_queues(*InputTables(spark, data_dir).messages())
    backfill.publish_messages(
        decoded, output, backfill.quarantine_table(work_dir / "quarantine")
    )
    return codec.from_published(output.read())


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages from the reading queue into typed rows."""
    return READING_FORMAT.decode(
        InputTables(spark, data_dir).spread_out("reading_messages")
    )


def decode_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages from the sensor queue into typed updates, leaving their values unchanged."""
    return SENSOR_FORMAT.decode(
        InputTables(spark, data_dir).spread_out("sensor_messages")
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each message that fails to decode, with its raw payload and the failure reason."""
    table = backfill.quarantine_table(new_work_folder(spark, "quarantine"))
    table.replace(codec.quarantine(*InputTables(spark, data_dir).messages()))
    return table.read()


def recover_quarantined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings that failed to decode only because of an ISO timestamp or a quoted number."""
    return codec.repair_readings(
        InputTables(spark, data_dir).spread_out("reading_messages")
    )


def replay_recovered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results, then merge in corrections for the readings recovered from quarantine."""
    work_dir = new_work_folder(spark, "corrections")
    output = backfill.keyed_results_table(work_dir / "results")
    quarantine = backfill.quarantine_table(work_dir / "quarantine")
    decoded = backfill.decode_queues(*InputTables(spark, data_dir).messages())
    backfill.publish_keyed_results(decoded, output, quarantine)
    backfill.merge_recovered(decoded, output, quarantine)
    return output.read()


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in each queue's payloads."""
    readings, updates = InputTables(spark, data_dir).messages()
    return codec.profile_fields(readings, READING_FORMAT).unionByName(
        codec.profile_fields(updates, SENSOR_FORMAT)
    )


def message_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's reading messages by outcome: invalid, unannounced, disabled or published."""
    inputs = InputTables(spark, data_dir)
    decoded = backfill.decode_queues(*inputs.messages())
    return gate.daily_funnel(
        inputs.table("reading_messages"), decoded.readings, decoded.updates
    )


def encode_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each result as the JSON payload that consumers of the output queue expect."""
    results = averages.results(*InputTables(spark, data_dir).logs())
    return results.select(
        "seq", "sensor_id", "average", codec.result_payload().alias("payload")
    )


def encode_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each update as a sensor queue message, and return the payload with its round-tripped fields."""
    encoded = (
        InputTables(spark, data_dir)
        .updates()
        .select("seq", codec.sensor_payload().alias("payload"))
    )
    return SENSOR_FORMAT.inspect(encoded).select(
        "seq", "payload", "sensor_id", *SETTINGS_COLUMNS
    )
