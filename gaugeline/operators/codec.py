"""Convert between JSON messages and typed rows. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import strict_json
from gaugeline.functions.fence import pushdown_barrier
from gaugeline.functions.strict_json import BOOLEAN, DOUBLE, LONG, TEXT, JsonType
from gaugeline.functions.validity import all_not_null
from gaugeline.schemas import READING_COLUMNS

QUARANTINE_SCHEMA = (
    "queue string, seq bigint, arrival timestamp_ntz, payload string, reason string"
)
KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}


class Field(NamedTuple):
    key: str
    column: str
    holds: JsonType


@dataclass(frozen=True)
class MessageFormat:
    """The required fields of one queue's messages. Any other keys are ignored."""

    queue: str
    fields: tuple[Field, ...]

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]

    def inspect(self, messages: DataFrame) -> DataFrame:
        """Parse and validate messages, adding the typed fields and a rejection ``reason`` (null if valid)."""
        plain = F.col("_plain")
        tokens = F.col("_tokens")
        payload = F.col("payload")
        typed_fields = [
            field.holds.read(strict_json.token(tokens, field.key)).alias(field.column)
            for field in self.fields
        ]
        reason = (
            F.when(payload.isNull() | (payload == ""), "empty")
            .when(tokens.isNull(), "malformed")
            .when(
                _any_null(strict_json.token(tokens, key) for key in self.keys),
                "missing_field",
            )
            .when(_any_null(typed_fields), "bad_value")
        )
        fast_path_fields = [
            plain[i].cast(field.holds.sql_type).alias(field.column)
            for i, field in enumerate(self.fields, 1)
        ]
        parse_result = F.when(
            strict_json.is_plain(plain),
            F.struct(*fast_path_fields, F.lit(None).alias("reason")),
        )
        parse_result = parse_result.otherwise(
            F.struct(*typed_fields, reason.alias("reason"))
        )
        parsed = self.with_tokens(messages).withColumn(
            "_outcome", pushdown_barrier(parse_result)
        )
        return parsed.select(*messages.columns, "_outcome.*")

    def sift(self, messages: DataFrame) -> DataFrame:
        """Run ``inspect`` and null out the payload of valid messages to reduce storage and shuffle size."""
        return self.inspect(messages).withColumn(
            "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
        )

    def plain_values(self) -> Column:
        return strict_json.plain_values(
            F.col("payload"), {field.key: field.holds for field in self.fields}
        )

    def with_tokens(self, messages: DataFrame) -> DataFrame:
        """Add the fast-path ``_plain`` values, plus ``_tokens`` for messages that need a full parse."""
        tokens = F.when(
            ~strict_json.is_plain(F.col("_plain")),
            strict_json.parse_field_tokens(F.col("payload"), self.keys),
        )
        return messages.withColumn("_plain", self.plain_values()).withColumn(
            "_tokens", tokens
        )

    def valid(self, parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("reason").isNull()).select(
            "seq", "arrival", *(f.column for f in self.fields)
        )

    def invalid(self, parsed: DataFrame) -> DataFrame:
        queue = F.lit(self.queue).alias("queue")
        return parsed.where(F.col("reason").isNotNull()).select(
            queue, "seq", "arrival", "payload", "reason"
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Return one typed row per valid message."""
        return self.valid(self.inspect(messages))

    def rejects(self, messages: DataFrame) -> DataFrame:
        """Return one ``QUARANTINE_SCHEMA`` row per invalid message."""
        return self.invalid(self.inspect(messages))


# Wire-format keys, in serialization order.
READING_FORMAT = MessageFormat(
    "readings",
    (
        Field("id", "sensor_id", TEXT),
        Field("timestamp", "timestamp_ms", LONG),
        Field("value", "raw_value", DOUBLE),
    ),
)
SENSOR_FORMAT = MessageFormat(
    "sensors",
    (
        Field("id", "sensor_id", TEXT),
        Field("name", "sensor_name", TEXT),
        Field("enabled", "enabled", BOOLEAN),
        Field("unit", "unit", TEXT),
    ),
)
RESULT_KEYS = {
    "id": "sensor_id",
    "timestamp": "timestamp_ms",
    "value": "average",
    "unit": "unit",
    "name": "sensor_name",
}


def quarantine(reading_messages: DataFrame, sensor_messages: DataFrame) -> DataFrame:
    """Return the invalid messages from both queues, with their raw payload and rejection reason."""
    return READING_FORMAT.rejects(reading_messages).unionByName(
        SENSOR_FORMAT.rejects(sensor_messages)
    )


def parse_mixed_messages(messages: DataFrame, is_reading: Column) -> DataFrame:
    """Parse messages from both queues in one pass with ``sift``. Each format parses only its own queue's payloads."""
    payload = F.col("payload")
    routed = messages.withColumns(
        {
            "payload": F.when(is_reading, payload),
            "_update": F.when(~is_reading, payload),
        }
    )
    aliases = {name: f"_reading_{name}" for name in ("payload", "sensor_id", "reason")}
    parsed = SENSOR_FORMAT.sift(
        READING_FORMAT.sift(routed).withColumnsRenamed(aliases | {"_update": "payload"})
    )
    merged_columns = {
        name: F.when(is_reading, F.col(alias)).otherwise(F.col(name))
        for name, alias in aliases.items()
    }
    return parsed.withColumns(merged_columns).drop(*aliases.values())


def sensor_payload() -> Column:
    """Serialize a settings row to a JSON payload for the sensor queue."""
    return F.to_json(
        F.struct(
            *(F.col(field.column).alias(field.key) for field in SENSOR_FORMAT.fields)
        )
    )


def result_message() -> Column:
    """Build the output message struct for a result row."""
    return F.struct(*(F.col(column).alias(key) for key, column in RESULT_KEYS.items()))


def result_payload() -> Column:
    return F.to_json(result_message(), KEEP_NULL_FIELDS)


def to_published(results: DataFrame) -> DataFrame:
    """Nest the output fields in a ``message`` struct. Other columns, such as ``seq``, stay at the top level."""
    return results.withColumn("message", result_message()).drop(*RESULT_KEYS.values())


def from_published(published: DataFrame) -> DataFrame:
    """Flatten the ``message`` struct into result columns. The inverse of ``to_published``."""
    fields = [
        F.col("message")[key].alias(column) for key, column in RESULT_KEYS.items()
    ]
    return published.select("seq", *fields, *published.drop("seq", "message").columns)


def repair_readings(messages: DataFrame) -> DataFrame:
    """Decode readings that are invalid only because of an ISO-8601 timestamp or a quoted value.

    ``repaired`` is ``timestamp``, ``value`` or ``both``. Messages that need no repair are excluded.
    """
    sensor_id, timestamp, value = (
        strict_json.token(F.col("_tokens"), key) for key in READING_FORMAT.keys
    )
    iso_timestamp_ms = strict_json.as_instant_millis(timestamp)
    quoted_value = strict_json.as_quoted_double(value)
    repaired = F.struct(
        strict_json.as_text(sensor_id).alias("sensor_id"),
        F.coalesce(iso_timestamp_ms, strict_json.as_long(timestamp)).alias(
            "timestamp_ms"
        ),
        F.coalesce(quoted_value, strict_json.as_finite_double(value)).alias(
            "raw_value"
        ),
        F.when(iso_timestamp_ms.isNotNull() & quoted_value.isNotNull(), "both")
        .when(iso_timestamp_ms.isNotNull(), "timestamp")
        .when(quoted_value.isNotNull(), "value")
        .alias("repaired"),
    )
    return (
        READING_FORMAT.with_tokens(messages)
        .withColumn(
            "_repaired",
            pushdown_barrier(F.when(F.col("_tokens").isNotNull(), repaired)),
        )
        .select("seq", "arrival", "_repaired.*")
        .where(all_not_null("repaired", *READING_COLUMNS))
    )


def profile_fields(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Count the observed top-level keys by JSON type to detect schema drift."""
    is_plain = F.col("is_plain")
    expected_fields = [
        F.struct(
            F.lit(field.key).alias("field"), F.lit(field.holds.name).alias("json_type")
        )
        for field in message_format.fields
    ]
    members = F.when(is_plain, F.array(*expected_fields)).otherwise(
        strict_json.deduplicate_members(F.col("parsed"))
    )
    return (
        messages.withColumn(
            "is_plain", strict_json.is_plain(message_format.plain_values())
        )
        .withColumn(
            "parsed", F.when(~is_plain, strict_json.parse_members(F.col("payload")))
        )
        .select("arrival", F.inline(members))
        .groupBy(F.lit(message_format.queue).alias("queue"), "field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .withColumn("expected", F.col("field").isin(message_format.keys))
    )


def _any_null(columns: Iterable[Column]) -> Column:
    return reduce(or_, (column.isNull() for column in columns))
