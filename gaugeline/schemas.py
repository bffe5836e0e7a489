"""Explicit schemas for all job inputs and outputs. Schema inference is never used."""

MESSAGE_SCHEMA = "seq bigint, arrival timestamp_ntz, payload string"
READING_SCHEMA = "seq bigint, arrival timestamp_ntz, sensor_id string, timestamp_ms bigint, raw_value double"
UPDATE_SCHEMA = "seq bigint, arrival timestamp_ntz, sensor_id string, sensor_name string, enabled boolean, unit string"
RESULT_SCHEMA = "seq bigint, sensor_id string, timestamp_ms bigint, average double, unit string, sensor_name string"
PUBLISHED_SCHEMA = "seq bigint, message struct<id: string, timestamp: bigint, value: double, unit: string, name: string>"

DENY_LIST_SCHEMA = "sensor_id string, listed_at timestamp_ntz"
RENAME_SCHEMA = "old_id string, new_id string, renamed_at timestamp_ntz"

SAVEPOINT_CATALOG_SCHEMA = "savepoint_id string, taken_at timestamp_ntz"
SAVED_AVERAGE_SCHEMA = "savepoint_id string, sensor_id string, average double"
SAVED_SENSOR_SCHEMA = (
    "savepoint_id string, operator_uid string, sensor_id string, "
    "sensor struct<id: string, name: string, enabled: boolean, unit: string>"
)

# A savepoint has one entry per (kind, sensor_id). Columns that don't apply to a kind are null.
ENTRY_SCHEMA = "kind string, sensor_id string, sensor_name string, enabled boolean, unit string, average double"
AVERAGE = "average"
FILTER_CONFIG = "filter_config"
AVERAGER_CONFIG = "averager_config"
ENTRY_KINDS = (AVERAGE, FILTER_CONFIG, AVERAGER_CONFIG)

# Event types, numbered in processing order for events with the same timestamp.
LISTING, UPDATE, READING = range(3)

SETTINGS_COLUMNS = ("sensor_name", "enabled", "unit")


def column_names(flat_schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return tuple(field.split()[0] for field in flat_schema.split(","))


READING_COLUMNS = column_names(READING_SCHEMA)
UPDATE_COLUMNS = column_names(UPDATE_SCHEMA)
RESULT_COLUMNS = column_names(RESULT_SCHEMA)
ENTRY_COLUMNS = column_names(ENTRY_SCHEMA)
