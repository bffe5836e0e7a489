"""DuckDB reference queries for the jobs in ``messages``."""

from gaugeline.plans.shared_sql import (
    AVERAGED_MESSAGE_CTES,
    MESSAGE_CTES,
    RESULT_SELECT_LIST,
    averaged,
    build_filter_ctes,
    build_query,
)

_REPAIRED_CTES = r"""
repairs AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
             THEN epoch_ms(try_cast(timestamp_text[:-2] AS TIMESTAMP)) END AS instant,
        CASE WHEN regexp_full_match(value_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             THEN try_cast(value_text AS DOUBLE) END AS unquoted
    FROM inspected WHERE queue = 'readings'
),
repaired AS (
    SELECT * FROM (
        SELECT seq, arrival, sensor_id, coalesce(instant, timestamp_ms) AS timestamp_ms,
            coalesce(unquoted, raw_value) AS raw_value,
            CASE WHEN unquoted IS NULL THEN 'timestamp' WHEN instant IS NULL THEN 'value' ELSE 'both' END AS repaired
        FROM repairs WHERE instant IS NOT NULL OR unquoted IS NOT NULL
    ) WHERE sensor_id IS NOT NULL AND timestamp_ms IS NOT NULL AND isfinite(raw_value)
)"""

SENSOR_BATCH_JOB = build_query(
    AVERAGED_MESSAGE_CTES,
    f"SELECT {RESULT_SELECT_LIST}, arrival::DATE AS arrival_day FROM averaged",
)

DECODE_READINGS = build_query(MESSAGE_CTES, "SELECT * FROM readings")

DECODE_SENSORS = build_query(MESSAGE_CTES, "SELECT * FROM updates")

QUARANTINE_MESSAGES = build_query(
    MESSAGE_CTES,
    "SELECT queue, seq, arrival, payload, reason FROM inspected WHERE reason IS NOT NULL",
)

RECOVER_QUARANTINED_READINGS = build_query(
    MESSAGE_CTES, _REPAIRED_CTES, "SELECT * FROM repaired"
)

REPLAY_RECOVERED_READINGS = build_query(
    MESSAGE_CTES,
    _REPAIRED_CTES,
    "all_readings AS (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM repaired)",
    build_filter_ctes("all_readings"),
    averaged(),
    f"SELECT {RESULT_SELECT_LIST}, repaired IS NOT NULL AS recovered FROM averaged",
)

PAYLOAD_FIELD_CENSUS = build_query(
    MESSAGE_CTES,
    """
    SELECT queue, field,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
             ELSE 'number' END AS json_type,
        count(*) AS messages, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
        CASE queue WHEN 'readings' THEN field IN ('id', 'timestamp', 'value')
                   ELSE field IN ('id', 'name', 'enabled', 'unit') END AS expected
    FROM fields GROUP BY ALL""",
)

MESSAGE_FUNNEL_DAILY = build_query(
    MESSAGE_CTES,
    build_filter_ctes(),
    """
    SELECT m.arrival::DATE AS arrival_day, count(*) AS received, count(*) FILTER (e.seq IS NULL) AS invalid,
        count(e.seq) FILTER (e.enabled IS NULL) AS unannounced, count(*) FILTER (NOT e.enabled) AS disabled,
        count(*) FILTER (e.enabled) AS published
    FROM reading_messages m LEFT JOIN enriched e ON e.seq = m.seq GROUP BY ALL""",
)
