"""DuckDB reference queries for the jobs in ``lifecycle``, using the default cutover."""

from gaugeline.plans.lifecycle import MAINTENANCE_WINDOW
from gaugeline.plans.shared_sql import (
    AVERAGED_LOG_CTES,
    AVERAGED_MESSAGE_CTES,
    FILTERED_LOG_CTES,
    IS_RETIRED,
    LAST_RESULTS_CTE,
    LAST_UPDATES_CTE,
    LOG_CTES,
    MESSAGE_CTES,
    RESULT_SELECT_LIST,
    averaged,
    build_filter_ctes,
    build_query,
)

_IS_AFTER_CUTOVER = f"(arrival >= TIMESTAMP '{MAINTENANCE_WINDOW}')"
_IS_CLEANED = f"({_IS_AFTER_CUTOVER} AND {IS_RETIRED})"
_SELECT_WITH_RUN_NO = f"SELECT {RESULT_SELECT_LIST}, if({_IS_AFTER_CUTOVER}, 2, 1) AS run_no FROM averaged"

SENSOR_STREAM_JOB = build_query(
    AVERAGED_MESSAGE_CTES, f"SELECT {RESULT_SELECT_LIST} FROM averaged"
)

SENSOR_STREAM_RESTART = build_query(AVERAGED_MESSAGE_CTES, _SELECT_WITH_RUN_NO)

STREAM_JOB_LOG = build_query(
    MESSAGE_CTES,
    """
    SELECT queue, seq, arrival, if(reason IS NULL, 'INFO', 'WARN') AS level,
        if(reason IS NULL, sensor_id, NULL) AS sensor_id,
        CASE WHEN reason IS NULL THEN concat('Sensor ', sensor_name, ' set to enabled = ', enabled)
            WHEN queue = 'readings' THEN 'Error parsing RawSensorReading'
            ELSE concat('Error parsing Sensor (', payload, ')') END AS message
    FROM inspected WHERE queue = 'sensors' OR reason IS NOT NULL""",
)

COMPACT_OUTPUT = build_query(
    AVERAGED_MESSAGE_CTES,
    f"""
    SELECT {RESULT_SELECT_LIST}, arrival::DATE AS arrival_day,
        CASE WHEN arrival::DATE < (SELECT max(arrival)::DATE FROM averaged WHERE NOT {_IS_AFTER_CUTOVER}) THEN 1
            WHEN arrival::DATE < (SELECT max(arrival)::DATE FROM averaged) THEN 2 END AS pass_no
    FROM averaged""",
)

CHECKPOINT_CHANGE_FEED = build_query(
    AVERAGED_LOG_CTES,
    """
    touches AS (
        SELECT 0 AS kind, * FROM updates
        UNION ALL BY NAME SELECT kind, seq, arrival, sensor_id, sensor_name, enabled, unit, average FROM averaged
    )""",
    """
    SELECT arrival::DATE AS arrival_day, sensor_id, sensor_name, enabled, unit,
        last_value(average IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY arrival, kind, seq) AS average
    FROM touches
    QUALIFY row_number() OVER (PARTITION BY sensor_id, arrival::DATE ORDER BY arrival DESC, kind DESC, seq DESC) = 1""",
)

TAKE_SAVEPOINT = build_query(
    AVERAGED_MESSAGE_CTES,
    LAST_UPDATES_CTE,
    LAST_RESULTS_CTE,
    """
    SELECT unnest(['filter_config', 'averager_config']) AS kind, sensor_id, sensor_name, enabled, unit FROM last_updates
    UNION ALL BY NAME SELECT 'average' AS kind, sensor_id, average FROM last_results""",
)

STATE_CHANGES_SINCE_SAVEPOINT = build_query(
    AVERAGED_LOG_CTES,
    f"""
    writes AS (
        SELECT unnest(['filter_config', 'averager_config']) AS kind, * FROM updates
        UNION ALL BY NAME SELECT 'average' AS kind, sensor_id, arrival, seq, average FROM averaged
    ),
    states AS (
        SELECT kind, sensor_id, last(content ORDER BY arrival, seq) FILTER (NOT {_IS_AFTER_CUTOVER}) AS saved,
            last(content ORDER BY arrival, seq) AS present
        FROM (SELECT *, (sensor_name, enabled, unit, average) AS content FROM writes) GROUP BY kind, sensor_id
    )""",
    """
    SELECT kind, sensor_id, if(saved IS NULL, 'added', 'changed') AS difference
    FROM states WHERE saved IS DISTINCT FROM present""",
)

# Seed each sensor's running average by prepending its saved average as the first value.
RESUME_FROM_SAVEPOINT = build_query(
    FILTERED_LOG_CTES,
    """
    newest AS (SELECT savepoint_id FROM savepoints ORDER BY taken_at DESC, savepoint_id DESC LIMIT 1),
    copies AS (SELECT DISTINCT * FROM saved_sensors SEMI JOIN newest USING (savepoint_id)),
    passed AS (
        SELECT seq, arrival, sensor_id, timestamp_ms, raw_value, unit, sensor_name FROM accepted
        UNION ALL
        SELECT seq, arrival, e.sensor_id, timestamp_ms, raw_value, v.sensor.unit, v.sensor.name
        FROM enriched e
        JOIN copies f ON f.sensor_id = e.sensor_id AND f.operator_uid = 'reading-filter' AND f.sensor.enabled
        JOIN copies v ON v.sensor_id = e.sensor_id AND v.operator_uid = 'reading-averager'
        WHERE update_seq IS NULL
    ),
    seeded AS MATERIALIZED (
        SELECT * RENAME (seq AS reading_seq), row_number() OVER () AS seq FROM (
            SELECT * FROM passed UNION ALL BY NAME
            SELECT sensor_id, average AS raw_value FROM saved_averages SEMI JOIN newest USING (savepoint_id)
        )
    )""",
    averaged("seeded", order="arrival NULLS FIRST, reading_seq"),
    """
    SELECT reading_seq AS seq, sensor_id, timestamp_ms, average, unit, sensor_name
    FROM averaged WHERE reading_seq IS NOT NULL""",
)

RESUME_AFTER_GC = build_query(
    LOG_CTES,
    build_filter_ctes(era=_IS_CLEANED),
    averaged(key="sensor_id, era"),
    _SELECT_WITH_RUN_NO,
)

RESUME_AFTER_GC_DROP_CONFIG = build_query(
    MESSAGE_CTES,
    build_filter_ctes(era=_IS_AFTER_CUTOVER),
    averaged(key=f"sensor_id, {_IS_CLEANED}"),
    _SELECT_WITH_RUN_NO,
)

ROLLBACK_AFTER_GC = build_query(
    AVERAGED_LOG_CTES,
    f"""
    SELECT seq, sensor_id, average,
        {_IS_CLEANED} AND update_seq IN (SELECT seq FROM updates WHERE NOT {_IS_AFTER_CUTOVER}) AS restored
    FROM averaged""",
)

RESUME_RESCALED = build_query(
    AVERAGED_LOG_CTES,
    LAST_UPDATES_CTE,
    f"""
    averages AS (
        SELECT sensor_id, last(average ORDER BY arrival, seq) FILTER (NOT {_IS_AFTER_CUTOVER}) AS average_at_stop,
            last(average ORDER BY arrival, seq) AS average
        FROM averaged GROUP BY sensor_id
    )""",
    """
    SELECT sensor_id, sensor_name, enabled, unit, average_at_stop, average
    FROM last_updates LEFT JOIN averages USING (sensor_id)""",
)

RESUME_COMPOSITE_KEY = build_query(
    FILTERED_LOG_CTES,
    averaged(key="sensor_id, unit"),
    "SELECT seq, sensor_id, unit, average FROM averaged",
)

BACKFILL_THEN_STREAM = build_query(
    AVERAGED_LOG_CTES,
    f"SELECT {RESULT_SELECT_LIST}, if({_IS_AFTER_CUTOVER}, 'stream', 'batch') AS origin FROM averaged",
)
