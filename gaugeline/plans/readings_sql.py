"""DuckDB reference queries for the jobs in ``readings``."""

from gaugeline.plans.shared_sql import (
    AVERAGED_LOG_CTES,
    FILTERED_LOG_CTES,
    LAST_RESULTS_CTE,
    LAST_UPDATES_CTE,
    LOG_CTES,
    RESULT_SELECT_LIST,
    averaged,
    build_filter_ctes,
    build_query,
)

GATE_ENABLED = build_query(
    FILTERED_LOG_CTES,
    "SELECT seq, arrival, sensor_id, timestamp_ms, raw_value FROM accepted",
)

ENRICH_ASOF = build_query(
    FILTERED_LOG_CTES,
    """
    SELECT seq, sensor_id, timestamp_ms, raw_value, update_seq, sensor_name, enabled, unit
    FROM enriched WHERE update_seq IS NOT NULL""",
)

DROPPED_READINGS = build_query(
    FILTERED_LOG_CTES,
    """
    SELECT r.seq, r.arrival, r.sensor_id,
        CASE WHEN e.seq IS NULL THEN 'invalid'
             WHEN r.sensor_id NOT IN (SELECT sensor_id FROM updates) THEN 'never_announced'
             WHEN e.update_seq IS NULL THEN 'not_yet_announced' ELSE 'disabled' END AS reason,
        e.update_seq
    FROM reading_log r LEFT JOIN enriched e ON e.seq = r.seq WHERE e.enabled IS NOT TRUE""",
)

MERGED_REPLAY_LOG = build_query(
    LOG_CTES,
    """
    SELECT row_number() OVER (ORDER BY arrival, kind = 'reading', seq) AS replay_no, *
    FROM (SELECT 'reading' AS kind, seq, arrival, sensor_id FROM readings
          UNION ALL SELECT 'update', seq, arrival, sensor_id FROM updates)""",
)

RUNNING_AVERAGE = build_query(
    LOG_CTES, averaged("readings"), "SELECT seq, sensor_id, average FROM averaged"
)

AVERAGED_READINGS = build_query(
    AVERAGED_LOG_CTES, f"SELECT {RESULT_SELECT_LIST} FROM averaged"
)

EVENT_TIME_AVERAGE = build_query(
    AVERAGED_LOG_CTES,
    averaged(
        "averaged",
        "restated",
        order="timestamp_ms, arrival, seq",
        column="event_average",
    ),
    "SELECT seq, sensor_id, timestamp_ms, average AS arrival_average, event_average FROM restated",
)

DEDUPLICATED_AVERAGE = build_query(
    LOG_CTES,
    """
    first_deliveries AS (
        SELECT *, count(*) OVER (PARTITION BY sensor_id, timestamp_ms, raw_value) AS deliveries FROM readings
        QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp_ms, raw_value ORDER BY arrival, seq) = 1
    )""",
    build_filter_ctes("first_deliveries"),
    averaged(),
    "SELECT seq, sensor_id, timestamp_ms, average, deliveries FROM averaged",
)

CELSIUS_AVERAGE = build_query(
    FILTERED_LOG_CTES,
    """
    temperatures AS (
        SELECT *, CASE unit WHEN 'C' THEN raw_value WHEN 'F' THEN (raw_value - 32) / 1.8
                            ELSE raw_value - 273.15 END AS celsius
        FROM accepted WHERE unit IN ('C', 'F', 'K')
    )""",
    averaged("temperatures", value="celsius"),
    "SELECT seq, sensor_id, unit, celsius, average FROM averaged",
)

DAILY_SENSOR_ROLLUP = build_query(
    AVERAGED_LOG_CTES,
    """
    SELECT sensor_id, unit, arrival::DATE AS arrival_day, count(*) AS readings, min(raw_value) AS min_value,
        max(raw_value) AS max_value, avg(raw_value) AS mean_value,
        last(average ORDER BY arrival, seq) AS closing_average
    FROM averaged GROUP BY ALL""",
)

AVERAGE_STATE = build_query(
    AVERAGED_LOG_CTES,
    LAST_RESULTS_CTE,
    "SELECT sensor_id, average, accepted, seq AS last_seq, arrival AS last_arrival FROM last_results",
)

STATE_BY_DAY = build_query(
    AVERAGED_LOG_CTES,
    "days AS (SELECT DISTINCT arrival::DATE AS state_day FROM events)",
    """
    day_settings AS (
        SELECT state_day, sensor_id, sensor_name, enabled, unit FROM days JOIN updates ON arrival::DATE <= state_day
        QUALIFY row_number() OVER (PARTITION BY state_day, sensor_id ORDER BY arrival DESC, seq DESC) = 1
    ),
    day_averages AS (
        SELECT state_day, sensor_id, last(average ORDER BY arrival, seq) AS average
        FROM days JOIN averaged ON arrival::DATE <= state_day GROUP BY ALL
    )""",
    "SELECT * FROM day_settings LEFT JOIN day_averages USING (state_day, sensor_id)",
)

DAILY_STATE_MERGE = build_query(
    AVERAGED_LOG_CTES,
    LAST_UPDATES_CTE,
    LAST_RESULTS_CTE,
    """
    SELECT sensor_id, u.sensor_name, u.enabled, u.unit, r.average, coalesce(r.accepted, 0) AS accepted,
        greatest(u.arrival, r.arrival)::DATE AS touched_day
    FROM last_updates u LEFT JOIN last_results r USING (sensor_id)""",
)
