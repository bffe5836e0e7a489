"""DuckDB reference queries for the jobs in ``streams`` that have exact results, using their default time limits."""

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

_ARRIVAL_WINDOW = "(PARTITION BY sensor_id ORDER BY arrival, seq)"

STREAM_GATE = build_query(
    FILTERED_LOG_CTES,
    """
    SELECT r.seq, r.sensor_id, r.timestamp_ms, r.raw_value,
        CASE WHEN e.seq IS NULL THEN 'invalid' WHEN e.enabled IS NULL THEN 'unannounced'
             WHEN e.enabled THEN 'accepted' ELSE 'disabled' END AS route
    FROM reading_log r LEFT JOIN enriched e ON e.seq = r.seq""",
)

STREAM_SENSOR_UPSERT = build_query(
    LOG_CTES,
    LAST_UPDATES_CTE,
    "SELECT sensor_id, sensor_name, enabled, unit, seq AS update_seq, arrival AS updated_at, updates FROM last_updates",
)

STREAM_AVERAGE_UPSERT = build_query(
    AVERAGED_LOG_CTES,
    LAST_RESULTS_CTE,
    "SELECT sensor_id, seq AS last_seq, timestamp_ms, average, unit, sensor_name FROM last_results",
)

STREAM_DROP_REDELIVERIES = build_query(
    LOG_CTES,
    """
    SELECT * FROM readings
    QUALIFY (lag(arrival) OVER (PARTITION BY sensor_id, timestamp_ms, raw_value ORDER BY arrival, seq)
             >= arrival - INTERVAL 1 HOUR) IS NOT TRUE""",
)

STREAM_HOLD_UNANNOUNCED = build_query(
    FILTERED_LOG_CTES,
    f"first_updates AS (SELECT * FROM updates QUALIFY row_number() OVER {_ARRIVAL_WINDOW} = 1)",
    """
    passed AS (
        SELECT seq, arrival, sensor_id, timestamp_ms, raw_value, unit, sensor_name, false AS held FROM accepted
        UNION ALL
        SELECT r.*, unit, sensor_name, true FROM readings r JOIN first_updates u USING (sensor_id)
        WHERE enabled AND r.arrival < u.arrival AND u.arrival <= r.arrival + INTERVAL 24 HOURS
    )""",
    averaged("passed"),
    f"SELECT {RESULT_SELECT_LIST}, held FROM averaged",
)

STREAM_AVERAGE_EXPIRY = build_query(
    FILTERED_LOG_CTES,
    f"""
    paused AS (
        SELECT *, (arrival <= lag(arrival) OVER {_ARRIVAL_WINDOW} + INTERVAL 12 HOURS) IS NOT TRUE AS fresh FROM accepted
    ),
    spells AS (SELECT *, count(*) FILTER (fresh) OVER {_ARRIVAL_WINDOW} AS spell FROM paused)""",
    averaged("spells", key="sensor_id, spell"),
    "SELECT seq, sensor_id, average, fresh FROM averaged",
)

STREAM_LIVE_GC = build_query(
    LOG_CTES,
    build_filter_ctes(
        era="(SELECT count(*) FROM retired_sensors l WHERE l.sensor_id = e.sensor_id AND listed_at <= arrival)"
    ),
    averaged(key="sensor_id, era"),
    f"SELECT {RESULT_SELECT_LIST} FROM averaged",
)

STREAM_SILENCE_ALERTS = build_query(
    FILTERED_LOG_CTES,
    f"""
    missed AS (
        SELECT sensor_id, seq AS last_seq, arrival + INTERVAL 12 HOURS AS alert_at FROM accepted
        QUALIFY (lead(arrival) OVER {_ARRIVAL_WINDOW} <= alert_at) IS NOT TRUE
    )""",
    """
    SELECT m.* FROM missed m JOIN updates u ON u.sensor_id = m.sensor_id AND u.arrival <= alert_at
    WHERE alert_at < (SELECT max(arrival) FROM events)
    GROUP BY ALL HAVING last(enabled ORDER BY arrival, seq)""",
)

STREAM_SPIKE_ALERTS = build_query(
    AVERAGED_LOG_CTES,
    f"""
    misses AS (
        SELECT *, lag(average) OVER {_ARRIVAL_WINDOW} AS previous_average, abs(raw_value - previous_average) AS miss,
            row_number() OVER {_ARRIVAL_WINDOW} - 1 AS earlier
        FROM averaged QUALIFY earlier > 0
    )""",
    averaged("misses", "spreads", value="miss", column="spread"),
    f"""
    SELECT seq, sensor_id, raw_value, previous_average, miss FROM spreads
    QUALIFY miss > 10 * lag(spread) OVER {_ARRIVAL_WINDOW} AND miss > 0.001 AND earlier >= 5""",
)

STREAM_HOURLY_WINDOWS = build_query(
    LOG_CTES,
    """
    timely AS MATERIALIZED (
        SELECT * FROM readings WHERE abs(timestamp_ms::HUGEINT * 1000 - epoch_us(arrival)) <= 600000000
    )""",
    """
    SELECT sensor_id, date_trunc('hour', epoch_ms(timestamp_ms)) AS hour_start, count(*) AS readings,
        min(raw_value) AS min_value, max(raw_value) AS max_value, avg(raw_value) AS mean_value
    FROM timely GROUP BY ALL""",
)
