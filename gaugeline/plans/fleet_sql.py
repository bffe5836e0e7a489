"""DuckDB reference queries for the non-approximate jobs in ``fleet``."""

from gaugeline.plans.shared_sql import (
    FILTERED_LOG_CTES,
    LAST_UPDATES_CTE,
    LOG_CTES,
    build_query,
)

_ARRIVAL_WINDOW = "(PARTITION BY sensor_id ORDER BY arrival, seq)"
_SETTINGS = "struct_pack(sensor_name, enabled, unit)"
_IS_CHANGE = f"{_SETTINGS} IS DISTINCT FROM lag({_SETTINGS}) OVER {_ARRIVAL_WINDOW}"
_NORMALIZED_ID = "translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SENSOR_STATE = build_query(
    LOG_CTES,
    LAST_UPDATES_CTE,
    "SELECT sensor_id, sensor_name, enabled, unit, seq AS update_seq, arrival AS updated_at FROM last_updates",
)

SENSOR_HISTORY = build_query(
    LOG_CTES,
    "last_of_instant AS (SELECT * FROM updates QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id, arrival))",
    f"changes AS (SELECT * FROM last_of_instant QUALIFY {_IS_CHANGE})",
    f"""
    SELECT sensor_id, row_number() OVER {_ARRIVAL_WINDOW} AS version_no, sensor_name, enabled, unit,
        arrival AS valid_from, lead(arrival) OVER {_ARRIVAL_WINDOW} AS valid_to
    FROM changes""",
)

SENSOR_UPTIME = build_query(
    LOG_CTES,
    f"""
    periods AS (
        SELECT *, enabled <> lag(enabled) OVER {_ARRIVAL_WINDOW} AS is_switch,
            epoch_us(coalesce(lead(arrival) OVER {_ARRIVAL_WINDOW}, max(arrival) OVER ())) - epoch_us(arrival) AS held_us
        FROM updates
    )""",
    """
    SELECT sensor_id, sum(if(enabled, held_us, 0))::BIGINT AS enabled_us,
        sum(if(enabled, 0, held_us))::BIGINT AS disabled_us, count(*) FILTER (is_switch) AS switches,
        last(enabled ORDER BY arrival, seq) AS enabled_now
    FROM periods GROUP BY sensor_id""",
)

ENABLED_SENSORS_HOURLY = build_query(
    LOG_CTES,
    "hours AS (SELECT date_trunc('hour', arrival) AS hour_start, count(*) AS updates FROM updates GROUP BY ALL)",
    """
    flags AS (
        SELECT hour_start, h.updates, sensor_id, last(enabled ORDER BY arrival, seq) AS enabled
        FROM hours h JOIN updates u ON arrival < hour_start + INTERVAL 1 HOUR GROUP BY ALL
    )""",
    """
    SELECT hour_start, updates, count(*) AS known_sensors, count(*) FILTER (enabled) AS enabled_sensors
    FROM flags GROUP BY ALL""",
)

CONFIG_RACE_READINGS = build_query(
    LOG_CTES,
    f"changes AS (SELECT * FROM updates QUALIFY {_IS_CHANGE})",
    """
    SELECT r.seq, sensor_id, c.seq AS update_seq, enabled, epoch_us(r.arrival) - epoch_us(c.arrival) AS offset_us
    FROM readings r JOIN changes c USING (sensor_id) WHERE abs(offset_us) <= 5000000
    QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY abs(offset_us), c.seq) = 1""",
)

UNANNOUNCED_SENSORS = build_query(
    LOG_CTES,
    f"""
    senders AS (
        SELECT sensor_id, count(*) AS readings, min(arrival) AS first_arrival, max(arrival) AS last_arrival
        FROM readings ANTI JOIN updates USING (sensor_id) GROUP BY sensor_id
    ),
    lookalikes AS (SELECT {_NORMALIZED_ID} AS loose_id, min(sensor_id) AS likely_id FROM updates GROUP BY ALL)""",
    f"SELECT senders.*, likely_id FROM senders LEFT JOIN lookalikes ON loose_id = {_NORMALIZED_ID}",
)

READING_DELAY_PROFILE = build_query(
    LOG_CTES,
    f"""
    delays AS (
        SELECT sensor_id, epoch_ms(date_trunc('millisecond', arrival)) - timestamp_ms AS delay,
            timestamp_ms < max(timestamp_ms) OVER {_ARRIVAL_WINDOW} AS is_out_of_order
        FROM readings
    )""",
    """
    SELECT sensor_id, count(*) AS readings, count(*) FILTER (is_out_of_order) AS out_of_order,
        count(*) FILTER (delay < 0) AS from_future, min(delay) AS min_delay_ms,
        list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms, max(delay) AS max_delay_ms
    FROM delays GROUP BY sensor_id""",
)

STUCK_SENSOR_RUNS = build_query(
    FILTERED_LOG_CTES,
    f"steps AS (SELECT *, raw_value IS DISTINCT FROM lag(raw_value) OVER {_ARRIVAL_WINDOW} AS opens_run FROM accepted)",
    f"runs AS (SELECT *, count(*) FILTER (opens_run) OVER {_ARRIVAL_WINDOW} AS run FROM steps)",
    """
    SELECT sensor_id, first(seq ORDER BY arrival, seq) AS first_seq, min(raw_value) AS raw_value,
        count(*) AS readings, min(arrival) AS first_arrival, max(arrival) AS last_arrival
    FROM runs GROUP BY sensor_id, run HAVING count(DISTINCT timestamp_ms) >= 5""",
)

SENSOR_NORMAL_RANGE = build_query(
    FILTERED_LOG_CTES,
    """
    clipping AS (
        SELECT sensor_id, unit, count(*) AS readings, 0 AS rounds, list(raw_value) AS remaining
        FROM accepted GROUP BY ALL
        UNION ALL
        SELECT sensor_id, unit, readings, rounds + 1,
            list_filter(remaining, lambda x: abs(x - mean) <= 3 * deviation) AS survivors
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation FROM clipping)
        WHERE list_min(remaining) < list_max(remaining)
            AND greatest(mean - list_min(remaining), list_max(remaining) - mean) > 3 * deviation
    )""",
    """
    SELECT sensor_id, unit, readings, len(remaining) AS kept, rounds, list_avg(remaining) AS mean_value,
        if(list_min(remaining) = list_max(remaining), 0, list_stddev_samp(remaining)) AS deviation
    FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id, unit)""",
)
