"""Shared SQL fragments for the DuckDB reference queries, written for clarity rather than performance."""

LOG_CTES = """
readings AS (
    SELECT * FROM reading_log WHERE sensor_id IS NOT NULL AND timestamp_ms IS NOT NULL AND isfinite(raw_value)
),
updates AS (
    SELECT * FROM sensor_log
    WHERE sensor_id IS NOT NULL AND sensor_name IS NOT NULL AND enabled IS NOT NULL AND unit IS NOT NULL
)"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them explicitly outside string literals.
MESSAGE_CTES = r"""
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND NOT regexp_matches(
                  regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
              ELSE false END AS is_object
    FROM (SELECT 'readings' AS queue, * FROM reading_messages UNION ALL SELECT 'sensors', * FROM sensor_messages)
),
fields AS (
    SELECT queue, seq, arrival, member.key AS field, member.type, member.value ->> '$' AS text
    FROM messages, json_each(CASE WHEN is_object THEN payload END) AS member
    QUALIFY row_number() OVER (PARTITION BY queue, seq, member.key ORDER BY member.id DESC) = 1
),
typed AS (
    SELECT queue, seq,
        list(field) FILTER (type <> 'NULL') AS present,
        max(text) FILTER (field = 'id' AND type IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS sensor_id,
        max(text) FILTER (field = 'name' AND type IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS sensor_name,
        max(text) FILTER (field = 'unit' AND type IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS unit,
        max(text = 'true') FILTER (field = 'enabled' AND type = 'BOOLEAN') AS enabled,
        max(try_cast(text AS BIGINT)) FILTER (field = 'timestamp' AND type IN ('BIGINT', 'UBIGINT')) AS timestamp_ms,
        max(try_cast(text AS DOUBLE)) FILTER (
            field = 'value' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(text AS DOUBLE))
        ) AS raw_value,
        max(text) FILTER (field = 'timestamp' AND type = 'VARCHAR') AS timestamp_text,
        max(text) FILTER (field = 'value' AND type = 'VARCHAR') AS value_text
    FROM fields GROUP BY queue, seq
),
inspected AS (
    SELECT *, CASE
        WHEN payload IS NULL OR payload = '' THEN 'empty'
        WHEN NOT is_object THEN 'malformed'
        WHEN present IS NULL OR NOT list_has_all(present, CASE queue
            WHEN 'readings' THEN ['id', 'timestamp', 'value'] ELSE ['id', 'name', 'enabled', 'unit'] END)
            THEN 'missing_field'
        WHEN sensor_id IS NULL OR CASE queue
            WHEN 'readings' THEN timestamp_ms IS NULL OR raw_value IS NULL
            ELSE sensor_name IS NULL OR enabled IS NULL OR unit IS NULL END THEN 'bad_value'
        END AS reason
    FROM messages LEFT JOIN typed USING (queue, seq)
),
readings AS (
    SELECT seq, arrival, sensor_id, timestamp_ms, raw_value FROM inspected WHERE queue = 'readings' AND reason IS NULL
),
updates AS (
    SELECT seq, arrival, sensor_id, sensor_name, enabled, unit FROM inspected WHERE queue = 'sensors' AND reason IS NULL
)"""

RESULT_SELECT_LIST = "seq, sensor_id, timestamp_ms, average, unit, sensor_name"
IS_RETIRED = (
    "sensor_id IN (SELECT sensor_id FROM retired_sensors WHERE sensor_id IS NOT NULL)"
)


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def build_filter_ctes(readings: str = "readings", era: str = "0") -> str:
    """Build the ``enriched`` and ``accepted`` CTEs. An update applies only to readings with the same ``era`` value."""
    return f"""
events AS (
    SELECT *, {era} AS era
    FROM (SELECT *, 1 AS kind FROM {readings} UNION ALL BY NAME SELECT *, seq AS update_seq, 0 AS kind FROM updates) e
),
enriched AS (
    SELECT * REPLACE (
        last_value(update_seq IGNORE NULLS) OVER so_far AS update_seq,
        last_value(sensor_name IGNORE NULLS) OVER so_far AS sensor_name,
        last_value(enabled IGNORE NULLS) OVER so_far AS enabled,
        last_value(unit IGNORE NULLS) OVER so_far AS unit)
    FROM events
    WINDOW so_far AS (PARTITION BY sensor_id, era ORDER BY arrival, kind, seq ROWS UNBOUNDED PRECEDING)
    QUALIFY kind = 1
),
accepted AS (SELECT * FROM enriched WHERE enabled)"""


def averaged(
    source: str = "accepted",
    cte_name: str = "averaged",
    value: str = "raw_value",
    key: str = "sensor_id",
    order: str = "arrival, seq",
    column: str = "average",
) -> str:
    """Build a CTE that adds the recursively computed exponential moving average of ``value`` to ``source``."""
    return f"""
{cte_name}_steps AS MATERIALIZED (
    SELECT seq, {value} AS value, dense_rank() OVER (ORDER BY {key}) AS series,
           row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS step
    FROM {source}
),
{cte_name}_levels AS (
    SELECT seq, series, step, value AS level FROM {cte_name}_steps WHERE step = 1
    UNION ALL
    SELECT s.seq, s.series, s.step, (s.value + l.level) / 2
    FROM {cte_name}_levels l JOIN {cte_name}_steps s ON s.series = l.series AND s.step = l.step + 1
),
{cte_name} AS (SELECT {source}.*, level AS {column} FROM {source} JOIN {cte_name}_levels USING (seq))"""


FILTERED_LOG_CTES = f"{LOG_CTES},{build_filter_ctes()}"
AVERAGED_LOG_CTES = f"{FILTERED_LOG_CTES},{averaged()}"
AVERAGED_MESSAGE_CTES = f"{MESSAGE_CTES},{build_filter_ctes()},{averaged()}"

LAST_UPDATES_CTE = """
last_updates AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_id) AS updates FROM updates
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY arrival DESC, seq DESC) = 1
)"""

LAST_RESULTS_CTE = """
last_results AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_id) AS accepted FROM averaged
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY arrival DESC, seq DESC) = 1
)"""
