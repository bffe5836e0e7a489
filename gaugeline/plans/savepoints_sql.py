"""DuckDB reference queries for the jobs in ``savepoints``."""

from gaugeline.plans.shared_sql import (
    FILTERED_LOG_CTES,
    IS_RETIRED,
    LAST_UPDATES_CTE,
    LOG_CTES,
    build_query,
)

_SAVEPOINT_CTES = """
saved AS (
    SELECT DISTINCT savepoint_id,
        if(operator_uid = 'reading-filter', 'filter_config', 'averager_config') AS kind, sensor_id,
        sensor.name AS sensor_name, sensor.enabled AS enabled, sensor.unit AS unit, NULL::DOUBLE AS average
    FROM saved_sensors WHERE operator_uid IN ('reading-filter', 'reading-averager')
    UNION ALL
    SELECT savepoint_id, 'average', sensor_id, NULL, NULL, NULL, average FROM saved_averages
),
newest AS (SELECT savepoint_id FROM savepoints ORDER BY taken_at DESC, savepoint_id DESC LIMIT 1),
entries AS (SELECT * EXCLUDE (savepoint_id) FROM saved SEMI JOIN newest USING (savepoint_id))"""

# Recursing backwards from the final id of each rename chain avoids cycles.
_RESOLVED_RENAME_CTES = """
links AS (
    SELECT old_id, new_id FROM sensor_renames WHERE old_id <> new_id AND renamed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY renamed_at DESC, new_id DESC) = 1
),
resolved AS (
    SELECT old_id, new_id AS final_id, 1::BIGINT AS hops FROM links WHERE new_id NOT IN (SELECT old_id FROM links)
    UNION ALL
    SELECT l.old_id, r.final_id, r.hops + 1 FROM links l JOIN resolved r ON r.old_id = l.new_id
)"""

STATE_GC_JOB = build_query(
    _SAVEPOINT_CTES,
    f"SELECT * FROM entries WHERE kind <> 'averager_config' AND NOT {IS_RETIRED}",
)

STATE_GC_CARRY_CONFIG = build_query(
    _SAVEPOINT_CTES, f"SELECT * FROM entries WHERE NOT {IS_RETIRED}"
)

GC_RECEIPT = build_query(
    _SAVEPOINT_CTES,
    f"""
    SELECT kind, sensor_id, 'removed' AS difference, {IS_RETIRED} AS retired,
        (SELECT min(listed_at) FROM retired_sensors r WHERE r.sensor_id = e.sensor_id) AS listed_since
    FROM entries e WHERE kind = 'averager_config' OR {IS_RETIRED}""",
)

GC_DRY_RUN = build_query(
    _SAVEPOINT_CTES,
    "kinds AS (SELECT savepoint_id, unnest(['average', 'filter_config', 'averager_config']) AS kind FROM savepoints)",
    f"""
    SELECT savepoint_id, kind, count(sensor_id) AS entries, count(sensor_id) FILTER ({IS_RETIRED}) AS retired,
        count(sensor_id) FILTER (kind <> 'averager_config' AND NOT {IS_RETIRED}) AS kept
    FROM kinds LEFT JOIN saved USING (savepoint_id, kind) GROUP BY savepoint_id, kind""",
)

GC_CANDIDATES = build_query(
    LOG_CTES,
    _SAVEPOINT_CTES,
    """
    saved_ids AS (
        SELECT sensor_id FROM saved_averages SEMI JOIN newest USING (savepoint_id)
        UNION SELECT sensor_id FROM saved_sensors SEMI JOIN newest USING (savepoint_id)
    ),
    holders AS (
        SELECT sensor_id,
            (SELECT max(arrival) FROM readings r WHERE r.sensor_id = h.sensor_id) AS last_reading,
            (SELECT max(arrival) FROM updates u WHERE u.sensor_id = h.sensor_id) AS last_update,
            sensor_id IN (SELECT sensor_id FROM saved_ids) AS in_savepoint
        FROM (SELECT sensor_id FROM saved_ids UNION SELECT sensor_id FROM updates) h
    )""",
    f"""
    SELECT * FROM holders WHERE NOT {IS_RETIRED}
        AND (last_reading IS NULL OR last_reading < (SELECT max(arrival) FROM readings) - INTERVAL 72 HOURS)""",
)

GC_LOST_READINGS = build_query(
    FILTERED_LOG_CTES,
    _SAVEPOINT_CTES,
    f"""
    exposed AS (
        SELECT sensor_id FROM entries WHERE kind = 'filter_config' AND enabled AND NOT {IS_RETIRED}
        INTERSECT SELECT sensor_id FROM entries WHERE kind = 'averager_config'
    )""",
    """
    SELECT sensor_id, count(*) AS lost, min(arrival) AS first_lost, max(arrival) AS last_lost,
        (SELECT min(arrival) FROM updates u WHERE u.sensor_id = e.sensor_id) AS announced_at
    FROM enriched e SEMI JOIN exposed USING (sensor_id) WHERE update_seq IS NULL GROUP BY sensor_id""",
)

RETIRED_STILL_ACTIVE = build_query(
    FILTERED_LOG_CTES,
    LAST_UPDATES_CTE,
    "listed AS (SELECT sensor_id, min(listed_at) AS listed_since FROM retired_sensors GROUP BY sensor_id)",
    """
    SELECT sensor_id, listed_since, count(*) AS accepted, max(a.arrival) AS last_accepted, u.enabled AS enabled_now
    FROM accepted a JOIN listed USING (sensor_id) JOIN last_updates u USING (sensor_id)
    WHERE listed_since IS NULL OR a.arrival >= listed_since GROUP BY ALL""",
)

PURGE_RETIRED_READINGS = (
    "SELECT * FROM reading_log ANTI JOIN retired_sensors USING (sensor_id)"
)

SAVEPOINT_AUDIT = build_query(
    _SAVEPOINT_CTES,
    """
    a AS (SELECT * FROM saved WHERE kind = 'average'),
    f AS (SELECT * FROM saved WHERE kind = 'filter_config'),
    v AS (SELECT * FROM saved WHERE kind = 'averager_config')""",
    """
    SELECT savepoint_id, sensor_id, 'average_not_finite' AS problem FROM a WHERE NOT isfinite(average)
    UNION SELECT savepoint_id, sensor_id, 'average_without_config'
        FROM a ANTI JOIN f USING (savepoint_id, sensor_id) ANTI JOIN v USING (savepoint_id, sensor_id)
    UNION SELECT savepoint_id, sensor_id, 'missing_in_averager' FROM f ANTI JOIN v USING (savepoint_id, sensor_id)
    UNION SELECT savepoint_id, sensor_id, 'missing_in_filter' FROM v ANTI JOIN f USING (savepoint_id, sensor_id)
    UNION SELECT savepoint_id, sensor_id, 'copies_differ' FROM f JOIN v USING (savepoint_id, sensor_id)
        WHERE f.sensor_name IS DISTINCT FROM v.sensor_name OR f.enabled IS DISTINCT FROM v.enabled
            OR f.unit IS DISTINCT FROM v.unit
    UNION SELECT savepoint_id, sensor_id, 'incomplete_config' FROM saved
        WHERE kind <> 'average' AND (sensor_name IS NULL OR enabled IS NULL OR unit IS NULL)""",
)

REPAIR_SAVEPOINT = build_query(
    _SAVEPOINT_CTES,
    """
    agreed AS (
        SELECT sensor_id, coalesce(v.sensor_name, f.sensor_name) AS sensor_name,
            coalesce(f.enabled, v.enabled) AS enabled, coalesce(v.unit, f.unit) AS unit
        FROM (SELECT * FROM entries WHERE kind = 'filter_config') f
        FULL JOIN (SELECT * FROM entries WHERE kind = 'averager_config') v USING (sensor_id)
    )""",
    """
    SELECT * FROM entries WHERE isfinite(average)
    UNION ALL BY NAME SELECT unnest(['filter_config', 'averager_config']) AS kind, * FROM agreed
    WHERE sensor_name IS NOT NULL AND enabled IS NOT NULL AND unit IS NOT NULL""",
)

SAVEPOINT_DIFF = build_query(
    _SAVEPOINT_CTES,
    """
    steps AS (
        SELECT savepoint_id, lag(savepoint_id) OVER (ORDER BY taken_at, savepoint_id) AS previous_id FROM savepoints
        QUALIFY previous_id IS NOT NULL
    ),
    later AS (SELECT steps.*, saved.* EXCLUDE (savepoint_id) FROM steps JOIN saved USING (savepoint_id)),
    earlier AS (
        SELECT steps.*, saved.* EXCLUDE (savepoint_id) FROM steps JOIN saved ON saved.savepoint_id = previous_id
    ),
    unequal AS (
        SELECT *, 'added' AS side FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
        UNION ALL SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
    )""",
    """
    SELECT savepoint_id, kind, sensor_id, previous_id, if(count(*) = 2, 'changed', min(side)) AS difference
    FROM unequal GROUP BY savepoint_id, kind, sensor_id, previous_id""",
)

MERGE_SAVEPOINTS = build_query(
    _SAVEPOINT_CTES,
    f"""
    SELECT kind, sensor_id, sensor_name, enabled, unit, average, savepoint_id AS from_savepoint,
        savepoint_id <> (SELECT savepoint_id FROM newest) AS restored
    FROM saved JOIN savepoints USING (savepoint_id) WHERE NOT {IS_RETIRED}
    QUALIFY row_number() OVER (PARTITION BY kind, sensor_id ORDER BY taken_at DESC, savepoint_id DESC) = 1""",
)

RESOLVE_RENAMED_IDS = build_query(
    _RESOLVED_RENAME_CTES,
    "SELECT old_id, final_id, hops, hops IS NULL AS circular FROM links LEFT JOIN resolved USING (old_id)",
)

MIGRATE_RENAMED_STATE = build_query(
    _SAVEPOINT_CTES,
    _RESOLVED_RENAME_CTES,
    """
    moved AS (
        SELECT coalesce(final_id, e.sensor_id) AS sensor_id, average, e.sensor_id AS source_id,
            coalesce(hops, 0) AS hops
        FROM entries e LEFT JOIN resolved ON old_id = e.sensor_id WHERE kind = 'average'
    )""",
    """
    SELECT *, count(*) OVER (PARTITION BY sensor_id) AS merged FROM moved
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY hops, source_id) = 1""",
)
