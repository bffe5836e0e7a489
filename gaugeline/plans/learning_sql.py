"""DuckDB reference query for the only job in ``learning`` with a uniquely defined result."""

from gaugeline.plans.shared_sql import LOG_CTES, build_query

FIT_AVERAGE_WEIGHT = build_query(
    LOG_CTES,
    """
    series AS (
        SELECT sensor_id, count(*) AS readings,
            list({level: raw_value, squares: 0::DOUBLE} ORDER BY arrival, seq) AS steps
        FROM readings GROUP BY sensor_id HAVING count(*) >= 3
    ),
    scores AS (
        SELECT sensor_id, readings, weight, sqrt(list_reduce(steps, lambda so_far, next: {
            level: so_far.level + weight * (next.level - so_far.level),
            squares: so_far.squares + (next.level - so_far.level) ** 2
        }).squares / (readings - 1)) AS rmse
        FROM (SELECT *, unnest(range(1, 11)) / 10 AS weight FROM series)
    ),
    near_best AS (
        SELECT *, max(rmse) FILTER (weight = 0.5) OVER (PARTITION BY sensor_id) AS rmse_half FROM scores
        QUALIFY rmse <= 1.000001 * min(rmse) OVER (PARTITION BY sensor_id)
    )""",
    "SELECT * FROM near_best QUALIFY weight = min(weight) OVER (PARTITION BY sensor_id)",
)
