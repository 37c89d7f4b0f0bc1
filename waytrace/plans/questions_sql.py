"""DuckDB SQL for the standard analyses."""

from waytrace.plans.shared_sql import ALTITUDE_RISES_CTE, km, seconds

TABLE_COUNTS = """
SELECT (SELECT count(*) FROM users) AS n_users,
       (SELECT count(*) FROM activities) AS n_activities,
       (SELECT count(*) FROM trackpoints) AS n_trackpoints
"""

MEAN_ACTIVITIES_PER_USER = f"""
SELECT ((20000 * n_activities + n_users) // nullif(2 * n_users, 0)) / 10000 AS mean_activities
FROM ({TABLE_COUNTS})
"""

MOST_ACTIVE_USERS = """
SELECT user_id, count(*) AS activity_count FROM activities
GROUP BY user_id ORDER BY activity_count DESC, user_id NULLS LAST LIMIT 20
"""

USERS_BY_MODE = (
    "SELECT DISTINCT user_id FROM activities WHERE lower(transportation_mode) = 'taxi'"
)

MODE_COUNTS = """
SELECT lower(transportation_mode) AS transportation_mode, count(*) AS activity_count
FROM activities WHERE transportation_mode IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

TOP_YEARS_BY_COUNT = """
SELECT year(start_date_time)::INTEGER AS year, count(*) AS activity_count FROM activities
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1
"""

TOP_YEARS_BY_HOURS = f"""
SELECT year(start_date_time)::INTEGER AS year, sum({seconds()} // 3600)::BIGINT AS total_hours
FROM activities GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1
"""

TOP_YEARS_BY_EXACT_HOURS = f"""
SELECT year(start_date_time)::INTEGER AS year, sum({seconds()}) / 3600 AS total_hours
FROM activities GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1
"""


def _build_path_distance_query(partition_key: str) -> str:
    return f"""
    SELECT coalesce(sum({km("lat0", "lon0")}), 0) AS distance_km
    FROM (
        SELECT latitude, longitude, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
        FROM trackpoints p JOIN activities a ON a.id = p.activity_id
        WHERE user_id = '112' AND lower(transportation_mode) = 'walk'
          AND year(start_date_time) = 2008 AND latitude IS NOT NULL AND longitude IS NOT NULL
        WINDOW w AS (PARTITION BY {partition_key} ORDER BY date_time NULLS FIRST, activity_id, p.id)
    )"""


PATH_DISTANCE = _build_path_distance_query("user_id")

PATH_DISTANCE_WITHIN_ACTIVITIES = _build_path_distance_query("activity_id")

ALTITUDE_GAIN = f"""
WITH {ALTITUDE_RISES_CTE}
SELECT user_id, sum(rise)::BIGINT AS altitude_gain
FROM rises JOIN activities ON id = activity_id
GROUP BY user_id ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 20
"""

ALTITUDE_GAIN_IN_METRES = f"""
SELECT user_id, altitude_gain * 0.3048::DOUBLE AS altitude_gain FROM ({ALTITUDE_GAIN})
"""

TIME_REVERSALS = f"""
SELECT user_id, count(*) AS reversal_count
FROM trackpoints p
JOIN trackpoints earlier ON earlier.id = p.id - 1
JOIN activities a ON a.id = p.activity_id
WHERE {seconds("p.date_time", "earlier.date_time")} >= 360
GROUP BY user_id
"""

ACTIVITIES_WITH_GAPS = f"""
SELECT user_id, count(DISTINCT activity_id) AS invalid_activities
FROM (
    SELECT activity_id, date_time, lag(date_time) OVER (PARTITION BY activity_id ORDER BY id) AS t0
    FROM trackpoints WHERE date_time IS NOT NULL
) JOIN activities ON id = activity_id
WHERE {seconds("t0", "date_time")} >= 360
GROUP BY user_id
"""

USERS_IN_BOX = """
SELECT DISTINCT user_id FROM activities
WHERE id IN (
    SELECT activity_id FROM trackpoints
    WHERE abs(latitude - 39.916::DOUBLE) < 0.005::DOUBLE
      AND abs(longitude - 116.397::DOUBLE) < 0.005::DOUBLE
)
"""

DOMINANT_MODE = """
SELECT user_id, first(mode ORDER BY n DESC, mode) AS transportation_mode
FROM (
    SELECT user_id, lower(transportation_mode) AS mode, count(*) AS n FROM activities
    WHERE transportation_mode IS NOT NULL GROUP BY 1, 2
)
GROUP BY user_id ORDER BY user_id NULLS FIRST
"""

ANALYSIS_REPORT = f"""
SELECT 'table_counts' AS analysis, unnest(['n_users', 'n_activities', 'n_trackpoints']) AS item,
       unnest([n_users, n_activities, n_trackpoints])::DOUBLE AS value,
       NULL::VARCHAR AS transportation_mode
FROM ({TABLE_COUNTS})
UNION ALL SELECT 'mean_activities_per_user', 'all', *, NULL FROM ({MEAN_ACTIVITIES_PER_USER})
UNION ALL SELECT 'most_active_users', *, NULL FROM ({MOST_ACTIVE_USERS})
UNION ALL SELECT 'users_by_mode', *, NULL, NULL FROM ({USERS_BY_MODE})
UNION ALL SELECT 'mode_counts', *, NULL FROM ({MODE_COUNTS})
UNION ALL SELECT 'top_years_by_count', year::VARCHAR, activity_count, NULL
FROM ({TOP_YEARS_BY_COUNT})
UNION ALL SELECT 'top_years_by_hours', year::VARCHAR, total_hours, NULL FROM ({TOP_YEARS_BY_HOURS})
UNION ALL SELECT 'path_distance', 'all', *, NULL FROM ({PATH_DISTANCE})
UNION ALL SELECT 'altitude_gain', *, NULL FROM ({ALTITUDE_GAIN})
UNION ALL SELECT 'time_reversals', *, NULL FROM ({TIME_REVERSALS})
UNION ALL SELECT 'users_in_box', *, NULL, NULL FROM ({USERS_IN_BOX})
UNION ALL SELECT 'dominant_mode', user_id, NULL, transportation_mode FROM ({DOMINANT_MODE})
"""
