"""DuckDB reference queries for the inspection and repair jobs."""

from waytrace.operators.quality import TOP_SPEEDS
from waytrace.plans.shared_sql import FILES_CTE, LABELS_CTE, steps

USER_INVENTORY = """
SELECT user_id, count(DISTINCT a.id) AS n_activities, count(p.id) AS n_points,
       max(a.id) AS max_activity_id, max(p.id) AS max_point_id
FROM activities a FULL JOIN trackpoints p ON p.activity_id = a.id
GROUP BY user_id
"""

COMPACT_STORE = """
SELECT 'activities' AS table_name, id // 250000 AS key_range, count(*) AS n_rows
FROM activities GROUP BY ALL
UNION ALL SELECT 'trackpoints', activity_id // 250000, count(*) FROM trackpoints GROUP BY ALL
"""

REPLACE_REEXPORTED_TRACKS = f"""
WITH {FILES_CTE}, exported AS (
    SELECT user_id, source_file,
           list(row(latitude, longitude, altitude, date_time) ORDER BY line_no) AS new_points
    FROM data_lines WHERE reason IS NULL GROUP BY ALL
), held AS (
    SELECT activity_id AS id, min(id) AS first_id,
           list(row(latitude, longitude, altitude, date_time) ORDER BY trackpoints.id) AS old_points
    FROM trackpoints GROUP BY activity_id
), judged AS (
    SELECT a.*, f.start_date_time AS new_start, f.end_date_time AS new_end, first_id,
           coalesce(len(old_points), 0) AS n_old, len(new_points) AS n_new,
           CASE WHEN n_lines > 2500 OR broken OR new_start IS NULL OR new_end IS NULL
                    THEN 'rejected'
                WHEN new_points IS NOT DISTINCT FROM old_points THEN 'unchanged'
                ELSE 'replaced' END AS outcome,
           outcome = 'replaced' AS is_new
    FROM activities a JOIN files f USING (user_id, source_file)
    LEFT JOIN exported USING (user_id, source_file) LEFT JOIN held USING (id)
)
SELECT id AS activity_id, outcome, if(is_new, new_start, start_date_time) AS start_date_time,
       if(is_new, new_end, end_date_time) AS end_date_time, n_old AS n_points_before,
       if(is_new, n_new, n_old) AS n_points,
       if(is_new, (SELECT coalesce(max(id), 0) FROM trackpoints) + 1 - n_new
                  + sum(if(is_new, n_new, 0)) OVER (ORDER BY id),
          first_id)::BIGINT AS first_point_id
FROM judged
"""

_PRIMARY_KEY_CHECKS = [f"""
    SELECT '{table}' AS table_name, unnest(['null_key', 'duplicate_key']) AS rule,
           unnest([count(*) - count(id), count(id) - count(DISTINCT id)]) AS violations
    FROM {table}
    """ for table in ("users", "activities", "trackpoints")]
_FOREIGN_KEY_CHECKS = [
    f"""
    SELECT '{table}', 'null_reference', count(*) FROM {table} WHERE {column} IS NULL
    UNION ALL
    SELECT '{table}', 'orphan', count({column}) FROM {table} c
    WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})
    """
    for table, column, parent in (
        ("activities", "user_id", "users"),
        ("trackpoints", "activity_id", "activities"),
    )
]
AUDIT_KEYS = " UNION ALL ".join(_PRIMARY_KEY_CHECKS + _FOREIGN_KEY_CHECKS)

AUDIT_ACTIVITY_BOUNDS = """
WITH seen AS (
    SELECT a.id AS activity_id, start_date_time AS s, end_date_time AS e, count(p.id) AS n,
           first(date_time ORDER BY p.id) AS first_time, last(date_time ORDER BY p.id) AS last_time
    FROM activities a LEFT JOIN trackpoints p ON p.activity_id = a.id GROUP BY 1, 2, 3
)
SELECT activity_id, 'no_points' AS issue FROM seen WHERE n = 0
UNION ALL SELECT activity_id, 'too_many_points' FROM seen WHERE n > 2500
UNION ALL SELECT activity_id, 'null_bounds' FROM seen WHERE s IS NULL OR e IS NULL
UNION ALL SELECT activity_id, 'reversed' FROM seen WHERE e < s
UNION ALL SELECT activity_id, 'start_differs' FROM seen WHERE s <> first_time
UNION ALL SELECT activity_id, 'end_differs' FROM seen WHERE e <> last_time
"""

RECORDING_QUALITY = f"""
WITH {steps()}
SELECT user_id, count(*) AS n_points, count(*) - count(s.id) AS n_unusable,
       count(*) - count(*) FILTER (p.altitude > -777) AS n_without_altitude,
       count(*) FILTER (secs = 0) AS n_same_second, count(*) FILTER (secs < 0) AS n_back_in_time,
       count(*) FILTER (secs >= 360) AS n_gaps,
       count(*) FILTER (secs > 0 AND km * 3600 / secs > 300) AS n_jumps,
       avg(secs) FILTER (secs BETWEEN 1 AND 359) AS mean_step_seconds
FROM trackpoints p JOIN activities a ON a.id = p.activity_id LEFT JOIN steps s ON s.id = p.id
GROUP BY user_id
"""

MODE_PLAUSIBILITY = f"""
WITH {steps()}, limits(name, top_kmh) AS (VALUES {", ".join(map(str, TOP_SPEEDS.items()))})
SELECT a.id AS activity_id, user_id, lower(a.transportation_mode) AS transportation_mode, top_kmh,
       sum(secs * (km * 3600 / secs > top_kmh)::INTEGER) / sum(secs) AS share_too_fast,
       share_too_fast > 0.5 AS doubtful
FROM activities a LEFT JOIN steps ON a.id = activity_id AND secs BETWEEN 1 AND 359
LEFT JOIN limits ON name = lower(a.transportation_mode)
GROUP BY 1, 2, 3, 4
"""

PURGE_CASCADE = """
WITH gone AS (
    SELECT id, EXISTS (SELECT 1 FROM purge_requests WHERE activity_id = id) AS requested
    FROM activities
    WHERE id IN (SELECT activity_id FROM purge_requests)
       OR user_id IN (SELECT user_id FROM purge_requests)
)
SELECT 'users' AS table_name, id, 'requested' AS cause
FROM users WHERE id IN (SELECT user_id FROM purge_requests)
UNION ALL
SELECT 'activities', id::VARCHAR, CASE WHEN requested THEN 'requested' ELSE 'cascade' END FROM gone
UNION ALL
SELECT 'trackpoints', id::VARCHAR, 'cascade' FROM trackpoints
WHERE activity_id IN (SELECT id FROM gone UNION SELECT activity_id FROM purge_requests)
"""

REMOVE_RELOADED_ACTIVITIES = """
SELECT id AS activity_id,
       first_value(id) OVER (
           PARTITION BY user_id, source_file, start_date_time, end_date_time
           ORDER BY n_points DESC, id
       ) AS kept_id,
       n_points
FROM (
    SELECT *, (SELECT count(*) FROM trackpoints WHERE activity_id = a.id) AS n_points
    FROM activities a
    WHERE user_id IS NOT NULL AND source_file IS NOT NULL
      AND start_date_time IS NOT NULL AND end_date_time IS NOT NULL
)
QUALIFY id <> kept_id
"""

BACKFILL_MODES = f"""
WITH {LABELS_CTE}
SELECT id, coalesce(a.transportation_mode, l.transportation_mode) AS transportation_mode,
       a.transportation_mode IS NULL AND l.transportation_mode IS NOT NULL AS updated
FROM activities a LEFT JOIN exact_labels l USING (user_id, start_date_time, end_date_time)
"""
