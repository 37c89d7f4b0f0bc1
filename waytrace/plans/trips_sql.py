"""DuckDB SQL versions of the travel statistics jobs."""

from waytrace.plans.questions_sql import DOMINANT_MODE
from waytrace.plans.shared_sql import (
    ALTITUDE_RISES_CTE,
    TRIP_ENDPOINTS_CTE,
    cell,
    km,
    seconds,
    steps,
)

YEARLY_TOTALS = f"""
SELECT year(start_date_time)::INTEGER AS year, count(*) AS activity_count,
       count(DISTINCT user_id) AS n_users,
       coalesce(sum({seconds()} // 3600), 0)::BIGINT AS whole_hours,
       coalesce(sum({seconds()}), 0) / 3600 AS exact_hours
FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1
"""

DISTANCE_BY_USER_MODE_YEAR = f"""
SELECT user_id, mode AS transportation_mode, year, count(*) AS n_points,
       coalesce(sum({km("lat0", "lon0")}), 0) AS bridged_km,
       coalesce(sum({km("lat1", "lon1")}), 0) AS within_km
FROM (
    SELECT *, lag(latitude) OVER bridged AS lat0, lag(longitude) OVER bridged AS lon0,
           lag(latitude) OVER alone AS lat1, lag(longitude) OVER alone AS lon1
    FROM (
        SELECT p.*, user_id, lower(transportation_mode) AS mode,
               year(start_date_time)::INTEGER AS year
        FROM trackpoints p JOIN activities a ON a.id = activity_id
    )
    WHERE user_id IS NOT NULL AND mode IS NOT NULL AND year IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW bridged AS (
        PARTITION BY user_id, mode, year ORDER BY date_time NULLS FIRST, activity_id, id
    ), alone AS (PARTITION BY activity_id ORDER BY date_time NULLS FIRST, id)
)
GROUP BY 1, 2, 3
"""

_TRIPS_CTE = f"""{steps()}, trips AS (
    SELECT a.id AS activity_id, user_id, lower(transportation_mode) AS transportation_mode,
           start_date_time, {seconds()} AS duration_seconds, count(s.id) AS n_points,
           coalesce(sum(km), 0) AS distance_km,
           max(CASE WHEN secs > 0 THEN km * 3600 / secs END) AS max_kmh
    FROM activities a LEFT JOIN steps s ON s.activity_id = a.id GROUP BY 1, 2, 3, 4, 5
)"""

ACTIVITY_SUMMARY = f"""
WITH {_TRIPS_CTE}, {ALTITUDE_RISES_CTE}
SELECT activity_id, user_id, transportation_mode, n_points, distance_km, duration_seconds,
       CASE WHEN duration_seconds > 0 THEN distance_km * 3600 / duration_seconds END AS mean_kmh,
       max_kmh,
       (SELECT sum(rise) FROM rises r WHERE r.activity_id = t.activity_id)::BIGINT AS altitude_gain
FROM trips t
"""

USER_PROFILES = f"""
WITH {_TRIPS_CTE}, days AS (
    SELECT DISTINCT user_id, start_date_time::DATE AS day FROM trips
    WHERE start_date_time IS NOT NULL
), streaks AS (
    SELECT user_id, count(*) AS n
    FROM (
        SELECT user_id, day - (rank() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS streak
        FROM days
    )
    GROUP BY user_id, streak
)
SELECT id AS user_id,
       (SELECT count(*) FROM trips x WHERE x.user_id = id) AS n_activities,
       (SELECT count(*) FROM days x WHERE x.user_id = id) AS active_days,
       coalesce((SELECT max(n) FROM streaks x WHERE x.user_id = id), 0) AS longest_streak,
       coalesce((SELECT sum(distance_km) FROM trips x WHERE x.user_id = id), 0) AS distance_km,
       transportation_mode AS top_mode
FROM users LEFT JOIN ({DOMINANT_MODE}) m ON m.user_id = id
"""

MOBILITY_METRICS = f"""
WITH {TRIP_ENDPOINTS_CTE}, ends AS (
    SELECT user_id, ({cell("longitude")}, {cell("latitude")}) AS place,
           cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
    FROM trip_ends JOIN activities a ON a.id = activity_id WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS n_ends, count(DISTINCT place) AS n_cells,
       avg(-log2(part)) AS entropy_bits, 6371 * sqrt(avg(squared)) AS gyration_km
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, place) / count(*) OVER w AS part,
           pow(x - avg(x) OVER w, 2) + pow(y - avg(y) OVER w, 2) + pow(z - avg(z) OVER w, 2)
               AS squared
    FROM ends WINDOW w AS (PARTITION BY user_id)
)
GROUP BY user_id
"""

MONTHLY_MODE_SHARE = f"""
WITH {_TRIPS_CTE}
SELECT *, activity_count / sum(activity_count) OVER (PARTITION BY month) AS activity_share,
       distance_km / nullif(sum(distance_km) OVER (PARTITION BY month), 0) AS distance_share
FROM (
    SELECT date_trunc('month', start_date_time)::DATE AS month, transportation_mode,
           count(*) AS activity_count, sum(distance_km) AS distance_km
    FROM trips WHERE transportation_mode IS NOT NULL AND start_date_time IS NOT NULL GROUP BY 1, 2
)
"""

WEEKLY_RHYTHM = f"""
SELECT lower(transportation_mode) AS transportation_mode, isodow(clock)::INTEGER AS weekday,
       hour(clock)::INTEGER AS hour,
       sum({seconds("greatest(start_date_time, clock)", "least(end_date_time, clock_end)")})
           ::BIGINT AS recorded_seconds,
       count(DISTINCT id) AS n_activities
FROM (
    SELECT *, clock + to_hours(1) AS clock_end
    FROM activities,
         unnest(range(date_trunc('hour', start_date_time), end_date_time, to_hours(1))) hours(clock)
    WHERE start_date_time < end_date_time
)
GROUP BY 1, 2, 3
"""

MODE_TRANSFERS = f"""
SELECT from_mode, to_mode, count(*) AS n_transfers, count(DISTINCT user_id) AS n_users,
       avg(wait) AS mean_wait_seconds
FROM (
    SELECT user_id, lower(transportation_mode) AS from_mode,
           lower(lead(transportation_mode) OVER w) AS to_mode,
           {seconds("end_date_time", "lead(start_date_time) OVER w")} AS wait
    FROM activities WHERE user_id IS NOT NULL AND end_date_time >= start_date_time
    WINDOW w AS (PARTITION BY user_id ORDER BY start_date_time, id)
)
WHERE from_mode IS NOT NULL AND to_mode IS NOT NULL AND wait BETWEEN 0 AND 1800
GROUP BY 1, 2
"""

OVERLAPPING_ACTIVITIES = f"""
WITH spans AS (
    SELECT id, user_id, start_date_time AS s, end_date_time AS e FROM activities
    WHERE user_id IS NOT NULL AND start_date_time < end_date_time
), pieces AS (
    SELECT user_id, t AS s, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS e
    FROM (SELECT user_id, s AS t FROM spans UNION SELECT user_id, e FROM spans)
), covered AS (
    SELECT user_id, sum({seconds("s", "e")})::BIGINT AS covered_seconds FROM pieces p
    WHERE EXISTS (SELECT 1 FROM spans a WHERE a.user_id = p.user_id AND a.s <= p.s AND p.e <= a.e)
    GROUP BY user_id
), overlapped AS (
    SELECT a.id FROM spans a JOIN spans b
      ON a.user_id = b.user_id AND a.id <> b.id AND a.s < b.e AND b.s < a.e
)
SELECT user_id, count(*) AS n_activities,
       count(*) FILTER (id IN (SELECT id FROM overlapped)) AS n_overlapping,
       sum({seconds("s", "e")})::BIGINT AS summed_seconds, covered_seconds
FROM spans JOIN covered USING (user_id) GROUP BY user_id, covered_seconds
"""
