"""DuckDB SQL versions of the jobs that clean, transform and export tracks."""

from waytrace.plans.shared_sql import USABLE_POINTS_CTE, km, seconds, steps

_DISTINCT_SECONDS_CTE = f"""{USABLE_POINTS_CTE}, neighboured AS (
    SELECT *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0,
           lag(date_time) OVER w AS t0, lead(latitude) OVER w AS lat2,
           lead(longitude) OVER w AS lon2, lead(date_time) OVER w AS t2
    FROM (SELECT * FROM usable QUALIFY id = min(id) OVER (PARTITION BY activity_id, date_time))
    WINDOW w AS (PARTITION BY activity_id ORDER BY date_time)
)"""

_TIME_ORDERED_CTE = f"""{USABLE_POINTS_CTE}, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY date_time, id) AS n FROM usable
)"""

CLEAN_TRACKPOINTS = f"""
WITH {_DISTINCT_SECONDS_CTE}, spikes AS (
    SELECT id FROM neighboured
    WHERE {km("lat0", "lon0")} * 3600 / {seconds("t0", "date_time")} > 300
      AND {km("lat2", "lon2")} * 3600 / {seconds("date_time", "t2")} > 300
      AND {km("lat0", "lon0", "lat2", "lon2")} * 3600 / {seconds("t0", "t2")} <= 300
)
SELECT id, activity_id,
       CASE WHEN id NOT IN (SELECT id FROM usable) THEN 'unusable'
            WHEN id NOT IN (SELECT id FROM neighboured) THEN 'repeat'
            WHEN id IN (SELECT id FROM spikes) THEN 'spike'
            ELSE 'kept' END AS status
FROM trackpoints
"""

FILL_MISSING_ALTITUDES = """
WITH numbered AS (
    SELECT id, activity_id, CASE WHEN altitude > -777 THEN altitude::BIGINT END AS known,
           row_number() OVER (PARTITION BY activity_id ORDER BY id) AS n
    FROM trackpoints WHERE activity_id IS NOT NULL
), supports AS (SELECT * FROM numbered WHERE known IS NOT NULL)
SELECT p.id, p.activity_id,
       coalesce(p.known, (a.known * (b.n - p.n) + b.known * (p.n - a.n)) // (b.n - a.n),
                a.known, b.known)::INTEGER AS altitude,
       p.known IS NULL AND coalesce(a.known, b.known) IS NOT NULL AS estimated
FROM numbered p
ASOF LEFT JOIN supports a ON a.activity_id = p.activity_id AND p.n > a.n
ASOF LEFT JOIN supports b ON b.activity_id = p.activity_id AND p.n < b.n
"""

SPLIT_AT_GAPS = f"""
WITH {steps("date_time, id")}
SELECT activity_id, segment_no::INTEGER AS segment_no, min(date_time) AS start_date_time,
       max(date_time) AS end_date_time, count(*) AS n_points,
       coalesce(sum(km) FILTER (secs < 360), 0) AS distance_km
FROM (
    SELECT *, sum(CASE WHEN secs < 360 THEN 0 ELSE 1 END)
              OVER (PARTITION BY activity_id ORDER BY date_time, id) AS segment_no
    FROM steps
)
GROUP BY 1, 2
"""

RESAMPLE_TRACKS = f"""
WITH {_DISTINCT_SECONDS_CTE}, ticks AS (
    SELECT *, date_trunc('minute', date_time) + to_minutes(range) AS tick
    FROM neighboured, range(1, 7) WHERE {seconds("date_time", "t2")} < 360
), moved AS (
    SELECT activity_id, tick,
           {seconds("date_time", "tick")} / {seconds("date_time", "t2")} AS part,
           latitude + part * (lat2 - latitude) AS lat,
           lon2 - longitude AS east,
           longitude + part * (east - CASE WHEN abs(east) > 180 THEN sign(east) * 360.0 ELSE 0 END)
               AS lon
    FROM ticks WHERE tick < t2
)
SELECT activity_id, date_time, latitude, longitude, false AS interpolated
FROM neighboured WHERE second(date_time) = 0
UNION ALL
SELECT activity_id, tick, lat,
       lon - CASE WHEN abs(lon) > 180 THEN sign(lon) * 360.0 ELSE 0 END, true
FROM moved
"""

SMOOTH_TRACKS = f"""
WITH RECURSIVE {_TIME_ORDERED_CTE}, filtered AS (
    SELECT id, activity_id, n, date_time, longitude AS recorded, latitude, longitude,
           100::DOUBLE AS v
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT id, activity_id, n, date_time, longitude,
           CASE WHEN fresh THEN latitude ELSE lat0 + p / (p + 100) * (latitude - lat0) END,
           CASE WHEN fresh THEN longitude ELSE lon0 + p / (p + 100) * (longitude - lon0) END,
           CASE WHEN fresh THEN 100 ELSE (1 - p / (p + 100)) * p END
    FROM (
        SELECT x.*, f.latitude AS lat0, f.longitude AS lon0,
               abs(x.longitude - f.recorded) > 180 AS fresh,
               f.v + 9 * {seconds("f.date_time", "x.date_time")} AS p
        FROM filtered f JOIN numbered x ON x.activity_id = f.activity_id AND x.n = f.n + 1
    )
)
SELECT id, activity_id, latitude, longitude FROM filtered
"""

STAY_POINTS = f"""
WITH RECURSIVE {_TIME_ORDERED_CTE}, anchored AS (
    SELECT activity_id, n, date_time, id AS anchor_id, latitude, longitude FROM numbered WHERE n = 1
    UNION ALL
    SELECT activity_id, n, date_time, CASE WHEN away THEN id ELSE anchor_id END,
           CASE WHEN away THEN latitude ELSE lat0 END, CASE WHEN away THEN longitude ELSE lon0 END
    FROM (
        SELECT x.*, a.anchor_id, a.latitude AS lat0, a.longitude AS lon0,
               {km("a.latitude", "a.longitude", "x.latitude", "x.longitude")} > 0.2 AS away
        FROM anchored a JOIN numbered x ON x.activity_id = a.activity_id AND x.n = a.n + 1
    )
)
SELECT activity_id, anchor_id, latitude, longitude, min(date_time) AS arrived_at,
       max(date_time) AS left_at, count(*) AS n_points
FROM anchored GROUP BY 1, 2, 3, 4 HAVING {seconds("min(date_time)", "max(date_time)")} >= 1200
"""

SIMPLIFY_TRACKS = f"""
WITH RECURSIVE {USABLE_POINTS_CTE}, spans AS (
    SELECT activity_id, min(id) AS low, max(id) AS high FROM usable GROUP BY activity_id
    UNION ALL
    SELECT activity_id, unnest([low, id]), unnest([id, high])
    FROM (
        SELECT s.*, p.id, p.longitude - a.longitude AS x, p.latitude - a.latitude AS y,
               b.longitude - a.longitude AS dx, b.latitude - a.latitude AS dy,
               least(greatest((x * dx + y * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS t,
               sqrt((x - t * dx) * (x - t * dx) + (y - t * dy) * (y - t * dy)) AS away
        FROM spans s JOIN usable a ON a.id = low JOIN usable b ON b.id = high
        JOIN usable p ON p.activity_id = s.activity_id AND p.id > low AND p.id < high
        QUALIFY row_number() OVER (PARTITION BY low ORDER BY away DESC, p.id) = 1
    )
    WHERE away > 0.0001::DOUBLE
)
SELECT id, activity_id, latitude, longitude FROM usable
WHERE id IN (SELECT low FROM spans UNION SELECT high FROM spans)
"""

EXPORT_TRACK_GEOMETRIES = f"""
WITH {USABLE_POINTS_CTE}
SELECT activity_id,
       (row_number() OVER (PARTITION BY activity_id ORDER BY p.id))::INTEGER AS vertex_no,
       user_id, transportation_mode, longitude, latitude
FROM usable p JOIN activities a ON a.id = activity_id
QUALIFY count(*) OVER (PARTITION BY activity_id) >= 2
"""

FIND_CLIMBS = """
WITH profile AS (
    SELECT activity_id, id, altitude::BIGINT AS height,
           row_number() OVER (PARTITION BY activity_id ORDER BY id) AS n
    FROM trackpoints WHERE activity_id IS NOT NULL AND altitude > -777
), stretches AS (
    SELECT f.activity_id, f.id AS foot_id, t.id AS top_id, t.height - f.height AS gain,
           t.n - f.n + 1 AS n_points, min(t.height) OVER w > f.height AS stays_above,
           max(t.height) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t.height AS dip
    FROM profile f JOIN profile t ON t.activity_id = f.activity_id AND t.id > f.id
    WINDOW w AS (PARTITION BY f.id ORDER BY t.id)
), rises AS (
    SELECT * FROM stretches WHERE stays_above
    QUALIFY gain >= 30 AND coalesce(dip, -1) < 0
        AND coalesce(max(dip) OVER (PARTITION BY foot_id ORDER BY top_id), 0) < 30
)
SELECT activity_id, foot_id, top_id, gain, n_points FROM rises
QUALIFY top_id > coalesce(max(top_id) OVER (
    PARTITION BY activity_id ORDER BY foot_id, top_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), foot_id)
"""

# Each iteration removes one layer: the points with no valid successor among those remaining. A
# point's layer is the length of the longest non-decreasing subsequence that starts at it. The kept
# subsequence takes the earliest compatible point from each layer.
REPAIR_TIME_ORDER = """
WITH RECURSIVE timed AS MATERIALIZED (
    SELECT id, activity_id, date_time, row_number() OVER w AS place,
           date_time < lag(date_time) OVER w AS goes_back
    FROM trackpoints WHERE activity_id IS NOT NULL AND date_time IS NOT NULL
    WINDOW w AS (PARTITION BY activity_id ORDER BY id)
), peeling(activity_id, reversed, id, step, date_time, onward, is_peeled) AS (
    SELECT activity_id, reversed, id, if(reversed, -place, place), date_time, 0, false
    FROM timed, (VALUES (false), (true)) t(reversed)
    WHERE activity_id IN (SELECT activity_id FROM timed WHERE goes_back)
    UNION ALL
    SELECT activity_id, reversed, id, step, date_time, onward + 1,
           coalesce(date_time > max(date_time) OVER later, true)
    FROM peeling WHERE NOT is_peeled
    WINDOW later AS (PARTITION BY activity_id, reversed ORDER BY step
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), layers AS MATERIALIZED (
    SELECT * EXCLUDE (is_peeled) FROM peeling WHERE is_peeled
), heads AS MATERIALIZED (
    SELECT * FROM layers
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY onward DESC, reversed, step) = 1
), chained AS (
    SELECT *, 1::BIGINT AS seq FROM heads
    UNION ALL
    SELECT n.*, c.seq + 1
    FROM chained c JOIN layers n ON n.activity_id = c.activity_id AND n.reversed = c.reversed
        AND n.onward = c.onward - 1 AND n.step > c.step AND n.date_time >= c.date_time
    QUALIFY n.step = min(n.step) OVER (PARTITION BY n.activity_id)
), judged AS (
    SELECT t.id, coalesce(h.reversed, false) AS reversed, if(h.id IS NULL, place, c.seq) AS seq
    FROM timed t LEFT JOIN heads h USING (activity_id) LEFT JOIN chained c ON c.id = t.id
)
SELECT id, activity_id,
       CASE WHEN reversed IS NULL THEN 'unusable' WHEN seq IS NULL THEN 'out_of_order'
            ELSE 'kept' END AS status,
       reversed, seq
FROM trackpoints LEFT JOIN judged USING (id)
"""
