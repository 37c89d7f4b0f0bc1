"""DuckDB SQL for the place, cell and tile jobs, plus exact baselines for the approximate jobs."""

from waytrace.plans.questions_sql import USERS_IN_BOX
from waytrace.plans.shared_sql import (
    USER_POINTS_CTE,
    TRIP_ENDPOINTS_CTE,
    USABLE_POINTS_CTE,
    cell,
    km,
    seconds,
    steps,
)
from waytrace.plans.tracks_sql import CLEAN_TRACKPOINTS

POINTS_IN_PLACES_CTE = """inside AS (
    SELECT place_id, p.id, activity_id, user_id, date_time
    FROM trackpoints p JOIN activities a ON a.id = activity_id
    JOIN places b ON abs(p.latitude - b.latitude) < half_width
                 AND abs(p.longitude - b.longitude) < half_width
)"""

PLACE_VISITS = f"""
WITH {POINTS_IN_PLACES_CTE}
SELECT place_id, count(id) AS n_points, count(DISTINCT activity_id) AS n_activities,
       count(DISTINCT user_id) AS n_users, min(date_time) AS first_seen, max(date_time) AS last_seen
FROM places LEFT JOIN inside USING (place_id) GROUP BY place_id
"""

NEAREST_PLACE = f"""
WITH {USABLE_POINTS_CTE}
SELECT activity_id, id AS point_id, place_id,
       {km("p.latitude", "p.longitude", "b.latitude", "b.longitude")} AS distance_km
FROM (SELECT * FROM usable QUALIFY id = max(id) OVER (PARTITION BY activity_id)) p, places b
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY distance_km, place_id) = 1
"""

ORIGIN_DESTINATION_FLOWS = f"""
WITH {USABLE_POINTS_CTE}, trips AS (
    SELECT activity_id,
           first({cell("longitude")} ORDER BY date_time, id) AS from_x,
           first({cell("latitude")} ORDER BY date_time, id) AS from_y,
           last({cell("longitude")} ORDER BY date_time, id) AS to_x,
           last({cell("latitude")} ORDER BY date_time, id) AS to_y,
           {seconds("min(date_time)", "max(date_time)")} AS secs
    FROM usable GROUP BY activity_id HAVING count(*) >= 2
)
SELECT from_x, from_y, to_x, to_y, count(*) AS n_activities, count(DISTINCT user_id) AS n_users,
       median(secs)::DOUBLE AS median_seconds
FROM trips JOIN activities ON id = activity_id GROUP BY 1, 2, 3, 4
"""

FREQUENT_LOCATIONS = f"""
WITH {TRIP_ENDPOINTS_CTE}, counted AS (
    SELECT user_id, {cell("longitude")} AS cell_x, {cell("latitude")} AS cell_y, count(*) AS n_ends
    FROM trip_ends JOIN activities a ON a.id = activity_id WHERE user_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY n_ends DESC, cell_x, cell_y))::INTEGER
           AS location_no,
       cell_x, cell_y, n_ends, n_ends / sum(n_ends) OVER (PARTITION BY user_id) AS share
FROM counted QUALIFY location_no <= 3
"""

CELL_SPEEDS = f"""
WITH {steps()}
SELECT {cell("lon0")} AS cell_x, {cell("lat0")} AS cell_y, hour(time0)::INTEGER AS hour,
       count(*) AS n_steps, median(km * 3600 / secs) AS median_kmh
FROM steps JOIN activities a ON a.id = activity_id
WHERE lower(transportation_mode) IN ('bus', 'car', 'taxi') AND secs BETWEEN 1 AND 359
GROUP BY 1, 2, 3
"""

DENSITY_TILES = """
SELECT range::INTEGER AS zoom,
       least(floor(n * (longitude + 180) / 360), n - 1)::BIGINT AS tile_x,
       least(floor(n * (1 - asinh(tan(radians(latitude))) / pi()) / 2), n - 1)::BIGINT AS tile_y,
       count(*) AS n_points, avg(altitude) FILTER (altitude > -777) AS mean_altitude
FROM trackpoints, (SELECT range, 1 << range AS n FROM range(17))
WHERE abs(latitude) <= 85 AND abs(longitude) <= 180
GROUP BY 1, 2, 3
"""

EXACT_CELL_VISITORS = f"""
WITH {USER_POINTS_CTE}
SELECT cell_x, cell_y, year, count(*) AS n_points, count(DISTINCT user_id) AS n_users
FROM (
    SELECT {cell("longitude")} AS cell_x, {cell("latitude")} AS cell_y,
           year(date_time)::INTEGER AS year, user_id
    FROM owned
)
GROUP BY cell_x, cell_y, ROLLUP (year)
"""

SORTED_MODE_SPEEDS = f"""
WITH {steps()}
SELECT lower(transportation_mode) AS transportation_mode, list_sort(list(km * 3600 / secs)) AS kmh
FROM steps JOIN activities a ON a.id = activity_id
WHERE transportation_mode IS NOT NULL AND secs BETWEEN 1 AND 359 GROUP BY 1
"""

FINE_CELL_COUNTS = f"""
SELECT {cell("longitude", 0.001)} AS cell_x, {cell("latitude", 0.001)} AS cell_y, count(*) AS n
FROM trackpoints WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2
"""

RANKED_CELL_POINTS = f"""
SELECT id, {cell("longitude")} AS cell_x, {cell("latitude")} AS cell_y,
       count(*) OVER (PARTITION BY cell_x, cell_y) AS cell_points,
       row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY id) AS id_rank,
       latitude, longitude, altitude
FROM trackpoints WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
"""

# Reference query for `geofence_visits`. Requires an additional `zones` view.
ZONE_VISITS = f"""
WITH {USABLE_POINTS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY date_time, id) AS n FROM usable
), corners AS (
    SELECT place_id, polygon, ring, generate_subscripts(ring, 1) AS k
    FROM (
        SELECT *, unnest(rings) AS ring FROM (SELECT *, row_number() OVER () AS polygon FROM zones)
    )
), edges AS (
    SELECT place_id, polygon, ring[k].longitude AS x0, ring[k].latitude AS y0,
           ring[k % len(ring) + 1].longitude AS x1, ring[k % len(ring) + 1].latitude AS y1
    FROM corners
), inside AS (
    SELECT DISTINCT place_id, id, activity_id, date_time, n
    FROM (SELECT *, unnest([longitude - 360, longitude, longitude + 360]) AS x FROM numbered)
    JOIN edges ON latitude >= least(y0, y1) AND latitude < greatest(y0, y1)
    WHERE x < x0 + (x1 - x0) * (latitude - y0) / (y1 - y0)
    GROUP BY place_id, polygon, id, x, activity_id, date_time, n HAVING count(*) % 2 = 1
)
SELECT place_id, arg_min(id, n) AS first_point_id, activity_id, min(date_time) AS entered_at,
       max(date_time) AS left_at, count(*) AS n_points
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY place_id, activity_id ORDER BY n) AS visit
    FROM inside
)
GROUP BY place_id, activity_id, visit
"""

CLUSTER_BY_LOCATION = """
WITH RECURSIVE cells AS (
    SELECT id, [least(floor((least(greatest(d, -180), 180) + 180) * (16777216 / 360)), 16777215)
                FOR d IN [longitude, latitude]]::BIGINT[] AS xy
    FROM trackpoints WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), descent(id, x, y, half, hilbert_key) AS (
    SELECT id, xy[1], xy[2], 8388608::BIGINT, 0::BIGINT FROM cells
    UNION ALL
    SELECT id, CASE WHEN y >= half THEN x % half WHEN x < half THEN y ELSE half - 1 - y END,
           CASE WHEN y >= half THEN y % half WHEN x < half THEN x ELSE 2 * half - 1 - x END,
           half // 2, 4 * hilbert_key + xor(3 * (x // half), y // half)
    FROM descent WHERE half > 0
)
SELECT trackpoints.*, hilbert_key
FROM trackpoints LEFT JOIN (SELECT * FROM descent WHERE half = 0) USING (id)
"""

SEARCH_CLUSTERED_POINTS = USERS_IN_BOX

ALTITUDE_CONTOURS = f"""
WITH RECURSIVE {USABLE_POINTS_CTE}, heights AS (
    SELECT {cell("longitude", 0.005)} + dx AS x, {cell("latitude", 0.005)} + dy AS y,
           list_sort(list(altitude))[(count(*) + 1) // 2] AS h
    FROM usable, range(-1, 2) a(dx), range(-1, 2) b(dy)
    WHERE altitude > -777 AND altitude < 10000 GROUP BY ALL
), corners AS (
    SELECT *, [x - dx, y - dy] AS square FROM heights, range(2) a(dx), range(2) b(dy)
    QUALIFY count(*) OVER (PARTITION BY square) = 4
), crossings AS (
    SELECT square, level, [hi.x + lo.x, hi.y + lo.y] AS name, [hi.x, hi.y] AS high_end,
           (lo.x + 0.5 + (hi.x - lo.x) * (level - lo.h) / (hi.h - lo.h)) * 0.005 AS lon,
           (lo.y + 0.5 + (hi.y - lo.y) * (level - lo.h) / (hi.h - lo.h)) * 0.005 AS lat,
           count(*) OVER (PARTITION BY square, level) AS n
    FROM corners hi JOIN corners lo USING (square)
    JOIN (SELECT (20 * k + 0.5)::DOUBLE AS level FROM range(-39, 500) t(k))
        ON level > lo.h AND level < hi.h
    WHERE abs(hi.x - lo.x) + abs(hi.y - lo.y) = 1
), links AS MATERIALIZED (
    SELECT level, a.name, b.name AS other, {km("a.lat", "a.lon", "b.lat", "b.lon")} AS km
    FROM crossings a JOIN crossings b USING (square, level)
    WHERE a.name <> b.name AND (a.n = 2 OR a.high_end = b.high_end)
), reach(level, origin, name) AS (
    SELECT level, name, name FROM links GROUP BY level, name HAVING name < min(other)
    UNION
    SELECT level, origin, other FROM reach JOIN links USING (level, name) WHERE other > origin
)
SELECT level, origin[1] AS first_x, origin[2] AS first_y,
       count(*) = 2 * count(DISTINCT name) AS closed, count(*) // 2 AS n_segments,
       sum(km) / 2 AS length_km
FROM links
JOIN (SELECT level, name, min(origin) AS origin FROM reach GROUP BY ALL) USING (level, name)
GROUP BY level, origin
"""

# Convex hull: drop vertices that are not left turns from the lower and upper hulls until stable.
USER_RANGES = f"""
WITH RECURSIVE positions AS (
    SELECT DISTINCT user_id, round(longitude * 1e6)::BIGINT AS x, round(latitude * 1e6)::BIGINT AS y
    FROM trackpoints p JOIN activities a ON a.id = p.activity_id
    WHERE user_id IS NOT NULL
      AND p.id IN (SELECT id FROM ({CLEAN_TRACKPOINTS}) WHERE status = 'kept')
), spots AS (
    SELECT DISTINCT user_id, y,
           if(max(east) OVER u - min(east) OVER u < max(x) OVER u - min(x) OVER u, east, x) AS x
    FROM (SELECT *, if(x < 0, x + 360000000, x) AS east FROM positions)
    WINDOW u AS (PARTITION BY user_id)
), outlines(user_id, side, x, y, is_convex) AS (
    SELECT user_id, side, x, y, false FROM spots, (VALUES (1), (-1)) t(side)
    UNION ALL
    SELECT user_id, side, x, y, bool_and(turns_left) OVER (PARTITION BY user_id, side)
    FROM (
        SELECT *, coalesce((x - lag(x) OVER w) * (lead(y) OVER w - y)
                           > (y - lag(y) OVER w) * (lead(x) OVER w - x), true) AS turns_left
        FROM outlines WHERE NOT is_convex
        WINDOW w AS (PARTITION BY user_id, side ORDER BY side * x, side * y)
    )
    QUALIFY turns_left
), corners AS (
    SELECT user_id, row_number() OVER w AS corner_no, x, y,
           x * coalesce(lead(y) OVER w, first_value(y) OVER w)
           - y * coalesce(lead(x) OVER w, first_value(x) OVER w) AS doubled_area
    FROM (SELECT user_id, x, y, max(side) AS side FROM outlines WHERE is_convex GROUP BY ALL)
    WINDOW w AS (PARTITION BY user_id ORDER BY -side, side * x, side * y)
)
SELECT user_id, corner_no::INT AS corner_no, x, y,
       sum(doubled_area) OVER u / 2e12 * pow(111.195, 2)
       * cos(radians((min(y) OVER u + max(y) OVER u) / 2e6)) AS area_km2
FROM corners WINDOW u AS (PARTITION BY user_id)
"""
