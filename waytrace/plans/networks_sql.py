"""DuckDB SQL for the network analysis jobs over users, routes and regions."""

from waytrace.plans.shared_sql import (
    USER_POINTS_CTE,
    TRIP_ENDPOINTS_CTE,
    cell,
    km,
    seconds,
    steps,
)

_ENCOUNTERS_CTE = f"""{USER_POINTS_CTE}, encounters AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_point_pairs,
           count(DISTINCT least(a.date_time, b.date_time)::DATE) AS n_days,
           min(least(a.date_time, b.date_time)) AS first_met
    FROM (
        SELECT *, date_trunc('minute', date_time) + to_minutes(range) AS near
        FROM owned, range(-1, 2)
    ) a JOIN owned b ON date_trunc('minute', b.date_time) = near
    WHERE a.user_id < b.user_id AND abs({seconds("a.date_time", "b.date_time")}) <= 60
      AND {km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.1
    GROUP BY 1, 2
)"""

USER_ENCOUNTERS = f"WITH {_ENCOUNTERS_CTE} SELECT * FROM encounters"

COMPANION_GROUPS = f"""
WITH RECURSIVE {_ENCOUNTERS_CTE}, links AS MATERIALIZED (
    SELECT unnest([user_a, user_b]) AS one, unnest([user_b, user_a]) AS other
    FROM encounters WHERE n_days >= 2
), reached AS (
    SELECT DISTINCT user_id, user_id AS member FROM owned
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
"""

ROUTE_MATCHES = f"""
WITH {USER_POINTS_CTE}, cells AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS n
    FROM (
        SELECT DISTINCT activity_id, user_id, {cell("longitude")} AS x, {cell("latitude")} AS y
        FROM owned
    )
    QUALIFY n >= 5
)
SELECT a.activity_id, b.activity_id AS match_id, count(*) / (a.n + b.n - count(*)) AS similarity
FROM cells a JOIN cells b USING (x, y) WHERE a.user_id <> b.user_id
GROUP BY a.activity_id, b.activity_id, a.n, b.n HAVING similarity >= 0.6::DOUBLE
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {TRIP_ENDPOINTS_CTE}, dense AS MATERIALIZED (
    SELECT {cell("longitude", 0.001)} AS x, {cell("latitude", 0.001)} AS y, count(*) AS n
    FROM trip_ends GROUP BY 1, 2 HAVING count(*) >= 3
), reached AS (
    SELECT x AS cell_x, y AS cell_y, n AS n_ends, x, y, n FROM dense
    UNION
    SELECT cell_x, cell_y, n_ends, d.* FROM reached r JOIN dense d
      ON d.x BETWEEN r.x - 1 AND r.x + 1 AND d.y BETWEEN r.y - 1 AND r.y + 1
)
SELECT cell_x, cell_y, n_ends, min(x) AS region_x, first(y ORDER BY x, y) AS region_y,
       count(*) AS region_cells, sum(n)::BIGINT AS region_ends
FROM reached GROUP BY 1, 2, 3
"""


def _build_cell_steps_cte(order_by: str) -> str:
    return f"""{steps(order_by)}, cell_steps AS (
        SELECT *, {cell("lon0")} AS x0, {cell("lat0")} AS y0,
               {cell("longitude")} AS x, {cell("latitude")} AS y
        FROM steps
    )"""


_PAGE_RANK_ITERATION_CTES = "".join(f""", scores{iteration + 1} AS MATERIALIZED (
        SELECT n.x, n.y,
               0.85 * coalesce(sum(s.score * l.part), 0)
               + (0.15 + 0.85 * (
                   SELECT coalesce(sum(score), 0) FROM scores{iteration} d
                   WHERE NOT EXISTS (SELECT 1 FROM links WHERE x0 = d.x AND y0 = d.y)
               )) / (SELECT count(*) FROM nodes) AS score
        FROM nodes n LEFT JOIN links l ON l.x = n.x AND l.y = n.y
        LEFT JOIN scores{iteration} s ON s.x = l.x0 AND s.y = l.y0
        GROUP BY n.x, n.y
    )""" for iteration in range(20))

RANK_LOCATIONS = f"""
WITH {_build_cell_steps_cte("id")}, nodes AS MATERIALIZED (
    SELECT DISTINCT x, y FROM cell_steps
), links AS MATERIALIZED (
    SELECT x0, y0, x, y, count(*) / sum(count(*)) OVER (PARTITION BY x0, y0) AS part
    FROM cell_steps WHERE x <> x0 OR y <> y0 GROUP BY x0, y0, x, y
), scores0 AS (SELECT x, y, 1 / count(*) OVER () AS score FROM nodes){_PAGE_RANK_ITERATION_CTES}
SELECT x AS cell_x, y AS cell_y, score FROM scores20
"""

TRAVEL_TIME_MAP = f"""
WITH RECURSIVE {_build_cell_steps_cte("date_time, id")}, visits AS (
    SELECT *, lag(date_time) OVER (PARTITION BY activity_id ORDER BY date_time, id) AS entered0
    FROM cell_steps WHERE x0 IS NULL OR x <> x0 OR y <> y0
), links AS MATERIALIZED (
    SELECT x0, y0, x, y, quantile_disc({seconds("entered0", "date_time")}, 0.5) AS secs
    FROM visits WHERE abs(x - x0) <= 1 AND abs(y - y0) <= 1 GROUP BY x0, y0, x, y
), best(cell_x, cell_y, travel_seconds) USING KEY (cell_x, cell_y) AS (
    SELECT {cell("116.397::DOUBLE")}, {cell("39.916::DOUBLE")}, 0::BIGINT
    UNION ALL
    SELECT x, y, min(b.travel_seconds + secs)
    FROM best b JOIN links ON x0 = b.cell_x AND y0 = b.cell_y
    LEFT JOIN recurring.best known ON known.cell_x = x AND known.cell_y = y
    WHERE known.travel_seconds IS NULL OR b.travel_seconds + secs < known.travel_seconds
    GROUP BY x, y
)
SELECT * FROM best
"""
