"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries run on views named after the tables. They favour naive formulations, such as all-pairs
joins or a single window over a whole table, to stay independent of the Spark jobs' algorithms.
"""

USABLE_POINTS_CTE = """usable AS (
    SELECT * FROM trackpoints
    WHERE activity_id IS NOT NULL AND date_time IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
)"""

USER_POINTS_CTE = f"""{USABLE_POINTS_CTE}, owned AS (
    SELECT p.*, a.user_id FROM usable p JOIN activities a ON a.id = p.activity_id
    WHERE a.user_id IS NOT NULL
)"""


def km(lat1: str, lon1: str, lat2: str = "latitude", lon2: str = "longitude") -> str:
    """Build a great-circle distance expression in km that is null if either latitude is null."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    distance = f"2 * 6371 * asin(sqrt(least(1, greatest(0, {haversine}))))"
    return f"CASE WHEN {lat1} IS NOT NULL AND {lat2} IS NOT NULL THEN {distance} END"


def seconds(start: str = "start_date_time", end: str = "end_date_time") -> str:
    return f"date_sub('second', {start}, {end})"


def cell(coordinate: str, degrees: float = 0.01) -> str:
    return f"floor({coordinate} / {degrees}::DOUBLE)::BIGINT"


def strip(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13))"


def steps(order_by: str = "id") -> str:
    """Build the ``usable`` and ``steps`` CTEs, adding distance and time from the previous point."""
    return f"""{USABLE_POINTS_CTE}, lagged AS (
        SELECT *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0,
               lag(date_time) OVER w AS time0
        FROM usable WINDOW w AS (PARTITION BY activity_id ORDER BY {order_by})
    ), steps AS (
        SELECT *, {km("lat0", "lon0")} AS km, {seconds("time0", "date_time")} AS secs FROM lagged
    )"""


ALTITUDE_RISES_CTE = """rises AS (
    SELECT activity_id, CASE WHEN change < 0 THEN 0 ELSE change END AS rise
    FROM (
        SELECT activity_id,
               altitude::BIGINT - lag(altitude) OVER (PARTITION BY activity_id ORDER BY id)
                   AS change
        FROM trackpoints WHERE altitude > -777
    )
)"""

TRIP_ENDPOINTS_CTE = f"""{USABLE_POINTS_CTE}, trip_ends AS (
    SELECT * FROM usable
    WINDOW w AS (PARTITION BY activity_id)
    QUALIFY count(*) OVER w >= 2 AND (id = min(id) OVER w OR id = max(id) OVER w)
)"""


def _parse_number_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _parse_timestamp_sql(expr: str, date_sep: str) -> str:
    pattern = (
        rf"\d{{4}}{date_sep}\d\d?{date_sep}\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    )
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN try_strptime({expr}, '%Y{date_sep}%m{date_sep}%d %H:%M:%S') END"""


LABELS_CTE = f"""label_rows AS (
    SELECT user_id, line_no, len(f) AS n_fields, {_parse_timestamp_sql("f[1]", "/")} AS start_date_time,
           {_parse_timestamp_sql("f[2]", "/")} AS end_date_time, lower(f[3]) AS transportation_mode
    FROM (SELECT *, string_split({strip("line")}, chr(9)) AS f FROM label_lines WHERE line_no > 1)
), sound_labels AS (
    SELECT * EXCLUDE (n_fields) FROM label_rows
    WHERE n_fields = 3 AND start_date_time IS NOT NULL AND end_date_time IS NOT NULL
), exact_labels AS (
    SELECT user_id, start_date_time, end_date_time,
           arg_min(transportation_mode, line_no) AS transportation_mode
    FROM sound_labels GROUP BY ALL
)"""

DATA_LINES_CTE = f"""line_values AS (
    SELECT user_id, file_name AS source_file, line_no, line, len(f) AS n_fields,
           {_parse_number_sql(strip("f[1]"))} AS latitude, {_parse_number_sql(strip("f[2]"))} AS longitude,
           {_parse_number_sql(strip("f[4]"))} AS raw_altitude,
           {_parse_timestamp_sql(f"({strip('f[6]')} || ' ' || {strip('f[7]')})", "-")} AS date_time
    FROM (SELECT *, string_split(line, ',') AS f FROM track_lines)
    WHERE line_no > 6 AND ends_with(file_name, '.plt')
), data_lines AS (
    SELECT *, try_cast(trunc(raw_altitude) AS INTEGER) AS altitude,
           CASE WHEN n_fields <> 7 THEN 'bad_record'
                WHEN date_time IS NULL THEN 'bad_time'
                WHEN latitude IS NULL OR longitude IS NULL OR altitude IS NULL THEN 'bad_record'
           END AS reason
    FROM line_values
)"""

FILES_CTE = f"""{DATA_LINES_CTE}, files AS (
    SELECT user_id, source_file, count(line_no) AS n_lines,
           first(date_time ORDER BY line_no) AS start_date_time,
           last(date_time ORDER BY line_no) AS end_date_time,
           coalesce(bool_or(reason = 'bad_record'), false) AS broken
    FROM (
        SELECT DISTINCT user_id, file_name AS source_file FROM track_lines
        WHERE ends_with(file_name, '.plt')
    ) LEFT JOIN data_lines USING (user_id, source_file)
    GROUP BY user_id, source_file
)"""
