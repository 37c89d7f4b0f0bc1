"""DuckDB SQL for the raw file jobs."""

from waytrace.plans.shared_sql import (
    DATA_LINES_CTE,
    FILES_CTE,
    LABELS_CTE,
    cell,
    seconds,
    strip,
)

TRACK_BOUNDS = f"""
WITH {FILES_CTE}
SELECT user_id, source_file, n_lines, n_lines > 2500 AS too_long, start_date_time, end_date_time
FROM files
"""

DECODE_POINTS = f"""
WITH {DATA_LINES_CTE}
SELECT user_id, source_file, line_no, latitude, longitude, altitude, date_time, reason
FROM data_lines WHERE reason IS NULL
UNION ALL
SELECT user_id, source_file, line_no, NULL, NULL, NULL, NULL, reason
FROM data_lines WHERE reason IS NOT NULL
"""

READ_LABELS = f"""
WITH {LABELS_CTE}
SELECT *, NULL AS reason FROM sound_labels
UNION ALL
SELECT user_id, line_no, NULL, NULL, NULL, 'bad_label'
FROM label_rows ANTI JOIN sound_labels USING (user_id, line_no)
"""

USER_POINT_CLOUD = f"""
WITH {DATA_LINES_CTE}
SELECT longitude AS lon, latitude AS lat, raw_altitude AS alt FROM data_lines
WHERE user_id = '128' AND lon IS NOT NULL AND lat IS NOT NULL AND alt IS NOT NULL
"""

ALTITUDE_GRID = f"""
WITH {DATA_LINES_CTE}
SELECT user_id, {cell("longitude")} AS cell_x, {cell("latitude")} AS cell_y, count(*) AS n_points,
       min(raw_altitude) FILTER (raw_altitude > -777) AS min_alt,
       avg(raw_altitude) FILTER (raw_altitude > -777) AS mean_alt,
       max(raw_altitude) FILTER (raw_altitude > -777) AS max_alt
FROM data_lines WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND raw_altitude IS NOT NULL
GROUP BY 1, 2, 3
"""

DUPLICATE_TRACK_FILES = f"""
WITH {DATA_LINES_CTE}, texts AS (
    SELECT user_id, source_file, list({strip("line")} ORDER BY line_no) AS lines
    FROM data_lines GROUP BY 1, 2
)
SELECT user_id, source_file, first_value(user_id) OVER w AS first_user_id,
       first_value(source_file) OVER w AS first_source_file,
       count(*) OVER (PARTITION BY lines) AS group_size
FROM texts WINDOW w AS (PARTITION BY lines ORDER BY user_id, source_file)
QUALIFY group_size > 1
"""

MATCH_LABELS_EXACTLY = f"""
WITH {FILES_CTE}, {LABELS_CTE}
SELECT user_id, source_file, start_date_time, end_date_time, transportation_mode
FROM files JOIN exact_labels USING (user_id, start_date_time, end_date_time)
"""

_OVERLAP_SECONDS = seconds(
    "greatest(f.start_date_time, l.start_date_time)",
    "least(f.end_date_time, l.end_date_time)",
)

MATCH_LABELS_BY_OVERLAP = f"""
WITH {FILES_CTE}, {LABELS_CTE}
SELECT f.user_id, source_file, line_no AS label_line_no, transportation_mode,
       CASE WHEN line_no IS NULL THEN 0 ELSE {_OVERLAP_SECONDS} END AS overlap_seconds,
       overlap_seconds / {seconds("f.start_date_time", "f.end_date_time")} AS coverage
FROM files f LEFT JOIN sound_labels l ON l.user_id = f.user_id AND {_OVERLAP_SECONDS} > 0
WHERE f.start_date_time < f.end_date_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY f.user_id, source_file ORDER BY overlap_seconds DESC, line_no
)
"""

LABEL_POINTS_BY_INTERVAL = f"""
WITH {DATA_LINES_CTE}, {LABELS_CTE}
SELECT p.user_id, source_file, p.line_no, date_time, min(l.line_no) AS label_line_no,
       arg_min(transportation_mode, l.line_no) AS transportation_mode
FROM data_lines p LEFT JOIN sound_labels l
  ON l.user_id = p.user_id AND date_time BETWEEN start_date_time AND end_date_time
WHERE reason IS NULL
GROUP BY 1, 2, 3, 4
"""

LABEL_CONFLICTS = f"""
WITH {LABELS_CTE}
SELECT a.user_id, a.line_no, a.transportation_mode, count(*) AS n_conflicts,
       min(b.line_no) AS first_conflict_line_no
FROM sound_labels a JOIN sound_labels b
  ON a.user_id = b.user_id AND a.transportation_mode <> b.transportation_mode
 AND a.start_date_time < b.end_date_time AND b.start_date_time < a.end_date_time
WHERE a.start_date_time < a.end_date_time AND b.start_date_time < b.end_date_time
GROUP BY 1, 2, 3
"""

LABEL_COVERAGE = f"""
WITH {FILES_CTE}, {LABELS_CTE}, everyone AS (
    SELECT id AS user_id FROM users
    UNION SELECT user_id FROM track_lines
    UNION SELECT user_id FROM label_lines
), matched AS (
    SELECT user_id FROM files JOIN exact_labels USING (user_id, start_date_time, end_date_time)
)
SELECT user_id, has_label, user_id IN (SELECT {strip("line")} FROM labeled_ids) AS listed,
       (SELECT count(*) FROM sound_labels x WHERE x.user_id = e.user_id) AS n_labels,
       (SELECT count(*) FROM files x WHERE x.user_id = e.user_id) AS n_files,
       (SELECT count(*) FROM matched x WHERE x.user_id = e.user_id) AS n_matched_files
FROM everyone e LEFT JOIN users ON id = user_id
"""
