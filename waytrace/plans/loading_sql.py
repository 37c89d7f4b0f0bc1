"""DuckDB reference queries for the loading jobs."""

from waytrace.plans.shared_sql import FILES_CTE, LABELS_CTE, strip
from waytrace.schema import CORE_TABLES

SYNCED_USERS_CTE = f"""synced_users AS (
    SELECT id, CASE WHEN id IN (SELECT {strip("line")} FROM labeled_ids) THEN true
                    ELSE has_label END AS has_label
    FROM (
        SELECT id, has_label FROM users
        UNION ALL
        SELECT printf('%03d', range), false FROM range(182)
        WHERE printf('%03d', range) NOT IN (SELECT id FROM users)
    )
)"""


def _build_file_validation_ctes(keep_unlabeled: bool = False) -> str:
    return f"""{FILES_CTE}, {LABELS_CTE}, {SYNCED_USERS_CTE}, assessed AS (
        SELECT *,
               CASE WHEN n_lines > 2500 THEN 'too_long'
                    WHEN n_lines = 0 THEN 'empty'
                    WHEN start_date_time IS NULL OR end_date_time IS NULL THEN 'bad_bounds'
                    WHEN transportation_mode IS NULL AND NOT {keep_unlabeled} THEN 'no_label'
                    WHEN user_id NOT IN (SELECT id FROM synced_users) THEN 'unknown_user'
                    WHEN broken THEN 'bad_record'
               END AS outcome
        FROM files LEFT JOIN exact_labels USING (user_id, start_date_time, end_date_time)
    )"""


def build_load_ctes(keep_unlabeled: bool = False, only_files: str = "true") -> str:
    """Build the ``synced_users``, ``new_activities`` and ``new_points`` CTEs; ids start at 1."""
    return f"""{_build_file_validation_ctes(keep_unlabeled)}, new_activities AS (
        SELECT row_number() OVER (ORDER BY user_id, source_file) AS id, * FROM assessed
        WHERE (outcome IS NULL OR outcome = 'bad_record') AND {only_files}
    ), new_points AS (
        SELECT row_number() OVER (ORDER BY a.id, line_no) AS id, a.id AS activity_id, user_id,
               source_file, transportation_mode, latitude, longitude, altitude, date_time
        FROM data_lines JOIN new_activities a USING (user_id, source_file)
        WHERE outcome IS NULL AND reason IS NULL
    )"""


LOADED_ACTIVITIES = """
SELECT id, user_id, source_file, transportation_mode, start_date_time, end_date_time,
       (SELECT count(*) FROM new_points WHERE activity_id = a.id) AS n_points
FROM new_activities a
"""

LOAD_WITH_UNLABELED = f"WITH {build_load_ctes(keep_unlabeled=True)} {LOADED_ACTIVITIES}"

_NOT_LOADED_PREDICATE = """NOT EXISTS (
    SELECT 1 FROM activities s
    WHERE s.user_id = assessed.user_id AND s.source_file = assessed.source_file
)"""

APPENDED_ROWS_CTES = f"""{build_load_ctes(only_files=_NOT_LOADED_PREDICATE)}, last_ids AS (
    SELECT coalesce(greatest((SELECT max(id) FROM activities), max(activity_id)), 0) AS activity,
           coalesce(max(id), 0) AS point
    FROM trackpoints
)"""

APPEND_DELIVERY = f"""
WITH {APPENDED_ROWS_CTES}
SELECT p.* REPLACE (id + point AS id, activity_id + activity AS activity_id)
FROM new_points p, last_ids
"""

INGEST_REJECTS = f"""
WITH {_build_file_validation_ctes()}
SELECT user_id, source_file, NULL::BIGINT AS line_no, outcome AS reason
FROM assessed WHERE outcome IS NOT NULL
UNION ALL
SELECT user_id, source_file, line_no, reason
FROM data_lines JOIN assessed USING (user_id, source_file)
WHERE outcome IS NULL AND reason IS NOT NULL
UNION ALL
SELECT user_id, 'labels.txt', line_no, 'bad_label'
FROM label_rows ANTI JOIN sound_labels USING (user_id, line_no)
"""

STORE_TABLES = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column.name}' AS column_name,
           '{column.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
           count(*) - count({column.name}) AS n_nulls, count(DISTINCT {column.name}) AS n_distinct
    FROM {table.name}
    """ for table in CORE_TABLES for column in table.schema)
