"""Parse track and label file lines into typed rows. Line parsing requires no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE
from waytrace.functions.text import parse_number, parse_slashed_time, parse_time, strip
from waytrace.sources.trees import TRACK_SUFFIX

FILE_KEY = ["user_id", "source_file"]
TIME_BOUND_COLUMNS = ["start_date_time", "end_date_time"]
POINT_VALUE_COLUMNS = ["latitude", "longitude", "altitude", "date_time"]

# Track file format: a header followed by lines of these comma-separated fields.
TRACK_HEADER_LINES = 6
TRACK_FIELDS = ["latitude", "longitude", "unused", "altitude", "unused", "date", "time"]

# Label file format: a header followed by lines of these tab-separated fields.
LABEL_HEADER_LINES = 1
LABEL_FIELDS = ["start", "end", "mode"]

# Nearly all data lines match this pattern, which lets them skip per-field validation.
_FAST_PATH_PATTERN = (
    r"\A[-.0-9]++,[-.0-9]++,[^,]*+,[-.0-9]++,[^,]*+,"
    r"[12][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9],[0-9][0-9]:[0-9][0-9]:[0-9][0-9]\r?\z"
)

BAD_RECORD = "bad_record"
BAD_TIME = "bad_time"
BAD_LABEL = "bad_label"


def is_data_line() -> Column:
    return F.col("line_no") > TRACK_HEADER_LINES


def filter_track_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines from track files, including their headers."""
    track_lines = lines.where(F.col("file_name").endswith(TRACK_SUFFIX))
    return track_lines.select(
        "user_id", F.col("file_name").alias("source_file"), "line_no", "line"
    )


def parse_track_lines(lines: DataFrame) -> DataFrame:
    """Parse each track file line into its valid values and a rejection ``reason``.

    ``reason`` is null for valid data lines. Header lines are kept with null values so that
    header-only files still appear in the output.
    """
    parsed = _split_fields(lines).selectExpr(
        *FILE_KEY,
        "line_no",
        "size(fields) AS n_fields",
        f"{_number_sql('latitude')} AS latitude",
        f"{_number_sql('longitude')} AS longitude",
        f"try_cast({_number_sql('altitude')} AS int) AS altitude",
        f"{_time_sql()} AS date_time",
    )
    reason = f"""
        CASE WHEN line_no <= {TRACK_HEADER_LINES} THEN 'header'
             WHEN n_fields <> {len(TRACK_FIELDS)} THEN '{BAD_RECORD}'
             WHEN date_time IS NULL THEN '{BAD_TIME}'
             WHEN latitude IS NULL OR longitude IS NULL OR altitude IS NULL THEN '{BAD_RECORD}'
        END AS reason"""
    return parsed.selectExpr(*FILE_KEY, "line_no", *POINT_VALUE_COLUMNS, reason)


def parse_line_time(line_column: str) -> Column:
    """Parse the timestamp from the data line in ``line_column``, ignoring its other fields."""
    fields = f"split({line_column}, ',', {len(TRACK_FIELDS) + 1})"
    date, time = (
        strip(f"get({fields}, {TRACK_FIELDS.index(name)})") for name in ("date", "time")
    )
    return F.expr(parse_time(f"concat({date}, ' ', {time})"))


def decode_points(lines: DataFrame) -> DataFrame:
    """Parse each data line into a point. Invalid lines get null values and a ``reason``."""
    is_valid = F.isnull("reason")
    parsed = parse_track_lines(lines).where(is_data_line())
    return parsed.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in POINT_VALUE_COLUMNS}
    )


def parse_valid_points(lines: DataFrame) -> DataFrame:
    """Return the points from valid data lines, even if other lines in their file are invalid."""
    parsed = parse_track_lines(lines).where(is_data_line())
    return _block_filter_pushdown(parsed).where(F.isnull("reason")).drop("reason")


def parse_raw_positions(lines: DataFrame) -> DataFrame:
    """Return ``user_id, latitude, longitude, altitude`` for lines where all three numbers parse.

    No other validation is applied, and altitude keeps its fractional part.
    """
    numeric_columns = ["latitude", "longitude", "altitude"]
    numeric_exprs = [f"{_number_sql(name)} AS {name}" for name in numeric_columns]
    parsed = (
        _split_fields(lines).where(is_data_line()).selectExpr("user_id", *numeric_exprs)
    )
    return _block_filter_pushdown(parsed).dropna(subset=numeric_columns)


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse each label's interval and lowercase mode. Invalid lines get nulls and a ``reason``."""
    parsed = (
        lines.where(F.col("line_no") > LABEL_HEADER_LINES)
        .selectExpr("user_id", "line_no", rf"split({strip('line')}, '\t') AS fields")
        .selectExpr(
            "*",
            f"{parse_slashed_time('get(fields, 0)')} AS starts",
            f"{parse_slashed_time('get(fields, 1)')} AS ends",
        )
    )
    is_valid = f"size(fields) = {len(LABEL_FIELDS)} AND starts IS NOT NULL AND ends IS NOT NULL"
    return parsed.selectExpr(
        "user_id",
        "line_no",
        f"if({is_valid}, starts, NULL) AS start_date_time",
        f"if({is_valid}, ends, NULL) AS end_date_time",
        f"if({is_valid}, lower(get(fields, 2)), NULL) AS {MODE}",
        f"if({is_valid}, NULL, '{BAD_LABEL}') AS reason",
    )


def sound_labels(lines: DataFrame) -> DataFrame:
    """Parse label lines and drop malformed records."""
    return (
        _block_filter_pushdown(parse_labels(lines))
        .where(F.isnull("reason"))
        .drop("reason")
    )


def parse_user_ids(lines: DataFrame) -> DataFrame:
    """Parse one user ``id`` per line and return the distinct values."""
    return lines.selectExpr(f"{strip('line')} AS id").distinct()


def _split_fields(lines: DataFrame) -> DataFrame:
    data_line = f"if(line_no > {TRACK_HEADER_LINES}, line, NULL)"
    return filter_track_lines(lines).selectExpr(
        *FILE_KEY,
        "line_no",
        # One extra element is enough to detect lines with too many fields.
        f"split({data_line}, ',', {len(TRACK_FIELDS) + 1}) AS fields",
        f"{data_line} RLIKE r'{_FAST_PATH_PATTERN}' AS usual",
    )


def _field_sql(name: str) -> str:
    raw_field = f"get(fields, {TRACK_FIELDS.index(name)})"
    return f"if(usual, {raw_field}, {strip(raw_field)})"


def _number_sql(name: str) -> str:
    return parse_number(_field_sql(name), known_good="usual")


def _time_sql() -> str:
    return parse_time(
        f"concat({_field_sql('date')}, ' ', {_field_sql('time')})", known_good="usual"
    )


def _block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not parse each line again."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))
