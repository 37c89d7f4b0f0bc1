"""Helpers for comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest


def at(text):
    return datetime.fromisoformat(text)


def rows(df, *columns):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(records):
    def sort_key(row):
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [str(item) for item in non_floats], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(records, key=sort_key)


def assert_rows_equal(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx, expected_row)
        )
    assert len(actual) == len(expected)


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def query(data_dir, sql):
    """Run DuckDB SQL over the tables in ``data_dir``; return the column names and the rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = query(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(rows(df), expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def km_between(a, b):
    """Return the great-circle distance in km between (latitude, longitude) pairs, via chord length."""

    def to_unit_vector(position):
        latitude, longitude = map(math.radians, position)
        cos_lat = math.cos(latitude)
        return (
            cos_lat * math.cos(longitude),
            cos_lat * math.sin(longitude),
            math.sin(latitude),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
