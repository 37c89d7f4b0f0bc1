"""SQL expressions for strict parsing of raw text. Invalid values become null.

Spark's casts also accept `120f`, `0x1p3`, `NaN`, date-only strings and time zones, so a regex
validates the format first. Validation is the expensive step; it is skipped for rows that satisfy
the SQL predicate ``known_good``.
"""

from __future__ import annotations

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_TIME = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"


def strip(text_sql: str) -> str:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return rf"btrim({text_sql}, ' \t\r')"


def parse_number(text_sql: str, known_good: str = "false") -> str:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    number_sql = (
        f"try_cast({_extract_full_match(text_sql, _DECIMAL, known_good)} AS double)"
    )
    return f"nullif(nullif({number_sql}, double('inf')), double('-inf'))"


def parse_time(text_sql: str, known_good: str = "false") -> str:
    """Parse a valid ``year-month-day hour:minute:second`` value as a ``timestamp_ntz``.

    The year must have four digits and the other fields one or two.
    """
    return (
        f"try_cast({_extract_full_match(text_sql, _TIME, known_good)} AS timestamp_ntz)"
    )


def parse_slashed_time(text_sql: str) -> str:
    """Parse ``year/month/day hour:minute:second`` with the same rules as ``parse_time``."""
    return parse_time(f"translate({text_sql}, '/-', '-/')")


def _extract_full_match(text_sql: str, pattern: str, known_good: str) -> str:
    return rf"if({known_good}, {text_sql}, regexp_extract({text_sql}, r'\A{pattern}\z', 0))"
