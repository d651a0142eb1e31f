"""Strict parsers for string columns. Malformed values become null.

Spark's built-in casts are too lenient for exports: they accept '5d' as five and '2024' as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr

from ganttry.functions.core import ColumnLike, column

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
XER_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d"
PLAN_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}"


def _cast_if_matches(text: ColumnLike, pattern: str, data_type: str) -> Column:
    return regexp_substr(column(text), lit(rf"\A{pattern}\z")).try_cast(data_type)


def parse_id(text: ColumnLike) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_number(text: ColumnLike) -> Column:
    """Parse a decimal number with an optional sign, fraction and exponent."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def parse_xer_time(text: ColumnLike) -> Column:
    """Parse a timestamp without a time zone, such as '2024-03-05 08:00'."""
    return _cast_if_matches(text, XER_TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_plan_time(text: ColumnLike) -> Column:
    """Parse a timestamp without a time zone, such as '2024-03-05T08:00:00.0'."""
    return _cast_if_matches(text, PLAN_TIMESTAMP_PATTERN, "timestamp_ntz")
