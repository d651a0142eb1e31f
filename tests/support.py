"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ganttry.sources.tables import SCHEMAS


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Keys missing from a dict become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. `schema` is a DDL string or the name of a table in `SCHEMAS`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def files(spark, contents, lang=None):
    """Build a `schedule_files` DataFrame, with IDs from 1, from a mapping of paths to text or bytes."""
    rows = [
        (
            file_id,
            path,
            lang,
            datetime(2024, 1, 1),
            body.encode() if isinstance(body, str) else body,
        )
        for file_id, (path, body) in enumerate(contents.items(), 1)
    ]
    return make_df(spark, "schedule_files", rows)


def write_files(base_dir, contents, mtime=None):
    """Write text or bytes to paths relative to `base_dir`, and return `base_dir` as a string."""
    for relative_path, body in contents.items():
        path = base_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
        if mtime:
            os.utime(path, (mtime, mtime))
    return str(base_dir)


def local(path):
    return path.removeprefix("file:")


def rows(df, *columns):
    """Collect the rows as deterministically sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_order)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def parse_strict_json(text):
    """Parse `text` as a JSON object, returning None if it is invalid JSON or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        decoded = text.decode() if isinstance(text, bytes) else text
        value = json.loads(decoded, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring order and within floating-point tolerance."""
    actual, expected = (
        sorted((sorted(row.items()) for row in records), key=_row_sort_key)
        for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{dict(actual_row)} should be {dict(expected_row)}"
    assert len(actual) == len(expected)


_INEXACT_COLUMN_KEYWORDS = (
    "score",
    "distance",
    "vector",
    "features",
    "rmse",
    "mean",
    "norm",
    "share",
    "amount",
)
_INEXACT_COLUMN_KEYWORDS += ("_hours", "_to_date")


def _row_sort_key(cells):
    is_inexact = [
        any(keyword in name for keyword in _INEXACT_COLUMN_KEYWORDS)
        for name, _ in cells
    ]
    return [
        _order(cell[1])
        for _, cell in sorted(zip(is_inexact, cells), key=lambda pair: pair[0])
    ]


def _order(value):
    if value is None or value != value:
        return (value is None, 0)
    if isinstance(value, (list, tuple)):
        return (2, [_order(item) for item in value])
    return (2, round(value, 6) if isinstance(value, float) else value)


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = left != left and right != right
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right
