"""Type coercion for loosely typed flags and amounts. Inputs may be variants or plain typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, to_json, trim, when

from ganttry.functions.core import ColumnLike, column
from ganttry.functions.parsing import parse_number


def coerce_flag(value: ColumnLike) -> Column:
    """Return true only for boolean true and the number 1. The strings 'true' and '1' are false."""
    json_text = to_json(column(value).cast("variant"))
    return coalesce(json_text.isin("true", "1", "1.0"), lit(False))


def coerce_number(value: ColumnLike, default: float = 0.0) -> Column:
    """Coerce a number, numeric string or boolean true (as 1) to a double, else return `default`."""
    variant = column(value).cast("variant")
    return coalesce(
        parse_number(trim(variant.cast("string"))),
        when(to_json(variant) == "true", 1.0),
        lit(float(default)),
    )
