"""Schedule arithmetic: working days and float."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, try_divide

from ganttry.functions.core import ColumnLike, column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
STANDARD_DAY_HOURS = 8


def seconds_to_workdays(
    seconds: ColumnLike, day_hours: float = STANDARD_DAY_HOURS
) -> Column:
    """Convert working seconds to workdays of `day_hours` hours."""
    return column(seconds) / SECONDS_PER_HOUR / day_hours


def hours_to_workdays(hours: ColumnLike, day_hours: ColumnLike) -> Column:
    """Convert working hours to workdays of `day_hours` hours. Returns null if `day_hours` is zero."""
    return try_divide(column(hours), column(day_hours))


def float_days(late: ColumnLike, early: ColumnLike) -> Column:
    """Return the calendar days from `early` to `late`, rounded down: -9 h is -1 and +15 h is 0."""
    seconds = (column(late) - column(early)).cast("decimal(19,6)")
    return floor(seconds / SECONDS_PER_DAY).cast("bigint")
