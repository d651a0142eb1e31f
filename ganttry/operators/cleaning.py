"""Column and row cleaning for registers and lists."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, trim, when

from ganttry.common.scaling import collect_if_small, skew_join
from ganttry.common.workspace import checkpoint, stage
from ganttry.functions.core import ColumnLike, column, quote_identifier
from ganttry.functions.parsing import parse_number
from ganttry.functions.text import SQL_NAME_REPLACEMENTS

ALL_AREAS = "total"
MIN_CATEGORY_ROWS = 5
MAX_LISTED_CATEGORIES = 2000


def require_columns(df: DataFrame, names: Iterable[str], table: str = "input") -> None:
    """Fail fast with a ValueError if `df` is missing any of the named columns."""
    if missing_cols := [name for name in names if name not in df.columns]:
        raise ValueError(f"The {table} table lacks the columns {missing_cols}")


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate matching nulls and floating-point NaNs, but not empty strings."""
    if df.schema[name].dataType.typeName() in ("float", "double"):
        return expr(
            f"{quote_identifier(name)} IS NULL OR isnan({quote_identifier(name)})"
        )
    return expr(f"{quote_identifier(name)} IS NULL")


def select_rename(df: DataFrame, sources: Mapping[str, ColumnLike]) -> DataFrame:
    """Select each column or expression in `sources`, in order, aliased to its key."""
    require_columns(
        df, [source for source in sources.values() if isinstance(source, str)]
    )
    return df.select(*(column(source).alias(name) for name, source in sources.items()))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike `DataFrame.drop`, raise if one does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def filter_area(df: DataFrame, area: str, area_col: str = "regions") -> DataFrame:
    """Filter to rows that match `area` exactly, or return all rows if `area` is 'total'."""
    return df if area == ALL_AREAS else df.filter(column(area_col) == area)


def drop_missing(
    df: DataFrame, how: str = "any", subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows in which 'any' or 'all' of the `subset` columns are missing."""
    names = df.columns if subset is None else subset
    require_columns(df, names)
    combine = {"any": or_, "all": and_}[how]
    return df.filter(~reduce(combine, [is_missing(df, name) for name in names]))


def fill_missing_text(df: DataFrame, fill_value: str = "None") -> DataFrame:
    """Cast every column to a non-nullable string, replacing missing values with `fill_value`."""
    string_cols = {
        name: coalesce(
            when(~is_missing(df, name), column(name).cast("string")), lit(fill_value)
        )
        for name in df.columns
    }
    return select_rename(df, string_cols)


def cast_to_double(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to double. Non-numeric strings become missing values."""
    dtypes = dict(df.dtypes)
    numeric_cols = {
        name: (
            parse_number(trim(column(name)))
            if dtypes[name] == "string"
            else column(name)
        )
        for name in names
        if dtypes[name] != "double"
    }
    return df.withColumns(
        {name: col.cast("double") for name, col in numeric_cols.items()}
    )


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns by applying `SQL_NAME_REPLACEMENTS`. Raise if the new names collide."""
    names = df.columns
    for old, new in SQL_NAME_REPLACEMENTS:
        names = [name.replace(old, new) for name in names]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several headers become {duplicates}")
    return df.toDF(*names)


class CleaningStage(NamedTuple):
    """The result of one cleaning step.

    `rows` holds the remaining rows. `tally` is a small aggregate whose `_rows` column sums to
    their count.
    """

    name: str
    rows: DataFrame
    tally: DataFrame


def drop_rare_values(
    df: DataFrame, name: str, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Drop rows whose non-null value in column `name` occurs fewer than `min_rows` times."""
    return cleaning_stages(df, [name], [name], min_rows)[1].rows


def cleaning_stages(
    df: DataFrame,
    categories: Sequence[str],
    required: Sequence[str],
    min_rows: int = MIN_CATEGORY_ROWS,
) -> list[CleaningStage]:
    """Clean a training table and return the rows remaining after each named step.

    Rare values are dropped first, one category column at a time, based on their frequency among
    the remaining rows. Incomplete rows are dropped last, so a category may end up with fewer than
    `min_rows` rows. A single scan counts every combination of categories, and all steps are
    computed from those counts.
    """
    require_columns(df, [*categories, *required], "training")
    is_incomplete = reduce(or_, [is_missing(df, name) for name in required])
    grouped = df.groupBy(*map(column, categories), is_incomplete.alias("_incomplete"))
    counts_df = checkpoint(grouped.agg(F.count("*").alias("_rows")))
    stages = [CleaningStage("loaded", df, counts_df)]
    for name in categories:
        filter_common = _common_value_filter(counts_df, name, min_rows)
        df, counts_df = filter_common(df), filter_common(counts_df)
        stages.append(CleaningStage(name, df, counts_df))
    return [
        *stages,
        CleaningStage(
            "complete", df.filter(~is_incomplete), counts_df.filter("NOT _incomplete")
        ),
    ]


def _common_value_filter(
    counts_df: DataFrame, name: str, min_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps nulls and values of `name` occurring at least `min_rows` times.

    A small set of values is applied as an `isin` predicate on the scan; a large one is joined.
    """
    value = column(name).cast("string")
    value_counts_df = (
        counts_df.filter(value.isNotNull())
        .groupBy(value.alias("_value"))
        .agg(F.sum("_rows"))
    )
    common_df = (
        value_counts_df.toDF("_value", "rows")
        .filter(f"rows >= {int(min_rows)}")
        .select("_value")
    )
    common_values = collect_if_small(common_df, MAX_LISTED_CATEGORIES)
    if common_values is not None:
        is_common = value.isNull() | value.isin(
            sorted(common_values["_value"].to_pylist())
        )
        return lambda df: df.filter(is_common)
    lookup_df = stage(common_df.withColumn("_common", lit(True)))

    def filter_by_join(df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            df.withColumn("_value", value), lookup_df, ["_value"], "left"
        )
        return joined_df.filter("_value IS NULL OR _common").drop("_value", "_common")

    return filter_by_join
