"""Data profiling: null counts, category frequencies and row counts per cleaning stage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from ganttry.functions.core import column
from ganttry.operators.cleaning import (
    MIN_CATEGORY_ROWS,
    CleaningStage,
    is_missing,
    require_columns,
)
from ganttry.operators.splitting import TEST_SHARE


def null_profile(df: DataFrame) -> DataFrame:
    """Return (column_name, num_null, row_count) per column in one pass. NaN counts as null."""
    null_counts = array(*(count_if(is_missing(df, name)) for name in df.columns))
    totals = df.agg(null_counts.alias("missing"), expr("count(*) AS row_count"))
    unpivoted = explode(map_from_arrays(lit(df.columns), "missing"))
    return totals.select(unpivoted.alias("column_name", "num_null"), "row_count")


def category_counts(
    df: DataFrame, columns: Sequence[str], min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return (column_name, category, row_count, is_rare) for each non-null value in `columns`."""
    require_columns(df, columns)
    values = array(*(column(name).cast("string") for name in columns))
    unpivoted = explode(map_from_arrays(lit(list(columns)), values))
    return (
        df.select(unpivoted.alias("column_name", "category"))
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count(*) < {int(min_rows)} AS is_rare"),
        )
    )


def stage_counts(
    stages: Sequence[CleaningStage], test_share: float = TEST_SHARE
) -> DataFrame:
    """Return (stage_no, stage, row_count) per stage, then for the final 'train'/'test' split."""
    total_rows = col("rows")
    test_rows = expr(f"bigint(ceil(rows * {test_share}BD))")
    reports = []
    for index, (name, _, counts_df) in enumerate(stages):
        named_counts = [(name, total_rows)]
        if index == len(stages) - 1:
            named_counts += [("train", total_rows - test_rows), ("test", test_rows)]
        entries = [
            struct(lit(stage_no), lit(stage), count.alias("row_count"))
            for stage_no, (stage, count) in enumerate(named_counts, index)
        ]
        total_df = counts_df.selectExpr("coalesce(sum(_rows), 0) AS rows")
        reports.append(total_df.select(inline(array(*entries))))
    return reduce(DataFrame.union, reports).toDF("stage_no", "stage", "row_count")
