"""Ranking helpers that avoid shuffling a whole table or group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, monotonically_increasing_id, struct

from ganttry.common.workspace import checkpoint

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_INDEX_BITS = 33


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` for each key, pre-aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .selectExpr(
            *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
        )
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based rank in `place`.

    Spark keeps only `n` rows per group and input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {int(n)}")


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by `order`, which must be unique.

    Rows are range-partitioned and sorted, and each partition is offset by the total row count of
    the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = f"int(shiftright(_id, {ROW_INDEX_BITS}))"
    row_counts = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_counts, initial=start)
    )
    row_number = expr(
        f"array({offsets})[{partition_id}] + (_id & {(1 << ROW_INDEX_BITS) - 1})"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_id")
