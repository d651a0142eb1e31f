"""Pairwise comparison of two DataFrames in bounded-size tiles, with no cross join or broadcast."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import stage

TILE_ROWS = 2048


def cogroup_by_cell(
    left: DataFrame,
    right: DataFrame,
    combine: Callable[[pa.Table, pa.Table], pa.Table | None],
    schema: StructType,
    split_right: bool,
    left_slice_rows: int = TILE_ROWS,
    right_slice_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cogroup both DataFrames by `cell` and apply `combine` to each tile of the cells in `left`.

    Within a cell, the left side is hash-partitioned into slices of about `left_slice_rows` rows.
    If `split_right` is set, the right side is split likewise by `right_slice_rows`. Slices are
    replicated so that each (left slice, right slice) pair, or tile, forms its own group.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())
    cell_keys = left.selectExpr("cell", "true AS is_left")
    if split_right:
        cell_keys = cell_keys.union(right.selectExpr("cell", "false"))
    slice_counts = cell_keys.groupBy("cell").agg(
        expr(f"int(ceil(count_if(is_left) / {left_slice_rows})) AS left_slices"),
        expr(
            f"greatest(1, int(ceil(count_if(NOT is_left) / {right_slice_rows}))) AS right_slices"
        ),
    )
    slice_counts = stage(slice_counts.where("left_slices > 0"))

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        hash_cols = ", ".join(name for name in df.columns if name != "vector")
        sliced = skew_join(df, slice_counts, ["cell"]).selectExpr(
            *df.columns,
            f"pmod(hash({hash_cols}), {side}_slices) AS {side}_slice",
            f"explode(sequence(0, {other_side}_slices - 1)) AS {other_side}_slice",
        )
        return sliced.groupBy("cell", "left_slice", "right_slice")

    def combine_tile(left_slice: pa.Table, right_slice: pa.Table) -> pa.Table:
        result = combine(left_slice, right_slice) if left_slice.num_rows else None
        if result is None:
            return arrow_schema.empty_table()
        return result.select(arrow_schema.names).cast(arrow_schema)

    cogrouped = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return cogrouped.applyInArrow(combine_tile, schema.toNullable())
