"""Split a file's rows into blocks so that one very large file does not cause a straggler task.

Each file is read by a single task, which only finds the row boundaries. More expensive work, such
as splitting cells, parsing values and writing, is done per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ganttry.common.scaling import spread

BLOCK_ROWS = 2000

# The largest file that Spark can store in a single column value.
MAX_FILE_BYTES = 2 << 30


def split_into_blocks(
    df: DataFrame,
    array_col: str,
    key_cols: Sequence[str],
    rows_per_block: int = BLOCK_ROWS,
) -> DataFrame:
    """Split `array_col` into one row per block, with the block's starting offset in `first_row`.

    An empty or null array yields a single block. Blocks are repartitioned only if the input is
    small enough that a single file could exceed the average amount of data per core.
    """
    blocks_sql = f"""
        transform(sequence(0, greatest(size({array_col}) - 1, 0), {rows_per_block}), first -> struct(
            bigint(first) AS first_row, slice({array_col}, first + 1, {rows_per_block}) AS {array_col}))"""
    blocks_df = df.selectExpr(
        *(name for name in df.columns if name != array_col), f"inline({blocks_sql})"
    )
    return spread(blocks_df, *key_cols, "first_row", split_bytes=MAX_FILE_BYTES)


def explode_blocks(blocks_df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode `array_col` into `output_col`, adding each element's file-level `row_no`."""
    passthrough_cols = [
        name for name in blocks_df.columns if name not in (array_col, "first_row")
    ]
    # posexplode_outer stops Spark from inferring a non-empty filter that recomputes `array_col`.
    exploded_df = blocks_df.selectExpr(
        "*", f"posexplode_outer({array_col}) AS (_place, {output_col})"
    )
    return exploded_df.filter("_place IS NOT NULL").selectExpr(
        *passthrough_cols, "first_row + _place AS row_no", output_col
    )
