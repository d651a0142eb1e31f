"""CSV input and output."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ganttry.common.ranking import add_row_numbers
from ganttry.functions.core import column
from ganttry.sources.files import write_files

BYTE_ORDER_MARK = "\ufeff"

# String values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

MAX_NAME_CHARACTERS = 48
ROWS_PER_FILE = 20_000


def null_if_missing(
    value: Column, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Replace exact matches of `null_markers` with null. Whitespace is not trimmed first."""
    return when(~value.isin(*null_markers), value)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    row_number: str | None = None,
    missing_marks: Sequence[str] = NULL_MARKERS,
    **options: str,
) -> DataFrame:
    """Read CSV files that share a header. Columns are strings unless `schema` specifies otherwise.

    If `row_number` is set, add a zero-based row number column with that name, ordered by file path
    and then by position in the file. Pass `multiLine="false"` to let Spark split files whose
    fields contain no line breaks.
    """
    reader_options = {"header": "true", "multiLine": "true", "escape": '"', **options}
    df = spark.read.options(**reader_options).csv(path, schema)
    # Fail on mismatched headers, unless a column name is blank: Spark cannot validate that header.
    if not any(re.fullmatch(r"_c\d+", name) for name in df.columns):
        df = spark.read.options(**reader_options).csv(
            path, df.schema, enforceSchema=False
        )
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    cleaned_cols = {
        name: null_if_missing(column(name), missing_marks) for name in string_cols
    }
    output_cols = [
        cleaned_cols.get(name, column(name)).alias(name) for name in df.columns
    ]
    if row_number is None:
        return df.select(*output_cols)
    sort_cols = ["_file", "_offset", "_place"]
    with_position_df = df.select(
        *output_cols,
        expr("_metadata.file_path AS _file"),
        expr("_metadata.file_block_start AS _offset"),
        monotonically_increasing_id().alias("_place"),
    )
    return add_row_numbers(with_position_df, sort_cols, row_number, start=0).drop(
        *sort_cols
    )


def read_sheet(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Read a tab-separated UTF-16 spreadsheet export using `read_csv`."""
    return read_csv(spark, path, sep="\t", encoding="UTF-16", **kwargs)


def read_table_or_csv(
    spark: SparkSession, source: DataFrame | str, id_col: str
) -> DataFrame:
    """Return `source` unchanged if it is a DataFrame, otherwise read it as a CSV path.

    A CSV's `id_col` must contain integers. If the column is absent, it is added as a row number.
    """
    if isinstance(source, DataFrame):
        return source
    df = read_csv(spark, source)
    if id_col in df.columns:
        return df.withColumn(id_col, column(id_col).cast("bigint"))
    return read_csv(spark, source, row_number=id_col)


def write_csv(
    frame: DataFrame,
    path: str,
    bom: bool = False,
    index_col: str | None = None,
    folder_per: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Write UTF-8 CSV part files to the new directory `path`, with `index_col` first if given.

    Spreadsheet applications need `bom` to recognise non-Latin text. Leading and trailing
    whitespace is preserved. Output is partitioned by the `folder_per` columns. If `order` is set,
    rows are sorted across each directory's part files when those are read in file name order.
    """
    if order:
        frame = frame.withColumns(
            {name: column(name).cast("string") for name in folder_per}
        )
        frame = frame.orderBy(*map(column, dict.fromkeys([*folder_per, *order])))
    col_names = sorted(
        frame.columns, key=lambda name: (name in folder_per, name != index_col)
    )
    headers = [(BYTE_ORDER_MARK if bom else "") + col_names[0], *col_names[1:]]
    output_df = frame.select(*(column(name).cast("string") for name in col_names)).toDF(
        *headers
    )
    output_df.write.partitionBy(*folder_per).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def sanitize_path_segment(name: Column) -> Column:
    """Convert `name` to a safe path segment. Altered names get a hash suffix to avoid collisions."""
    sanitized = regexp_replace(name, r"\A[^\p{L}\p{N}]|[^\p{L}\p{M}\p{N} ._-]", "-")
    truncated = substring(sanitized, 1, MAX_NAME_CHARACTERS)
    with_hash = concat(truncated, lit("~"), F.hex(xxhash64(name)))
    return when((truncated == name) & (name != ""), name).otherwise(with_hash)


def _csv_line_sql(cells: str) -> str:
    """Build SQL that serializes the `cells` array as CSV, prefixing each field with a comma.

    Most lines contain no special characters, so they skip the per-field quoting check.
    """
    special_pattern = r"""r'[",\r\n]'"""
    quoted = f"""if(cell RLIKE {special_pattern}, '"' || replace(cell, '"', '""') || '"', cell)"""
    needs_quoting = f"array_join({cells}, '') RLIKE {special_pattern}"
    escaped_cells = (
        f"if({needs_quoting}, transform({cells}, cell -> {quoted}), {cells})"
    )
    return f"array_join(array('') || {escaped_cells}, ',', '')"


_CSV_ROW_SQL = f"(first_row + place) || {_csv_line_sql('cells')} || repeat(',', size(header) - size(cells))"
_CSV_ROWS_SQL = f"transform(rows, (cells, place) -> if(size(cells) <= size(header), {_CSV_ROW_SQL}, NULL))"
_CSV_TEXT_SQL = rf"concat_ws('\n', {_csv_line_sql('header')}, {_CSV_ROWS_SQL}, '')"


def write_grids(grids: DataFrame, path: str, group: Column, bom: Column) -> None:
    """Write (table_name, header, first_row, rows) chunks to `path/<group>/<table_name>.csv`.

    Each file contains the header followed by the rows, each prefixed with its row number. Rows
    with more fields than the header are dropped. Subsequent chunks of a table are written to
    `<table_name>+<first_row>.csv`. The Parquet manifest at `path/_files` lists the output files.
    """
    suffix = expr("if(first_row = 0, '', '+' || first_row) || '.csv'")
    file_name = concat(
        group, lit("/"), sanitize_path_segment(col("table_name")), suffix
    )
    text = concat(when(bom, BYTE_ORDER_MARK).otherwise(""), expr(_CSV_TEXT_SQL))
    write_files(
        grids.select(file_name.alias("name"), text.cast("binary").alias("content")),
        path,
    )
