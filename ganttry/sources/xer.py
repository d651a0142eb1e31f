"""Parsing of XER schedule exports, a tab-separated text format containing multiple tables.

A '%T' line names a table, a '%F' line lists its fields and each '%R' line is a row. Markers are
recognized only at the start of a line, and values are never quoted. Only decoding runs in Python,
because Spark can neither read CP949 nor skip invalid bytes.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrow_udf,
    col,
    endswith,
    expr,
    lit,
    nullif,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from ganttry.functions.core import evaluate_once
from ganttry.functions.parsing import parse_id, parse_number, parse_xer_time
from ganttry.sources.blocks import BLOCK_ROWS, split_into_blocks, explode_blocks
from ganttry.sources.files import FILE_COLUMNS, with_project

CELL_PARSERS = {
    "string": lambda cell: nullif(cell, lit("")),
    "bigint": parse_id,
    "double": parse_number,
    "timestamp_ntz": parse_xer_time,
}

_SECTIONS_SQL = r"""
    transform(
        filter(split(text, r'\n%T(?![^\t\n])'), (section, position) -> position > 0),
        section -> struct(
            regexp_extract(substring_index(section, '\n', 1), r'\t([^\t]*)') AS table_name,
            section))"""

_DEDUPLICATED_SECTIONS_SQL = """
    filter(sections, (this, position) -> this.table_name != '' AND NOT array_contains(
        slice(sections.table_name, position + 2, size(sections)), this.table_name))"""


def is_xer(path_col: str = "file_path") -> Column:
    """Check whether the path has the `.xer` extension (case-sensitive)."""
    return endswith(path_col, lit(".xer"))


def xer_tables(files: DataFrame, needed: Sequence[str] = ()) -> DataFrame:
    """Return one row per XER file and table: `FILE_COLUMNS`, korean, table_name, fields and lines.

    `lines` contains the raw '%R' lines. If a file repeats a table name, the last occurrence is
    kept. If `needed` is given, only those tables are parsed, and only from files that contain all
    of them; every other table is listed with null `lines`.
    """
    text = arrow_udf(_decode, StringType())("file_bytes", "korean")
    exports = with_project(files.filter(is_xer())).selectExpr(
        "*", "lower(lang) <=> 'ko' AS korean"
    )
    file_columns = [*FILE_COLUMNS, "korean"]
    needed_names = lit(list(needed)).cast("array<string>")
    sections = (
        exports.withColumn("text", text)
        .selectExpr(*file_columns, f"{_SECTIONS_SQL} AS sections")
        .withColumn(
            "has_all", size(array_except(needed_names, "sections.table_name")) == 0
        )
        .selectExpr(*file_columns, "has_all", f"inline({_DEDUPLICATED_SECTIONS_SQL})")
    )
    all_lines = split("section", "\n")
    if needed:
        all_lines = when(col("has_all") & col("table_name").isin(*needed), all_lines)
    field_lists_sql = f"transform({_marker_filter_sql('%F')}, line -> {_cells('line')})"
    return sections.withColumn("all_lines", all_lines).selectExpr(
        *file_columns,
        "table_name",
        f"coalesce(try_element_at({field_lists_sql}, -1), array()) AS fields",
        f"{_marker_filter_sql('%R')} AS lines",
    )


def build_table_catalog(tables: DataFrame) -> DataFrame:
    """Return each table's fields, row count and counts of rows with too few or too many cells."""
    widths_sql = r"transform(lines, line -> octet_length(line) - octet_length(replace(line, '\t')))"
    return tables.selectExpr("*", f"{widths_sql} AS widths").selectExpr(
        "file_id",
        "project",
        "table_name",
        "fields",
        "bigint(size(widths)) AS row_count",
        "bigint(size(filter(widths, width -> width < size(fields)))) AS short_rows",
        "bigint(size(filter(widths, width -> width > size(fields)))) AS long_rows",
    )


def build_xer_blocks(tables: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Split the lines from `xer_tables` into blocks, the input of the functions below."""
    return split_into_blocks(tables, "lines", ["file_id", "table_name"], block_rows)


def as_grids(blocks: DataFrame) -> DataFrame:
    """Convert blocks to a `header` and `rows` of cells for `ganttry.sources.csv.write_grids`."""
    return blocks.selectExpr(
        "* EXCEPT (fields, lines)",
        "fields AS header",
        f"transform(lines, line -> {_cells('line')}) AS rows",
    )


def parse_xer_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per '%R' line, skipping overlong lines. Empty and missing cells are null."""
    padded_cells_sql = (
        "transform(fields, (field, position) -> nullif(get(cells, position), ''))"
    )
    return _filter_rows(blocks, "size(cells) <= size(fields)").selectExpr(
        "file_id", "project", "table_name", "row_no", f"{padded_cells_sql} AS cells"
    )


def find_overlong_rows(blocks: DataFrame) -> DataFrame:
    """Return the '%R' lines with more cells than fields, which the other row readers skip."""
    return _filter_rows(blocks.drop("korean"), "size(cells) > size(fields)")


def extract_typed_table(
    blocks: DataFrame, table_name: str, schema: str | StructType
) -> DataFrame:
    """Return the rows of `table_name` with `FILE_COLUMNS`, row_no and the columns of `schema`.

    Fields are resolved by name in each file. Missing fields and unparseable cells become null.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = [field.dataType.simpleString() for field in fields]
    if unsupported := sorted(set(types) - set(CELL_PARSERS)):
        raise ValueError(
            f"XER cells can be read as {list(CELL_PARSERS)}, not {unsupported}"
        )
    field_indices = transform(
        lit(fields.names), lambda field: array_position("fields", field).cast("int") - 1
    )
    table_blocks = blocks.filter(col("table_name") == table_name).withColumn(
        "places", field_indices
    )
    columns = [
        CELL_PARSERS[data_type](expr(f"get(cells, places[{index}])")).alias(field.name)
        for index, (field, data_type) in enumerate(zip(fields, types))
    ]
    valid_rows = _filter_rows(table_blocks, "size(cells) <= size(fields)")
    return valid_rows.select(*FILE_COLUMNS, "row_no", *columns)


def _decode(contents: pa.Array, korean: pa.Array) -> pa.Array:
    """Decode each file, normalize CRLF to LF and prepend a newline."""
    texts = (
        content.as_py().decode("cp949" if is_korean else "utf-8", "ignore")
        for content, is_korean in zip(contents, korean.to_pylist())
    )
    return pa.array(["\n" + text.replace("\r\n", "\n") for text in texts], pa.string())


def _marker_filter_sql(marker: str) -> str:
    return rf"filter(all_lines, line -> startswith(line, '{marker}\t') OR line = '{marker}')"


def _cells(line_col: str) -> str:
    return rf"slice(split({line_col}, '\t'), 2, octet_length({line_col}))"


def _filter_rows(blocks: DataFrame, condition: str) -> DataFrame:
    lines = explode_blocks(blocks, "lines", "line")
    return (
        lines.withColumn("cells", evaluate_once(expr(_cells("line"))))
        .drop("line")
        .filter(condition)
    )
