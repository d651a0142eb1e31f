import csv
import io
import re

from tests.brute_force import exact

MISSING = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
SQL_COLUMNS = (
    "Risk_No regions Risk_Description Risk_Rating_Pre Cost_Time Closed_YN Owner__Team"
)


def parse_sheets(tables, extensions):
    """Yield (file_id, header, rows by row number) per sheet, skipping rows wider than the header."""
    csv.field_size_limit(2**30)
    for file in sorted(tables["sheet_files"], key=lambda file: file["file_id"]):
        if file["file_path"].endswith(extensions):
            is_tsv = file["file_path"].endswith(".txt")
            text = file["file_bytes"].decode("utf-16" if is_tsv else "utf-8-sig")
            reader = csv.reader(
                io.StringIO(text, newline=""), delimiter="\t" if is_tsv else ","
            )
            header, *records = [line for line in reader if line] or [[]]
            rows = {
                row_no: [None if cell in MISSING else cell for cell in cells]
                + [None] * (len(header) - len(cells))
                for row_no, cells in enumerate(records)
                if len(cells) <= len(header)
            }
            yield file["file_id"], header, rows


def sanitize_sql_name(name):
    return re.sub("[ -]", "_", re.sub("[()./]", "", name)).replace("__", "_")


@exact
def sheet_records(tables):
    for file_id, header, rows in parse_sheets(tables, (".txt", ".csv")):
        for row_no, cells in rows.items():
            yield {
                "file_id": file_id,
                "row_no": row_no,
                "header": header,
                "cells": cells,
            }


@exact
def sheet_null_profile(tables):
    for file_id, header, rows in parse_sheets(tables, ".txt"):
        for column_no, name in enumerate(header):
            yield {
                "file_id": file_id,
                "column_no": column_no,
                "column_name": name,
                "record_count": len(rows),
                "num_null": sum(cells[column_no] is None for cells in rows.values()),
            }


@exact
def sql_header_names(tables):
    for file_id, header, _ in parse_sheets(tables, ".csv"):
        names = [sanitize_sql_name(name) for name in header]
        for column_no, (old, new) in enumerate(zip(header, names)):
            key = {"file_id": file_id, "column_no": column_no}
            yield {
                **key,
                "old_name": old,
                "new_name": new,
                "collides": names.count(new) > 1,
            }


@exact
def csv_to_sql_table(tables):
    for _, header, rows in parse_sheets(tables, ".csv"):
        names = {
            i: sanitize_sql_name(name)
            for i, name in enumerate(header)
            if name != "dropcolumn"
        }
        if "dropcolumn" in header and sorted(names.values()) == sorted(
            SQL_COLUMNS.split()
        ):
            for cells in rows.values():
                yield {
                    name: cells[column_no] or "None"
                    for column_no, name in names.items()
                }
