import re

from tests.brute_force import exact, group_rows
from tests.brute_force.schedules import format_cell, value_if_type
from tests.support import parse_strict_json


def group_successful_responses(tables):
    rows = [row for row in tables["service_responses"] if row["http_status"] == 200]
    rows.sort(key=lambda row: (row["fetched_at"], row["response_id"]))
    return group_rows(rows, "site", "url_path")


def parse_records(response):
    return value_if_type(
        (parse_strict_json(response["payload"]) or {}).get("value"), list
    )


def iter_listed_tables(tables):
    """Yield (site/table key, latest response or None, records or None) for each listed table."""
    responses = group_successful_responses(tables)
    for site, name in group_rows(service_table_names(tables), "site", "table_name"):
        response = responses.get((site, f"{name}/"), [None])[-1]
        yield {"site": site, "table_name": name}, response, response and parse_records(
            response
        )


def infer_header(records):
    return list(dict.fromkeys(key for record in records or [] for key in record))


def is_int64(value):
    """Return whether a JSON value is a 64-bit integer. 1.0 is the same JSON value as 1."""
    return type(value) in (int, float) and value % 1 == 0 and -(2**63) <= value < 2**63


def tag_json_types(value):
    """Tag the scalars in a JSON value so that true differs from 1, while 1 still equals 1.0."""
    if isinstance(value, dict):
        return {key: tag_json_types(item) for key, item in value.items()}
    if isinstance(value, list):
        return [tag_json_types(item) for item in value]
    return isinstance(value, bool), value


@exact
def service_table_names(tables):
    for (site, path), rows in group_successful_responses(tables).items():
        names = re.findall(r'"name":"(\w*)"', rows[-1]["payload"] or "", re.ASCII)
        for name_no, name in enumerate([] if path else names):
            yield {"site": site, "name_no": name_no, "table_name": name}


@exact
def service_fetch_tables(tables):
    for key, response, records in iter_listed_tables(tables):
        yield {
            **key,
            "url_path": key["table_name"] + "/",
            "response_id": response and response["response_id"],
            "outcome": (
                "no_answer" if not response else "bad_body" if records is None else "ok"
            ),
            "record_count": None if records is None else len(records),
        }


@exact
def service_extract_tables(tables):
    for key, _, records in iter_listed_tables(tables):
        header = infer_header(records)
        for row_no, record in enumerate(records or []):
            cells = [format_cell(record.get(name)) for name in header]
            yield {**key, "row_no": row_no, "header": header, "cells": cells}


@exact
def service_table_columns(tables):
    for key, _, records in iter_listed_tables(tables):
        for column_no, name in enumerate(infer_header(records)):
            values = [record[name] for record in records if name in record]
            yield {
                **key,
                "column_name": name,
                "column_no": column_no,
                "record_count": len(records),
                "present_count": len(values),
                "null_count": values.count(None),
            }


@exact
def service_pull_changes(tables):
    for (site, path), rows in group_successful_responses(tables).items():
        snapshots = {
            row["fetched_at"]: parse_records(row)
            for row in rows
            if parse_records(row) is not None
        }
        if not path or len(snapshots) < 2:
            continue
        old, new = (
            {
                row["Id"]: tag_json_types(row)
                for row in reversed(snapshot)
                if is_int64(row.get("Id"))
            }
            for snapshot in list(snapshots.values())[-2:]
        )
        for record_id in old.keys() | new.keys():
            change_kind = (
                "added"
                if record_id not in old
                else "removed" if record_id not in new else "changed"
            )
            if old.get(record_id) != new.get(record_id):
                yield {
                    "site": site,
                    "url_path": path,
                    "record_id": record_id,
                    "change_kind": change_kind,
                }
