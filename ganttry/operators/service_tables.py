"""Discover, fetch and diff the tables exposed by REST services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    try_parse_json,
    unhex,
)

from ganttry.common.ranking import top_n_per_group
from ganttry.functions import json
from ganttry.functions.core import evaluate_once
from ganttry.sources.blocks import split_into_blocks, explode_blocks
from ganttry.sources.service import REQUEST_KEY, Service

# Captures the table name from a catalogue entry.
TABLE_NAME_PATTERN = '"name":"([a-zA-Z0-9_]*)"'


def _extract_record_json(payload_col: str = "payload") -> Column:
    """Extract an array of JSON record strings from a response body, or null if it is invalid."""
    return json.elements(payload_col, "value")


def discover_tables(catalogues: DataFrame, body_col: str = "payload") -> DataFrame:
    """Return (site, name_no, table_name) for every name in the catalogues, including duplicates."""
    table_names = regexp_extract_all(body_col, lit(TABLE_NAME_PATTERN))
    return catalogues.select(
        "site", posexplode(table_names).alias("name_no", "table_name")
    )


def fetch_tables(service: Service, only: str | None = None) -> DataFrame:
    """Fetch each table in the catalogues once, or just the table named by `only`.

    Returns (site, table_name, url_path, response_id, outcome, record_count, records). `outcome` is
    'no_answer', 'bad_body' or 'ok', and `records` holds each record as a JSON string.
    """
    table_names = discover_tables(service.catalogues())
    requests = table_names.selectExpr(
        "site", "table_name || '/' AS url_path"
    ).distinct()
    if only is not None:
        # Filter on the join key so the predicate is also pushed down to the recorded response scan.
        requests = requests.filter(col("url_path") == f"{only}/")
    responses = service.answer(requests)
    parsed = responses.select(
        *REQUEST_KEY,
        "response_id",
        evaluate_once(_extract_record_json()).alias("records"),
    )
    return parsed.selectExpr(
        "site",
        "left(url_path, length(url_path) - 1) AS table_name",
        "url_path",
        "response_id",
        """CASE WHEN response_id IS NULL THEN 'no_answer'
                WHEN records IS NULL THEN 'bad_body'
                ELSE 'ok' END AS outcome""",
        "bigint(array_size(records)) AS record_count",
        "records",
    )


def to_record_tables(fetched_tables: DataFrame) -> DataFrame:
    """Select successful `fetch_tables` results in the schema `ganttry.sources.records` expects."""
    return fetched_tables.filter("outcome = 'ok'").select(
        "site", "table_name", "records"
    )


def extract_text_field(fetched_tables: DataFrame, field_name: str) -> DataFrame:
    """Return (site, row_no, text) per record, where text is the string in `field_name`, if any."""
    blocks = split_into_blocks(
        to_record_tables(fetched_tables), "records", ["site", "table_name"]
    )
    text = json.as_string(json.field(try_parse_json("record"), field_name))
    return explode_blocks(blocks, "records", "record").select(
        "site", "row_no", text.alias("text")
    )


def diff_latest_pulls(responses: DataFrame, id_field: str = "Id") -> DataFrame:
    """Return the records 'added', 'removed' or 'changed' between each table's last two valid pulls.

    Records are matched on the integer in `id_field`, keeping the first record per id in each pull,
    and are compared as JSON values. Only record ids and digests are shuffled for the comparison.
    """
    table_responses = responses.filter("http_status = 200 AND url_path != ''")
    valid_pulls = (
        table_responses.filter(_extract_record_json().isNotNull())
        .groupBy(*REQUEST_KEY, "fetched_at")
        .agg(F.max("response_id").alias("response_id"))
    )
    latest_pulls = (
        top_n_per_group(valid_pulls, REQUEST_KEY, [desc("fetched_at")], 2)
        .groupBy(*REQUEST_KEY)
        .agg(expr("collect_list(struct(response_id, place = 1 AS is_later)) AS pulls"))
        .filter("size(pulls) = 2")
        .selectExpr("inline(pulls)")
    )
    snapshots = table_responses.join(latest_pulls, "response_id").select(
        *REQUEST_KEY, "is_later", _extract_record_json().alias("records")
    )
    records = explode_blocks(
        split_into_blocks(snapshots, "records", REQUEST_KEY), "records", "text"
    )
    digests = records.withColumn(
        "record", evaluate_once(try_parse_json("text"))
    ).withColumns(
        {
            "record_id": json.as_whole_number(json.field("record", id_field)),
            "digest": unhex(sha2(json.canonical("text"), 256)),
        }
    )
    compared = (
        digests.filter("record_id IS NOT NULL")
        .groupBy(*REQUEST_KEY, "record_id")
        .agg(
            expr("min_by(digest, row_no) FILTER (WHERE NOT is_later) AS old"),
            expr("min_by(digest, row_no) FILTER (WHERE is_later) AS new"),
        )
    )
    return compared.filter("old IS DISTINCT FROM new").selectExpr(
        *REQUEST_KEY,
        "record_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change_kind",
    )
