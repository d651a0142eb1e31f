"""Jobs that extract tables from REST services."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col, lit

from ganttry.common.workspace import checkpoint
from ganttry.operators.service_tables import fetch_tables, to_record_tables
from ganttry.sources.csv import ROWS_PER_FILE, sanitize_path_segment, write_grids
from ganttry.sources.records import to_grids, explode_grid_rows, build_record_blocks
from ganttry.sources.releases import Release, publish_release
from ganttry.sources.service import Service


def extract_service(
    service: Service, output_path: str, rows_per_file: int = ROWS_PER_FILE
) -> Release:
    """Extract every table listed in each site's catalog.

    The release contains `csv/<site>/<table>.csv`, a single `rows` table with all rows, and a
    `failures` table listing the tables that returned no usable response.
    """
    responses_df = checkpoint(fetch_tables(service))
    grids_df = checkpoint(
        to_grids(build_record_blocks(to_record_tables(responses_df), rows_per_file))
    )
    outputs = {
        "csv": partial(
            write_grids,
            grids_df,
            group=sanitize_path_segment(col("site")),
            bom=lit(False),
        ),
        "rows": explode_grid_rows(grids_df),
        "failures": responses_df.filter("outcome != 'ok'").select(
            "site", "table_name", "outcome"
        ),
    }
    return publish_release(responses_df.sparkSession, output_path, outputs)
