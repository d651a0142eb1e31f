"""Schemas and loaders for the standard tables, each stored in a data folder as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_FIELDS = """
    task_code string, task_name string, wbs_id bigint, clndr_id bigint,
    target_drtn_hr_cnt double, total_float_hr_cnt double, phys_complete_pct double,
    act_start_date timestamp_ntz, act_end_date timestamp_ntz,
    early_start_date timestamp_ntz, early_end_date timestamp_ntz,
    late_start_date timestamp_ntz, late_end_date timestamp_ntz,
    target_start_date timestamp_ntz, target_end_date timestamp_ntz"""
WBS_FIELDS = "wbs_id bigint, wbs_name string, parent_wbs_id bigint"
CALENDAR_FIELDS = """
    clndr_id bigint, day_hr_cnt double, week_hr_cnt double, month_hr_cnt double,
    year_hr_cnt double"""

SCHEMAS = {
    "xer_task": f"row_id bigint, project string, {TASK_FIELDS}",
    "xer_wbs": f"row_id bigint, project string, {WBS_FIELDS}",
    "xer_calendar": f"row_id bigint, project string, {CALENDAR_FIELDS}",
    "schedule_files": """
        file_id bigint, file_path string, lang string, modified_at timestamp_ntz,
        file_bytes binary""",
    "sheet_files": "file_id bigint, file_path string, file_bytes binary",
    "risks": """
        risk_id bigint, board_id string, regions string, risk_category string, stakeholder string,
        risk_type string, risk_description string, risk_driver string, risk_impact string,
        cost_share double, risk_rating double, logged_at timestamp_ntz""",
    "lexicon": "word string, stop_word boolean, embedding array<float>",
    "risk_queries": "query_id bigint, query_text string",
    "score_requests": "request_id bigint, sent_at timestamp_ntz, payload string",
    "doc_register": "doc_no bigint, file_name string, doc_type string, filed_type string",
    "board_cards": "save_id bigint, card_id string, saved_at timestamp_ntz, card_json string",
    "service_responses": """
        response_id bigint, site string, url_path string, fetched_at timestamp_ntz,
        http_status int, payload string""",
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def load_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for validation and profiling jobs."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
