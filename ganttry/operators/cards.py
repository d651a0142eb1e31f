"""Operators for cards in a schemaless document collection, stored as JSON in `card_json`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    posexplode_outer,
    try_parse_json,
    when,
)

from ganttry.common.workspace import checkpoint
from ganttry.functions import json
from ganttry.functions.coercion import coerce_flag, coerce_number
from ganttry.sources.collection import extract_board_id

FLAG_KEY = "field1"
AMOUNT_KEY = "field2"


def clean_cards(
    cards_df: DataFrame, flag_key: str = FLAG_KEY, amount_key: str = AMOUNT_KEY
) -> DataFrame:
    """Return cleaned (card_id, save_id, is_live, board_id, field1, field2, card_json) rows.

    `field1` is the flag coerced to a boolean and `field2` is the amount coerced to a number. Both
    are also written back to the document; its other fields are unchanged. For a deleted card, the
    document and all columns extracted from it are null.
    """
    is_live = col("card_json").isNotNull()
    cleaned_df = _parse_card_json(cards_df).select(
        "card_id",
        "save_id",
        is_live.alias("is_live"),
        extract_board_id("document").alias("board_id"),
        when(is_live, coerce_flag(json.field("document", flag_key))).alias("field1"),
        when(is_live, coerce_number(json.field("document", amount_key))).alias(
            "field2"
        ),
        "card_json",
    )
    replacements = {flag_key: "field1", amount_key: "field2"}
    return cleaned_df.withColumn(
        "card_json", json.set_json_fields("card_json", replacements)
    )


def extract_card_columns(
    cards_df: DataFrame, texts: Mapping[str, str], numbers: Mapping[str, str]
) -> DataFrame:
    """Return `card_id` and one column per mapped field. Values of the wrong JSON type are null."""
    return _parse_card_json(cards_df).select(
        "card_id",
        *(
            json.as_string(json.field("document", key)).alias(name)
            for key, name in texts.items()
        ),
        *(
            json.as_number(json.field("document", key)).alias(name)
            for key, name in numbers.items()
        ),
    )


def field_profile(cards_df: DataFrame) -> DataFrame:
    """Count cards by top-level key and JSON type, as (field_name, json_type, card_count).

    Cards that lack a key are counted under the type 'absent'.
    """
    entries = posexplode_outer(from_json("card_json", "map<string,variant>"))
    fields_df = cards_df.select(entries.alias("place", "field_name", "value"))
    # Each card explodes to exactly one first row, so the same pass also yields the card total.
    counts_df = checkpoint(
        fields_df.groupBy("field_name", json.json_type("value").alias("json_type")).agg(
            expr("count(*) AS card_count"),
            expr("count_if(nvl(place, 0) = 0) AS first_rows"),
        )
    )
    total_cards = counts_df.select(F.sum("first_rows")).scalar()
    present_df = counts_df.filter("field_name IS NOT NULL").drop("first_rows")
    absent_df = (
        present_df.groupBy("field_name")
        .agg(F.sum("card_count").alias("having"))
        .select(
            "field_name",
            lit("absent"),
            (total_cards - col("having")).alias("card_count"),
        )
    )
    return present_df.union(absent_df.filter("card_count > 0"))


def classify_merge_actions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify the change to each card between two snapshots of `clean_cards` output.

    `merge_action` is 'insert', 'delete', 'update' or 'keep'. Cards that are not live in either
    snapshot are excluded.
    """
    previous_df = before_df.filter("is_live").selectExpr(
        "card_id", "save_id AS earlier_save_id"
    )
    return (
        after_df.join(previous_df, "card_id", "left")
        .filter("is_live OR earlier_save_id IS NOT NULL")
        .selectExpr(
            "card_id",
            """CASE WHEN earlier_save_id IS NULL THEN 'insert'
                    WHEN NOT is_live THEN 'delete'
                    WHEN save_id != earlier_save_id THEN 'update'
                    ELSE 'keep' END AS merge_action""",
            "save_id",
            "board_id",
            "field1",
            "field2",
        )
    )


def _parse_card_json(cards_df: DataFrame) -> DataFrame:
    return cards_df.withColumn("document", try_parse_json("card_json"))
