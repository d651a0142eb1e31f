"""Queries over the document collection's change log of card saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.workspace import new_scratch_path
from ganttry.jobs.boards import back_up_board, upsert_card_saves
from ganttry.operators import cards
from ganttry.plans.inputs import MAIN_BOARD_ID, read_as_stream
from ganttry.sources.collection import get_current_cards
from ganttry.sources.tables import load
from ganttry.streaming.boards import board_totals, track_board_totals

MID_YEAR = "TIMESTAMP_NTZ '2024-07-01 00:00'"


def board_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Create a backup of the main board's current cards, with flag and amount normalized."""
    saves_df = load(spark, folder, "board_cards")
    return back_up_board(
        spark, saves_df, new_scratch_path(spark, "backup"), MAIN_BOARD_ID
    ).drop("card_json")


def board_backup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert later saves into a mid-year backup of all boards and return each card's merge action."""
    saves_df = load(spark, folder, "board_cards")
    backup_path = new_scratch_path(spark, "backup")
    before_df = upsert_card_saves(
        saves_df.filter(f"saved_at < {MID_YEAR}"), backup_path
    )
    after_df = upsert_card_saves(
        saves_df.filter(f"saved_at >= {MID_YEAR}"), backup_path
    )
    return cards.classify_merge_actions(before_df, after_df)


def board_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all saves and return each board's card count, flagged count and total amount."""
    output_path = new_scratch_path(spark, "board-totals")
    track_board_totals(
        read_as_stream(spark, folder, "board_cards"), output_path
    ).awaitTermination()
    return board_totals(spark, output_path)


def board_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields of the current cards and the JSON types observed for each."""
    return cards.field_profile(get_current_cards(load(spark, folder, "board_cards")))
