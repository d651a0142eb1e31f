"""Jobs that back up board cards from a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.operators.cards import clean_cards
from ganttry.sources.collection import (
    CollectionSource,
    CollectionTarget,
    read_collection,
    replace_collection,
)
from ganttry.sources.store import KeyedStore


def back_up_board(
    spark: SparkSession,
    source: CollectionSource,
    target: CollectionTarget,
    board_id: str,
) -> DataFrame:
    """Overwrite the backup in `target` with one board's cleaned cards and return the backup.

    If the board has no cards, the existing backup is left unchanged.
    """
    cards = clean_cards(read_collection(spark, source, board_id)).drop(
        "is_live", "board_id"
    )
    return replace_collection(cards, target)


def upsert_card_saves(saves: DataFrame, backup_dir: str) -> DataFrame:
    """Upsert `saves` into the backup of all boards in `backup_dir` and return the updated backup.

    Deleted cards are kept as tombstones (`is_live` is false), so that an older, late-arriving save
    cannot restore them.
    """
    store = KeyedStore(saves.sparkSession, backup_dir, ["card_id"], ["save_id"])
    store.merge(clean_cards(saves))
    return store.read()
