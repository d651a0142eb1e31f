"""Read document collections as save logs (change logs) of (save_id, card_id, card_json).

A card's current version is the row with the highest `save_id`. A null document is a tombstone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    parse_json,
    struct,
    to_json,
    try_parse_json,
    when,
)

from ganttry.common.ranking import latest_per_key
from ganttry.common.workspace import checkpoint
from ganttry.functions import json
from ganttry.functions.core import ColumnLike
from ganttry.sources.releases import publish_release, list_releases

BOARD_KEY = "boardId"


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection. Requires the MongoDB Spark connector on the classpath."""

    uri: str = field(repr=False)
    database: str
    collection: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents into a DataFrame with one column per field."""
        return spark.read.format("mongodb").load(**self._options)

    def replace(self, cards_df: DataFrame) -> None:
        """Drop the collection and insert the documents in `cards_df`.

        Fields are sent as JSON strings that the connector parses, so a field may have mixed types.
        The connector needs one column per field, so the field names are collected to the driver.
        """
        documents_df = checkpoint(
            cards_df.select(json.to_raw_json_map("card_json").alias("fields"))
        )
        field_names = (
            documents_df.selectExpr("explode(map_keys(fields)) AS name")
            .distinct()
            .toArrow()
        )
        field_cols = [
            col("fields")[name].alias(name)
            for name in sorted(field_names["name"].to_pylist())
        ]
        writer = (
            documents_df.select(*field_cols).write.format("mongodb").mode("overwrite")
        )
        writer.save(**self._options, convertJson="any", ignoreNullValues=True)

    @property
    def _options(self) -> dict[str, str]:
        namespace = {"database": self.database, "collection": self.collection}
        return {"connection.uri": self.uri, **namespace}


CollectionSource = str | DataFrame | MongoCollection
CollectionTarget = str | MongoCollection


def read_collection(
    spark: SparkSession, source: CollectionSource, board_id: str | None = None
) -> DataFrame:
    """Return (card_id, save_id, card_json) for the current cards of one board, or of all boards.

    `source` is a save log, the path of a JSON Lines export, or a database collection or other table
    with one column per field. In the last case, the board filter is pushed down to the scan.
    """
    if isinstance(source, MongoCollection):
        source = source.read(spark)
    if isinstance(source, str):
        lines_df = spark.read.text(source).filter("trim(value) != ''")
        card_id = json.field(parse_json("value"), "_id").cast("string")
        source = _to_save_log(lines_df, card_id, col("value"))
    if "card_json" in source.columns:
        return get_current_cards(source, board_id)
    documents_df = (
        source if board_id is None else source.filter(col(BOARD_KEY) == board_id)
    )
    return _to_save_log(documents_df, col("_id").cast("string"), to_json(struct("*")))


def get_current_cards(saves_df: DataFrame, board_id: str | None = None) -> DataFrame:
    """Return the latest (card_id, save_id, card_json) per non-deleted card, optionally by board.

    A save on another board is equivalent to a deletion, so its JSON is nulled before the shuffle.
    """
    card_json = col("card_json")
    if board_id is not None:
        card_json = when(
            extract_board_id(try_parse_json(card_json)) == board_id, card_json
        )
    versions_df = saves_df.select("card_id", "save_id", card_json.alias("card_json"))
    return latest_per_key(versions_df, ["card_id"], ["save_id"]).filter(
        "card_json IS NOT NULL"
    )


def extract_board_id(document: ColumnLike) -> Column:
    """Return the board ID of a parsed card, or null if it is missing or not a string."""
    return json.as_string(json.field(document, BOARD_KEY))


def replace_collection(cards_df: DataFrame, target: CollectionTarget) -> DataFrame:
    """Overwrite the backup at `target` with `cards_df`, then read it back and return it.

    For a folder target, the backup is the 'cards' table of a release. Empty input leaves the
    existing backup unchanged, since it more likely indicates a wrong filter than an empty board.
    """
    spark = cards_df.sparkSession
    cards_df = checkpoint(cards_df)
    has_cards = not cards_df.isEmpty()
    if isinstance(target, MongoCollection):
        if has_cards:
            target.replace(cards_df)
        return read_collection(spark, target)
    if has_cards:
        publish_release(spark, target, {"cards": cards_df})
    return next(
        (release.table("cards") for release in list_releases(spark, target)), cards_df
    )


def _to_save_log(
    documents_df: DataFrame, card_id: Column, card_json: Column
) -> DataFrame:
    return documents_df.select(
        card_id.alias("card_id"), expr("0L AS save_id"), card_json.alias("card_json")
    )
