import json
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from ganttry.common.workspace import stage
from ganttry.jobs.boards import back_up_board, upsert_card_saves
from ganttry.sources.collection import MongoCollection, read_collection
from ganttry.sources.tables import load
from tests.support import make_df, get_physical_plan, rows, write_files


def write_card_export(tmp_path, dir_name, *cards):
    return write_files(
        tmp_path / dir_name, {"cards.json": "\n\n".join(map(json.dumps, cards))}
    )


def documents(cards_df):
    return [
        json.loads(card_json) for _, card_json in rows(cards_df, "card_id", "card_json")
    ]


def test_backup_normalizes_two_fields_and_preserves_others(spark, tmp_path, output):
    other_fields = {
        "_id": "1",
        "boardId": "b",
        "a.b": {"n": [1.5, None]},
        "Field1": "한",
        "none": None,
    }
    card = {**other_fields, "field1": "true", "field2": "3.5"}
    source = write_card_export(tmp_path, "in", card, {"_id": "2", "boardId": "c"})
    assert documents(back_up_board(spark, source, output, "b")) == [
        {**other_fields, "field1": False, "field2": 3.5}
    ]


def test_backup_preserves_numbers_not_representable_as_doubles(spark, output):
    card_json = f'{{"boardId":"b","long":{"123" * 15},"deep":[1e400,12345678901234567.89],"field2":"7"}}'
    backup_df = back_up_board(
        spark, make_df(spark, "board_cards", [(1, "1", None, card_json)]), output, "b"
    )
    before, after = (
        json.loads(text, parse_float=Decimal)
        for text in (card_json, backup_df.first().card_json)
    )
    assert after == {**before, "field1": False, "field2": 7}


def test_mongo_write_supports_cards_with_thousands_of_fields(spark, monkeypatch):
    written_rows = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **_: written_rows.extend(writer._df.collect()),
    )
    cards_df = make_df(
        spark, "card_json string", [[json.dumps({f"f{n}": n for n in range(2001)})]]
    )
    # The URI is a test placeholder.
    MongoCollection("mongodb://database.invalid", "projects", "backup").replace(
        cards_df
    )
    assert written_rows[0].asDict() == {f"f{n}": str(n) for n in range(2001)}


def test_backup_is_overwritten_unless_new_result_is_empty(spark, tmp_path, output):
    first_export = write_card_export(tmp_path, "first", {"_id": "1", "boardId": "b"})
    second_export = write_card_export(tmp_path, "second", {"_id": "2", "boardId": "b"})
    assert rows(back_up_board(spark, first_export, output, "wrong board")) == []
    assert rows(back_up_board(spark, first_export, output, "b"), "card_id") == [("1",)]
    assert rows(back_up_board(spark, second_export, output, "b"), "card_id") == [("2",)]
    assert rows(
        back_up_board(spark, first_export, output, "wrong board"), "card_id"
    ) == [("2",)]


def test_board_filter_is_pushed_down_for_typed_collection(spark):
    typed_df = stage(
        make_df(
            spark, "_id long, boardId string, field1 int", [(1, "b", 1), (2, "c", 1)]
        )
    )
    cards_df = read_collection(spark, typed_df, "b")
    assert "EqualTo(boardId,b)" in get_physical_plan(cards_df)
    assert documents(cards_df) == [{"_id": 1, "boardId": "b", "field1": 1}]


def test_backup_to_mongo_writes_each_field_as_json_string(spark, tmp_path):
    storage_path = str(tmp_path / "stored.json")

    class FakeMongoConnector(DataSource, DataSourceReader, DataSourceWriter):
        @classmethod
        def name(cls):
            return "mongodb"

        def schema(self):
            return "_id string, boardId string, field1 boolean, field2 double"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            assert overwrite and self.options["convertJson"] == "any"
            return self

        def read(self, partition):
            yield tuple(map(json.loads, json.loads(Path(storage_path).read_text())))

        def write(self, iterator):
            for row in iterator:
                Path(storage_path).write_text(json.dumps(row))
            return WriterCommitMessage()

    spark.dataSource.register(FakeMongoConnector)
    # The URI is a test placeholder.
    target = MongoCollection("mongodb://database.invalid", "projects", "backup")
    source = write_card_export(
        tmp_path, "in", {"_id": "7", "boardId": "b", "field1": 1, "field2": "2.5"}
    )
    expected = [{"_id": "7", "boardId": "b", "field1": True, "field2": 2.5}]
    assert documents(back_up_board(spark, source, target, "b")) == expected
    assert documents(back_up_board(spark, source, target, "wrong board")) == expected


def test_upsert_card_saves_is_idempotent(spark, odd_folder, output):
    saves_df = load(spark, odd_folder, "board_cards")
    upserted_rows = rows(upsert_card_saves(saves_df, output))
    assert (
        rows(upsert_card_saves(saves_df.filter("save_id < 40"), output))
        == upserted_rows
    )
