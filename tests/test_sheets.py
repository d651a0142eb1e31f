import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from ganttry.jobs.word_graphs import build_sheet_word_graphs
from ganttry.operators import cleaning, profiling
from ganttry.sources import csv
from tests.support import files, make_df, rows, write_files


@pytest.fixture
def table():
    return f"t{uuid.uuid4().hex}"


def test_csv_round_trip(spark, output):
    data = [(' a,"b"\nc ', 0), ("한글\\", 1), (None, 2)]
    csv.write_csv(
        make_df(spark, "`x.y` string, n long", data), output, bom=True, index_col="n"
    )
    parts = [part.read_bytes() for part in Path(output).glob("*.csv")]
    assert all(part.startswith(b"\xef\xbb\xbfn,") for part in parts)
    assert rows(csv.read_csv(spark, output, "n long, `x.y` string")) == [
        row[::-1] for row in data
    ]


def test_read_csv_allows_blank_column_name_but_rejects_mismatched_headers(
    spark, tmp_path
):
    indexed_dir = write_files(tmp_path / "indexed", {"a.csv": ",a\n0,x\n"})
    assert rows(csv.read_csv(spark, indexed_dir)) == [("0", "x")]
    mismatched_dir = write_files(
        tmp_path / "mixed", {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n2,1\n"}
    )
    with pytest.raises(Exception, match="header does not conform"):
        rows(csv.read_csv(spark, mismatched_dir))


def test_write_csv_partitions_by_column(spark, output):
    df = make_df(spark, "Project string, n long", [("a/b", 1), ("c", 2)])
    csv.write_csv(df, output, bom=True, folder_per=["Project"])
    written = {
        part.parent.name: part.read_text("utf-8")
        for part in Path(output).glob("*/*.csv")
    }
    assert written == {"Project=a%2Fb": "\ufeffn\n1\n", "Project=c": "\ufeffn\n2\n"}


def test_sheet_records_are_numbered_across_files(spark, tmp_path):
    texts = {"b.txt": "id\ttext\n3\tN/A\n", "a.txt": 'id\ttext\n1\t"두\n줄"\n2\t \n'}
    input_dir = write_files(
        tmp_path, {name: text.encode("utf-16") for name, text in texts.items()}
    )
    df = csv.read_sheet(spark, input_dir, row_number="row_no")
    assert rows(df) == [("1", "두\n줄", 0), ("2", " ", 1), ("3", None, 2)]


def test_column_cleaning(spark):
    data = [("North", 1.0), (None, float("nan")), ("north", None)]
    df = make_df(spark, "regions string, `Rating (Pre.)` double", data)
    assert rows(profiling.null_profile(df)) == [
        ("Rating (Pre.)", 2, 3),
        ("regions", 1, 3),
    ]
    assert rows(cleaning.drop_missing(df)) == data[:1]
    assert rows(cleaning.filter_area(df, "North")) == data[:1]
    assert cleaning.drop_missing(df, "all").count() == 2
    assert cleaning.filter_area(df, "total").count() == 3
    filled_df = cleaning.sanitize_headers(cleaning.fill_missing_text(df))
    assert rows(filled_df, "Rating_Pre") == [("1.0",), ("None",), ("None",)]
    renamed_df = cleaning.select_rename(df, {"one": lit(1), "rating": "Rating (Pre.)"})
    assert renamed_df.columns == ["one", "rating"]
    assert cleaning.drop_columns(df, ["Rating (Pre.)"]).columns == ["regions"]
    with pytest.raises(ValueError, match="absent"):
        cleaning.drop_columns(df, ["absent"])
    with pytest.raises(ValueError, match="a_b"):
        cleaning.sanitize_headers(df.toDF("a b", "a-b"))


@pytest.mark.parametrize("max_listed", [0, 100])
def test_rare_values_are_removed_in_column_order(spark, monkeypatch, max_listed):
    monkeypatch.setattr(cleaning, "MAX_LISTED_CATEGORIES", max_listed)
    pairs = [("x", "p"), ("x", "p"), ("x", "q"), ("y", "q"), (None, "r"), ("x", "r")]
    df = make_df(spark, "a string, b string", pairs)

    def get_remaining_values(columns):
        return [
            b for _, b in rows(cleaning.cleaning_stages(df, columns, columns, 2)[-1][1])
        ]

    assert get_remaining_values(["a", "b"]) == ["p", "p", "r"]
    assert get_remaining_values(["b", "a"]) == ["p", "p", "q", "r"]


def test_stage_counts_are_computed_in_single_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = make_df(spark, "a string, b string", ["xp", "xp", "xq", "yq", (None, "p")])
    stages = cleaning.cleaning_stages(
        df.mapInArrow(count_rows, df.schema), "ab", "ab", 2
    )
    assert [count for *_, count in rows(profiling.stage_counts(stages))] == [
        5,
        4,
        3,
        2,
        1,
        1,
    ]
    assert rows_scanned.value == 5


def test_edge_weights_are_independent_of_file_modification_time(
    spark, tmp_path, output
):
    texts = {
        "a.txt": "Text\nCrane delay.\nCrane delay.\n",
        "b.txt": "Text\nDelay crane.\n",
    }
    contents = {name: text.encode("utf-16") for name, text in texts.items()}
    for mtime in range(1000, 1004):
        input_dir = write_files(tmp_path / "in", contents, mtime)
        release = build_sheet_word_graphs(
            spark, input_dir, "Text", output, min_degree=1
        )
        assert rows(release.table("edges"), "weight") == [(1,)]
