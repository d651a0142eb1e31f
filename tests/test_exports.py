"""File-based tests for schedule exports. All exports are synthetic; some are deliberately malformed."""

import csv
from pathlib import Path

import pytest

from ganttry.jobs import schedules as jobs
from ganttry.operators.activities import ACTIVITY_HEADERS
from ganttry.sources import xer as xer_source
from ganttry.sources.csv import read_csv
from ganttry.sources.files import read_files, unpack_files
from tests.odd_tables import xer
from tests.support import files, local, get_physical_plan, rows, write_files

BOM = "\ufeff"


def make_xer_export(*task_codes):
    tasks = [
        "%T|TASK",
        "%F|task_code|wbs_id|clndr_id",
        *(f"%R|{code}|1|1" for code in task_codes),
    ]
    return xer(*tasks, "%T|PROJWBS", "%T|CALENDAR", "%F|clndr_id|day_hr_cnt", "%R|1|8")


def read_written_tables(release):
    tables = {}
    for path in Path(local(release.part_path("csv"))).glob("*/*.csv"):
        with open(path, newline="", encoding="utf-8") as stream:
            tables[path.parent.name.rsplit("_", 1)[0], path.stem] = list(
                csv.reader(stream)
            )
    return tables


def test_exports_xer_tables_to_csv(spark, tmp_path, output):
    lines = [
        "%T|TASK",
        "%F|id|name",
        '%R|| 한갂, "%T" ',
        "%R|1|2|3",
        "%R|4",
        "%T|RSRC",
        "%F|id",
    ]
    input_dir = write_files(
        tmp_path / "in",
        {
            "week 1/부산.v2.xer": xer(*lines, ending="\r\n").encode("cp949"),
            "notes.txt": "%T\tX",
        },
    )
    release = jobs.export_xer_tables(spark, input_dir, output, lang="KO")
    assert read_written_tables(release) == {
        ("부산.v2", "TASK"): [
            [BOM, "id", "name"],
            ["0", "", ' 한갂, "%T" '],
            ["2", "4", ""],
        ],
        ("부산.v2", "RSRC"): [[BOM, "id"]],
    }
    assert rows(release.table("quarantine"), "row_no", "cells") == [
        (1, ["1", "2", "3"])
    ]


def test_splits_large_table_into_files_with_same_header(spark, output):
    files_df = files(spark, {"a.json": '{"t":[{"a":1},{"a":2},{"b":3}]}'})
    assert read_written_tables(
        jobs.export_plan_tables(spark, files_df, output, rows_per_file=2)
    ) == {
        ("a", "t"): [[BOM, "a", "b"], ["0", "1", ""], ["1", "2", ""]],
        ("a", "t+2"): [[BOM, "a", "b"], ["2", "", "3"]],
    }


def test_sanitizes_output_names_to_prevent_path_traversal(spark, output):
    tables = xer("%T|../../up", "%T|..-..-up", "%T|" + "가" * 200, "%T|_hidden")
    release = jobs.export_xer_tables(spark, files(spark, {"...xer": tables}), output)
    [export_dir] = [
        path for path in Path(local(release.part_path("csv"))).glob("[!_]*")
    ]
    assert (
        len(list(export_dir.glob("[!._]*.csv")))
        == len(list(Path(output).rglob("*.csv")))
        == 4
    )


def test_unpacked_files_round_trip(spark, output):
    names = [
        "../a:b.xer",
        "_hidden/.json",
        "부산 ?~>/" * 25 + "+1/a.xer",
        "x" * 5000,
        "",
    ]
    files_df = files(spark, {**dict.fromkeys(names, b"\xff"), "empty": ""}, lang="ko")
    unpack_files(files_df, output)
    restored_df = read_files(spark, output, lang="en")
    assert rows(restored_df, *files_df.columns) == rows(files_df)
    assert "Join" not in get_physical_plan(
        restored_df
    ) and "Exchange" not in get_physical_plan(restored_df)


def test_quarantines_empty_file_in_plain_directory(spark, tmp_path, output):
    contents = {
        "week 1/a+b 100%.json": "{}",
        "week 1/빈 + 파일.json": "",
        "empty.log": "",
    }
    input_dir = write_files(tmp_path / "in", contents)
    quarantine_df = jobs.export_plan_tables(spark, input_dir, output).table(
        "quarantine"
    )
    assert rows(quarantine_df, "file_path") == [
        (f"file:{input_dir}/week 1/빈 + 파일.json",)
    ]


@pytest.mark.parametrize("folder_per", [(), ("Project",)])
def test_report_preserves_schedule_order(spark, output, folder_per):
    codes = {name: [f"{name}{-index}" for index in range(30)] for name in "cab"}
    files_df = files(
        spark,
        {
            f"{name}.xer": make_xer_export(*task_codes)
            for name, task_codes in codes.items()
        },
    )
    release = jobs.convert_exports(spark, files_df, output, folder_per=folder_per)
    part_files = sorted(Path(local(release.part_path("csv"))).rglob("*.csv"))
    records = [
        record
        for path in part_files
        for record in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
    assert [record["Activity ID"] for record in records] == codes["a"] + codes[
        "b"
    ] + codes["c"]


def test_extracts_table_with_custom_schema(spark):
    files_df = files(
        spark, {"a.xer": xer("%T|RSRC", "%F|cost|name", "%R|1.5|crew", "%R|n/a")}
    )
    blocks = xer_source.build_xer_blocks(xer_source.xer_tables(files_df), block_rows=1)
    typed_df = xer_source.extract_typed_table(
        blocks, "RSRC", "name string, cost double, absent long"
    )
    assert rows(typed_df.drop("modified_at")) == [
        (1, "a", 0, "crew", 1.5, None),
        (1, "a", 1, None, None, None),
    ]
    with pytest.raises(ValueError, match="boolean"):
        xer_source.extract_typed_table(blocks, "RSRC", "name boolean")


def test_exports_json_tables_to_csv(spark, tmp_path, output):
    plan = (
        '{"tasks":[{"b":"x\\ny","a":[1]},{"c":null,"a":2}],"info":{"n":1.5},"none":[]}'
    )
    input_dir = write_files(tmp_path / "in", {"site.json": plan, "cut.json": plan[:-1]})
    release = jobs.export_plan_tables(spark, input_dir, output)
    assert read_written_tables(release) == {
        ("site", "tasks"): [
            [BOM, "b", "a", "c"],
            ["0", "x\ny", "[1]", ""],
            ["1", "", "2", ""],
        ],
        ("site", "info"): [[BOM, "n"], ["0", "1.5"]],
        ("site", "none"): [[BOM]],
    }
    assert [
        Path(path).name for (path,) in rows(release.table("quarantine"), "file_path")
    ] == ["cut.json"]


def test_converts_xer_and_json_into_one_report(spark, tmp_path, output):
    contents = {
        "a.xer": make_xer_export("A1"),
        "b.json": '{"tasks":[{"unique_id":7}]}',
        "c.xer": "junk",
    }
    release = jobs.convert_exports(
        spark, write_files(tmp_path / "in", contents), output
    )
    report_df = read_csv(spark, release.part_path("csv"))
    assert report_df.columns == ["Row", "Project", "File", *ACTIVITY_HEADERS.values()]
    assert rows(report_df, "Project", "Activity ID") == [("a", "A1"), ("b", "7")]
    assert rows(release.table("quarantine"), "verdict") == [("unreadable",)]


def test_late_arriving_export_does_not_overwrite_newer_data(spark, tmp_path, output):
    def load(name, contents, modified_at):
        input_dir = write_files(tmp_path / name, contents, modified_at)
        return rows(
            jobs.load_exports(spark, input_dir, output), "project", "activity_id"
        )

    assert load("first", {"a.xer": make_xer_export("A1", "A2")}, 2000) == [
        ("a", "A1"),
        ("a", "A2"),
    ]
    after_late_load = load(
        "late", {"a.xer": make_xer_export("A0"), "b.xer": make_xer_export("B1")}, 1000
    )
    assert after_late_load == [("a", "A1"), ("a", "A2"), ("b", "B1")]
    assert (
        load("new", {"a.xer": make_xer_export("A2"), "b.xer": make_xer_export()}, 3000)
        == after_late_load[1:]
    )


def test_batching_handles_ids_beyond_double_precision(spark, output):
    files_df = files(spark, {f"{name}.json": '{"tasks":[{}]}' for name in "abc"})
    files_df = files_df.withColumn("file_id", files_df.file_id + 2**62)
    loaded_df = jobs.load_exports(spark, files_df, output, batches=2)
    assert rows(loaded_df, "project") == [("a",), ("b",), ("c",)]
