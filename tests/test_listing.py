"""Test directory listings against Spark's built-in file scan. All files are synthetic."""

import uuid

import pytest

from ganttry.jobs import schedules
from tests.support import rows, write_files

NAMES = [
    "a.xer",
    "week 1/b+c 100%.xer",
    "week 1/계획.json",
    "week 1/deep/er/still/d.xer",
    "week 2/e.csv",
    "week 2/_part=1/f.xer",
    "week 2/_hidden/g.xer",
    "week 2/.h.xer",
    "week 2/i.xer._COPYING_",
    "other/j.XER",
]


def scan_files(spark, source, pattern):
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(source, pathGlobFilter=pattern)
    return rows(
        files_df.selectExpr("path", "length", "cast(modificationTime AS timestamp_ntz)")
    )


@pytest.fixture(params=["by Arrow", "only by Hadoop"])
def address(request, spark):
    """Return a function that maps a local directory to a plain path or a Hadoop-only ViewFs URI."""

    def mount_viewfs(directory):
        mount_table = f"t{uuid.uuid4().hex}"
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./inbox", f"file://{directory}"
        )
        return f"viewfs://{mount_table}/inbox"

    return str if request.param == "by Arrow" else mount_viewfs


def test_quarantines_empty_exports(spark, tmp_path, address, output):
    contents = {
        "new/plan.json": "",
        "new/site.xer": "",
        "notes.txt": "",
        "old/plan.json": "{}",
    }
    source = address(write_files(tmp_path / "in", contents))
    export_quarantine_df = schedules.export_plan_tables(spark, source, output).table(
        "quarantine"
    )
    assert (
        rows(export_quarantine_df, "file_path")[0][0].endswith("/new/plan.json")
        and export_quarantine_df.count() == 1
    )
    convert_quarantine_df = schedules.convert_exports(spark, source, output).table(
        "quarantine"
    )
    assert rows(
        convert_quarantine_df.filter("file_path LIKE '%/new/%'"), "file_kind", "verdict"
    ) == [
        ("json", "unreadable"),
        ("xer", "unreadable"),
    ]
