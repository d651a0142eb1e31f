import os

import pytest

from ganttry.common.storage import Location
from ganttry.sources.releases import (
    read_appended_rows,
    get_latest_release,
    publish_release,
    list_releases,
)
from ganttry.sources.store import KeyedStore
from ganttry.streaming.runner import start_stream
from tests.support import make_df, rows, write_files


def test_a_rerun_replaces_the_output_for_readers(spark, output):
    publish_release(spark, output, {"numbers": spark.range(3)})
    publish_release(spark, output, {"numbers": spark.range(0)})
    assert [release.number for release in list_releases(spark, output)] == [1, 0]
    assert rows(get_latest_release(spark, output).table("numbers")) == []


def test_a_failed_run_leaves_nothing_behind(spark, output):
    def fail(path):
        raise OSError("disk full")

    first = publish_release(spark, output, {"numbers": spark.range(1)})
    with pytest.raises(OSError, match="disk full"):
        publish_release(spark, output, {"numbers": spark.range(5), "other": fail})
    assert os.listdir(output) == [os.path.basename(first.path)]


def test_a_release_without_its_manifest_does_not_count(spark, output):
    os.makedirs(f"{output}/release-0000000007-abc/numbers")
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, output)


def test_store_keeps_the_greatest_version_across_compactions(spark, output):
    store = KeyedStore(spark, output, ["key"], ["version"], compact_every=2)
    batches = [
        [("a", 2), ("a", 2), ("b", 1)],
        [("a", 1), ("c", 1)],
        [("b", 5)],
        [("b", 5), ("c", 2)],
    ]
    for batch in batches:
        last = store.merge(make_df(spark, "key string, version long", batch))
    assert rows(store.read()) == [("a", 2), ("b", 5), ("c", 2)]
    assert rows(last.table("rows")) == [("c", 2)]
    assert {path.split("release-")[1][:10] for path in store.read().inputFiles()} == {
        "0000000002",
        "0000000003",
    }


def test_store_replaces_sets_of_rows_as_a_whole(spark, output):
    store = KeyedStore(
        spark, output, ["key"], ["version"], many_rows=True, compact_every=2
    )
    first = [("a", 1, "x"), ("a", 1, "y"), ("b", 3, "z"), ("b", 3, "z")]
    for batch in (first, [("a", 2, "w"), ("b", 2, "late")], first):
        store.merge(make_df(spark, "key string, version long, value string", batch))
    assert rows(store.read()) == [("a", 2, "w"), ("b", 3, "z"), ("b", 3, "z")]


def test_a_lookup_reads_only_the_buckets_that_it_touches(spark, output):
    store = KeyedStore(spark, output, ["key"], ["version"], buckets=16)
    store.merge(spark.range(200).selectExpr("id AS key", "1 AS version"))
    changed = spark.range(7, 8).selectExpr("id AS key", "2 AS version")
    store.merge(changed)
    found = store.lookup(changed)
    assert rows(found) == [(7, 2)]
    assert (len(found.inputFiles()), len(store.read().inputFiles())) == (2, 17)
    regrouped = KeyedStore(spark, output, ["key"], ["version"], buckets=5)
    assert rows(regrouped.lookup(changed)) == [(7, 2)]


def test_a_stream_neither_lists_nor_opens_its_history(
    spark, tmp_path, output, monkeypatch
):
    calls = []

    def counted(method):
        return lambda location: calls.append(method.__name__) or method(location)

    def publish_batch(batch, number, previous):
        assert number == (previous.number + 1 if previous else 0)
        return publish_release(spark, output, {"lines": batch}, number)

    monkeypatch.setattr(Location, "children", counted(Location.children))
    monkeypatch.setattr(Location, "read", counted(Location.read))
    inbox = write_files(
        tmp_path / "in", {f"{number}.txt": "line" for number in range(12)}
    )
    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(inbox)
    start_stream(stream, output, publish_batch).awaitTermination()
    assert calls == ["children"]
    # These are the leftovers of attempts that stopped before their manifest.
    for number in (3, 12):
        make_df(spark, "value string", ["x"]).write.parquet(
            f"{output}/release-{number:010d}-a/lines"
        )
    assert rows(read_appended_rows(spark, output, "lines")) == [("line",)] * 12
    assert calls.count("read") == 1


def test_a_store_gets_more_buckets_as_it_grows(spark, output):
    store = KeyedStore(
        spark, output, ["key"], ["version"], compact_every=2, bucket_bytes=20_000
    )
    for version, keys in enumerate([10, 50_000, 3]):
        values = "id AS key", f"{version} AS version", "md5(string(id)) AS text"
        store.merge(spark.range(keys).selectExpr(*values))
    found = store.lookup(spark.range(5).toDF("key"))
    assert len(found.inputFiles()) <= 5 and len(store.read().inputFiles()) > 50
    assert rows(found, "key", "version") == [(0, 2), (1, 2), (2, 2), (3, 1), (4, 1)]
