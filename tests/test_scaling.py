import os

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from ganttry.common import ranking, scaling
from ganttry.common.workspace import (
    checkpoint,
    discard,
    new_scratch_path,
    stage,
    stage_and_count,
)
from ganttry.operators.splitting import hold_out_condition, train_test_split
from tests.support import make_df, local, get_physical_plan, rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 300 rows: a third have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return stage(spark.range(300).selectExpr(key_expr, "id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, lopsided, how):
    lookup_df = make_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    salted_df = scaling.salted_join(lopsided, lookup_df, ["key"], how, hot_rows=10)
    assert "_salt" in get_physical_plan(salted_df)
    assert rows(salted_df) == rows(lopsided.join(lookup_df, "key", how))


def test_collect_if_small_returns_none_above_row_limit(lopsided):
    assert scaling.collect_if_small(lopsided, 300).num_rows == 300
    assert scaling.collect_if_small(lopsided, 299) is None


def test_spread_repartitions_only_inputs_with_too_few_splits(spark):
    assert "Exchange" in get_physical_plan(scaling.spread(spark.range(10**6), "id"))
    assert "Exchange" not in get_physical_plan(
        scaling.spread(spark.range(10**12), "id")
    )


def test_checkpoint_reports_actual_size_instead_of_plan_estimate(lopsided):
    joined_df = checkpoint(lopsided.join(lopsided.select("id"), "id"))
    assert 0 < scaling.estimate_size_bytes(joined_df) < 20_000


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_skew_join_splits_hot_keys_when_broadcast_is_disabled(spark, columns):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ids_df = session.range(90_000, numPartitions=32)
    facts_df = ids_df.withColumn("key", expr("if(id % 3 = 0, 0, id)")).select(*columns)
    lookup_df = session.range(90_000).toDF("key")

    def max_partition_rows(df):
        return max(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )

    assert max_partition_rows(facts_df.join(lookup_df, "key")) > 30_000
    assert max_partition_rows(scaling.skew_join(facts_df, lookup_df, ["key"])) < 20_000


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, lopsided):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "any").startswith(f"file:{checkpoint_dir}/")
    assert all(checkpoint_dir in path for path in lopsided.inputFiles())


def test_stage_and_count_counts_rows_or_non_null_values(lopsided):
    assert stage_and_count(lopsided, "key")[1] == 200
    empty_df, count = stage_and_count(lopsided.filter("false"))
    assert (rows(empty_df), count) == ([], 0)


def test_only_staged_tables_can_be_discarded(spark):
    staged_df = stage(spark.range(1))
    path = staged_df.inputFiles()[0]
    with pytest.raises(KeyError):
        discard(spark.read.parquet(path))
    assert os.path.exists(local(path))
    discard(staged_df)
    assert not os.path.exists(local(path))


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("-id AS value")
    numbered_df = ranking.add_row_numbers(df, ["value"], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df) == [
        (row_number - 500, row_number) for row_number in range(1, 501)
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(lopsided):
    top_df = ranking.top_n_per_group(
        lopsided.filter("nvl(key, 0) = 0"), ["key"], [desc("id")], 2
    )
    assert ", Partial" in get_physical_plan(top_df)
    assert rows(top_df) == [(None, 295, 2), (None, 298, 1), (0, 294, 2), (0, 297, 1)]


@pytest.mark.parametrize(
    ("size", "share", "held_out"), [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7)]
)
def test_holdout_has_exact_size(spark, size, share, held_out):
    assert (
        train_test_split(spark.range(size), "id", share).filter("is_test").count()
        == held_out
    )


def test_holdout_depends_only_on_keys_and_seed(spark):
    def collect_holdout(df, **options):
        return rows(df.filter(hold_out_condition(df, "key", **options)))

    keys_df = spark.range(3001).selectExpr("'card ' || id AS key")
    baseline = collect_holdout(keys_df)
    assert len(baseline) == 601
    assert collect_holdout(keys_df.repartition(3), max_sorted_rows=1) == baseline
    assert collect_holdout(keys_df, seed=1) != baseline
