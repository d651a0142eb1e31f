"""Size estimation, repartitioning and joins for skewed data."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from ganttry.common.storage import Location
from ganttry.common.workspace import stage_and_count
from ganttry.functions.core import column

SPLIT_BYTES = 128 << 20
MIN_REPARTITION_BYTES = 64 << 10
MIN_SALTED_BYTES = 256 << 10
MIN_HOT_ROWS = 1000
MAX_HOT_KEYS = 10_000

# Spark's default estimate for an input of unknown size.
UNKNOWN_BYTES = 2**63 - 1

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_TASK = 8

# Typical row sizes in a Parquet file and in a shuffle.
STORED_ROW_BYTES = 32
SHUFFLED_ROW_BYTES = 128

_HASHED_TYPES = (NumericType, StringType, TimestampNTZType, TimestampType)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a Spark size setting such as '64MB' in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of the files and checkpoints that `df` reads, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_leaf_bytes(df.sparkSession, leaves.apply(i))
        for i in range(leaves.size())
    )


def spread(df: DataFrame, *key_cols: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Repartition an input that has too few file splits to use every core.

    Call this before expensive per-row work. An input with at least `split_bytes` per core is not
    shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes < 2 * MIN_REPARTITION_BYTES or size_bytes >= cores * split_bytes:
        return df
    return df.repartition(task_count(size_bytes, cores), *map(column, key_cols))


def task_count(size_bytes: int, cores: int) -> int:
    """Return a task count for `size_bytes`: one per core, unless tasks would be too small or large."""
    return max(
        1, min(cores, size_bytes // MIN_REPARTITION_BYTES), size_bytes // SPLIT_BYTES
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df`, or return None if it exceeds `max_rows`. Fetches at most one extra row."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `fact_df` to a `lookup_df` with few rows per key.

    A key is salted when it exceeds the average shuffle partition size or the advisory partition
    size. Salting is skipped if the lookup is within the broadcast threshold or the fact table is
    too small for skew to matter. Pass precomputed `key_counts` to avoid counting the fact rows.
    """
    spark = fact_df.sparkSession
    if estimate_size_bytes(lookup_df) > get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    ):
        advisory_bytes = get_conf_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        if (fact_bytes := estimate_size_bytes(fact_df)) > min(
            advisory_bytes, MIN_SALTED_BYTES
        ):
            avg_partition_bytes = fact_bytes // int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            hot_rows = min(
                advisory_bytes // SHUFFLED_ROW_BYTES,
                avg_partition_bytes // STORED_ROW_BYTES,
            )
            return salted_join(
                fact_df,
                lookup_df,
                join_keys,
                how,
                max(hot_rows, MIN_HOT_ROWS),
                key_counts,
            )
    return fact_df.join(lookup_df, list(join_keys), how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_rows: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each key with more than `hot_rows` fact rows.

    One pass over the key columns finds the hot keys, capped at `MAX_HOT_KEYS` to bound the
    broadcast size. Only their lookup rows are replicated; all other keys join as usual.
    """
    join_keys = list(join_keys)
    num_partitions = fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    tasks_per_key = expr(f"int(least(ceil(_rows / {hot_rows}), {num_partitions}))")
    counts_df = (
        fact_df.groupBy(*join_keys).count() if key_counts is None else key_counts
    )
    top_keys_df = (
        counts_df.toDF(*join_keys, "_rows")
        .filter(f"_rows > {hot_rows}")
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .withColumn("_salts", tasks_per_key * SALTS_PER_TASK)
    )
    # Compare the keys as a single struct so that null keys are salted too.
    hot_keys_df, num_hot_keys = stage_and_count(
        top_keys_df.select(struct(*join_keys).alias("_hot"), "_salts")
    )
    if not num_hot_keys:
        return fact_df.join(lookup_df, join_keys, how)

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(hot_keys_df), struct(*join_keys) == col("_hot"), "left"
        )

    num_salts = coalesce("_salts", lit(1))
    # A row's values and partition id are stable across task retries, unlike its position in the
    # partition. The partition id also distinguishes duplicate rows in different partitions.
    hash_cols = [
        field.name
        for field in fact_df.schema
        if isinstance(field.dataType, _HASHED_TYPES)
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *map(column, hash_cols)), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = (
        add_salt_counts(fact_df).withColumn("_salt", row_salt).drop("_hot", "_salts")
    )
    replicated_df = (
        add_salt_counts(lookup_df).withColumn("_salt", all_salts).drop("_hot", "_salts")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _estimate_leaf_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    # A checkpoint inherits its source plan's size estimate, which is very inaccurate after a join.
    if (
        leaf.nodeName() == "LogicalRDD"
        and (checkpoint_file := leaf.rdd().getCheckpointFile()).isDefined()
    ):
        return Location(spark, checkpoint_file.get()).size()
    return int(str(leaf.stats().sizeInBytes()))
