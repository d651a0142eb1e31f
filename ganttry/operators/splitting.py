"""Deterministic, hash-based train/test splits with an exact test set size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, xxhash64

from ganttry.functions.core import column

TEST_SHARE = 0.2
HISTOGRAM_BITS = 8
MAX_SORTED_ROWS = 20_000


def seeded_hash(key: str, seed: int) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the row's key and the seed."""
    return xxhash64(lit(seed), column(key))


def train_test_split(
    df: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = 0
) -> DataFrame:
    """Add a boolean `is_test` column computed by `hold_out_condition`."""
    return df.withColumn("is_test", hold_out_condition(df, key, test_share, seed))


def hold_out_condition(
    df: DataFrame,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = 0,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> Column:
    """Build a predicate on the unique `key` that selects exactly ceil(n * test_share) of n rows.

    The test set is the rows with the lowest key hashes, so it is independent of partitioning and
    row order. The cutoff row is found by radix selection instead of a global sort: each pass over
    the keys uses a histogram of leading hash bits to reduce the candidates by a factor of 256,
    until at most `max_sorted_rows` remain to be sorted.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    if test_share == 0:
        return lit(False)
    key_hash = seeded_hash(key, seed)
    candidates = df.select(key_hash.alias("draw"), column(key).alias("key"))
    cutoff_rank = None
    for shift in range(64 - HISTOGRAM_BITS, -1, -HISTOGRAM_BITS):
        bucket = shiftright("draw", shift)
        histogram = sorted(candidates.groupBy(bucket).count().collect())
        if cutoff_rank is None:
            cutoff_rank = math.ceil(
                sum(size for _, size in histogram) * Fraction(str(test_share))
            )
        if cutoff_rank == 0:
            return lit(False)
        for leading_bits, bucket_size in histogram:
            if cutoff_rank <= bucket_size:
                candidates = candidates.filter(bucket == leading_bits)
                break
            cutoff_rank -= bucket_size
        if bucket_size <= max_sorted_rows:
            break
    cutoff = candidates.orderBy("draw", "key").offset(cutoff_rank - 1).first()
    return (key_hash < cutoff.draw) | (
        (key_hash == cutoff.draw) & (column(key) <= cutoff.key)
    )
