"""Sketch-based word pair statistics that avoid shuffling the long tail of distinct pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ganttry.common.workspace import checkpoint
from ganttry.operators.words import with_undirected_pair


def estimate_degrees(pairs: DataFrame, precision_bits: int = 12) -> DataFrame:
    """Estimate each word's degree with a HyperLogLog sketch of its neighbours.

    Returns (word, pair_ends, degree_estimate), where `pair_ends` is exact. The estimate's standard
    error is 1.04 / sqrt(2 ** precision_bits), or 1.6% by default, and is lower for small degrees.
    A self-loop adds 2 to a word's degree.
    """
    endpoints = pairs.selectExpr("""inline(array(
        struct(first_word AS word, second_word AS other),
        struct(second_word AS word, first_word AS other)))""")
    neighbour_count = f"hll_sketch_estimate(hll_sketch_agg(nullif(other, word), {int(precision_bits)}))"
    return endpoints.groupBy("word").agg(
        expr("count(*) AS pair_ends"),
        expr(f"{neighbour_count} + if(any(other = word), 2, 0) AS degree_estimate"),
    )


def frequent_pairs(pairs: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return (src, dst, count_estimate, total_pairs) for the heavy hitters among undirected pairs.

    Given N total occurrences, every pair with a count of at least N / one_in is reported, and none
    with less than half of that. Each task maintains a Misra-Gries summary of 2 * one_in counters.
    The merged summaries (Agarwal et al., 2012) underestimate counts by less than N / (2 * one_in).
    """
    max_counters = 2 * one_in

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"src": pa.string(), "dst": pa.string(), "count": pa.int64()}
        )
        summary, row_count = schema.empty_table(), 0
        for batch in batches:
            row_count += batch.num_rows
            unit_counts = pa.table(
                [*batch.columns, np.ones(batch.num_rows, np.int64)], schema=schema
            )
            grouped = pa.concat_tables([summary, unit_counts]).group_by(
                ["src", "dst"], use_threads=False
            )
            merged = grouped.aggregate([("count", "sum")])
            counts = merged["count_sum"].to_numpy()
            if len(counts) > max_counters:
                counts = (
                    counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
                )
            summary = pa.table([merged["src"], merged["dst"], counts], schema=schema)
            summary = summary.filter(counts > 0)
        yield from summary.to_batches()
        # Emit a sentinel row with null src and dst that holds the partition's exact row count.
        yield pa.record_batch([[None], [None], [row_count]], schema=schema)

    summaries = (
        with_undirected_pair(pairs)
        .select("src", "dst")
        .mapInArrow(summarise_partition, "src string, dst string, count bigint")
    )
    counts = checkpoint(
        summaries.groupBy("src", "dst").agg(expr("sum(count) AS count_estimate"))
    )
    total_pairs = counts.filter("src IS NULL").select(F.sum("count_estimate")).scalar()
    return (
        counts.filter("src IS NOT NULL")
        .withColumn("total_pairs", total_pairs)
        .filter(f"count_estimate >= total_pairs / {max_counters}")
    )
