"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

The similarity join uses the scheme in `universe_partition`. Each step prunes the input to the next:

1. Identical shingle sets are deduplicated. A set with enough unique subsets cannot match any other
   set and is pruned at no further cost. Only the remaining candidate sets are shuffled.
2. Candidate sets are indexed by their subsets and one-deletion neighborhoods. The posting list
   lengths are then used to choose the cheapest lookups for each set.
3. Candidate pairs are verified exactly, and only edges that add connectivity are kept.

All counts are pre-aggregated before the shuffle. A frequent subset or a very large group is a hot
key only in joins, which count their keys first and split the skewed ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import (
    discard,
    eager_shuffle_cleanup,
    stage,
    temporary_setting,
)
from ganttry.functions.core import column
from ganttry.llm.arrays import to_list_array
from ganttry.llm.decisions import (
    KEY_FIELD,
    LAST_ID,
    document_key,
    filter_by_keys,
    stage_lookup,
)
from ganttry.llm.link_verification import TILE_WEIGHT, build_verified_edges
from ganttry.llm.partition_index import find_candidate_sets, plan_lookups
from ganttry.llm.tasks import Columns, map_chunks, temp_column_name, sanitize_text
from ganttry.llm.universe_partition import Partitioning, ShingleSets
from ganttry.operators.graph_search import connected_components

SHINGLE_WORDS = 5

# The join fills the executor heap, so keep the off-heap Arrow buffers small.
_SMALL_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each input row.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. Two documents are linked
    when the Jaccard similarity of their shingle sets is at least `percent` percent. `component_id`
    is the smallest id in the connected component. There are no false negatives.

    Null texts and texts without words are never linked. Rows with duplicate or null ids are grouped
    by text like any other row; a group with only null ids has a null `component_id`. Texts are not
    truncated, no other columns are read, and empty input produces empty output.
    """
    clustered_df = _cluster_documents(
        docs, Partitioning(percent), shingle_words, id_col, text_col, tile_weight
    )
    return clustered_df.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce(nullif(col("first.id"), lit(LAST_ID)), "doc_id").alias("component_id"),
        col("members").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first row by `document_key` of each group from `find_near_duplicate_groups`.

    Rows are returned unchanged. If the first row has exact duplicates, only one is kept. Rows
    without words are always kept.
    """
    clustered_df = _cluster_documents(
        docs, Partitioning(percent), shingle_words, id_col, text_col, TILE_WEIGHT
    )
    key_counts_df = stage(
        clustered_df.filter("members > 1").groupBy("key", "first").count()
    )
    key = document_key(id_col, text_col)
    key_col = temp_column_name()
    duplicate_keys = stage_lookup(key_counts_df.filter("key != first OR count > 1"))
    unique_df = filter_by_keys(docs, key, duplicate_keys, keep=False)
    tied_keys_df = key_counts_df.filter("key = first AND count > 1")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_rows_df = filter_by_keys(docs, key, stage_lookup(tied_keys_df), keep=True)
    return unique_df.union(
        tied_rows_df.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
    )


def _cluster_documents(
    docs: DataFrame,
    partitioning: Partitioning,
    shingle_words: int,
    id_col: str,
    text_col: str,
    tile_weight: int,
) -> DataFrame:
    """Return each row's `doc_id`, `key` and `size`, plus its group's `first` key and `members` count."""

    def compute_shingle_sets(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets.of(chunk["text"], shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "key": chunk["key"],
            "set": shingle_sets.digests(),
            "size": shingle_sets.sizes(),
            "shingles": to_list_array(
                shingle_sets.shingles.view(np.int64), shingle_sets.bounds
            ),
        }

    texts_df = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        document_key(id_col, text_col).alias("key"),
        sanitize_text(text_col).alias("text"),
    )
    spark, min_key = docs.sparkSession, F.min("key")
    with eager_shuffle_cleanup(spark), temporary_setting(
        spark, *_SMALL_ARROW_BATCH_CONF
    ):
        digests_df = stage(
            map_chunks(
                texts_df,
                compute_shingle_sets,
                f"doc_id long, {KEY_FIELD}, set long, size long",
            )
        )
        distinct_sets_df = digests_df.groupBy("set", "size").agg(min_key.alias("key"))
        candidates_df = stage(
            find_candidate_sets(texts_df, distinct_sets_df, partitioning, shingle_words)
        )
        candidate_texts_df = filter_by_keys(
            texts_df, col("key"), stage_lookup(candidates_df.select("key")), keep=True
        )
        shingles_df = map_chunks(
            candidate_texts_df, compute_shingle_sets, "set long, shingles array<long>"
        )
        sets_df = stage(
            shingles_df.dropDuplicates(["set"]).join(candidates_df.drop("key"), "set")
        )
        plans_df = stage(plan_lookups(sets_df, partitioning))
        components_df = connected_components(
            build_verified_edges(sets_df, plans_df, partitioning, tile_weight)
        )
    discard(candidates_df, sets_df, plans_df)
    set_components_df = components_df.selectExpr("word AS set", "component")
    joined_df = skew_join(
        digests_df.filter("size > 0"), set_components_df, ["set"], "left"
    )
    labeled_df = stage(
        joined_df.withColumn("set", coalesce("component", "set")).drop("component")
    )
    groups_df = labeled_df.groupBy("set").agg(
        min_key.alias("first"), count("*").alias("members")
    )
    empty_docs_df = digests_df.filter("size = 0").selectExpr(
        "* EXCEPT (set)", "key AS first", "1L AS members"
    )
    return (
        skew_join(labeled_df, stage(groups_df), ["set"])
        .select(*empty_docs_df.columns)
        .union(empty_docs_df)
    )
