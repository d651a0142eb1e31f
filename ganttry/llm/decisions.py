"""Helpers for joining decisions computed on hashes back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from ganttry.common.workspace import stage
from ganttry.functions.core import column
from ganttry.llm.tasks import temp_column_name, sanitize_text

MAX_BROADCAST_BYTES = 32 << 20
LAST_ID = 2**63 - 1
KEY_FIELD = "key struct<id: long, digest: long>"

# Estimated size of a broadcast table row with a key and a few numeric columns.
ROW_BYTES = 128


def document_key(id_col: str, text_col: str) -> Column:
    """Build an (id, text hash) key that identifies and orders documents with duplicate or null ids.

    Null ids sort last. Rows with the same id and text are treated as the same document.
    """
    doc_id = coalesce(column(id_col).cast("long"), lit(LAST_ID))
    return struct(doc_id.alias("id"), xxhash64(sanitize_text(text_col)).alias("digest"))


def stage_lookup(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the other side of the join, usually the full corpus. Larger tables
    get no hint. `extra_bytes` is the size of each row's array columns.
    """
    observation = Observation()
    row_bytes = lit(ROW_BYTES) if extra_bytes is None else ROW_BYTES + extra_bytes
    staged = stage(df.observe(observation, F.sum(row_bytes).alias("bytes")))
    return (
        broadcast(staged)
        if (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else staged
    )


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `decisions` on `key` as a struct column; return the result and the column name."""
    key_col = temp_column_name()
    decision_col = temp_column_name()
    values = struct(*(name for name in decisions.columns if name != "key"))
    lookup = decisions.select(col("key").alias(key_col), values.alias(decision_col))
    return docs.join(lookup, key == col(key_col), "left").drop(key_col), decision_col


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop the rows of `docs` whose key is in the `key` column of `keys`."""
    key_col = temp_column_name()
    lookup = keys.select(col("key").alias(key_col))
    return docs.join(lookup, key == col(key_col), "left_semi" if keep else "left_anti")
