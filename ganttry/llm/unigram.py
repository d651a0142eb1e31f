"""A unigram model with add-one (Laplace) smoothing, used as a baseline for other language models.

A text is tokenised into ASCII-lowercased words, followed by one end-of-text token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, floor, lit, log2, xxhash64

from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.workspace import stage
from ganttry.functions.core import column
from ganttry.llm.arrays import run_start_mask, sums, to_list_array
from ganttry.llm.tasks import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    sanitize_text,
)
from ganttry.llm.texts import TextBatch

# The byte 0xFF serves as the end-of-text token because it never occurs in valid UTF-8.
_TEXT_TERMINATOR = b" \xff\n"
_MAX_COUNTED_WORDS = 4_000_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the `count` of each hashed `word` across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk in iter_chunks(batches):
            buffer.append(_tokens(chunk["text"])[0])
            if sum(map(len, buffer)) > _MAX_COUNTED_WORDS:
                yield _tally(buffer)
                buffer = []
        if buffer:
            yield _tally(buffer)

    partial_counts = map_partitions(
        docs.select(sanitize_text(text_col).alias("text")),
        count_partition,
        "word long, count long",
    )
    return stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    text_col: str = "text",
    broadcast_words: int = 1_000_000,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Score each distinct text, returning one row per `key`: the `xxhash64` of the sanitized text.

    The `apart` columns are hashed into the key after the text, so rows that differ in them stay
    separate. This salts the key, avoiding skew in a later join when a text has many duplicates.

    `base_score` is the sum of log10((c + 1) / (N + V + 1)) over the text's `n_tokens` tokens, where
    c is the token's count, N is `train_tokens` and V is the vocabulary size. `n_known` is the number
    of in-vocabulary tokens. A null or empty text consists of only the end-of-text token.

    Up to `broadcast_words` of the most frequent words are looked up map-side. The rest are joined,
    which keeps the join small and free of hot keys.
    """
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    frequent_words = _most_frequent_words(counts, broadcast_words)
    cached_lookup = WorkerCachedValue(
        docs.sparkSession,
        (
            pd.Index(frequent_words["word"].to_numpy()),
            np.log10(frequent_words["count"].to_numpy() + 1),
        ),
    )

    def score_frequent_words(chunk: pa.RecordBatch) -> Columns:
        word_index, log_counts = cached_lookup.get()
        word_hashes, offsets = _tokens(chunk["text"])
        positions = word_index.get_indexer(word_hashes)
        hits = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(positions < 0)
        return {
            "key": chunk["key"],
            "n_tokens": np.diff(offsets),
            "n_known": sums(positions >= 0, offsets),
            "logs": sums(
                log_counts[positions[hits]], hits.searchsorted(offsets), np.float64
            ),
            "rest": to_list_array(
                word_hashes[misses], np.searchsorted(misses, offsets)
            ),
        }

    text = sanitize_text(text_col)
    keyed_texts = docs.select(
        text.alias("text"), xxhash64(text, *map(column, apart)).alias("key")
    )
    schema = "key long, n_tokens long, n_known long, logs double, rest array<long>"
    partial_scores = stage(
        map_chunks(keyed_texts, score_frequent_words, schema).distinct()
    )
    rare_word_scores = (
        partial_scores.select("key", explode("rest").alias("word"))
        .join(counts, "word")
        .selectExpr(
            "key", "0L AS n_tokens", "1L AS n_known", "log10(count + 1) AS logs"
        )
    )
    n_tokens = F.sum("n_tokens")
    return (
        partial_scores.drop("rest")
        .union(rare_word_scores)
        .groupBy("key")
        .agg(
            n_tokens.alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                F.sum("logs")
                - n_tokens * float(np.log10(train_tokens + vocab_size + 1))
            ).alias("base_score"),
        )
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TextBatch(pc.ascii_lower(texts), after=_TEXT_TERMINATOR).words()
    return words.hashes().view(np.int64), words.bounds()


def _tally(hash_arrays: list[np.ndarray]) -> Columns:
    word_hashes = np.concatenate(hash_arrays)
    word_hashes.sort()
    run_starts = np.flatnonzero(run_start_mask(word_hashes))
    return {
        "word": word_hashes[run_starts],
        "count": np.diff(run_starts, append=len(word_hashes)),
    }


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` of the most frequent words, using a histogram cutoff to avoid a sort."""
    bucket = floor(4 * log2("count"))
    histogram = sorted(counts.groupBy(bucket).agg(count("*")).collect(), reverse=True)
    cutoff_index = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, "right"
    )
    return counts.where(
        bucket > (histogram[cutoff_index][0] if cutoff_index < len(histogram) else -1)
    ).toArrow()
