"""Text statistics and continuous similarity search over a stream of newly logged risks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ganttry.common.workspace import checkpoint
from ganttry.operators import words
from ganttry.operators.embedding import TextEncoder
from ganttry.operators.similarity import SentenceSearch
from ganttry.operators.words import DEFAULT_RULES, StopWords, WordRules
from ganttry.sources.releases import Release, get_latest_release, publish_release
from ganttry.sources.store import BUCKETS, KeyedStore
from ganttry.streaming.runner import start_stream


def track_word_pairs(
    risks: DataFrame,
    output: str,
    stop_words: StopWords = None,
    rules: WordRules = DEFAULT_RULES,
    text_col: str = "risk_description",
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Incrementally maintain undirected word pair counts; read them with `read_word_pair_totals`.

    Pairs are generated within each micro-batch, so the stop word list can be any size. Counts are
    stored in a `KeyedStore` with the given number of `buckets`, and each batch writes only the pairs
    it changed. There is no watermark, so late risks are always counted.
    """
    store = _open_pair_store(risks.sparkSession, output, buckets)
    aggregations = expr("sum(weight) AS weight"), expr(
        "max(last_risk_id) AS last_risk_id"
    )

    def publish_batch(
        batch: DataFrame, batch_id: int, previous: Release | None
    ) -> Release:
        pairs = words.with_undirected_pair(
            words.text_pairs(batch, text_col, ["risk_id"], stop_words, rules)
        )
        weighted = pairs.selectExpr(
            "src", "dst", "1L AS weight", "risk_id AS last_risk_id"
        )
        deltas = checkpoint(weighted.groupBy("src", "dst").agg(*aggregations))
        updated_totals = (
            deltas.unionByName(store.lookup(deltas))
            .groupBy("src", "dst")
            .agg(*aggregations)
        )
        return store.append(updated_totals, batch_id)

    return start_stream(
        risks.select("risk_id", text_col), output, publish_batch, interval
    )


def read_word_pair_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return (src, dst, weight, last_risk_id) over all risks so far."""
    return _open_pair_store(spark, output).read()


def _open_pair_store(
    spark: SparkSession, output: str, buckets: int = BUCKETS
) -> KeyedStore:
    # Counts increase monotonically, so `weight` doubles as the version column.
    return KeyedStore(spark, output, ["src", "dst"], ["weight"], buckets=buckets)


def track_best_matches(
    risks: DataFrame,
    queries: DataFrame,
    encoder: TextEncoder,
    output: str,
    text_col: str = "risk_description",
    interval: str | None = None,
) -> StreamingQuery:
    """Track the nearest sentence for each query; read the results with `best_matches`.

    Each batch's best matches are merged with the previous ones, so the state is one row per query.
    """
    search = SentenceSearch(queries, encoder)

    def publish_batch(
        batch: DataFrame, batch_id: int, previous: Release | None
    ) -> Release:
        matches = search.shortlist(
            words.split_sentences(batch, text_col, ["risk_id"]), "risk_id"
        )
        if previous:
            matches = matches.unionByName(previous.table("matches"))
        merged = matches.groupBy("query_id").agg(
            expr("min(struct(distance, risk_id, sent_no, sentence)) AS best"),
            expr("sum(compared) AS compared"),
        )
        current = merged.select("query_id", "best.*", "compared")
        return publish_release(
            batch.sparkSession, output, {"matches": current}, batch_id
        )

    return start_stream(
        risks.select("risk_id", text_col), output, publish_batch, interval
    )


def best_matches(spark: SparkSession, output: str) -> DataFrame:
    """Return (query_id, distance, risk_id, sent_no, sentence, compared) over all risks so far."""
    return get_latest_release(spark, output).table("matches")
