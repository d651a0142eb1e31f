"""Scoring and monitoring of a (request_id, sent_at, payload) stream with at-least-once delivery.

A payload is a JSON object with a risk category under 'data' and a description under 'nlpData'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import checkpoint, stage
from ganttry.functions import json
from ganttry.functions.core import evaluate_once
from ganttry.models.model import Model
from ganttry.operators.embedding import TextEncoder
from ganttry.sources.releases import (
    Release,
    read_appended_rows,
    get_latest_release,
    publish_release,
)
from ganttry.streaming.runner import start_stream


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse `category` and `text` from the payload and set `is_valid` if both are JSON strings."""
    body = evaluate_once(
        json.parse_object("payload", "struct<data:variant,nlpData:variant>")
    )
    fields = {
        "category": json.as_string(col("body.data")),
        "text": json.as_string(col("body.nlpData")),
    }
    parsed = requests.withColumn("body", body).withColumns(fields).drop("body")
    return parsed.withColumn(
        "is_valid", expr("category IS NOT NULL AND text IS NOT NULL")
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request_id. There is no watermark, since duplicates can arrive months late.

    `dropDuplicates` sends all duplicates of an ID to one task, so most are dropped before the
    shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["request_id"], return_index=True)[1])

    return requests.mapInArrow(deduplicate_batches, requests.schema).dropDuplicates(
        ["request_id"]
    )


def score_requests(
    model_folder: str,
    requests: DataFrame,
    output: str,
    encoder: TextEncoder | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request once with a saved model that has one categorical and one text feature.

    Appends (request_id, sent_at, is_valid, score) to the `answers` table. Invalid requests get no
    score and are copied to `quarantine`. Requests with an unseen category are scored on text alone.
    """
    model = Model.load(requests.sparkSession, model_folder, encoder)
    inputs = model.features.columns
    if (len(inputs.categories), len(inputs.texts), len(inputs.numbers)) != (1, 1, 0):
        raise ValueError(
            f"A request has one category and one text; the model needs {inputs.names}"
        )

    def publish_batch(
        batch: DataFrame, batch_id: int, previous: Release | None
    ) -> Release:
        request_cols = ["request_id", "sent_at", "is_valid", "payload"]
        parsed = (
            parse_requests(batch)
            .select(*request_cols, "category", "text")
            .toDF(*request_cols, *inputs.names)
        )
        scored = checkpoint(
            model.transform(parsed, "score").select(*request_cols, "score")
        )
        parts = {
            "answers": scored.drop("payload"),
            "quarantine": scored.filter("NOT is_valid").drop("is_valid", "score"),
        }
        return publish_release(batch.sparkSession, output, parts, batch_id)

    return start_stream(deduplicate_requests(requests), output, publish_batch, interval)


def answers(spark: SparkSession, output: str) -> DataFrame:
    """Read all scoring results written so far."""
    return read_appended_rows(spark, output, "answers")


def monitor_requests(
    requests: DataFrame, categories: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain daily request counts; read them with `read_daily_counts`.

    `categories` is a single-column DataFrame of the categories known to the model. Counts use event
    time, so late requests are attributed to the day they were sent.
    """
    known_categories = stage(
        categories.toDF("category").distinct().withColumn("is_known", lit(True))
    )
    count_cols = ("request_count", "invalid_count", "unseen_count")

    def publish_batch(
        batch: DataFrame, batch_id: int, previous: Release | None
    ) -> Release:
        parsed = parse_requests(batch).select("sent_at", "is_valid", "category")
        counts = skew_join(parsed, known_categories, ["category"], "left").selectExpr(
            "date(sent_at) AS sent_date",
            "1L AS request_count",
            "bigint(NOT is_valid) AS invalid_count",
            "bigint(is_valid AND is_known IS NULL) AS unseen_count",
        )
        if previous:
            counts = counts.unionByName(previous.table("days"))
        totals = counts.groupBy("sent_date").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        return publish_release(batch.sparkSession, output, {"days": totals}, batch_id)

    return start_stream(deduplicate_requests(requests), output, publish_batch, interval)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return (sent_date, request_count, invalid_count, unseen_count) over all requests so far."""
    return get_latest_release(spark, output).table("days")
