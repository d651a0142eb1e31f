"""Helpers for running streaming queries with exactly-once micro-batch output."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ganttry.common.scaling import estimate_size_bytes, task_count
from ganttry.common.workspace import new_scratch_path
from ganttry.sources.files import arrivals
from ganttry.sources.releases import Release, list_releases


def start_stream(
    stream: DataFrame,
    output: str,
    publish_batch: Callable[[DataFrame, int, Release | None], Release],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `publish_batch(batch, batch_id, previous)` for each micro-batch.

    The callback must publish release `batch_id` to `output` and return it. That release is passed
    as `previous` with the next batch, so `output` is listed only once. After a restart, Spark may
    replay the last batch; if its release already exists, the write is skipped. The query triggers
    every `interval`, such as '1 minute', or by default processes all available data and stops.
    """
    latest = next(list_releases(stream.sparkSession, output), None)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal latest
        if latest is None or latest.number < batch_id:
            latest = publish_batch(batch, batch_id, latest)
        elif latest.number == batch_id:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(f"{output} holds the output of another stream")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output}/_progress")


def replay(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Stream a Parquet table in about `num_batches` micro-batches, to backfill a stream's output.

    A table with enough files is read in place. Otherwise it is first repartitioned into more files
    at a scratch path.
    """
    table = spark.read.schema(schema).parquet(path)
    num_files = len(table.inputFiles())
    if num_files < num_batches:
        batch_bytes = estimate_size_bytes(table) // num_batches
        cores = spark.sparkContext.defaultParallelism
        num_files = num_batches * task_count(batch_bytes, cores)
        path = new_scratch_path(spark, "replay")
        table.repartition(num_files).write.parquet(path)
    return arrivals(spark, schema, math.ceil(num_files / num_batches)).parquet(path)
