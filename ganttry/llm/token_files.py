"""Parallel reading and writing of a tokenised corpus stored as bit-packed shard files.

A corpus folder contains a `shards` directory and a Parquet `manifest` that defines the shard order.
Each task attempt writes to a unique file name and readers only use files listed in the manifest, so
a lost executor can leave an orphaned file but cannot corrupt the corpus. See `bit_packing` for the
shard format.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from ganttry.common.scaling import UNKNOWN_BYTES, estimate_size_bytes, task_count
from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.storage import Location, resolve_task_file_system
from ganttry.common.workspace import stage
from ganttry.functions.core import column
from ganttry.llm.arrays import run_start_mask, to_list_array
from ganttry.llm.bit_packing import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    required_bit_width,
)
from ganttry.llm.tasks import Columns, iter_chunks, map_partitions, sanitize_text
from ganttry.llm.texts import split_bytes
from ganttry.llm.vocabularies import Vocabulary

SHARD_INPUT_BYTES = 16 << 20

_ENCODE_CHUNK_BYTES = 4 << 20
_READ_BATCH_IDS = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenise each row, append `end_id`, and write the token ids in ascending `id_col` order.

    A null or empty text produces only `end_id`. Rows are not deduplicated; ties on `id_col` are
    broken by a hash of the text, and null ids sort last. `folder` must not already contain a corpus.
    Texts are not truncated, no other column is read, and empty input produces an empty corpus.
    By default, one shard is written per `SHARD_INPUT_BYTES` of stored input.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus.")
    shards_uri = Location(spark, f"{folder}/shards").qualified()
    bit_width = required_bit_width(max(len(vocabulary), end_id + 1))
    cached_vocab = WorkerCachedValue(spark, vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = iter_chunks(batches, _ENCODE_CHUNK_BYTES)
        if (chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.ids"
        fs, path = resolve_task_file_system(shards_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as sink:
            writer = ShardWriter(sink, bit_width, block_ids)
            for chunk in chain([chunk], chunks):
                ids, offsets = cached_vocab.get().encode(chunk["text"])
                writer.append(
                    chunk["id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
            n_docs, n_tokens = writer.finish()
        yield {
            "shard": [partition_id],
            "file": [file_name],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }

    sort_keys = asc_nulls_last("id"), xxhash64("text")
    sorted_docs = (
        docs.select(
            column(id_col).cast("long").alias("id"),
            sanitize_text(text_col).alias("text"),
        )
        .repartitionByRange(shards or _estimate_shard_count(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_stats = map_partitions(
        sorted_docs, write_shard, "shard int, file string, n_docs long, n_tokens long"
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    stage(shard_stats).withColumn("start", shard_offset).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

    `ids` is an array, or binary little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    shards_uri = Location(spark, f"{folder}/shards").qualified()

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_offset in _open_shards(shards_uri, batches):
            batch_starts = np.flatnonzero(
                run_start_mask(shard.bounds[:-1] // _READ_BATCH_IDS)
            ).tolist()
            for start_doc, end_doc in zip(
                batch_starts, [*batch_starts[1:], len(shard.doc_ids)]
            ):
                offsets = shard.bounds[start_doc : end_doc + 1]
                ids = shard.read(offsets[0], offsets[-1])
                local_offsets = offsets - offsets[0]
                yield {
                    "doc_id": shard.doc_ids[start_doc:end_doc],
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        split_bytes(ids, 4 * local_offsets)
                        if as_bytes
                        else to_list_array(ids, local_offsets)
                    ),
                }

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_partitions(
        _repartition_by_shard(_read_manifest(spark, folder)), read_documents, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens at corpus offsets [`start`, `stop`) as chunks with `start` and `ids`.

    Only blocks that overlap the range are read.
    """
    shards_uri = Location(spark, f"{folder}/shards").qualified()

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_offset in _open_shards(shards_uri, batches):
            end = min(stop - shard_offset, shard.bounds[-1])
            for chunk_start in range(
                max(start - shard_offset, 0), end, _READ_BATCH_IDS
            ):
                ids = shard.read(chunk_start, min(chunk_start + _READ_BATCH_IDS, end))
                yield {
                    "start": [shard_offset + chunk_start],
                    "ids": to_list_array(ids, np.array([0, len(ids)])),
                }

    overlapping_shards = _read_manifest(spark, folder).filter(
        f"start < {stop:d} AND start + n_tokens > {start:d}"
    )
    return map_partitions(
        _repartition_by_shard(overlapping_shards),
        read_chunks,
        "start long, ids array<int>",
    )


def _estimate_shard_count(docs: DataFrame) -> int:
    size_bytes = estimate_size_bytes(docs)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= UNKNOWN_BYTES:
        return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(task_count(size_bytes, cores), size_bytes // SHARD_INPUT_BYTES)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, n_tokens long, start long").parquet(
        f"{folder}/manifest"
    )


def _repartition_by_shard(shards: DataFrame) -> DataFrame:
    return shards.repartition(max(shards.count(), 1))


def _open_shards(
    shards_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[ShardReader, int]]:
    fs, path = resolve_task_file_system(shards_uri)
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{row['file']}") as shard_file:
            yield ShardReader(shard_file), row["start"]
