"""Distributed byte-level BPE that encodes each distinct word in a corpus only once.

Texts are exploded into pre-tokens with their positions. The pre-tokens are deduplicated across the
corpus and encoded, their token ids are joined back, and each text is reassembled by position.
Decoding joins token ids to a lookup table of token bytes.

Three techniques limit shuffle size and skew:

- A word produces one row per section (a few megabytes of text) that it occurs in, rather than one
  row per occurrence; see `sections`.
- The most frequent words use a broadcast join of bounded size. Only rarer words reach the shuffle
  join, so it has no hot keys.
- Documents are encoded in multiple passes (`waves`), and each pass's intermediate files are deleted
  before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.workspace import (
    discard,
    eager_shuffle_cleanup,
    stage,
    temporary_setting,
)
from ganttry.functions.core import column
from ganttry.llm.arrays import counts_to_offsets, to_list_array
from ganttry.llm.byte_ranks import ByteRanks, PreTokeniser
from ganttry.llm.sections import explode, reassemble_sections, section_schema
from ganttry.llm.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    slices,
    sanitize_text,
)
from ganttry.llm.texts import concat_bytes, split_bytes

SECTION_BYTES = 4 << 20
DEFAULT_NUM_PASSES = 5

# At four bytes per token id, these two limits keep the broadcast table under 20 MB.
MAX_COMMON_WORDS = 1 << 16
MAX_COMMON_WORD_LENGTH = 48

_MAX_BUFFERED_WORDS = 1 << 20
_DECODE_BATCH_IDS = 1 << 19

# The joins fill the executor heap, so keep Arrow's off-heap buffers small.
_SMALL_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


@dataclass(frozen=True)
class EncodedWordTables:
    """Two staged (word, count, ids) tables: all distinct pre-tokens, and the most frequent ones.

    The token ids are packed as little-endian 32-bit integers.
    """

    words: DataFrame
    common: DataFrame


def encode_words(
    docs_df: DataFrame,
    ranks: ByteRanks,
    text_col: str = "text",
    common_words: int = MAX_COMMON_WORDS,
) -> EncodedWordTables:
    """Count the pre-tokens across all texts and BPE-encode each distinct pre-token once."""
    cached_ranks = WorkerCachedValue(docs_df.sparkSession, ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            id_lists = list(
                map(
                    cached_ranks.get().encode,
                    batch["word"].to_numpy(zero_copy_only=False),
                )
            )
            token_ids = np.fromiter(chain.from_iterable(id_lists), "<i4")
            packed_ids = split_bytes(
                token_ids, 4 * counts_to_offsets(list(map(len, id_lists)))
            )
            yield {"word": batch["word"], "count": batch["count"], "ids": packed_ids}

    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
    partial_counts_df = map_partitions(
        texts_df, _count_words, "word binary, count long"
    )
    word_counts_df = (
        partial_counts_df.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    words_df = stage(
        map_partitions(
            word_counts_df, encode_batches, "word binary, count long, ids binary"
        )
    )
    short_words_df = words_df.filter(length("word") <= MAX_COMMON_WORD_LENGTH)
    return EncodedWordTables(
        words_df,
        stage(short_words_df.orderBy(desc("count"), "word").limit(common_words)),
    )


def encode_texts(
    docs_df: DataFrame,
    ranks: ByteRanks,
    id_col: str = "doc_id",
    text_col: str = "text",
    as_bytes: bool = False,
    then: Callable[[DataFrame], DataFrame] | None = None,
    waves: int = DEFAULT_NUM_PASSES,
    common_words: int = MAX_COMMON_WORDS,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Tokenize each row of `docs_df` into a (doc_id, ids) row, with ids that match `tiktoken`.

    The ids are an array, or packed little-endian 32-bit integers if `as_bytes` is set. Special
    token strings are encoded as ordinary text. `then` is an optional transform applied to the
    output of each pass, so callers that only need a derived result never materialize all the ids.
    `waves` is the number of passes: more passes use less disk space, but each one rescans `docs_df`
    and the word table.

    Null or empty text produces no ids, and texts and words are never truncated. Null document ids,
    duplicate document ids and duplicate rows are preserved. No other columns are read or returned,
    and an empty input produces an empty result.
    """
    texts_df = docs_df.select(
        column(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    spark = docs_df.sparkSession
    with eager_shuffle_cleanup(spark), temporary_setting(
        spark, *_SMALL_ARROW_BATCH_CONF
    ):
        word_tables = encode_words(texts_df, ranks, common_words=common_words)
        result_dfs = []
        for pass_index in range(waves):
            pass_df = texts_df.filter(
                pmod(xxhash64("doc_id"), lit(waves)) == pass_index
            )
            occurrences_df = stage(_explode_sections(pass_df, section_bytes))
            encoded_df = stage(
                _reassemble_documents(
                    _join_word_ids(occurrences_df, word_tables), as_bytes
                )
            )
            result_dfs.append(stage(then(encoded_df)) if then else encoded_df)
            discard(occurrences_df, *([encoded_df] if then else []))
    discard(word_tables.words, word_tables.common)
    return reduce(DataFrame.union, result_dfs)


def build_token_table(spark: SparkSession, ranks: ByteRanks) -> DataFrame:
    """Build an (id, bytes) lookup table with one row per token, independent of corpus size."""
    token_ids = pa.array(ranks.ranks.values(), pa.int32())
    token_bytes = pa.array(ranks.ranks.keys())
    return spark.createDataFrame(pa.table({"id": token_ids, "bytes": token_bytes}))


def decode_ids(
    encoded_df: DataFrame,
    ranks: ByteRanks,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Replace each row's token ids with the decoded bytes, which may end mid-character.

    Accepts either output format of `encode_texts`. The ids are exploded and broadcast-joined to
    the lookup table from `build_token_table`, so no shuffle is needed.

    A null list, or one containing a null or unknown id, decodes to null. An empty list decodes to
    empty bytes. All rows are preserved, and `output_col` overwrites any column of the same name.
    """
    passthrough_fields = [
        field for field in encoded_df.schema if field.name not in (ids_col, output_col)
    ]
    token_ids = column(ids_col).try_cast("array<int>")
    invalid_sentinel = lit([-1])
    if is_packed := encoded_df.schema[ids_col].dataType == BinaryType():
        token_ids = when(length(column(ids_col)) % 4 == 0, column(ids_col))
        invalid_sentinel = lit(b"\xff" * 4)

    def explode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if is_packed:
            batches = (
                batch.set_column(0, ids_col, _unpacked(batch[ids_col]))
                for batch in batches
            )
        batches_with_lengths = (
            (batch, batch[ids_col].value_lengths().to_numpy()) for batch in batches
        )
        chunks = chain.from_iterable(
            slices(*pair, _DECODE_BATCH_IDS) for pair in batches_with_lengths
        )
        for section_id, chunk in enumerate(chunks):
            id_lists = chunk[ids_col]
            passthrough_batch = chunk.drop_columns(ids_col)
            yield from explode(
                section_id,
                id_lists.flatten(),
                id_lists.value_lengths(),
                passthrough_batch,
            )

    def concat_token_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns, decoded in reassemble_sections(batches):
            yield pa.record_batch([*columns, decoded.cast(pa.binary())], schema.names)

    schema = StructType([*passthrough_fields, StructField(output_col, BinaryType())])
    passthrough_cols = (column(field.name) for field in passthrough_fields)
    input_df = encoded_df.select(
        coalesce(token_ids, invalid_sentinel).alias(ids_col), *passthrough_cols
    )
    lookup_df = broadcast(
        build_token_table(encoded_df.sparkSession, ranks).toDF("item", "value")
    )
    tokens_df = map_partitions(input_df, explode_ids, section_schema("int"))
    return (
        tokens_df.join(lookup_df, "item", "left")
        .drop("item")
        .mapInArrow(concat_token_bytes, schema)
    )


def _pre_tokenize(
    pre_tokenizer: PreTokeniser, strings: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts in order, and the number of pre-tokens per text."""
    spans = pre_tokenizer.split(strings)
    words = split_bytes(
        spans.texts.data, np.append(spans.starts, len(spans.texts.data))
    )
    return words, np.diff(spans.bounds())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def aggregate_counts(partial_counts: list[pa.Table]) -> Iterator[Columns]:
        if partial_counts:
            grouped = pa.concat_tables(partial_counts).group_by(
                "values", use_threads=False
            )
            for batch in grouped.aggregate([("counts", "sum")]).to_batches():
                yield {"word": batch["values"], "count": batch["counts_sum"]}

    pre_tokenizer = PreTokeniser()
    buffered_counts = []
    for chunk in iter_chunks(batches):
        words, _ = _pre_tokenize(pre_tokenizer, chunk["text"])
        buffered_counts.append(
            pa.Table.from_struct_array(words.cast(pa.binary()).value_counts())
        )
        if sum(map(len, buffered_counts)) > _MAX_BUFFERED_WORDS:
            yield from aggregate_counts(buffered_counts)
            buffered_counts = []
    yield from aggregate_counts(buffered_counts)


def _explode_sections(texts_df: DataFrame, section_bytes: int) -> DataFrame:
    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pre_tokenizer = PreTokeniser()
        first_section_id = TaskContext.get().partitionId() << 32
        for section_id, chunk in enumerate(
            iter_chunks(batches, section_bytes), first_section_id
        ):
            words, word_counts = _pre_tokenize(pre_tokenizer, chunk["text"])
            yield from explode(
                section_id, words, word_counts, chunk.drop_columns("text")
            )

    return map_partitions(texts_df, explode_words, section_schema("binary"))


def _join_word_ids(
    occurrences_df: DataFrame, word_tables: EncodedWordTables
) -> DataFrame:
    """Join each word's token ids onto the section rows as the `value` column."""
    all_words_df, common_df = (
        df.selectExpr("word AS item", "ids AS value")
        for df in (word_tables.words, word_tables.common)
    )
    common_df = broadcast(common_df)
    words_df = occurrences_df.filter("outline IS NULL").drop("outline")
    rare_df = words_df.join(common_df, "item", "left_anti").join(
        all_words_df.hint("merge"), "item"
    )
    joined_df = words_df.join(common_df, "item").unionByName(rare_df).drop("item")
    outlines_df = occurrences_df.select("section", "outline").dropna()
    return joined_df.unionByName(outlines_df, allowMissingColumns=True)


def _reassemble_documents(sections_df: DataFrame, as_bytes: bool) -> DataFrame:
    def build_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for [doc_ids], packed_ids in reassemble_sections(batches):
            yield {
                "doc_id": doc_ids,
                "ids": packed_ids if as_bytes else _unpacked(packed_ids),
            }

    partitioned_df = sections_df.repartition("section").sortWithinPartitions("section")
    schema = f"doc_id long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_partitions(partitioned_df, build_documents, schema)


def _unpacked(packed_ids: pa.Array) -> pa.ListArray:
    data, offsets = concat_bytes(packed_ids)
    return to_list_array(data.view("<i4"), offsets // 4)
