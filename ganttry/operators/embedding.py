"""Encoders that convert a text column to a column of embedding vectors."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    map_from_arrays,
    sha2,
    when,
)
from pyspark.sql.types import ArrayType, FloatType, StructType

from ganttry.common.scaling import collect_if_small, skew_join
from ganttry.common.storage import Location
from ganttry.functions.core import ColumnLike, column
from ganttry.functions.text import tokens
from ganttry.functions.vectors import from_matrix, to_matrix

# Together these limits keep the vectors of a broadcast lexicon under 128 MB.
MAX_BROADCAST_WORDS = 100_000
MAX_BROADCAST_WIDTH = 320

BatchModel = Callable[[list[str]], np.ndarray]


class TextEncoder(Protocol):
    """Interface for encoding text as fixed-length vectors."""

    def encode(self, df: DataFrame, text: ColumnLike, output_col: str) -> DataFrame:
        """Add the `array<double>` column `output_col`, which is null where `text` is null."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory at `path`, for use with `load_encoder`."""


@dataclass(frozen=True)
class LexiconEncoder:
    """Encode text as the mean embedding of its lowercased tokens in a (word, embedding) table.

    A text with no in-vocabulary tokens gets a zero vector. A lexicon within the size limits is
    broadcast, so encoding needs no shuffle; a larger one is joined.
    """

    lexicon: DataFrame
    max_broadcast_words: int = MAX_BROADCAST_WORDS

    def encode(
        self,
        df: DataFrame,
        text: ColumnLike,
        output_col: str,
        count_col: str | None = None,
    ) -> DataFrame:
        """Add the vector as `output_col` and, optionally, the known-token count as `count_col`."""
        text = column(text)
        if self._broadcast_mean is None:
            df = self._with_joined_mean(df, text)
        else:
            df = df.withColumn("_mean", self._broadcast_mean(tokens(lower(text))))
        new_cols = {output_col: col("_mean.vector")}
        if count_col:
            new_cols = {count_col: col("_mean.known"), **new_cols}
        return df.withColumns(new_cols).drop("_mean")

    def save(self, spark: SparkSession, path: str) -> None:
        embeddings_df = self.lexicon.select("word", "embedding")
        embeddings_df.write.parquet(f"{path}/lexicon")
        _write_encoder_metadata(
            spark, path, kind="lexicon", schema=embeddings_df.schema.jsonValue()
        )

    @cached_property
    def _broadcast_mean(self) -> Callable[[Column], Column] | None:
        embedding_expr = f"if(size(embedding) <= {MAX_BROADCAST_WIDTH}, embedding, NULL) AS embedding"
        table = collect_if_small(
            self.lexicon.selectExpr("word", embedding_expr), self.max_broadcast_words
        )
        if table is None or table["embedding"].null_count:
            return None
        embeddings_by_dim = np.ascontiguousarray(to_matrix(table["embedding"]).T)
        sc = self.lexicon.sparkSession.sparkContext
        broadcast_lexicon = sc.broadcast(
            (table["word"].combine_chunks(), embeddings_by_dim.astype("f4"))
        )

        def mean_vectors(token_lists: pa.Array) -> pa.Array:
            return _mean_vectors(token_lists, *broadcast_lexicon.value)

        return arrow_udf(mean_vectors, "known int, vector array<double>")

    def _with_joined_mean(self, df: DataFrame, text: Column) -> DataFrame:
        num_dims = self.lexicon.selectExpr("size(embedding)").first()[0]
        keyed_df = df.withColumn("_text_id", sha2(text, 256))
        texts_df = keyed_df.select("_text_id", text.alias("text")).distinct()
        words_df = texts_df.select(
            "_text_id", explode(tokens(lower("text"))).alias("word")
        )
        avg_exprs = ", ".join(f"avg(embedding[{dim}])" for dim in range(num_dims))
        means_df = (
            skew_join(words_df, self.lexicon.select("word", "embedding"), ["word"])
            .groupBy("_text_id")
            .agg(
                expr(
                    f"struct(int(count(*)) AS known, array({avg_exprs}) AS vector) AS _mean"
                )
            )
        )
        default_expr = f"struct(0 AS known, array_repeat(0D, {num_dims}) AS vector)"
        mean = expr(f"if(_text_id IS NULL, NULL, nvl(_mean, {default_expr}))")
        joined_df = skew_join(keyed_df, means_df, ["_text_id"], "left")
        return joined_df.withColumn("_mean", mean).drop("_text_id")


def _mean_vectors(
    token_lists: pa.Array, vocabulary: pa.Array, embeddings_by_dim: np.ndarray
) -> pa.Array:
    word_ids = pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    # Sum in lexicon order so the result is bitwise identical regardless of word order.
    sorted_keys = np.sort((text_ids * len(vocabulary) + word_ids)[word_ids >= 0])
    text_ids, word_ids = np.divmod(sorted_keys, max(len(vocabulary), 1))
    counts = np.bincount(text_ids, minlength=len(lengths))
    sums = np.zeros((len(lengths), len(embeddings_by_dim)))
    for dim, values in enumerate(embeddings_by_dim):
        sums[:, dim] = np.bincount(text_ids, values[word_ids], len(lengths))
    return pa.StructArray.from_arrays(
        [
            pa.array(counts, pa.int32()),
            from_matrix(sums / np.maximum(counts, 1)[:, None]),
        ],
        names=["known", "vector"],
        mask=token_lists.is_null(),
    )


@dataclass(frozen=True)
class HashingEncoder:
    """Encode text as L2-normalised hashed term frequencies.

    Needs no lexicon or model, but captures only word overlap between texts.
    """

    width: int = 256

    def encode(self, df: DataFrame, text: ColumnLike, output_col: str) -> DataFrame:
        text = column(text)
        hashing_tf = HashingTF(
            inputCol="_tokens", outputCol="_counts", numFeatures=self.width
        )
        normalizer = Normalizer(inputCol="_counts", outputCol="_unit")
        df = df.withColumn("_tokens", tokens(lower(coalesce(text, lit("")))))
        df = normalizer.transform(hashing_tf.transform(df))
        vector = when(text.isNotNull(), vector_to_array(col("_unit")))
        return df.withColumn(output_col, vector).drop("_tokens", "_counts", "_unit")

    def save(self, spark: SparkSession, path: str) -> None:
        _write_encoder_metadata(spark, path, kind="hashing", width=self.width)


@dataclass(frozen=True)
class PretrainedEncoder:
    """Encode text with a user-supplied model; see `ganttry.models.pretrained` for loaders.

    `load_model` runs on executors, once per worker, and returns a function that maps a list of
    texts to a matrix. `save` does not serialise this code, so pass the encoder again when loading
    a model.
    """

    load_model: Callable[[], BatchModel]
    batch_size: int = 256

    def encode(self, df: DataFrame, text: ColumnLike, output_col: str) -> DataFrame:
        text = column(text)
        vector = self._infer(coalesce(text, lit(""))).cast("array<double>")
        return df.withColumn(output_col, when(text.isNotNull(), vector))

    def save(self, spark: SparkSession, path: str) -> None:
        _write_encoder_metadata(spark, path, kind="pretrained")

    @cached_property
    def _infer(self) -> Callable[[Column], Column]:
        load_model = self.load_model

        def make_predictor() -> Callable[[np.ndarray], np.ndarray]:
            model = load_model()

            def predict(texts: np.ndarray) -> np.ndarray:
                unique_texts, inverse_idx = np.unique(texts, return_inverse=True)
                return np.asarray(model(unique_texts.tolist()), dtype=np.float32)[
                    inverse_idx.ravel()
                ]

            return predict

        return predict_batch_udf(
            make_predictor,
            return_type=ArrayType(FloatType()),
            batch_size=self.batch_size,
        )


def _write_encoder_metadata(spark: SparkSession, path: str, **metadata: object) -> None:
    Location(spark, f"{path}/encoder.json").write(json.dumps(metadata).encode())


def load_encoder(spark: SparkSession, path: str) -> TextEncoder:
    """Load the encoder saved at `path`."""
    metadata = json.loads(Location(spark, f"{path}/encoder.json").read())
    if metadata["kind"] == "lexicon":
        reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
        return LexiconEncoder(reader.parquet(f"{path}/lexicon"))
    if metadata["kind"] == "hashing":
        return HashingEncoder(metadata["width"])
    raise ValueError(
        "This model was trained with a pretrained encoder; pass it as `encoder`"
    )


def stack_texts(df: DataFrame, key_col: str, text_cols: Sequence[str]) -> DataFrame:
    """Unpivot `text_cols` into one (key_col, text_column, text) row per non-null value."""
    text_map = map_from_arrays(lit(list(text_cols)), array(*map(column, text_cols)))
    unpivoted_df = df.select(
        column(key_col), explode(text_map).alias("text_column", "text")
    )
    return unpivoted_df.filter("text IS NOT NULL")
