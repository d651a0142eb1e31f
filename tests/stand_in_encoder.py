"""A stub sentence encoder for tests, since no pretrained model is available offline.

The stub is a valid ONNX model with a real tokenizer. Its single Gather node looks up token IDs in a
lexicon's embeddings. The library loads and runs it exactly as it would a transformer.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from ganttry.common.storage import Location
from ganttry.functions.text import WORD_CHARACTER
from ganttry.functions.vectors import to_matrix

FLOAT, INT64 = 1, 7


def write_stub_model(
    spark: SparkSession, lexicon_df: DataFrame, model_dir: str
) -> None:
    """Write `model.onnx` and `tokenizer.json`. Unknown words map to ID 0 and a zero vector."""
    table = lexicon_df.toArrow()
    words = ["[UNK]", *table["word"].to_pylist()]
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate(words)}, "[UNK]")
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(f"{WORD_CHARACTER}+"), "removed", True
    )
    embeddings = np.pad(to_matrix(table["embedding"]), [(1, 0), (0, 0)]).astype("<f4")
    Location(spark, f"{model_dir}/tokenizer.json").write(tokenizer.to_str().encode())
    Location(spark, f"{model_dir}/model.onnx").write(_encode_lookup_model(embeddings))


def _encode_lookup_model(embeddings: np.ndarray) -> bytes:
    """Serialize an embedding lookup as a ModelProto, using the field numbers from onnx.proto."""
    dims = [(1, size) for size in embeddings.shape]
    initializer = _encode_message(
        *dims, (2, FLOAT), (8, b"table"), (9, embeddings.tobytes())
    )
    gather_node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"token_vectors"), (4, b"Gather")
    )
    graph = _encode_message(
        (1, gather_node),
        (2, b"lookup"),
        (5, initializer),
        (11, _encode_tensor_info(b"input_ids", INT64)),
        (12, _encode_tensor_info(b"token_vectors", FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_tensor_info(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
