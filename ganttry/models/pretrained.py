"""Pretrained sentence encoder loaders for `operators.embedding.PretrainedEncoder`."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from ganttry.common.storage import Location, resolve_task_file_system
from ganttry.operators.embedding import BatchModel

# Public sentence-transformers models for English and Korean text.
SENTENCE_MODELS = {"en": "all-mpnet-base-v2", "ko": "jhgan/ko-sroberta-multitask"}

WINDOWS_PER_CALL = 32


def onnx_model_loader(
    spark: SparkSession, model_dir: str, max_tokens: int = 128
) -> Callable[[], BatchModel]:
    """Return a loader for a transformer exported as `model.onnx` and `tokenizer.json`.

    Token embeddings are mean-pooled. Texts longer than `max_tokens` tokens are split into windows
    rather than truncated. Executors need access to `model_dir`, plus onnxruntime and tokenizers.
    """
    model_dir = Location(spark, model_dir).qualified()

    def load() -> BatchModel:
        import onnxruntime
        from tokenizers import Tokenizer

        fs, root = resolve_task_file_system(model_dir)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        with fs.open_input_stream(f"{root}/model.onnx") as stream:
            session = onnxruntime.InferenceSession(stream.read(), options)
        with fs.open_input_stream(f"{root}/tokenizer.json") as stream:
            tokenizer = Tokenizer.from_buffer(stream.read())
        tokenizer.no_padding()
        tokenizer.no_truncation()
        window_size = max_tokens - tokenizer.num_special_tokens_to_add(is_pair=False)

        def tokenize_windows(text: str) -> list[list[int]]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(window_size)
            return [
                tokenizer.post_process(window).ids
                for window in (encoding, *encoding.overflowing)
            ]

        def embed_tokens(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": 0 * ids,
            }
            feed = {node.name: inputs[node.name] for node in session.get_inputs()}
            return session.run(None, feed)[0]

        return lambda texts: mean_pool(
            [tokenize_windows(text) for text in texts], embed_tokens
        )

    return load


def sentence_transformer_loader(name: str = "en") -> Callable[[], BatchModel]:
    """Return a loader for a sentence-transformers model, given a language code or model name.

    Executors need that package installed. It truncates long texts, so they are split into chunks
    whose embeddings are averaged.
    """

    def load() -> BatchModel:
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(SENTENCE_MODELS.get(name, name))
        chunk_size = model.max_seq_length - 2

        def split_into_chunks(text: str) -> list[str]:
            encoding = model.tokenizer(
                text, add_special_tokens=False, return_offsets_mapping=True
            )
            starts = [
                0,
                *(
                    start
                    for start, _ in encoding["offset_mapping"][chunk_size::chunk_size]
                ),
            ]
            return [
                text[start:end] for start, end in zip(starts, [*starts[1:], len(text)])
            ]

        def encode(texts: list[str]) -> np.ndarray:
            chunks_per_text = [split_into_chunks(text) for text in texts]
            embeddings = model.encode(
                [chunk for chunks in chunks_per_text for chunk in chunks]
            )
            ends = np.cumsum([len(chunks) for chunks in chunks_per_text])
            return np.stack(
                [group.mean(axis=0) for group in np.split(embeddings, ends[:-1])]
            )

        return encode

    return load


def mean_pool(
    texts: list[list[list[int]]],
    embed_tokens: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the mean token embedding of each text, given as windows of token ids.

    Windows are batched by length for each `embed_tokens(ids, mask)` call, to minimise padding.
    """
    windows = [
        (text_index, window) for text_index, text in enumerate(texts) for window in text
    ]
    windows.sort(key=lambda entry: len(entry[1]))
    sums = []
    for offset in range(0, len(windows), WINDOWS_PER_CALL):
        batch = [window for _, window in windows[offset : offset + WINDOWS_PER_CALL]]
        mask = np.arange(max(len(batch[-1]), 1)) < np.array(
            [[len(window)] for window in batch]
        )
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(batch)
        sums.append(
            np.einsum("wtd,wt->wd", embed_tokens(ids, mask.astype(np.int64)), mask)
        )
    totals = np.zeros((len(texts), sums[0].shape[1]))
    np.add.at(totals, [text_index for text_index, _ in windows], np.concatenate(sums))
    return totals / np.array([[max(sum(map(len, text)), 1)] for text in texts])
