"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over each
window and max-pooled, and a softmax layer produces language probabilities (Kim, 2014). The window
probabilities are then averaged, weighted by the number of letter bytes in each window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from ganttry.functions.core import column
from ganttry.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from ganttry.llm.tasks import Columns, map_chunks, sanitize_text, with_text_metrics
from ganttry.llm.texts import LOWER, TextBatch, concat_bytes, split_bytes
from ganttry.llm.training import sample_distinct_rows, sample_per_label

UNDETERMINED = "und"
WINDOW_BYTES = 128

# Small enough that a batch's feature maps fit in the CPU cache.
_BATCH_WINDOWS = 48


@dataclass(frozen=True)
class ByteConvNet:
    """Byte-level CNN language classifier.

    `filters[k][offset, byte]` holds that byte's contribution to each filter of the k-th width.
    """

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        languages: Sequence[str],
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> ByteConvNet:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = tuple(init_weights(width, 256, filters_per_width) for width in widths)
        n_features = len(widths) * filters_per_width
        n_classes = len(languages)
        return cls(
            tuple(languages),
            filters,
            init_weights(n_features),
            init_weights(n_features, n_classes),
            init_weights(n_classes),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.weights.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            bytes_by_position = np.ascontiguousarray(windows[batch].T, np.intp)
            pooled[batch] = np.hstack(
                [_convolve(kernel, bytes_by_position).max(0) for kernel in self.filters]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = [_convolve(kernel, bytes_by_position) for kernel in self.filters]
        hidden, logit_grads = self._classify(
            np.hstack([feature_map.max(0) for feature_map in feature_maps])
        )
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = (logit_grads @ self.weights.T) * (hidden > 0)
        kernel_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, np.hsplit(pooled_grads, len(feature_maps))
        ):
            kernel_grad = np.zeros_like(kernel)
            max_positions = feature_map.argmax(0)
            for offset in range(len(kernel)):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    kernel_grad[offset],
                    (input_bytes, np.arange(kernel.shape[2])),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [
            *kernel_grads,
            pooled_grads.sum(0),
            hidden.T @ logit_grads,
            logit_grads.sum(0),
        ]

    def predict(self, strings: pa.Array) -> Columns:
        """Return each text's most likely language and its weighted mean probability."""
        predictions = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        windows, letter_counts, window_counts = extract_letter_windows(
            TextBatch(strings)
        )
        if self.languages and len(windows):
            text_indices = np.flatnonzero(window_counts)
            weighted_probs = self.probabilities(windows) * letter_counts[:, None]
            votes = np.add.reduceat(
                weighted_probs, counts_to_offsets(window_counts)[text_indices]
            )
            predictions[text_indices] = np.array(self.languages, object)[
                votes.argmax(1)
            ]
            scores[text_indices] = votes.max(1) / votes.sum(1)
        return {"lang_pred": predictions, "score": scores}

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        # Unlike matmul, einsum uses a summation order that does not depend on the batch.
        logits = np.einsum("wf,fl->wl", hidden, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 8000,
    windows_per_document: int = 8,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> ByteConvNet:
    """Train the network on up to `max_documents` texts, with an equal quota per language.

    Each text contributes up to `windows_per_document` evenly spaced windows. Rows without a
    language or without letters are skipped, and duplicate rows count once. If there is no training
    data, the returned network has no languages.
    """

    def sample_windows(chunk: pa.RecordBatch) -> Columns:
        windows, _, window_counts = extract_letter_windows(TextBatch(chunk["text"]))
        sample_counts = np.minimum(window_counts, windows_per_document)
        text_indices = counts_to_parent_indices(sample_counts)
        positions = (
            (2 * concat_ranges(0, sample_counts) + 1)
            * window_counts[text_indices]
            // (2 * sample_counts[text_indices])
        )
        sampled_bytes = windows[
            counts_to_offsets(window_counts)[text_indices] + positions
        ].ravel()
        return {
            "label": chunk["label"],
            "windows": split_bytes(
                sampled_bytes, counts_to_offsets(sample_counts * WINDOW_BYTES)
            ),
        }

    labeled_df = docs.select(
        column(lang_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    )
    sampled_df = sample_per_label(
        labeled_df, xxhash64("text"), max_documents, balanced=True
    )
    windows_df = map_chunks(sampled_df, sample_windows, "label string, windows binary")
    sample = sample_distinct_rows(
        windows_df.filter("length(windows) > 0"), max_documents
    ).toArrow()
    data, bounds = concat_bytes(sample["windows"].combine_chunks())
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(languages, widths, filters_per_width, rng)
    if len(languages) > 1:
        window_labels = np.repeat(labels, np.diff(bounds) // WINDOW_BYTES)
        _train_network(
            network, data.reshape(-1, WINDOW_BYTES), window_labels, steps, rng
        )
    return network


def identify_language(
    docs: DataFrame, network: ByteConvNet, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add `lang_pred` and its probability `score` to every row, based only on its full text.

    Null texts and texts without letters get `und` and 0, as do all texts if the network has no
    languages. Ties go to the language that sorts first. Duplicate rows get identical results, and
    empty input produces empty output. Existing columns with the same names are overwritten; set
    `prefix` to avoid collisions.
    """
    schema = "lang_pred string, score double"
    return with_text_metrics(docs, text_col, network.predict, schema, prefix=prefix)


def filter_by_language(
    docs: DataFrame,
    network: ByteConvNet,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows predicted to be in one of `languages` with a score of at least `min_score`.

    Rows are returned unchanged. `languages` defaults to all languages the network was trained on.
    If the network has no languages, all rows are kept.
    """
    if not network.languages:
        return docs
    packed_df = docs.select(
        struct(*map(column, docs.columns)).alias("row"), column(text_col).alias("text")
    )
    is_allowed = col("lang_pred").isin(
        list(network.languages if languages is None else languages)
    )
    predictions_df = identify_language(packed_df, network)
    return predictions_df.filter(is_allowed & (col("score") >= min_score)).select(
        "row.*"
    )


def extract_letter_windows(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into fixed-length byte windows that cover all their letters.

    Returns the windows, the number of new letter bytes in each window, and the number of windows
    per text. A text's last window may overlap the previous one. Only texts shorter than one window
    are padded.
    """
    sizes = np.diff(texts.bounds)
    window_counts = -(-sizes // WINDOW_BYTES)
    text_indices, offsets = (
        counts_to_parent_indices(window_counts),
        concat_ranges(0, window_counts) * WINDOW_BYTES,
    )
    letter_counts = np.add.reduceat(
        texts.kinds() >= LOWER, texts.bounds[text_indices] + offsets, dtype=np.int64
    )
    text_indices, offsets, letter_counts = (
        values[letter_counts > 0] for values in (text_indices, offsets, letter_counts)
    )
    offsets = np.minimum(offsets, np.maximum(sizes[text_indices] - WINDOW_BYTES, 0))
    padded = np.pad(texts.data, (0, WINDOW_BYTES))
    all_windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)
    windows = all_windows[texts.bounds[text_indices] + offsets]
    short_rows = np.flatnonzero(sizes[text_indices] < WINDOW_BYTES)
    in_bounds = np.arange(WINDOW_BYTES) < sizes[text_indices[short_rows], None]
    windows[short_rows] = np.where(in_bounds, windows[short_rows], ord(" "))
    return windows, letter_counts, np.bincount(text_indices, minlength=len(texts))


def _convolve(kernel: np.ndarray, bytes_by_position: np.ndarray) -> np.ndarray:
    """Return the feature map with shape (position, window, filter).

    With one-hot encoded bytes, the convolution reduces to a sum of kernel rows.
    """
    n_positions = len(bytes_by_position) - len(kernel) + 1
    feature_map = kernel[0].take(bytes_by_position[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            bytes_by_position[offset : offset + n_positions], axis=0
        )
    return feature_map


def _train_network(
    network: ByteConvNet,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Run Adam (Kingma and Ba, 2015) on random mini-batches, decaying the learning rate to zero."""
    parameters = network.parameters()
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_WINDOWS)
        learning_rate = (
            0.01 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = network.gradients(windows[batch], labels[batch])
        for param, grad, first_moment, second_moment in zip(
            parameters, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
