"""Score texts by how well a context-mixing model compresses them (Mahoney, 2005).

Each bit is predicted by several models: training corpus counts keyed by hashes of the preceding
bytes (see `context_tables`), and a match model that tracks what followed the same context earlier
in the text. A logistic mixer combines the predictions, with weights selected by bit position and
the number of known contexts. An adaptive probability map (APM) then calibrates the result. The
match model, mixer and APM are trained online and reset for each text, so a score is a true
probability and is independent of other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ganttry.common.sharing import WorkerCachedValue
from ganttry.llm.context_tables import END, STEPS_PER_NAT, ContextModel, context_hashes
from ganttry.llm.tasks import Columns, with_text_metrics
from ganttry.llm.texts import TextBatch

_MAX_PARALLEL_TEXTS = 24
_FIRST_STEP, _LONGEST_STEP = 32, 256
_MIXER_RATE, _MAP_RATE = 0.06, 0.03

# The APM is piecewise linear between these log odds and constant beyond the last knot.
_CONFIDENCE_MAP_KNOTS = np.array([1, 4, 20], np.float32)

_MEMORY_ORDER, _MEMORY_BITS = 8, 16
_MATCH_MODEL_WEIGHT = 0.1

# The log odds of the match model's predicted byte grow with each consecutive step that confirms it.
_NATS_PER_RUN, _LONGEST_RUN = 3, 4


def score_with_context_mixing(
    docs_df: DataFrame, model: ContextModel, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add `score`, the log10 probability of the whole text, and `bits_per_byte` to every row.

    The end-of-text marker counts as one extra byte, so null or empty text also has a finite score.
    Duplicate rows get identical scores, and an empty input produces an empty result. The new
    columns overwrite any of the same name; set `prefix` to avoid collisions.
    """
    cached_model = WorkerCachedValue(docs_df.sparkSession, model)

    def compute_metrics(strings: pa.Array) -> Columns:
        bits = compute_code_lengths(cached_model.get(), strings)
        num_bytes = pc.binary_length(strings).to_numpy() + 1
        return {"score": -bits * np.log10(2), "bits_per_byte": bits / num_bytes}

    # Large chunks contain many texts of similar length, which keeps the vectorized lanes busy.
    schema = "score double, bits_per_byte double"
    return with_text_metrics(
        docs_df, text_col, compute_metrics, schema, 16 << 20, prefix
    )


def compute_code_lengths(model: ContextModel, strings: pa.Array) -> np.ndarray:
    """Return the code length of each text in bits, including its end-of-text marker."""
    texts = TextBatch(strings, END * 8, END)
    lengths = np.diff(texts.bounds) - 8
    nats = np.zeros(len(texts))
    padded = np.pad(texts.data, (0, _LONGEST_STEP))
    sorted_indices = np.argsort(-lengths, kind="stable")
    windows = np.lib.stride_tricks.sliding_window_view(padded, 8 + _LONGEST_STEP)
    for batch_start in range(0, len(texts), _MAX_PARALLEL_TEXTS):
        lanes = sorted_indices[batch_start : batch_start + _MAX_PARALLEL_TEXTS]
        nats[lanes] = _compute_text_costs(
            model, windows, texts.bounds[lanes], lengths[lanes]
        )
    return nats / np.log(2)


def _compute_text_costs(
    model: ContextModel, windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the code lengths in nats of texts sorted by descending length, one lane per text.

    `windows` is a sliding window view of the bytes starting at each position. Weights are updated
    after each step. Steps start small, so updates are most frequent early in training.
    """
    predictors = len(model.layout.orders)
    nats = np.zeros(len(lengths))
    position = 0
    mixer = _Mixer(predictors, len(lengths), [_MATCH_MODEL_WEIGHT])
    match_model = _MatchModel(len(lengths))
    while lanes := np.count_nonzero(lengths > position):
        step_size = min(max(position, _FIRST_STEP), _LONGEST_STEP)
        window = windows[starts[:lanes] + position, : 8 + step_size]
        histories = np.ndarray(
            (lanes, step_size), "<u8", window, strides=(8 + step_size, 1)
        ).copy()
        next_bytes = window[:, 8:].astype(np.int64)
        packed_log_odds = np.empty((predictors + 1, lanes, step_size, 2), np.int32)
        gates = model.look_up(histories, next_bytes, packed_log_odds)
        packed_log_odds[-1] = match_model.recall(histories, next_bytes)
        valid_mask = np.arange(position, position + step_size) < lengths[:lanes, None]
        nats[:lanes] += mixer.code(packed_log_odds.view(np.int8), gates, valid_mask)
        position += step_size
    return nats


def _build_match_log_odds() -> np.ndarray:
    """Build a table of packed per-bit log odds, indexed by run length and predicted XOR actual byte.

    The log odds are positive before the first mismatched bit, negative at it, and zero after it.
    """
    mismatch_prefixes = np.arange(256)[:, None] >> np.arange(7, -1, -1)
    signs = np.select([mismatch_prefixes == 0, mismatch_prefixes == 1], [1, -1])
    magnitudes = np.arange(_LONGEST_RUN + 1) * _NATS_PER_RUN * STEPS_PER_NAT
    return (
        (magnitudes[:, None, None] * signs)
        .astype(np.int8)
        .reshape(-1, 8)
        .view(np.int32)
    )


class _MatchModel:
    """Per-text hash tables of the byte last seen after each context.

    Each entry stores that byte in its low 8 bits and the run length in its high bits.
    """

    _EVIDENCE = _build_match_log_odds()

    def __init__(self, lanes: int):
        self._entries = np.zeros(lanes << _MEMORY_BITS, np.int16)
        self._firsts = np.arange(lanes)[:, None] << _MEMORY_BITS

    def recall(self, histories: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each lane's log odds for one step based on earlier steps, and update the tables."""
        slots = context_hashes(histories, _MEMORY_ORDER, _MEMORY_BITS)
        slots += self._firsts[: len(slots)]
        next_bytes = next_bytes.astype(np.int16)
        xored_entries = self._entries.take(slots) ^ next_bytes
        run_lengths = np.minimum(
            (xored_entries >> 8) * ((xored_entries & 255) == 0) + 1, _LONGEST_RUN
        )
        self._entries[slots.ravel()] = (run_lengths << 8 | next_bytes).ravel()
        return self._EVIDENCE.take(xored_entries, axis=0)


class _Mixer:
    """Per-text logistic mixer weights and adaptive probability maps, trained with AdaGrad.

    Log odds are signed so that positive values favor the observed bit. This does not leak the bit,
    because the mixer and the APM are both odd functions: the two outcomes' probabilities sum to one.
    """

    def __init__(
        self, predictors: int, lanes: int, extra_weights: Sequence[float] = ()
    ):
        """`extra_weights` are the initial weights of any inputs after the corpus `predictors`."""
        self.gates = np.arange(predictors + 1, dtype=np.uint8)
        # Each gate initially gives the most weight to its two longest known contexts.
        distance = (
            np.maximum(self.gates.astype(int), 1) - 1 - np.arange(predictors)[:, None]
        )
        prior = np.select([distance == 0, distance == 1], [0.7, 0.45], 0.15)
        prior = np.vstack(
            [prior / prior.sum(0), np.outer(extra_weights, np.ones(len(self.gates)))]
        )
        shape = len(prior), lanes, len(self.gates), 8
        self.weights = np.broadcast_to(prior[:, None, :, None], shape).astype(
            np.float32, order="C"
        )
        self.gains = np.zeros((lanes, 1, len(_CONFIDENCE_MAP_KNOTS)), np.float32)
        self.gains[..., -1] = 1
        self._weight_squares = np.ones_like(self.weights)
        self._gain_squares = np.ones_like(self.gains)

    def code(
        self, log_odds: np.ndarray, gates: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        """Return each lane's code length in nats for one step, and update its weights and APM."""
        lanes = len(gates)
        weights = self.weights[:, :lanes]
        gains = self.gains[:lanes]
        inputs = log_odds.astype(np.float32)
        one_hot_gates = (gates[:, None, :] == self.gates[:, None]).astype(np.float32)
        weighted = one_hot_gates.mT @ (weights / STEPS_PER_NAT)
        weighted *= inputs
        mixed = weighted.sum(0).reshape(lanes, -1)
        ramps = np.empty(
            (lanes, len(_CONFIDENCE_MAP_KNOTS), mixed.shape[1]), np.float32
        )
        for knot_index, knot in enumerate(_CONFIDENCE_MAP_KNOTS):
            mixed.clip(-knot, knot, out=ramps[:, knot_index])
        odds_against = np.exp(np.minimum(-gains @ ramps, 80)).reshape(lanes, -1, 8)
        odds_against[~valid_mask] = 0
        inverse_probs = odds_against + 1
        errors = odds_against / inverse_probs

        inputs *= errors
        gradients = one_hot_gates @ inputs / STEPS_PER_NAT
        _adagrad_update(
            weights, self._weight_squares[:, :lanes], gradients, _MIXER_RATE
        )
        gradients = errors.reshape(lanes, 1, -1) @ ramps.mT
        _adagrad_update(gains, self._gain_squares[:lanes], gradients, _MAP_RATE)
        return np.log(inverse_probs).reshape(lanes, -1).sum(1)


def _adagrad_update(
    params: np.ndarray,
    sum_squares: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    sum_squares += gradients * gradients
    params += learning_rate * gradients / np.sqrt(sum_squares)
