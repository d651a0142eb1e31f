"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated (see `deobfuscation`). Words and word stems that are much more frequent
in toxic texts ("cues") are then selected as the features of a logistic regression. Weights are
constrained to be non-negative, so padding abuse with harmless text cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, log, pmod, xxhash64

from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.workspace import discard, stage
from ganttry.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_lists,
    mix64,
    factorize,
    counts_to_parent_indices,
    to_list_array,
)
from ganttry.llm.deobfuscation import CharacterModel, train_character_model
from ganttry.llm.tasks import Columns, map_chunks, map_partitions, with_text_metrics
from ganttry.llm.texts import DIGIT, TextBatch
from ganttry.llm.training import (
    sample_distinct_rows,
    fit_lasso,
    sample_labelled_texts,
    sigmoid,
)

STEM_BYTES = (4, 6)

# Cue selection thresholds: minimum document frequency in toxic texts, and lift over non-toxic texts.
MIN_TOXIC_TEXTS = 2
MIN_LIFT = 4.0

# A small L2 penalty spreads weight across a word and its stems, so variants of the word also score.
_RIDGE_PENALTY = 0.2

_CV_RESULT_SCHEMA = """
    toxic_weight double, penalty double,
    texts long, found long, missed long, false_alarms long, loss double"""


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over hashed `cues`: log odds = `intercept` + sum(`weights` * log2(1 + count))."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> Columns:
        doc_indices, cue_indices, values = _cue_log_counts(
            self.characters.restore(texts), self.cues
        )
        weighted_sums = np.bincount(
            doc_indices, self.weights[cue_indices] * values, len(texts)
        )
        return {"score": sigmoid(self.intercept + weighted_sums)}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 20_000,
    toxic_weight: float = 2.0,
    penalty: float = 4.0,
) -> ToxicityModel:
    """Train a character model on all `docs` and a classifier on up to `max_documents` labelled ones.

    See `sample_labelled_texts` for null and conflicting labels; duplicate texts count once.
    `toxic_weight` is the class weight of the rare toxic class, and a higher L1 `penalty` keeps fewer
    cues; tune both with `cross_validate_toxicity`. With a single class or no labels, the model has
    no cues and gives every text the same score.
    """
    char_model = train_character_model(docs, text_col)
    labelled = sample_labelled_texts(
        docs, labels, label_col, max_documents, id_col, text_col
    )
    sample = _stage_deobfuscated_texts(labelled, char_model)
    cues, log_lifts = _select_cues(sample)
    dataset = _SparseDataset.of(sample, cues, log_lifts, max_documents)
    discard(sample)
    weights, intercept = dataset.fit(toxic_weight, penalty)
    is_nonzero = weights > 0
    return ToxicityModel(
        char_model, cues[is_nonzero], (weights * log_lifts)[is_nonzero], intercept
    )


def cross_validate_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 20_000,
    toxic_weights: Sequence[float] = (1.0, 2.0, 4.0, 8.0),
    penalties: Sequence[float] = (2.0, 4.0, 8.0, 16.0, 32.0),
    folds: int = 4,
) -> DataFrame:
    """Grid-search `toxic_weight` and `penalty` for `train_toxicity_model` without using test labels.

    The labelled sample is deduplicated and split into `folds` by a hash of the deobfuscated text.
    Each fold is scored with cues and weights learned from the others, using one Spark task per fit.
    Returns `found` (true positives), `missed` (false negatives) and `false_alarms` (false positives)
    at a threshold of 0.5, plus `f1` and `log_loss`, sorted by descending `f1` and then by loss.
    Without labels, the counts are 0 and `f1` and `log_loss` are null.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs two folds at least.")
    labelled = sample_labelled_texts(
        docs, labels, label_col, max_documents, id_col, text_col
    )
    sample = _stage_deobfuscated_texts(labelled, train_character_model(docs, text_col))
    splits = []
    for fold in range(folds):
        is_validation = pmod(xxhash64("text"), lit(folds)) == fold
        split_dfs = sample.where(~is_validation), sample.where(is_validation)
        cues_and_log_lifts = _select_cues(split_dfs[0])
        splits.append(
            [
                _SparseDataset.of(df, *cues_and_log_lifts, max_documents)
                for df in split_dfs
            ]
        )
    discard(sample)
    cached_splits = WorkerCachedValue(docs.sparkSession, splits)
    trials = list(product(range(folds), toxic_weights, penalties))

    def evaluate_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for fold, weight, penalty in (
            trials[i] for batch in batches for i in batch["id"].tolist()
        ):
            training, validation = cached_splits.get()[fold]
            logits = validation.log_odds(*training.fit(weight, penalty))
            is_toxic = validation.is_toxic == 1
            yield {
                "toxic_weight": [weight],
                "penalty": [penalty],
                "texts": [len(logits)],
                "found": [np.sum(logits[is_toxic] >= 0)],
                "missed": [np.sum(logits[is_toxic] < 0)],
                "false_alarms": [np.sum(logits[~is_toxic] >= 0)],
                "loss": [np.logaddexp(0, np.where(is_toxic, -logits, logits)).sum()],
            }

    trial_ids = docs.sparkSession.range(len(trials), numPartitions=len(trials))
    totals = (F.sum(name).alias(name) for name in ("found", "missed", "false_alarms"))
    return (
        stage(map_partitions(trial_ids, evaluate_trials, _CV_RESULT_SCHEMA))
        .groupBy("toxic_weight", "penalty")
        .agg(*totals, expr("try_divide(sum(loss), sum(texts)) AS log_loss"))
        .withColumn(
            "f1", expr("try_divide(2 * found, 2 * found + missed + false_alarms)")
        )
        .orderBy(desc("f1"), "log_loss", "toxic_weight", "penalty")
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add a `score` column with the probability that each row's full text is toxic.

    A null or empty text gets the minimum score, the same as a text with no cues. Duplicate rows get
    equal scores, and empty input produces empty output. An existing column of the same name is
    overwritten; set `prefix` to avoid the collision.
    """
    cached_model = WorkerCachedValue(docs.sparkSession, model)
    return with_text_metrics(
        docs,
        text_col,
        lambda texts: cached_model.get().predict(texts),
        "score double",
        prefix=prefix,
    )


@dataclass(frozen=True)
class _SparseDataset:
    """Labelled texts as a sparse feature matrix: `cells` is in COO format, one column per cue."""

    cells: tuple[np.ndarray, np.ndarray, np.ndarray]
    width: int
    is_toxic: np.ndarray

    @classmethod
    def of(
        cls, sample: DataFrame, cues: np.ndarray, log_lifts: np.ndarray, max_rows: int
    ) -> _SparseDataset:
        def featurize(chunk: pa.RecordBatch) -> Columns:
            doc_indices, cue_indices, values = _cue_log_counts(chunk["text"], cues)
            offsets = counts_to_offsets(np.bincount(doc_indices, minlength=len(chunk)))
            list_columns = {
                "cues": to_list_array(cue_indices, offsets),
                "values": to_list_array(values, offsets),
            }
            return {"label": chunk["label"], "digest": chunk["digest"], **list_columns}

        schema = "label int, digest long, cues array<int>, values array<double>"
        features_df = map_chunks(
            sample.withColumn("digest", xxhash64("text")), featurize, schema
        )
        table = sample_distinct_rows(features_df, max_rows).toArrow()
        (cue_indices, offsets), (values, _) = (
            from_lists(table[name].combine_chunks()) for name in ("cues", "values")
        )
        # Scaling by log lift lowers the effective L1 penalty on strong cues (Wang and Manning, 2012).
        coo_matrix = (
            counts_to_parent_indices(np.diff(offsets)),
            cue_indices,
            values * log_lifts[cue_indices],
        )
        return cls(coo_matrix, len(cues), table["label"].to_numpy())

    def fit(self, toxic_weight: float, penalty: float) -> tuple[np.ndarray, float]:
        sample_weights = np.where(self.is_toxic, toxic_weight, 1.0)
        positives = self.is_toxic * sample_weights
        return fit_lasso(
            self.cells,
            self.width,
            positives,
            sample_weights,
            penalty,
            _RIDGE_PENALTY,
            signed=False,
        )

    def log_odds(self, weights: np.ndarray, intercept: float) -> np.ndarray:
        doc_indices, cue_indices, values = self.cells
        return intercept + np.bincount(
            doc_indices, weights[cue_indices] * values, len(self.is_toxic)
        )


def _stage_deobfuscated_texts(
    labelled: DataFrame, char_model: CharacterModel
) -> DataFrame:
    """Deduplicate and deobfuscate the labelled texts, and stage the result."""
    cached_model = WorkerCachedValue(labelled.sparkSession, char_model)

    def deobfuscate(chunk: pa.RecordBatch) -> Columns:
        return {
            "label": chunk["label"],
            "text": cached_model.get().restore(chunk["text"]),
        }

    return stage(map_chunks(labelled.distinct(), deobfuscate, "label int, text string"))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem."""
    batch = TextBatch(texts)
    words = batch.runs(batch.kinds() >= DIGIT)
    word_doc_indices = counts_to_parent_indices(np.diff(words.bounds()))
    word_prefixes = batch.octets[words.starts]
    doc_indices = [word_doc_indices]
    hashes = [words.hashes()]
    for stem_bytes in STEM_BYTES:
        eligible_words = np.flatnonzero(words.lengths >= stem_bytes)
        doc_indices.append(word_doc_indices[eligible_words])
        hashes.append(mix64(word_prefixes[eligible_words] << (64 - 8 * stem_bytes)))
    return np.concatenate(doc_indices), np.concatenate(hashes).view(np.int64)


def _cue_log_counts(
    texts: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, cue index and log2(1 + count) of each match, sorted by document."""
    doc_indices, hashes = _features(texts)
    cue_indices = pd.Index(cues).get_indexer(hashes)
    hits = np.flatnonzero(cue_indices >= 0)
    n_columns = max(len(cues), 1)
    flat_indices, counts = np.unique(
        doc_indices[hits] * n_columns + cue_indices[hits], return_counts=True
    )
    return flat_indices // n_columns, flat_indices % n_columns, np.log2(1 + counts)


def _select_cues(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that qualify as cues and their log lifts; the sample bounds their number."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        doc_indices, hashes = _features(chunk["text"])
        _, first_in_doc = factorize(
            hashes.view(np.uint64) + doc_indices.view(np.uint64) * GOLDEN_RATIO_64
        )
        codes, first_indices = factorize(hashes[first_in_doc])
        toxic_counts = np.bincount(
            codes[chunk["label"].to_numpy()[doc_indices[first_in_doc]] == 1],
            minlength=len(first_indices),
        )
        return {
            "cue": hashes[first_in_doc][first_indices],
            "toxic": toxic_counts,
            "other": np.bincount(codes) - toxic_counts,
        }

    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.int64), np.zeros(0)
    prior = class_counts[1] / sum(class_counts.values())
    toxic_count = col("toxic")
    other_count = col("other")
    lift = (
        (toxic_count + prior)
        / class_counts[1]
        / ((other_count + 1 - prior) / class_counts[0])
    )
    selected = (
        map_chunks(
            sample, count_doc_frequencies, "cue long, toxic long, other long", 4 << 20
        )
        .groupBy("cue")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(other_count).alias("other"))
        .where((toxic_count >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
        .select("cue", log(lift).alias("strength"))
        .toArrow()
        .sort_by("cue")
    )
    return selected["cue"].to_numpy(), selected["strength"].to_numpy()
