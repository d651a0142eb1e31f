"""An interpretable quality classifier built from a few weighted rules over text statistics.

Follows RuleFit (Friedman and Popescu, 2008): every path from the root of a shallow tree is a
candidate rule, and a lasso logistic regression selects a sparse subset. The selected rules are
compiled into a single Spark column expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit, when

from ganttry.common.workspace import discard, stage_and_count
from ganttry.functions.core import column
from ganttry.llm.arrays import run_start_mask, share, sums
from ganttry.llm.statistics import (
    count_distinct_spans,
    hash_spans_by_text,
    count_lines_and_duplicates,
    count_repeated_words,
)
from ganttry.llm.tasks import Columns, with_text_metrics
from ganttry.llm.texts import DIGIT, LOWER, PUNCTUATION, SYMBOL, UPPER, TextBatch
from ganttry.llm.training import sample_distinct_rows, fit_lasso, sample_labelled_texts

STATISTICS = (
    "word_count",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_line_share",
)

_SHORT_WORD_BYTES = 3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, prefix: str = "") -> Column:
        value = column(prefix + self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are `intercept` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])

    def probability(self, prefix: str = "") -> Column:
        """Return the probability of label 1 as an expression over the `with_statistics` columns."""
        terms = [
            when(_rule_to_column(rule, prefix), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))


def with_statistics(
    docs: DataFrame, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full text and prefixed with `prefix`.

    All statistics are 0 for a text with no words.
    """
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return with_text_metrics(docs, text_col, _compute_statistics, schema, prefix=prefix)


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 40_000,
    trees: int = 32,
    depth: int = 3,
    penalty: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Train an ensemble on up to `max_documents` labelled documents; see `sample_labelled_texts`.

    A higher `penalty` selects fewer rules. With a single class or no labels, the ensemble has no
    rules and gives every text the same score.
    """
    labelled = sample_labelled_texts(
        docs, labels, label_col, max_documents, id_col, text_col
    )
    sample, sample_size = stage_and_count(
        sample_distinct_rows(with_statistics(labelled).drop("text"), max_documents)
    )
    rules = _extract_candidate_rules(sample, trees, depth, seed) if sample_size else []
    # Aggregate documents that match the same rules into one weighted regression row.
    patterns = (
        sample.groupBy(
            array(*map(_rule_to_column, rules)).cast("array<boolean>").alias("pattern")
        )
        .agg(F.sum("label").alias("positives"), count("*").alias("total"))
        .orderBy("pattern")
        .toArrow()
    )
    discard(sample)
    rule_matches = np.array(patterns["pattern"].to_pylist(), bool).reshape(
        len(patterns), len(rules)
    )
    rows, columns = rule_matches.nonzero()
    positives = patterns["positives"].to_numpy()
    totals = patterns["total"].to_numpy()
    # Penalise longer rules slightly more, so the lasso keeps the simpler of two equivalent rules.
    scale = np.array(
        [1 / (1 + len(rule) / 10 + index / 1e4) for index, rule in enumerate(rules)]
    )
    weights, intercept = fit_lasso(
        (rows, columns, scale[columns]), len(rules), positives, totals, penalty
    )
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, (weights * scale).tolist()) if w}
    )


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add the full-text `STATISTICS` columns and `score`, the probability of label 1, to each row.

    Null text is scored as an empty string, whose statistics are all 0. Duplicate rows get the same
    score, and empty input gives empty output. Existing columns with the same names are
    overwritten; set `prefix` to avoid collisions.
    """
    features = with_statistics(docs, text_col, prefix)
    return features.withColumn(f"{prefix}score", ensemble.probability(prefix))


def _compute_statistics(strings: pa.Array) -> Columns:
    texts = TextBatch(strings)
    words = texts.words()
    hashes, offsets = hash_spans_by_text(words)
    word_count = np.diff(offsets)
    line_count, duplicate_line_count = count_lines_and_duplicates(texts, words)
    char_classes = texts.kinds() * texts.character_starts()
    char_count = texts.count(char_classes > 0)
    letter_count = texts.count(char_classes >= LOWER)
    return {
        "word_count": word_count.astype(float),
        "mean_word_length": share(char_count, word_count),
        "words_per_line": share(word_count, line_count),
        "letter_share": share(letter_count, char_count),
        "capital_share": share(texts.count(char_classes == UPPER), letter_count),
        "digit_share": share(texts.count(char_classes == DIGIT), char_count),
        "punctuation_share": share(
            texts.count(char_classes == PUNCTUATION), char_count
        ),
        "symbol_share": share(texts.count(char_classes == SYMBOL), char_count),
        "short_word_share": share(
            sums(words.lengths <= _SHORT_WORD_BYTES, offsets), word_count
        ),
        "distinct_word_share": share(count_distinct_spans(hashes, offsets), word_count),
        "stutter_share": share(sums(~run_start_mask(hashes), offsets), word_count),
        "repeated_word_share": share(count_repeated_words(hashes, offsets), word_count),
        "repeated_line_share": share(duplicate_line_count, line_count),
    }


def _extract_candidate_rules(
    sample: DataFrame, trees: int, depth: int, seed: int
) -> list[Rule]:
    vectors = VectorAssembler(
        inputCols=list(STATISTICS), outputCol="features"
    ).transform(sample)
    estimator = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
    )
    forest = estimator.fit(vectors)
    paths = {
        rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), ())
    }
    return sorted(paths, key=lambda rule: (len(rule), rule))


def _paths(node: JavaObject, path: Rule) -> Iterator[Rule]:
    """Yield the rule leading to each descendant of `node`. Tighter bounds replace looser ones."""
    if node.numDescendants():
        split = node.split()
        statistic = STATISTICS[split.featureIndex()]
        threshold = split.threshold()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            others = [
                condition for condition in path if condition[:2] != (statistic, above)
            ]
            rule = tuple(sorted([*others, Condition(statistic, above, threshold)]))
            yield rule
            yield from _paths(child, rule)


def _rule_to_column(rule: Rule, prefix: str = "") -> Column:
    return reduce(operator.and_, (condition.holds(prefix) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum `terms` pairwise so that the expression tree stays shallow even with many terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
