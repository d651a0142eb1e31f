"""Tokenize free text into sentences, content words and word pairs without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from ganttry.common.scaling import collect_if_small, skew_join
from ganttry.functions import text
from ganttry.functions.core import column, evaluate_once

MAX_INLINED_STOP_WORDS = 5000

# A list of words, a DataFrame with a `word` column, or None for Spark's default English stop words.
StopWords = DataFrame | Iterable[str] | None


@dataclass(frozen=True)
class WordRules:
    """Settings for text cleaning, word filtering and pair generation.

    The regular expressions in `patterns`, and then `characters`, are removed from each sentence. A
    word must be longer than `min_word_length`, and a sentence's remaining words, joined by spaces,
    must be longer than `min_sentence_length`. Each word is paired with the next `window` words.
    """

    patterns: Sequence[str] = text.NOISE_PATTERNS
    characters: str = text.NOISE_CHARACTERS
    delete_words: Sequence[str] = ("must", "would", "might")
    min_word_length: int = 3
    min_sentence_length: int = 3
    window: int = 2


DEFAULT_RULES = WordRules()


def split_sentences(df: DataFrame, text_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per sentence with `key_cols`, a zero-based `sent_no` and `sentence`."""
    exploded_sentences = posexplode(text.sentences(text_col)).alias(
        "sent_no", "sentence"
    )
    return df.select(*map(column, key_cols), exploded_sentences)


def sentence_words(
    sentences_df: DataFrame,
    stop_words: StopWords = None,
    rules: WordRules = DEFAULT_RULES,
    max_inlined: int = MAX_INLINED_STOP_WORDS,
) -> DataFrame:
    """Tokenize `sentence` into content `words` and drop sentences with fewer than two.

    The other columns must uniquely identify a sentence. A stop word DataFrame of up to
    `max_inlined` rows is inlined into the expression; a larger one is applied with an anti join.
    """
    key_cols = [name for name in sentences_df.columns if name != "sentence"]
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    elif isinstance(stop_words, DataFrame):
        collected = collect_if_small(stop_words.select("word"), max_inlined)
        stop_words = stop_words if collected is None else collected["word"].to_pylist()
    use_anti_join = isinstance(stop_words, DataFrame)
    excluded_words = [*rules.delete_words, *([] if use_anti_join else stop_words)]
    cleaned_text = text.strip_patterns("sentence", rules.patterns, rules.characters)
    content_words = text.content_words(
        cleaned_text, excluded_words, rules.min_word_length
    )
    words_df = sentences_df.select(
        *key_cols, evaluate_once(content_words).alias("words")
    )
    if use_anti_join:
        exploded_df = words_df.selectExpr(
            *key_cols, "posexplode(words) AS (position, word)"
        )
        words_df = (
            skew_join(exploded_df, stop_words.select("word"), ["word"], "left_anti")
            .groupBy(*key_cols)
            .agg(expr("sort_array(collect_list(struct(position, word))).word AS words"))
        )
    return filter_sentences(words_df, rules.min_sentence_length)


def filter_sentences(words_df: DataFrame, min_chars: int = 3) -> DataFrame:
    """Keep rows with at least two `words` that, joined by spaces, are longer than `min_chars`."""
    return words_df.filter(
        f"size(words) > 1 AND length(array_join(words, ' ')) > {int(min_chars)}"
    )


def vocabulary(words_df: DataFrame, id_col: str) -> DataFrame:
    """Compute each word's total count, document frequency and lowest text ID.

    The output columns are (word, occurrences, text_count, first_id).
    """
    term_counts_df = (
        words_df.selectExpr(id_col, "explode(words) AS word")
        .groupBy(id_col, "word")
        .count()
    )
    return term_counts_df.groupBy("word").agg(
        expr("sum(count) AS occurrences"),
        expr("count(*) AS text_count"),
        F.min(id_col).alias("first_id"),
    )


def word_pairs(words_df: DataFrame, window: int = DEFAULT_RULES.window) -> DataFrame:
    """Explode `words` into one row per (first_word, second_word), with `pair_no` as the sort key.

    Each word followed by at least `window` words is paired with the next `window` words, so the
    last `window` words are not paired with each other. If a sentence is too short for a full
    window, all of its words are paired.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key_cols = [name for name in words_df.columns if name != "words"]
    num_windows_sql = f"if(size(words) > {window}, size(words) - {window}, size(words))"
    offsets = range(1, window + 1)
    slices_sql = ", ".join(
        f"slice(words, {offset + 1}, {num_windows_sql})" for offset in (0, *offsets)
    )
    next_words_sql = ", ".join(f"span.`{offset}`" for offset in offsets)
    return (
        words_df.selectExpr(
            *key_cols, f"posexplode(arrays_zip({slices_sql})) AS (place, span)"
        )
        .selectExpr("*", f"posexplode(array({next_words_sql})) AS (step, second_word)")
        .filter("second_word IS NOT NULL")
        .selectExpr(
            *key_cols,
            f"place * {window}L + step AS pair_no",
            "span.`0` AS first_word",
            "second_word",
        )
    )


def text_pairs(
    df: DataFrame,
    text_col: str,
    key_cols: Sequence[str],
    stop_words: StopWords = None,
    rules: WordRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the `word_pairs` of every sentence in `text_col`. `key_cols` must identify a text."""
    sentences_df = split_sentences(df, text_col, key_cols)
    return word_pairs(sentence_words(sentences_df, stop_words, rules), rules.window)


def count_pairs(pairs_df: DataFrame) -> DataFrame:
    """Count the occurrences of each ordered word pair."""
    return pairs_df.groupBy("first_word", "second_word").agg(
        expr("count(*) AS pair_count")
    )


def with_undirected_pair(pairs_df: DataFrame) -> DataFrame:
    """Add `src` and `dst` columns with each pair's words sorted by code point (`src` <= `dst`)."""
    return pairs_df.selectExpr(
        "*",
        "least(first_word, second_word) AS src",
        "greatest(first_word, second_word) AS dst",
    )
