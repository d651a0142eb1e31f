"""Text quality rules based on the fertility of public tokenizers.

Low-quality text tokenizes differently from normal prose: it yields very short or very long tokens,
byte-fallback tokens, or a few heavily repeated tokens. Typical values depend on the language, so
the accepted ranges are computed from the corpus itself, per language and per script.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    percentile,
    rint,
    size,
    struct,
    transform,
    try_element_at,
)

from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.workspace import stage
from ganttry.functions.core import column
from ganttry.llm.arrays import (
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
    share,
    sums,
    to_list_array,
)
from ganttry.llm.decisions import ROW_BYTES, stage_lookup, join_decisions
from ganttry.llm.statistics import (
    hash_spans_by_text,
    count_lines_and_duplicates,
    count_repeated_words,
)
from ganttry.llm.tasks import Columns, with_text_metrics
from ganttry.llm.texts import IDEOGRAPH, LOWER, TextBatch, classify_char
from ganttry.llm.vocabularies import Vocabulary, WordBatch

SYMBOLS = b"#*$%&|<>"

# Entropy is averaged over windows of this many tokens, so it is independent of text length.
ENTROPY_WINDOW_TOKENS = 128

_CHUNK_BYTES = 3 << 20
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string,
    fertility array<struct<
        vocabulary: string, chars_per_token: double, fallback_share: double, entropy: double>>"""


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the base rules and for fertility outlier detection.

    A text needs at least `min_words` words, at most `max_repeat_percent` of them in repeated
    windows.

    Each accepted range (band) extends `reach` interquartile ranges beyond the language's quartiles,
    and at least the metric's tolerance from the median. A low fallback share or a high entropy is
    not penalized. A language with fewer than `min_documents` documents falls back to the ranges of
    the text's script. If the script also has too few, the three fixed `*_band` ranges apply. These
    are wide enough for prose in any script that the vocabulary covers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_documents: int = 20
    chars_per_token_tolerance: float = 0.35
    fallback_share_tolerance: float = 0.05
    entropy_tolerance: float = 0.5
    chars_per_token_band: tuple[float, float] = (0.5, 8.0)
    fallback_share_band: tuple[float, float] = (0.0, 0.6)
    entropy_band: tuple[float, float] = (3.5, math.inf)


def measure_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    text_col: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add word counts, the dominant `script` and per-vocabulary `fertility` metrics to every row.

    `word_chars` counts characters inside words, `n_symbols` characters in `SYMBOLS`, `n_dup_lines`
    lines that contain a word and duplicate an earlier line, and `n_repeat_words` words in trigrams
    that occur more than once. Entropy is in bits per token. All metrics are zero for null or empty
    text, and text without letters has the script `NONE`. Existing columns with the same names are
    overwritten; set `prefix` to avoid collisions.
    """
    cached_vocabularies = WorkerCachedValue(docs.sparkSession, list(vocabularies))

    def compute_metrics(strings: pa.Array) -> Columns:
        texts = TextBatch(strings)
        words = texts.words()
        char_starts = texts.character_starts()
        hashes, bounds = hash_spans_by_text(words)
        return {
            "n_words": np.diff(bounds),
            "word_chars": texts.count(texts.in_words() & char_starts),
            "n_symbols": texts.count(texts.among(SYMBOLS)),
            "n_dup_lines": count_lines_and_duplicates(texts, words)[1],
            "n_repeat_words": count_repeated_words(hashes, bounds),
            "script": _detect_dominant_scripts(texts),
            "fertility": _compute_fertility(
                strings, texts.count(char_starts) - 1, cached_vocabularies.get()
            ),
        }

    return with_text_metrics(
        docs, text_col, compute_metrics, _METRICS_SCHEMA, _CHUNK_BYTES, prefix
    )


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: FertilityRules = FertilityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Evaluate each document against the fertility rules.

    Returns one row per input row with `doc_id`, `lang`, the `measure_fertility` columns, and:

    - `base_failed`: the text is too short (including null or empty) or too repetitive.
    - `outliers`: the names of the metrics outside their accepted ranges.
    - `kept`: the text passes the base rules and has no outliers.

    Ranges are computed from all rows that pass the base rules, counting duplicates once. Rows
    without a language use the ranges of their script. Texts are not truncated, duplicate rows get
    identical results, no other columns are read, and empty input produces empty output.
    """
    language = lit(None) if lang_col is None else column(lang_col)
    input_df = docs.select(
        column(id_col).alias("doc_id"),
        language.cast("string").alias("lang"),
        column(text_col).alias("text"),
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    metrics_df = stage(
        measure_fertility(input_df, vocabularies)
        .drop("text")
        .withColumn("base_failed", base_failed)
    )
    ranges_lookup = stage_lookup(
        _compute_accepted_ranges(metrics_df.filter("NOT base_failed"), rules),
        ROW_BYTES * size("bands"),
    )
    joined_df, lang_ranges_col = join_decisions(
        metrics_df, _group_key("lang"), ranges_lookup
    )
    joined_df, script_ranges_col = join_decisions(
        joined_df, _group_key("script"), ranges_lookup
    )
    accepted_ranges = coalesce(
        col(lang_ranges_col)["bands"], col(script_ranges_col)["bands"]
    )

    def is_outlier(metric: Column) -> Column:
        accepted_range = coalesce(
            try_element_at(accepted_ranges, metric["name"]), metric["fixed"]
        )
        return ~metric["value"].between(accepted_range["low"], accepted_range["high"])

    outliers = F.filter(_metric_specs(rules), is_outlier)["name"]
    result_df = joined_df.withColumn("outliers", outliers).drop(
        lang_ranges_col, script_ranges_col
    )
    return result_df.withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))


def _group_key(group_col: str) -> Column:
    return concat(lit(f"{group_col} "), col(group_col))


def _metric_specs(rules: FertilityRules) -> Column:
    """Return a row's metrics, each with its tolerances around the median and its fixed range."""
    limits = {
        "chars_per_token": (
            *[rules.chars_per_token_tolerance] * 2,
            *rules.chars_per_token_band,
        ),
        "fallback_share": (
            math.inf,
            rules.fallback_share_tolerance,
            *rules.fallback_share_band,
        ),
        "entropy": (rules.entropy_tolerance, math.inf, *rules.entropy_band),
    }

    def build_spec(vocab_metrics: Column, name: str) -> Column:
        below, above, low, high = (lit(float(limit)) for limit in limits[name])
        return struct(
            concat(vocab_metrics["vocabulary"], lit(f" {name}")).alias("name"),
            vocab_metrics[name].alias("value"),
            below.alias("below"),
            above.alias("above"),
            struct(low.alias("low"), high.alias("high")).alias("fixed"),
        )

    def build_vocab_specs(vocab_metrics: Column) -> Column:
        return array(*(build_spec(vocab_metrics, name) for name in limits))

    return flatten(transform("fertility", build_vocab_specs))


def _compute_accepted_ranges(metrics_df: DataFrame, rules: FertilityRules) -> DataFrame:
    """Return a map from metric name to accepted range for each language and script."""
    # Compute quartiles from a histogram with bin width 0.001, so no task holds an entire group.
    histogram_df = (
        metrics_df.select("lang", "script", "word_chars", "fertility")
        .distinct()
        .select(
            explode(
                array_compact(array(_group_key("lang"), _group_key("script")))
            ).alias("key"),
            "fertility",
        )
        .select("key", inline(_metric_specs(rules)))
        .groupBy(
            "key",
            "name",
            "below",
            "above",
            (rint(col("value") * 1000) / 1000).alias("value"),
        )
        .count()
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    margin = rules.reach * (q3 - q1)
    accepted_range = struct(
        least(q1 - margin, median - col("below")).alias("low"),
        greatest(q3 + margin, median + col("above")).alias("high"),
    )
    return (
        histogram_df.groupBy("key", "name", "below", "above")
        .agg(
            percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
            F.sum("count").alias("documents"),
        )
        .filter(col("documents") >= rules.min_documents)
        .groupBy("key")
        .agg(
            map_from_entries(collect_list(struct("name", accepted_range))).alias(
                "bands"
            )
        )
    )


def _compute_fertility(
    strings: pa.Array, char_counts: np.ndarray, vocabularies: Sequence[Vocabulary]
) -> pa.Array:
    words = WordBatch.cut(strings)
    metrics = np.zeros((3, len(strings), len(vocabularies)))
    for vocab_index, vocabulary in enumerate(vocabularies):
        token_ids, bounds = vocabulary.encode(strings, words)
        token_counts = np.diff(bounds)
        fallback_counts = sums(vocabulary.is_fallback[token_ids], bounds)
        ratios = share(char_counts, token_counts), share(fallback_counts, token_counts)
        metrics[:, :, vocab_index] = *ratios, _mean_window_entropy(token_ids, bounds)
    names = pa.array(
        [vocabulary.name for vocabulary in vocabularies] * len(strings), pa.string()
    )
    fields = ["vocabulary", "chars_per_token", "fallback_share", "entropy"]
    entries = pa.StructArray.from_arrays([names, *metrics.reshape(3, -1)], fields)
    return to_list_array(entries, np.arange(len(strings) + 1) * len(vocabularies))


def _mean_window_entropy(token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's mean window entropy. The last window may overlap the previous one."""
    token_counts = np.diff(bounds)
    window_counts = -(-token_counts // ENTROPY_WINDOW_TOKENS)
    text_indices = counts_to_parent_indices(window_counts)
    sizes = np.minimum(token_counts, ENTROPY_WINDOW_TOKENS)[text_indices]
    offsets = concat_ranges(0, window_counts) * ENTROPY_WINDOW_TOKENS
    all_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(token_ids, (0, ENTROPY_WINDOW_TOKENS)), ENTROPY_WINDOW_TOKENS
    )
    windows = all_windows[
        bounds[text_indices] + np.minimum(offsets, token_counts[text_indices] - sizes)
    ]
    # Pad short texts with unique values, which contribute nothing to the sum below.
    positions = np.arange(ENTROPY_WINDOW_TOKENS)
    short_rows = np.flatnonzero(sizes < ENTROPY_WINDOW_TOKENS)
    windows[short_rows] = np.where(
        positions < sizes[short_rows, None], windows[short_rows], -1 - positions
    )
    windows.sort(axis=1)
    is_run_start = run_start_mask(windows.ravel())
    is_run_start[::ENTROPY_WINDOW_TOKENS] = True
    run_starts = np.flatnonzero(is_run_start)
    n_log_n = (positions + 1) * np.log2(positions + 1)
    run_lengths = np.diff(run_starts, append=windows.size)
    redundancy = (
        np.bincount(
            run_starts // ENTROPY_WINDOW_TOKENS,
            n_log_n[run_lengths - 1],
            len(text_indices),
        )
        / sizes
    )
    return share(
        np.bincount(text_indices, np.log2(sizes) - redundancy, len(token_counts)),
        window_counts,
    )


def _detect_dominant_scripts(texts: TextBatch) -> np.ndarray:
    """Return each text's most frequent script, using the first word of its letters' Unicode names."""
    positions, codes, characters = texts.wide_characters()
    scripts = np.array(
        [_get_unicode_script(character) for character in characters], str
    )
    bounds = np.searchsorted(positions, texts.bounds)
    lowercased = texts.data | 0x20
    script_names = ["NONE", *sorted({"LATIN", *scripts.tolist()} - {"NONE"})]
    letter_counts = np.array(
        [sums((scripts == name)[codes], bounds) for name in script_names]
    )
    letter_counts[0] = 0
    letter_counts[script_names.index("LATIN")] += texts.count(
        (lowercased >= ord("a")) & (lowercased <= ord("z"))
    )
    return np.array(script_names, object)[letter_counts.argmax(0)]


def _get_unicode_script(character: str) -> str:
    if (char_class := classify_char(character)) == IDEOGRAPH:
        return "CJK"
    return (
        unicodedata.name(character, "OTHER").split()[0]
        if char_class >= LOWER
        else "NONE"
    )
