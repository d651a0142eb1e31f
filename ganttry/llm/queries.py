"""Predefined queries that apply each operator to the `documents` table of a data folder.

Queries that train a model hold out a fixed fraction of the documents for evaluation.
Vocabulary files are loaded from the directory given by `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    lit,
    posexplode,
    reduce,
    size,
    try_add,
    try_multiply,
    xxhash64,
    zip_with,
)

from ganttry.common.scaling import spread
from ganttry.common.workspace import new_scratch_path
from ganttry.llm.byte_bpe import decode_ids, encode_texts
from ganttry.llm.byte_ranks import ByteRanks
from ganttry.llm.context_mixing import score_with_context_mixing
from ganttry.llm.context_tables import train_context_model
from ganttry.llm.decisions import stage_lookup
from ganttry.llm.decontamination import find_contamination, flag_contaminated
from ganttry.llm.fertility import evaluate_fertility
from ganttry.llm.jaccard_join import find_near_duplicate_groups
from ganttry.llm.language_id import identify_language, train_language_model
from ganttry.llm.line_dedup import remove_duplicate_blocks
from ganttry.llm.periodic_runs import collapse_runs
from ganttry.llm.piece_lattice import PieceVocabulary
from ganttry.llm.piece_sampling import sample_segmentations
from ganttry.llm.rule_ensemble import score_quality, train_rule_ensemble
from ganttry.llm.tasks import sanitize_text
from ganttry.llm.token_files import read_token_files, write_token_files
from ganttry.llm.toxicity import score_toxicity, train_toxicity_model
from ganttry.llm.unigram import count_words, unigram_scores
from ganttry.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from ganttry.llm.whitening import fit_whitening, compute_moments, whiten
from ganttry.sources.tables import load_raw_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
FERTILITY_VOCABULARIES = (PIECE_MODEL, "byte_bpe_multi_50k.tiktoken")
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5
WHITENING_COMPONENTS = 32

# Spark reads files in splits of at least this size.
_MIN_SPLIT_BYTES = 4 << 20


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the `documents` table, repartitioning it if it is too small to use every core."""
    return spread(
        load_raw_table(spark, folder, "documents"), split_bytes=_MIN_SPLIT_BYTES
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a `benchmark` item, either verbatim or re-parameterised."""
    docs = load_documents(spark, folder)
    flagged = flag_contaminated(
        docs, find_contamination(docs, load_raw_table(spark, folder, "benchmark"))
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "reparameterised"
    )


def context_mixing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's context-mixing log10 probability and an add-one unigram baseline."""
    docs = load_documents(spark, folder).select("doc_id", _is_in_fold(7, 2), "text")
    train_docs = docs.filter("NOT held_out")
    baseline = stage_lookup(
        unigram_scores(docs, count_words(train_docs), apart=["doc_id"])
    )
    keyed = docs.withColumn("key", xxhash64(sanitize_text("text"), "doc_id"))
    scored = score_with_context_mixing(keyed, train_context_model(train_docs)).drop(
        "text"
    )
    metric_cols = *baseline.drop("key").columns, "score", "bits_per_byte"
    return scored.join(baseline, "key").select("doc_id", "held_out", *metric_cols)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token ids and read back each document's offset and checksum."""
    output_path = new_scratch_path(spark, "token-ids")
    vocabulary = Vocabulary(resolve_tokenizer_path(PACKING_VOCABULARY))
    write_token_files(
        load_raw_table(spark, folder, "documents"),
        output_path,
        vocabulary,
        PACKING_END_ID,
    )
    stored = read_token_files(spark, output_path, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a byte-level convolutional network."""
    docs = load_documents(spark, folder).select(
        "doc_id", _is_in_fold(5, 0), "text", "lang"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality with a sparse rule ensemble."""
    docs = load_documents(spark, folder)
    held_out = _is_in_fold(4, 2)
    ensemble = train_rule_ensemble(
        docs, load_raw_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, ensemble), held_out, MIN_QUALITY)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(load_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic after normalising obfuscated words."""
    docs = load_documents(spark, folder)
    held_out = _is_in_fold(5, 0)
    model = train_toxicity_model(
        docs, load_raw_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, MIN_TOXICITY)


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each document passes the word rules and has typical fertility for its language."""
    vocabularies = [
        Vocabulary(resolve_tokenizer_path(name)) for name in FERTILITY_VOCABULARIES
    ]
    results = evaluate_fertility(load_documents(spark, folder), vocabularies)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "script", "outliers", "fertility"
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with inclusion scores."""
    return sample_segmentations(
        load_documents(spark, folder),
        PieceVocabulary.load(resolve_tokenizer_path(PIECE_MODEL)),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    cleaned = remove_duplicate_blocks(load_documents(spark, folder))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return checksums of each document's byte-level BPE ids and of the bytes they decode to."""
    ranks = ByteRanks.load(resolve_tokenizer_path(BYTE_RANKS))

    def compute_checksums(encoded: DataFrame) -> DataFrame:
        summary_exprs = "length(ids) div 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256"
        decoded = decode_ids(encoded.selectExpr("*", *summary_exprs), ranks)
        return decoded.selectExpr(
            "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
        )

    return encode_texts(
        load_documents(spark, folder), ranks, as_bytes=True, then=compute_checksums
    )


ALL_QUERIES = (
    benchmark_leaks,
    context_mixing_scores,
    packed_token_ids,
    document_languages,
    quality_scores,
    near_duplicates,
    toxicity_scores,
    fertility_verdicts,
    sampled_segmentations,
    deduplicated_lines,
    byte_bpe_round_trip,
)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its highest-exponent run and two checksums.

    One checksum covers all runs as `start,length,period` lines, the other the collapsed text.
    """
    best_run_expr = """reduce(runs, get(runs, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best)) AS best"""
    lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .selectExpr("*", best_run_expr)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length div best.period AS exponent_milli",
            f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def whitening_report(
    vectors: DataFrame, components: int = WHITENING_COMPONENTS
) -> DataFrame:
    """Whiten a table of `vec_id` and integer `embedding`, with one row per vector and component.

    Each row has the `whitened` value, the component's `explained` variance ratio and the
    `identity_error` measured on the result. `deviation` is the vector's squared distance from the
    mean, multiplied by the square of the vector count `n`; it is exact, or null on overflow.
    """
    whitening = fit_whitening(vectors, components=components)
    count = whitening.moments.count
    valid_vectors = vectors.filter(size("embedding") == len(whitening.moments.mean))
    sums = (
        valid_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    scaled_diffs = zip_with(
        "embedding",
        lit([total for _, total in sorted(sums)]),
        lambda x, total: count * x - total,
    )
    deviation = reduce(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened = whiten(
        vectors.select("vec_id", "embedding", deviation.alias("deviation")), whitening
    )
    return whitened.select("*", posexplode("embedding")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(whitening.explained).cast("array<double>"), "pos").alias("explained"),
        lit(compute_moments(whitened).identity_error).alias("identity_error"),
    )


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document hashes to `fold`. Documents with a null id are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)
