"""CLI commands for the jobs. Parameters without a default are positional; the rest are options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.storage import Location
from ganttry.jobs import (
    boards,
    document_types,
    risk_models,
    risk_scores,
    risk_search,
    schedules,
    services,
    sheets,
    word_graphs,
)
from ganttry.models.features import FeatureColumns
from ganttry.models.model import Model
from ganttry.models.pretrained import (
    SENTENCE_MODELS,
    onnx_model_loader,
    sentence_transformer_loader,
)
from ganttry.operators.critical_path import critical_path
from ganttry.operators.embedding import (
    HashingEncoder,
    LexiconEncoder,
    PretrainedEncoder,
    TextEncoder,
)
from ganttry.operators.words import DEFAULT_RULES, WordRules
from ganttry.plans.catalog import QUERIES
from ganttry.session import build_session
from ganttry.sources.csv import read_table_or_csv
from ganttry.sources.files import arrivals, read_files, read_file_stream
from ganttry.sources.listing import list_files
from ganttry.sources.releases import Release, publish_release
from ganttry.sources.service import HttpService
from ganttry.sources.sql import SqlDatabase
from ganttry.sources.tables import SCHEMAS
from ganttry.streaming.requests import score_requests
from ganttry.streaming.schedules import convert_export_stream

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def export_xer(spark, source, output, lang="en"):
    """Split every XER export in a directory into CSV tables."""
    return schedules.export_xer_tables(spark, source, output, lang)


@command
def export_plans(spark, source, output):
    """Split every JSON project export in a directory into CSV tables."""
    return schedules.export_plan_tables(spark, source, output)


@command
def convert(spark, source, output, lang="en", rule="parent", folder_per=()):
    """Convert the XER and JSON exports in a directory into one activity table."""
    return schedules.convert_exports(spark, source, output, lang, rule, folder_per)


@command
def list_inbox(spark, source, output, pattern="*"):
    """List the files in a directory, including empty ones, with sizes and modification times."""
    return publish_release(spark, output, {"files": list_files(spark, source, pattern)})


@command
def update_store(spark, source, store, lang="en"):
    """Upsert a directory of exports into the store of each project's latest activities."""
    schedules.load_exports(spark, source, store, lang)


@command
def watch_inbox(spark, source, output, lang="en", interval=None):
    """Convert exports as they arrive. Without an interval, process the available files and stop."""
    convert_export_stream(
        read_file_stream(spark, source, lang), output, interval
    ).awaitTermination()


@command
def critical_paths(spark, source, output, lang="en"):
    """Schedule every task in a directory's XER exports from its dependencies and compute its float."""
    return publish_release(
        spark,
        output,
        {"tasks": critical_path(read_files(spark, source, "*.xer", lang))},
    )


@command
def missing_values(spark, source, output):
    """Count the missing values in every column of a directory's UTF-16 sheets."""
    return sheets.report_missing_values(spark, source, output)


@command
def word_graph(
    spark,
    source,
    text_col,
    output,
    areas=("total",),
    patterns=DEFAULT_RULES.patterns,
    characters=DEFAULT_RULES.characters,
    delete_words=DEFAULT_RULES.delete_words,
    min_word_length=DEFAULT_RULES.min_word_length,
    min_sentence_length=DEFAULT_RULES.min_sentence_length,
    window=DEFAULT_RULES.window,
    min_degree=word_graphs.MIN_DEGREE,
    weight="last",
):
    """Build word co-occurrence graphs from one column of a directory's UTF-16 sheets."""
    rules = WordRules(
        patterns, characters, delete_words, min_word_length, min_sentence_length, window
    )
    options = {
        "areas": areas,
        "rules": rules,
        "min_degree": min_degree,
        "weight": weight,
    }
    return word_graphs.build_sheet_word_graphs(
        spark, source, text_col, output, **options
    )


@command
def load_sql(spark, source, url, table, drop=(), credentials=None):
    """Load CSV files into a new SQL table of text columns. Credentials are a JSON file of JDBC options."""
    database = SqlDatabase(url, _read_json(spark, credentials) if credentials else {})
    sheets.csv_to_sql(spark, source, database, table, drop)


@command
def extract_service(spark, base_url, credentials, output, site="site", pause=0.1):
    """Extract a REST service's tables to CSV. Credentials are a JSON file with user and password."""
    service = HttpService(
        spark, {site: base_url}, **_read_json(spark, credentials), pause=pause
    )
    return services.extract_service(service, output)


@command
def back_up(spark, source, target, board):
    """Overwrite one board's backup from a JSON Lines export or a Parquet log of saves."""
    boards.back_up_board(spark, _resolve_table_or_path(spark, source), target, board)


@command
def search(
    spark,
    register,
    query,
    text_col="risk_description",
    metric="cosine",
    count=1,
    encoder="hashing",
):
    """Show the sentences in a CSV or Parquet register that are most similar to a query."""
    source = _resolve_table_or_path(spark, register)
    text_encoder = _load_encoder(spark, encoder)
    return risk_search.find_similar_risks(
        spark, source, text_col, [query], text_encoder, metric, count
    ).orderBy("place")


@command
def train(
    spark,
    register,
    output,
    method="SVR",
    label="risk_rating",
    categories=risk_models.RISK_FEATURES.categories,
    texts=risk_models.RISK_FEATURES.texts,
    numbers=risk_models.RISK_FEATURES.numbers,
    encoder="hashing",
):
    """Train and evaluate a risk-score model. Method 'all' compares every method and keeps the best."""
    config = risk_models.TrainingPlan(FeatureColumns(categories, texts, numbers), label)
    common_args = (
        spark,
        _resolve_table_or_path(spark, register),
        _load_encoder(spark, encoder),
        output,
    )
    if method == "all":
        return risk_models.compare_risk_models(*common_args, config)
    return risk_models.train_risk_model(*common_args, method, config)


@command
def score(spark, model, risks, output, encoder=None):
    """Score a CSV or Parquet table of risks with a saved model."""
    source = _resolve_table_or_path(spark, risks)
    text_encoder = _load_encoder(spark, encoder)
    return risk_scores.score_risks(spark, model, source, output, encoder=text_encoder)


@command
def importances(spark, model, encoder=None):
    """Show the feature importances of a saved risk-score random forest, highest first."""
    loaded_model = Model.load(spark, model, _load_encoder(spark, encoder))
    return risk_models.forest_importances(spark, loaded_model).orderBy(
        "share", ascending=False
    )


@command
def score_registers(
    spark,
    source,
    label,
    output,
    categories=(),
    texts=(),
    numbers=(),
    method="SVR",
    encoder="hashing",
):
    """Train on the labelled records in a directory of CSV registers and score the unlabelled ones."""
    features = FeatureColumns(categories, texts, numbers)
    text_encoder = _load_encoder(spark, encoder)
    return risk_scores.score_csv_registers(
        spark, source, features, label, text_encoder, output, method
    )


@command
def embed(
    spark,
    register,
    output,
    english="en",
    korean="ko",
    texts=risk_models.RISK_FEATURES.texts,
):
    """Write embeddings of a register's texts, using the pretrained encoder for each text's language."""
    risks_df = read_table_or_csv(
        spark, _resolve_table_or_path(spark, register), "risk_id"
    )
    encoders = {"en": _load_encoder(spark, english), "ko": _load_encoder(spark, korean)}
    return risk_search.store_vectors_by_language(
        risks_df, "risk_id", texts, encoders, output
    )


@command
def answer(spark, model, requests, output, encoder=None, interval=None):
    """Process scoring requests as they arrive in a directory as JSON Lines files."""
    stream = arrivals(spark, SCHEMAS["score_requests"]).json(requests)
    score_requests(
        model, stream, output, _load_encoder(spark, encoder), interval
    ).awaitTermination()


@command
def classify_documents(spark, documents, output, method="RF", encoder="hashing"):
    """Train and evaluate a document-type classifier on the file names in a CSV or Parquet list."""
    source = _resolve_table_or_path(spark, documents)
    text_encoder = _load_encoder(spark, encoder)
    return document_types.classify_documents(
        spark, source, text_encoder, output, method
    )


@command
def fill_types(spark, model, documents, output, encoder=None):
    """Predict the type of every unlabelled document in a list with a saved classifier."""
    source = _resolve_table_or_path(spark, documents)
    text_encoder = _load_encoder(spark, encoder)
    return document_types.predict_missing_types(
        spark, model, source, output, text_encoder
    )


@command
def poll_forest(spark, model, documents, output, encoder=None):
    """Write a saved random forest's vote counts for every unlabelled document in a list."""
    source = _resolve_table_or_path(spark, documents)
    text_encoder = _load_encoder(spark, encoder)
    return document_types.count_forest_votes(spark, model, source, output, text_encoder)


@command
def audit_types(
    spark,
    documents,
    output,
    suspect_share=document_types.MISLABEL_VOTE_THRESHOLD,
    encoder="hashing",
):
    """Flag documents in a CSV or Parquet list whose type is probably mislabelled."""
    source = _resolve_table_or_path(spark, documents)
    text_encoder = _load_encoder(spark, encoder)
    return document_types.audit_types(
        spark, source, text_encoder, output, suspect_share
    )


@command
def query(spark, name, folder, output=None):
    """Run a predefined query over a directory of the standard tables, and show or write its result."""
    if name not in QUERIES:
        raise SystemExit(f"Unknown query {name!r}. There are: {', '.join(QUERIES)}")
    result = QUERIES[name](spark, folder)
    return publish_release(spark, output, {name: result}) if output else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its output path or the first rows of its result."""
    options = vars(_parser().parse_args(argv))
    result = COMMANDS[options.pop("command")](build_session(), **options)
    if isinstance(result, Release):
        print(result.path)
        result = result.table("report") if "report" in result.schemas else None
    if isinstance(result, DataFrame):
        result.show(truncate=100)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ganttry")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
                continue
            arg_type = type(default) if isinstance(default, (int, float)) else str
            nargs = "*" if isinstance(default, tuple) else None
            subparser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=default,
                help="default: %(default)s",
            )
    return parser


def _resolve_table_or_path(spark: SparkSession, path: str) -> DataFrame | str:
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else path


def _load_encoder(spark: SparkSession, name: str | None) -> TextEncoder | None:
    """Load an encoder from 'hashing', a language code, a Parquet lexicon or an ONNX model directory."""
    if name is None:
        return None
    if name == "hashing":
        return HashingEncoder()
    if name in SENTENCE_MODELS:
        return PretrainedEncoder(sentence_transformer_loader(name))
    if isinstance(lexicon := _resolve_table_or_path(spark, name), DataFrame):
        return LexiconEncoder(lexicon)
    return PretrainedEncoder(onnx_model_loader(spark, name))


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(Location(spark, path).read())
