"""Jobs that train and apply classifiers to predict a document's type from its file name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, try_divide

from ganttry.common.scaling import spread
from ganttry.common.workspace import checkpoint, stage
from ganttry.functions.text import clean_file_name
from ganttry.models.features import (
    FeatureColumns,
    FeatureEncoder,
    decode_labels,
    encode_labels,
    label_codes,
)
from ganttry.models.groves import GroveForest
from ganttry.models.model import (
    CLASSIFIERS,
    Method,
    Model,
    resolve_method,
    fit_or_abstain,
)
from ganttry.models.training import TrainingSet, Untrained
from ganttry.operators.cleaning import require_columns
from ganttry.operators.embedding import TextEncoder
from ganttry.operators.metrics import classification_report
from ganttry.operators.splitting import TEST_SHARE, seeded_hash, train_test_split
from ganttry.session import run_concurrently
from ganttry.sources.csv import read_csv, read_table_or_csv, write_csv
from ganttry.sources.releases import Release, publish_release

# Headers of Korean document lists: file name, document type and predicted document type.
KOREAN_HEADERS = {
    "file_name": "파일명",
    "doc_type": "문서유형",
    "predicted_type": "예측 문서유형",
}

MISLABEL_VOTE_THRESHOLD = 0.8


def prepare_documents(
    spark: SparkSession,
    documents: DataFrame | str,
    encoder: TextEncoder,
    output_dir: str,
) -> Release:
    """Clean and embed the file names of labelled documents, and label-encode their types.

    `documents` is a DataFrame or a CSV path. The release contains `documents` (doc_no, clean_name,
    doc_type, type_code, name_vector) and `type_codes` (label, code).
    """
    labelled = _load_named_documents(spark, documents).filter("doc_type IS NOT NULL")
    type_codes = label_codes(labelled, "doc_type")
    encoded = encode_labels(
        _with_clean_names(labelled), type_codes, "doc_type", "type_code"
    )
    prepared = encoder.encode(encoded, "clean_name", "name_vector").select(
        "doc_no", "clean_name", "doc_type", "type_code", "name_vector"
    )
    return publish_release(
        spark, output_dir, {"documents": prepared, "type_codes": type_codes}
    )


def count_types(prepared: Release) -> DataFrame:
    """Return (type_code, doc_type, row_count) per type in a `prepare_documents` release."""
    counts = (
        prepared.table("documents")
        .groupBy("type_code")
        .agg(expr("count(*) AS row_count"))
    )
    decoded = decode_labels(
        counts, prepared.table("type_codes"), "type_code", "doc_type"
    )
    return decoded.select("type_code", "doc_type", "row_count")


def classify_documents(
    spark: SparkSession,
    documents: DataFrame | str,
    encoder: TextEncoder,
    output_dir: str,
    method: str = "RF",
    test_share: float = TEST_SHARE,
    seed: int = 0,
    **hyperparams,
) -> Release:
    """Train and evaluate a classifier on a train/test split of the labelled documents.

    The prepared data is written to `output_dir/prepared` and the model to `output_dir/model`. The
    returned release, in `output_dir/evaluation`, contains `predictions` for all rows, a per-type
    `report` on the test set, and the test rows as `csv`, with `doc_no` followed by the Korean
    headers. If the training set is empty, there are no predictions and no model is saved.
    `hyperparams` are passed to the training method.
    """
    fit = resolve_method(CLASSIFIERS, method, **hyperparams)
    prepared = prepare_documents(spark, documents, encoder, f"{output_dir}/prepared")
    dataset = _DocumentDataset.split(prepared, encoder, test_share, seed)
    if dataset.data.width:
        model = dataset.fit(fit)
        model.save(spark, f"{output_dir}/model")
        predictions = checkpoint(
            model.predict(dataset.rows, "predicted_type").drop("features")
        )
    else:
        empty_df = dataset.rows.limit(0).drop("features")
        predictions = empty_df.withColumn("predicted_type", col("doc_type"))
    test_df = predictions.filter("is_test")
    export_df = test_df.select("doc_no", "clean_name", "doc_type", "predicted_type")
    outputs = {
        "predictions": predictions,
        "report": classification_report(test_df, "doc_type", "predicted_type"),
        "csv": partial(write_csv, export_df.toDF("doc_no", *KOREAN_HEADERS.values())),
    }
    return publish_release(spark, f"{output_dir}/evaluation", outputs)


def read_results(evaluation: Release) -> DataFrame:
    """Read the `classify_documents` CSV as (doc_no, clean_name, doc_type, predicted_type)."""
    columns_ddl = ", ".join(f"`{header}` string" for header in KOREAN_HEADERS.values())
    path = evaluation.part_path("csv")
    schema = f"doc_no bigint, {columns_ddl}"
    df = read_csv(evaluation.spark, path, schema, missing_marks=[""])
    return df.toDF("doc_no", "clean_name", "doc_type", "predicted_type").fillna("")


def compare_classifiers(
    spark: SparkSession,
    documents: DataFrame | str,
    encoder: TextEncoder,
    output_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = 0,
) -> Release:
    """Evaluate every classifier on the same test set, and publish `predictions` and a `report`.

    The report always has one row per method. Its metrics are null if the training set or the test
    set is empty.
    """
    prepared = prepare_documents(spark, documents, encoder, f"{output_dir}/prepared")
    dataset = _DocumentDataset.split(prepared, encoder, test_share, seed)
    train_count = dataset.data.summary.rows if dataset.data.width else 0
    models = run_concurrently(
        spark, [partial(dataset.fit, fit) for fit in CLASSIFIERS.values()]
    )
    test_df = dataset.rows.filter("is_test")
    test_count = test_df.count()
    for method, model in zip(CLASSIFIERS, models):
        test_df = model.predict(test_df, method)
    predictions = checkpoint(test_df.drop("features")).unpivot(
        ["doc_no", "clean_name", "doc_type"],
        list(CLASSIFIERS),
        "method",
        "predicted_type",
    )
    metrics = (
        classification_report(predictions, "doc_type", "predicted_type", by=["method"])
        .filter("row_kind != 'class'")
        .groupBy("method")
        .agg(
            expr("max(f1_score) FILTER (WHERE row_kind = 'accuracy') AS accuracy"),
            expr("max(f1_score) FILTER (WHERE row_kind = 'macro avg') AS macro_f1"),
            expr(
                "max(f1_score) FILTER (WHERE row_kind = 'weighted avg') AS weighted_f1"
            ),
        )
    )
    split_sizes = [(method, train_count, test_count) for method in CLASSIFIERS]
    methods_df = spark.createDataFrame(
        split_sizes, "method string, train_rows long, test_rows long"
    )
    report = methods_df.join(metrics, "method", "left")
    return publish_release(
        spark,
        f"{output_dir}/evaluation",
        {"predictions": predictions, "report": report},
    )


def train_classifier(
    spark: SparkSession,
    documents: DataFrame | str,
    encoder: TextEncoder,
    output_dir: str,
    method: str = "RF",
    **hyperparams,
) -> str:
    """Train a classifier on all labelled documents and return the saved model's directory.

    If there are no labelled documents, the classifier has no classes and predicts null.
    `hyperparams` are passed to the training method.
    """
    fit = resolve_method(CLASSIFIERS, method, **hyperparams)
    prepared = prepare_documents(spark, documents, encoder, f"{output_dir}/prepared")
    _DocumentDataset.split(prepared, encoder, test_share=0, seed=0).fit(fit).save(
        spark, f"{output_dir}/model"
    )
    return f"{output_dir}/model"


def predict_missing_types(
    spark: SparkSession,
    model_dir: str,
    documents: DataFrame | str,
    output_dir: str,
    encoder: TextEncoder | None = None,
) -> Release:
    """Predict the type of each unlabelled document that has a file name.

    The release contains `types` (doc_no, clean_name, predicted_type).
    """
    model = Model.load(spark, model_dir, encoder)
    unlabelled = _with_clean_names(
        _load_named_documents(spark, documents).filter("doc_type IS NULL")
    )
    predictions = model.transform(unlabelled, "predicted_type")
    return publish_release(
        spark,
        output_dir,
        {"types": predictions.select("doc_no", "clean_name", "predicted_type")},
    )


def count_forest_votes(
    spark: SparkSession,
    model_dir: str,
    documents: DataFrame | str,
    output_dir: str,
    encoder: TextEncoder | None = None,
) -> Release:
    """Count a saved random forest's votes per type for each unlabelled document.

    The release contains `votes` (doc_no, clean_name, voted_type, votes), with one row for each type
    that received a vote, so that low-confidence predictions can be reviewed manually. An untrained
    classifier produces no rows.
    """
    model = Model.load(spark, model_dir, encoder)
    unlabelled = _with_clean_names(
        _load_named_documents(spark, documents).filter("doc_type IS NULL")
    )
    if forest := _get_forest(model):
        encoded_votes = forest.votes(model.features.transform(unlabelled))
    else:
        encoded_votes = unlabelled.limit(0).selectExpr("*", "0 AS code", "0L AS votes")
    decoded_votes = decode_labels(encoded_votes, model.labels, "code", "voted_type")
    votes = decoded_votes.select("doc_no", "clean_name", "voted_type", "votes")
    return publish_release(spark, output_dir, {"votes": votes})


def audit_types(
    spark: SparkSession,
    documents: DataFrame | str,
    encoder: TextEncoder,
    output_dir: str,
    vote_threshold: float = MISLABEL_VOTE_THRESHOLD,
    **hyperparams,
) -> Release:
    """Flag likely mislabelled documents using one forest's out-of-bag votes, without a test set.

    A fully grown tree memorises its training labels, so each labelled document is scored only by
    the `voting_trees` that did not sample it. In `audit`, `own_votes` counts the votes for the
    recorded type, and `voted_type` is the type with the most `votes`, with ties broken by name.
    `is_suspect` is true if another type outvotes the recorded one and gets at least the fraction
    `vote_threshold` of the votes. A document sampled by every tree has no voted type.

    `report` contains the out-of-bag precision, recall and F1, which estimate performance on unseen
    documents. Empty input produces no rows. `hyperparams` are passed to the forest.
    """
    prepared = prepare_documents(spark, documents, encoder, f"{output_dir}/prepared")
    dataset = _DocumentDataset.split(prepared, encoder, test_share=0, seed=0)
    column_mapping = {"name_vector": "features", "type_code": "label"}
    labelled = prepared.table("documents").withColumnsRenamed(column_mapping)
    # Document numbers may not be unique, so add a surrogate key to each staged row.
    labelled = stage(labelled.withColumn("_row", monotonically_increasing_id()))
    if forest := _get_forest(
        dataset.fit(resolve_method(CLASSIFIERS, "RF", **hyperparams))
    ):
        oob_votes = forest.out_of_bag_votes(labelled)
    else:
        oob_votes = labelled.selectExpr("*", "0 AS code", "0L AS votes")
    vote_counts = oob_votes.groupBy("_row", "doc_no", "clean_name", "doc_type").agg(
        expr("nvl(sum(votes), 0) AS voting_trees"),
        expr("sum(if(code = label, votes, 0)) AS own_votes"),
        expr("max_by(code, struct(votes, -code)) AS code"),
        expr("nvl(max(votes), 0) AS votes"),
    )
    meets_threshold = try_divide("votes", "voting_trees") >= vote_threshold
    audit = checkpoint(
        decode_labels(vote_counts, dataset.labels, "code", "voted_type").select(
            *"doc_no clean_name doc_type voting_trees own_votes voted_type votes".split(),
            (expr("votes > own_votes") & meets_threshold).alias("is_suspect"),
        )
    )
    outputs = {
        "audit": audit,
        "report": classification_report(audit, "doc_type", "voted_type"),
    }
    return publish_release(spark, f"{output_dir}/audit", outputs)


def describe_forest(
    spark: SparkSession, model_dir: str, encoder: TextEncoder | None = None
) -> DataFrame:
    """Return (tree, node_count, leaf_count, depth) for a saved forest, or no rows if untrained."""
    forest = _get_forest(Model.load(spark, model_dir, encoder))
    nodes = (
        forest.nodes()
        if forest
        else spark.createDataFrame([], "tree int, depth int, cut int")
    )
    return nodes.groupBy("tree").agg(
        expr("count(*) AS node_count"),
        expr("count_if(cut IS NULL) AS leaf_count"),
        expr("max(depth) AS depth"),
    )


def _get_forest(model: Model) -> GroveForest | None:
    if isinstance(model.predictor, Untrained):
        return None
    if not isinstance(model.predictor, GroveForest):
        raise ValueError(
            "This classifier is not a forest; train it with the method 'RF'"
        )
    return model.predictor


def _load_named_documents(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    korean_to_english = {header: name for name, header in KOREAN_HEADERS.items()}
    documents = read_table_or_csv(spark, source, "doc_no").withColumnsRenamed(
        korean_to_english
    )
    require_columns(documents, ["doc_no", "file_name", "doc_type"], "document")
    return documents.select("doc_no", "file_name", "doc_type").filter(
        "file_name IS NOT NULL"
    )


def _with_clean_names(documents: DataFrame) -> DataFrame:
    return spread(documents, "doc_no").withColumn(
        "clean_name", clean_file_name("file_name")
    )


@dataclass(frozen=True)
class _DocumentDataset:
    """Prepared documents with a train/test split, usable by any training method."""

    rows: DataFrame
    data: TrainingSet
    features: FeatureEncoder
    labels: DataFrame

    @classmethod
    def split(
        cls, prepared: Release, encoder: TextEncoder, test_share: float, seed: int
    ) -> _DocumentDataset:
        labels = prepared.table("type_codes")
        documents = prepared.table("documents").withColumnRenamed(
            "name_vector", "features"
        )
        split_df = train_test_split(documents, "doc_no", test_share, seed)
        train_df = split_df.filter("NOT is_test").select(
            seeded_hash("doc_no", seed + 1).alias("draw"),
            "features",
            expr("double(type_code) AS label"),
        )
        feature_encoder = FeatureEncoder(
            FeatureColumns(texts=("clean_name",)), None, encoder
        )
        return cls(
            split_df.drop("type_code"),
            TrainingSet(train_df, labels.count()),
            feature_encoder,
            labels,
        )

    def fit(self, method: Method) -> Model:
        return Model(self.features, fit_or_abstain(method, self.data), self.labels)
