import math

import numpy as np

from tests.brute_force import exact, group_rows, judged, non_null_values
from tests.brute_force.risk_models import MIN_ROWS_FOR_METRICS, check_split
from tests.brute_force.sheets import MISSING
from tests.brute_force.similarity import vector_of

SEPARATORS = """-=+%^,#&_/?:.@*"※~ㆍ!』‘|()[]`'…》”“’·0123456789"""
METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def clean(name):
    return " ".join(
        "".join(" " if char in SEPARATORS else char for char in name).split()
    )


def check_predicted_types(rows, known_types):
    assert set(row["predicted_type"] for row in rows) <= set(known_types)
    assert len(group_rows(rows, "clean_name", "predicted_type")) == len(
        group_rows(rows, "clean_name")
    )


def check_classifier(tables, result):
    train, test = check_split(doc_name_features(tables), result, "doc_no")
    check_predicted_types(result, non_null_values(train, "doc_type"))
    if len(result) >= MIN_ROWS_FOR_METRICS:
        assert (
            np.mean([row["predicted_type"] == row["doc_type"] for row in test]) >= 0.75
        )


@exact
def doc_name_features(tables):
    named_rows = [row for row in tables["doc_register"] if row["file_name"] is not None]
    rows = [row for row in named_rows if row["doc_type"] is not None]
    types = sorted(set(non_null_values(rows, "doc_type")))
    for row in rows:
        yield {
            "doc_no": row["doc_no"],
            "clean_name": clean(row["file_name"]),
            "doc_type": row["doc_type"],
            "type_code": types.index(row["doc_type"]),
            "name_vector": vector_of(tables, clean(row["file_name"])).tolist(),
        }


@exact
def doc_type_codes(tables):
    for (code, doc_type), rows in group_rows(
        doc_name_features(tables), "type_code", "doc_type"
    ).items():
        yield {"type_code": code, "doc_type": doc_type, "row_count": len(rows)}


@exact
def doc_filing_report(tables):
    pairs = [(row["doc_type"], row["filed_type"]) for row in tables["doc_register"]]
    pairs = [pair for pair in pairs if None not in pair]
    y_true, y_pred = zip(*pairs)
    report_rows = []
    for label in set(y_true + y_pred):
        tp = pairs.count((label, label))
        support = y_true.count(label)
        precision = tp and tp / y_pred.count(label)
        recall = tp and tp / support
        f1 = tp and 2 * precision * recall / (precision + recall)
        report_rows.append(("class", label, [precision, recall, f1], support))
    scores = [row[2] for row in report_rows]
    supports = [row[3] for row in report_rows]
    summaries = {
        "accuracy": [np.mean([actual == predicted for actual, predicted in pairs])] * 3,
        "macro avg": np.mean(scores, axis=0),
        "weighted avg": np.average(scores, axis=0, weights=supports),
    }
    report_rows += [
        (kind, "", values, len(pairs)) for kind, values in summaries.items()
    ]
    for kind, label, values, support in report_rows:
        yield {
            "row_kind": kind,
            "label": label,
            **dict(zip(METRIC_COLUMNS, values)),
            "support": support,
        }


@judged
def doc_type_forest(tables, result):
    check_classifier(tables, result)


@judged
def doc_type_svm(tables, result):
    check_classifier(tables, result)


@judged
def doc_type_neural(tables, result):
    check_classifier(tables, result)


@judged
def doc_model_comparison(tables, result):
    row_count = len(doc_name_features(tables))
    assert sorted(non_null_values(result, "method")) == ["MLP", "RF", "SVM"]
    for row in result:
        assert (
            row["test_rows"]
            == math.ceil(row_count / 5)
            == row_count - row["train_rows"]
        )
        assert all(
            0 <= row[name] <= 1 for name in ("accuracy", "macro_f1", "weighted_f1")
        )
        assert row_count < MIN_ROWS_FOR_METRICS or row["accuracy"] >= 0.75


@judged
def doc_type_fill_missing(tables, result):
    labelled = doc_name_features(tables)
    unlabelled = {
        row["doc_no"]: row
        for row in tables["doc_register"]
        if row["file_name"] is not None and row["doc_type"] is None
    }
    expected = [(doc_no, clean(row["file_name"])) for doc_no, row in unlabelled.items()]
    assert sorted((row["doc_no"], row["clean_name"]) for row in result) == sorted(
        expected
    )
    check_predicted_types(result, non_null_values(labelled, "doc_type"))
    if len(labelled) >= MIN_ROWS_FOR_METRICS:
        type_pairs = [
            (unlabelled[row["doc_no"]]["filed_type"], row["predicted_type"])
            for row in result
        ]
        assert (
            np.mean(
                [
                    filed == predicted
                    for filed, predicted in type_pairs
                    if filed is not None
                ]
            )
            >= 0.5
        )


@judged
def doc_type_votes(tables, result):
    predictions = []
    for vote_rows in group_rows(result, "doc_no").values():
        assert sum(non_null_values(vote_rows, "votes")) == 500
        assert len(group_rows(vote_rows, "voted_type")) == len(vote_rows)
        top_vote = min(vote_rows, key=lambda row: (-row["votes"], row["voted_type"]))
        predictions.append({**top_vote, "predicted_type": top_vote["voted_type"]})
    doc_type_fill_missing(tables, predictions)


@judged
def doc_forest_trees(tables, result):
    distinct_name_count = len(group_rows(doc_name_features(tables), "clean_name"))
    assert sorted(non_null_values(result, "tree")) == list(range(500))
    for tree in result:
        assert tree["node_count"] == 2 * tree["leaf_count"] - 1
        assert (
            tree["depth"]
            < tree["leaf_count"]
            <= min(distinct_name_count, 2 ** tree["depth"])
        )


@judged
def doc_type_audit(tables, result):
    columns = ("doc_no", "clean_name", "doc_type")
    labelled = doc_name_features(tables)
    assert len(result) == len(labelled)
    assert group_rows(result, *columns).keys() == group_rows(labelled, *columns).keys()
    for row in result:
        matches_label = row["voted_type"] == row["doc_type"]
        assert row["own_votes"] <= row["votes"] <= row["voting_trees"]
        assert abs(row["voting_trees"] - 500 / math.e) < 65
        assert row["is_suspect"] == (
            not matches_label and 5 * row["votes"] >= 4 * row["voting_trees"]
        )
    if len(labelled) >= MIN_ROWS_FOR_METRICS:
        assert np.mean([row["voted_type"] == row["doc_type"] for row in result]) >= 0.75
        # The uploader's filed_type is not an audit input, so it serves as an independent check:
        # it should match the random forest's prediction for most suspect rows.
        filed_types = {
            row["doc_no"]: row["filed_type"] for row in tables["doc_register"]
        }
        suspect_rows = [
            row for row in result if row["is_suspect"] and filed_types[row["doc_no"]]
        ]
        assert (
            np.mean(
                [
                    row["voted_type"] == filed_types[row["doc_no"]]
                    for row in suspect_rows
                ]
            )
            > 0.5
        )


@judged
def doc_type_report(tables, result):
    rows_by_kind = group_rows(result, "row_kind")
    row_count = len(doc_name_features(tables))
    [accuracy], class_rows = rows_by_kind["accuracy"], rows_by_kind["class"]
    assert (
        accuracy["support"]
        == sum(non_null_values(class_rows, "support"))
        == math.ceil(row_count / 5)
    )
    correct_count = sum(row["recall_score"] * row["support"] for row in class_rows)
    assert math.isclose(accuracy["f1_score"], correct_count / accuracy["support"])
    assert row_count < MIN_ROWS_FOR_METRICS or accuracy["f1_score"] >= 0.75


@judged
def doc_list_results_csv(tables, result):
    valid_docs = {
        row["doc_no"]: (clean(row["file_name"]), row["doc_type"])
        for row in tables["doc_register"]
        if not {row["file_name"], row["doc_type"]} & {None, *MISSING}
    }
    test_docs = {row["doc_no"]: (row["clean_name"], row["doc_type"]) for row in result}
    assert len(result) == len(test_docs) == math.ceil(len(valid_docs) / 5)
    assert test_docs.items() <= valid_docs.items()
    check_predicted_types(
        result,
        {valid_docs[doc_no][1] for doc_no in valid_docs.keys() - test_docs.keys()},
    )
    if len(valid_docs) >= MIN_ROWS_FOR_METRICS:
        assert (
            np.mean([row["predicted_type"] == row["doc_type"] for row in result])
            >= 0.75
        )
