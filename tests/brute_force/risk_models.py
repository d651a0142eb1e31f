import math
from collections import Counter
from functools import cache

import numpy as np

from tests.brute_force import exact, group_rows, judged, select_columns, non_null_values
from tests.brute_force.boards import MAIN_BOARD, get_active_cards
from tests.brute_force.schedules import value_if_type
from tests.brute_force.similarity import TEXT_COLUMNS, vector_of
from tests.support import parse_strict_json

CATEGORY_COLUMNS = ("regions", "risk_category", "stakeholder", "risk_type")
INPUT_COLUMNS = (*CATEGORY_COLUMNS, *TEXT_COLUMNS, "cost_share")
MINIMAL_INPUT_COLUMNS = ("risk_category", "risk_description")

# Test-set metrics are only checked when the dataset has at least this many rows.
MIN_ROWS_FOR_METRICS = 1000


def is_missing(value):
    return value is None or value != value


def is_complete(row, names):
    return not any(is_missing(row[name]) for name in names)


def drop_rare_categories(rows, column):
    counts = Counter(row[column] for row in rows)
    return [row for row in rows if row[column] is None or counts[row[column]] >= 5]


@cache
def stages(tables):
    steps = [tables["risks"]]
    for name in CATEGORY_COLUMNS:
        steps.append(drop_rare_categories(steps[-1], name))
    return [
        *steps,
        [row for row in steps[-1] if is_complete(row, [*INPUT_COLUMNS, "risk_rating"])],
    ]


class FeatureEncoder:
    def __init__(self, tables, rows, names=INPUT_COLUMNS):
        self.tables, self.names = tables, names
        category_columns = [
            name for name in names if name in (*CATEGORY_COLUMNS, "board_id")
        ]
        self.slots = {
            name: sorted(set(non_null_values(rows, name))) for name in category_columns
        }

    def __call__(self, row):
        blocks = [
            [row[name] == category for category in categories]
            for name, categories in self.slots.items()
        ]
        blocks += [
            vector_of(self.tables, row[name])
            for name in self.names
            if name in TEXT_COLUMNS
        ]
        return np.concatenate(
            [*blocks, [row[n] for n in self.names if n == "cost_share"]]
        )

    def matrix(self, rows):
        return np.array([self(row) for row in rows])

    def unseen(self, row):
        return sum(
            row[name] not in categories for name, categories in self.slots.items()
        )


def get_ratings(rows):
    return np.array(non_null_values(rows, "risk_rating"))


def error(labels, predictions):
    return math.sqrt(np.mean((labels - predictions) ** 2))


def solve_ridge(x, y):
    return np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)


def fit_ridge(tables, rows, names=INPUT_COLUMNS):
    encoder = FeatureEncoder(tables, rows, names)
    return encoder, solve_ridge(encoder.matrix(rows), get_ratings(rows))


def partial_least_squares(x, y, new_x):
    """Fit a two-component PLS regression using NIPALS deflation and return predictions for new_x."""
    scale = np.where(x.std(axis=0) > 1e-12, x.std(axis=0), 1)
    x, new_x = (x - x.mean(axis=0)) / scale, (new_x - x.mean(axis=0)) / scale
    predictions = np.full(len(new_x), y.mean())
    y = y - y.mean()
    for _ in range(2):
        scores = x @ (x.T @ y)
        new_scores = new_x @ (x.T @ y)
        loading = scores @ x / (scores @ scores)
        slope = scores @ y / (scores @ scores)
        x = x - np.outer(scores, loading)
        new_x = new_x - np.outer(new_scores, loading)
        predictions = predictions + slope * new_scores
        y = y - slope * scores
    return predictions


def check_split(rows, result, join_key):
    """Validate the 80/20 split and return the (train, test) rows joined with their results."""
    result_by_key = {row[join_key]: row for row in result}
    assert len(result) == len(rows) and set(result_by_key) == {
        row[join_key] for row in rows
    }
    assert sum(row["is_test"] for row in result) == math.ceil(len(rows) / 5)
    for row in rows:
        assert all(
            row[name] == value
            for name, value in result_by_key[row[join_key]].items()
            if name in row
        )
    joined = [{**row, **result_by_key[row[join_key]]} for row in rows]
    return [row for row in joined if not row["is_test"]], [
        row for row in joined if row["is_test"]
    ]


def check_regressor(
    rows, result, max_rmse_ratio, join_key="risk_id", input_columns=INPUT_COLUMNS
):
    train, test = check_split(rows, result, join_key)
    assert all(math.isfinite(row["prediction"]) for row in result)
    for same_input_rows in group_rows(train + test, *input_columns).values():
        assert len(set(non_null_values(same_input_rows, "prediction"))) == 1
    if len(rows) >= MIN_ROWS_FOR_METRICS:
        baseline_rmse = error(get_ratings(test), get_ratings(train).mean())
        assert (
            error(get_ratings(test), non_null_values(test, "prediction"))
            <= max_rmse_ratio * baseline_rmse
        )
    return train, test


def check_closed_form(tables, result, predict, judge_test_rows=True):
    train, test = check_regressor(stages(tables)[-1], result, 0.85)
    encoder = FeatureEncoder(tables, train)
    rows = train + test if judge_test_rows else train
    expected = predict(encoder.matrix(train), get_ratings(train), encoder.matrix(rows))
    assert np.abs(expected - non_null_values(rows, "prediction")).max() < 1e-5


def deduplicate_requests(tables):
    for request, *_ in group_rows(tables["score_requests"], "request_id").values():
        body = parse_strict_json(request["payload"]) or {}
        values = [value_if_type(body.get(key), str) for key in ("data", "nlpData")]
        yield {
            **request,
            **dict(zip(MINIMAL_INPUT_COLUMNS, values)),
            "is_valid": None not in values,
        }


@exact
def risk_null_profile(tables):
    risks = tables["risks"]
    for name in risks[0]:
        null_count = sum(is_missing(risk[name]) for risk in risks)
        yield {"column_name": name, "num_null": null_count, "row_count": len(risks)}


@exact
def risk_category_counts(tables):
    for name in CATEGORY_COLUMNS:
        for value, count in Counter(non_null_values(tables["risks"], name)).items():
            yield {
                "column_name": name,
                "category": value,
                "row_count": count,
                "is_rare": count < 5,
            }


@exact
def risk_training_rows(tables):
    return [
        select_columns(row, f"risk_id {' '.join(INPUT_COLUMNS)} risk_rating")
        for row in stages(tables)[-1]
    ]


@exact
def risk_stage_counts(tables):
    counts = [len(rows) for rows in stages(tables)]
    counts += [counts[-1] - math.ceil(counts[-1] / 5), math.ceil(counts[-1] / 5)]
    for stage_no, name in enumerate(
        ["loaded", *CATEGORY_COLUMNS, "complete", "train", "test"]
    ):
        yield {"stage_no": stage_no, "stage": name, "row_count": counts[stage_no]}


@judged
def risk_train_test_split(tables, result):
    check_split(stages(tables)[-1], result, "risk_id")
    if len(result) >= MIN_ROWS_FOR_METRICS:
        test_flags = [
            row["is_test"] for row in sorted(result, key=lambda row: row["risk_id"])
        ]
        assert all(
            0.1 <= quarter.mean() <= 0.3 for quarter in np.array_split(test_flags, 4)
        )


@exact
def risk_feature_vectors(tables):
    encoder = FeatureEncoder(tables, stages(tables)[-1])
    for risk in tables["risks"]:
        if is_complete(risk, INPUT_COLUMNS):
            encoded = {
                "features": encoder(risk).tolist(),
                "unseen_count": encoder.unseen(risk),
            }
            yield {"risk_id": risk["risk_id"], **encoded}


@cache
def features_with_boards(tables):
    names = (*CATEGORY_COLUMNS, "board_id", *TEXT_COLUMNS, "cost_share")
    filtered_rows = drop_rare_categories(stages(tables)[-2], "board_id")
    rows = [row for row in filtered_rows if is_complete(row, [*names, "risk_rating"])]
    return rows, FeatureEncoder(tables, rows, names)


@exact
def risk_sparse_features(tables):
    _, encoder = features_with_boards(tables)
    for risk in tables["risks"]:
        if is_complete(risk, encoder.names):
            vector = encoder(risk)
            yield {
                "risk_id": risk["risk_id"],
                "size": len(vector),
                "indices": np.flatnonzero(vector).tolist(),
                "values": vector[vector != 0].tolist(),
                "unseen_count": encoder.unseen(risk),
            }


@exact
def risk_category_slots(tables):
    categories = features_with_boards(tables)[1].slots
    entries = [
        (name, value, slot)
        for name in categories
        for slot, value in enumerate(categories[name])
    ]
    for position, (name, value, slot) in enumerate(entries):
        yield {
            "column_name": name,
            "category": value,
            "slot": slot,
            "position": position,
        }


@exact
def risk_rating_effects(tables):
    rows, encoder = features_with_boards(tables)
    weights = solve_ridge(encoder.matrix(rows), get_ratings(rows))
    for slot in risk_category_slots(tables):
        yield {
            **select_columns(slot, "column_name category"),
            "effect": weights[slot["position"]],
        }


@judged
def risk_rating_importances(tables, result):
    known_features = {(name, None) for name in (*TEXT_COLUMNS, "cost_share")}
    known_features |= group_rows(
        risk_category_slots(tables), "column_name", "category"
    ).keys()
    rows_by_feature = group_rows(result, "column_name", "category")
    assert (
        len(rows_by_feature) == len(result) and rows_by_feature.keys() <= known_features
    )
    assert min(non_null_values(result, "share")) > 0 and math.isclose(
        sum(non_null_values(result, "share")), 1
    )
    assert sum(non_null_values(result, "splits")) <= 100 * (2**5 - 1)


@judged
def task_hours_norms(tables, result):
    columns = "row_id project task_code target_drtn_hr_cnt"
    tasks = [
        select_columns(row, columns)
        for row in tables["xer_task"]
        if is_complete(row, columns.split())
    ]
    tasks = [task for task in tasks if math.isfinite(task["target_drtn_hr_cnt"])]
    assert group_rows(tasks, "row_id") == group_rows(
        [select_columns(row, columns) for row in result], "row_id"
    )
    category_arrays = (
        np.array(non_null_values(result, name)) for name in ("project", "task_code")
    )
    x = np.hstack(
        [values[:, None] == np.unique(values) for values in category_arrays]
    ).astype(float)
    weights = (
        np.linalg.pinv(x.T @ x, 1e-10, True)
        @ x.T
        @ non_null_values(result, "target_drtn_hr_cnt")
    )
    assert np.abs(x @ weights - non_null_values(result, "expected_hours")).max() < 1e-4


@judged
def risk_model_linear(tables, result):
    def predict_least_squares(x, y, new_x):
        weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-9)[0]
        return (new_x - x.mean(axis=0)) @ weights + y.mean()

    check_closed_form(tables, result, predict_least_squares, judge_test_rows=False)


@judged
def risk_model_ridge(tables, result):
    check_closed_form(tables, result, lambda x, y, new_x: new_x @ solve_ridge(x, y))


@judged
def risk_model_pls(tables, result):
    check_closed_form(tables, result, partial_least_squares)


@judged
def risk_model_svr(tables, result):
    check_regressor(stages(tables)[-1], result, 0.85)


@judged
def risk_model_neural(tables, result):
    check_regressor(stages(tables)[-1], result, 0.85)


@judged
def risk_model_forest(tables, result):
    train_ratings = get_ratings(check_regressor(stages(tables)[-1], result, 0.8)[0])
    assert all(
        train_ratings.min() <= row["prediction"] <= train_ratings.max()
        for row in result
    )


@judged
def board_risk_model(tables, result):
    cards = [
        {
            "card_id": card["card_id"],
            "risk_category": value_if_type(card["document"].get("category"), str),
            "risk_description": value_if_type(card["document"].get("summary"), str),
            "risk_rating": value_if_type(card["document"].get("rating"), int, float),
        }
        for card in get_active_cards(tables)
        if card["board_id"] == MAIN_BOARD
    ]
    rows = [
        card
        for card in drop_rare_categories(cards, "risk_category")
        if is_complete(card, card)
    ]
    check_regressor(
        rows if len(rows) > 1 else [], result, 0.95, "card_id", MINIMAL_INPUT_COLUMNS
    )


@judged
def risk_model_comparison(tables, result):
    row_count = len(stages(tables)[-1])
    result = sorted(result, key=lambda row: (row["rmse"], row["method"]))
    assert sorted(non_null_values(result, "method")) == [
        "KR",
        "LR",
        "MLP",
        "PLS",
        "RF",
        "SVR",
    ]
    assert non_null_values(result, "place") == [1, 2, 3, 4, 5, 6]
    [(train_count, test_count, baseline_rmse)] = group_rows(
        result, "train_rows", "test_rows", "baseline_rmse"
    )
    assert (train_count, test_count) == (
        row_count - math.ceil(row_count / 5),
        math.ceil(row_count / 5),
    )
    assert row_count < MIN_ROWS_FOR_METRICS or all(
        0 < row["rmse"] <= 0.85 * baseline_rmse for row in result
    )


@exact
def risk_models_per_board(tables):
    for board_id, rows in group_rows(stages(tables)[-1], "board_id").items():
        if board_id is not None:
            encoder, weights = fit_ridge(tables, rows, MINIMAL_INPUT_COLUMNS)
            yield {
                "board_id": board_id,
                "row_count": len(rows),
                "rmse": error(get_ratings(rows), encoder.matrix(rows) @ weights),
                "weight_norm": np.linalg.norm(weights),
            }


@exact
def risk_error_by_region(tables):
    encoder, weights = fit_ridge(tables, stages(tables)[-1])
    for region, rows in group_rows(stages(tables)[-1], "regions").items():
        labels = get_ratings(rows)
        scores = encoder.matrix(rows) @ weights
        yield {
            "regions": region,
            "row_count": len(rows),
            "mean_rating": labels.mean(),
            "mean_score": scores.mean(),
            "rmse": error(labels, scores),
            "share_in_range": np.mean(abs(labels - scores) <= 1),
        }


@exact
def score_unrated_risks(tables):
    encoder, weights = fit_ridge(tables, stages(tables)[-1])
    for risk in tables["risks"]:
        if not is_missing(risk["risk_rating"]):
            continue
        outcome, scores = "missing_input", [None] * 3
        if is_complete(risk, INPUT_COLUMNS):
            outcome = "unseen_category" if encoder.unseen(risk) else "scored"
        if outcome == "scored":
            scores = encoder(risk) @ weights + np.array([0, -1, 1])
        score_fields = dict(zip(["score", "score_low", "score_high"], scores))
        yield {"risk_id": risk["risk_id"], "outcome": outcome, **score_fields}


@exact
def score_request_stream(tables):
    encoder, weights = fit_ridge(tables, stages(tables)[-1], MINIMAL_INPUT_COLUMNS)
    for request in deduplicate_requests(tables):
        score = encoder(request) @ weights if request["is_valid"] else None
        yield {**select_columns(request, "request_id sent_at is_valid"), "score": score}


@exact
def request_daily_stream(tables):
    known_categories = set(non_null_values(stages(tables)[-1], "risk_category"))
    requests = [
        {**row, "day": row["sent_at"].date()} for row in deduplicate_requests(tables)
    ]
    for day, rows in group_rows(requests, "day").items():
        valid_rows = [row for row in rows if row["is_valid"]]
        yield {
            "sent_date": day,
            "request_count": len(rows),
            "invalid_count": len(rows) - len(valid_rows),
            "unseen_count": sum(
                row["risk_category"] not in known_categories for row in valid_rows
            ),
        }


@exact
def score_risks_by_board(tables):
    boards = group_rows(stages(tables)[-1], "board_id")
    models = {
        board_id: fit_ridge(tables, boards[board_id], MINIMAL_INPUT_COLUMNS)
        for board_id in boards.keys() - {None}
    }
    for risk in tables["risks"]:
        if is_missing(risk["risk_rating"]):
            score = None
            if risk["board_id"] in models and is_complete(risk, MINIMAL_INPUT_COLUMNS):
                encoder, weights = models[risk["board_id"]]
                score = encoder(risk) @ weights
            yield {**select_columns(risk, "risk_id board_id"), "score": score}
