import math
from collections import Counter

import numpy as np

from tests.brute_force import group_rows, judged, non_null_values
from tests.brute_force.risk_models import MIN_ROWS_FOR_METRICS, error, get_ratings
from tests.brute_force.schedules import decimal
from tests.brute_force.sheets import parse_sheets

HEADERS = ("regions", "Risk Description", "Risk Rating (Pre.)")


@judged
def csv_register_scores(tables, result):
    records = {
        (file_id, row_no): [
            cells[header.index(name)] if name in header else None for name in HEADERS
        ]
        for file_id, header, rows in parse_sheets(tables, ".csv")
        for row_no, cells in rows.items()
    }
    assert sorted((row["file_id"], row["row_no"]) for row in result) == sorted(records)
    region_counts = Counter(region for region, _, _ in records.values())
    predictions = {}
    for row in result:
        region, description, rating = records[row["file_id"], row["row_no"]]
        assert row["risk_rating"] == (rating := rating and decimal(rating))
        if None in (region, description) or (
            rating is not None and region_counts[region] < 5
        ):
            assert (row["outcome"], row["prediction"]) == ("skipped", None)
        else:
            assert row["outcome"] in (
                ["scored"] if rating is None else ["train", "test"]
            )
            assert (
                predictions.setdefault((region, description), row["prediction"])
                == row["prediction"]
            )
    train, test = (
        group_rows(result, "outcome").get(name, []) for name in ("train", "test")
    )
    assert len(test) == math.ceil(len(train + test) / 5)
    assert all(
        math.isfinite(value) if train else value is None
        for value in predictions.values()
    )
    if len(train + test) >= MIN_ROWS_FOR_METRICS:
        assert (
            np.corrcoef(get_ratings(test), non_null_values(test, "prediction"))[0, 1]
            >= 0.3
        )
        assert (
            error(get_ratings(train), non_null_values(train, "prediction"))
            <= 0.9 * get_ratings(train).std()
        )
