"""Fuzz the parsers against their brute-force references with thousands of random inputs.

All inputs are synthetic, and many are deliberately malformed.
"""

import csv
import io
import json
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ganttry.plans.catalog import QUERIES
from ganttry.sources.tables import load
from ganttry.streaming.requests import parse_requests
from tests.brute_force import (
    Tables,
    boards,
    risk_models,
    schedules,
    services,
    sheets,
    words,
)
from tests.odd_tables import MAIN_BOARD, lexicon
from tests.support import make_arrow_table, assert_same_rows, collect_dicts, rows

NUM_CASES = 400
NOW = datetime(2024, 1, 1)

TEXT_CHARACTERS = [*" \t\r\n.!?-_(<>9ÉİΣ한😀\u00a0\u0301\u2028\x00"]
TEXT_CHARACTERS += ["<p>", "</p>", "word", "crane", ". ", "  "]
XER = [
    *'\t\t\r "x1.e-',
    "\r\n",
    "\n%T",
    "\n%F",
    "\n%R",
    "\n%R\t",
    "\n%T\tTASK",
    "%T",
    "\u2028",
]
CELL_FRAGMENTS = [*',\t"\n a한\\', "\r\n", "NA", "None"]
JSON_SCALARS = [
    None,
    True,
    False,
    0,
    1,
    -7,
    1.0,
    2.5,
    2**70,
    "",
    "1",
    " .5",
    "1e2",
    "true",
    'a"\\\n한',
]
JSON_KEYS = [
    "Id",
    "id",
    "value",
    "data",
    "nlpData",
    "field1",
    "field2",
    "a.b",
    "한 글",
    "",
]


class RandomInputGenerator(random.Random):
    def text(self, fragments, max_fragments):
        return "".join(self.choices(fragments, k=self.randint(0, max_fragments)))

    def value(self, depth=2):
        kind = self.randrange(6 if depth else 4)
        if kind == 4:
            return [self.value(depth - 1) for _ in range(self.randrange(3))]
        return self.record(depth - 1) if kind == 5 else self.choice(JSON_SCALARS)

    def record(self, depth=1):
        return {
            key: self.value(depth)
            for key in self.sample(JSON_KEYS, self.randrange(len(JSON_KEYS)))
        }

    def records(self):
        return [self.record() for _ in range(self.randrange(4))]

    def json(self, value):
        return json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def damaged(self, text):
        offset = self.randrange(len(text))
        suffix = self.choice(["}", "]", ",", ",{}", " x", "\n"])
        return self.choice(
            [text, text, text, text[:offset], text[offset:], text + suffix]
        )

    def sheet(self, separator):
        buffer = io.StringIO()
        for _ in range(self.randrange(6)):
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            newline = self.choice(["\n", "\r\n"])
            writer = csv.writer(
                buffer, delimiter=separator, quoting=quoting, lineterminator=newline
            )
            writer.writerow(
                self.text(CELL_FRAGMENTS, 3) for _ in range(self.randrange(4))
            )
        return buffer.getvalue()


@pytest.fixture(scope="module")
def random_folder(spark, tmp_path_factory):
    rng = RandomInputGenerator(0)
    cases = range(NUM_CASES)
    task_header = "%T\tTASK\n%F\twbs_id\ttarget_drtn_hr_cnt\ttask_name"
    exports = [
        ("a.xer", rng.choice(["", task_header]) + rng.text(XER, 40)) for _ in cases
    ]
    plans = [rng.json({"tasks": rng.records(), "one": rng.record()}) for _ in cases]
    exports += [("a.json", rng.damaged(plan)) for plan in plans]
    sheet_files = [("a.csv", rng.sheet(",").encode()) for _ in cases]
    sheet_files += [("a.txt", rng.sheet("\t").encode("utf-16")) for _ in cases]
    responses = [(str(n), "", '"name":"T"') for n in cases]
    bodies = [rng.damaged(rng.json({"value": rng.records()})) for _ in cases]
    responses += [(str(n // 3), "T/", body) for n, body in enumerate(bodies)]
    cards = [rng.json({"boardId": MAIN_BOARD, **rng.record()}) for _ in cases]
    tables = {
        "schedule_files": [(path, None, NOW, text.encode()) for path, text in exports],
        "sheet_files": sheet_files,
        "service_responses": [
            (site, path, NOW.replace(hour=rng.randrange(9)), 200, body)
            for site, path, body in responses
        ],
        "board_cards": [(str(n), NOW, card) for n, card in enumerate(cards)],
        "score_requests": [
            (NOW, rng.damaged(rng.json(rng.record()))) for _ in range(9 * NUM_CASES)
        ],
        "risks": [
            (*[None] * 5, rng.text(TEXT_CHARACTERS, 60)) for _ in range(9 * NUM_CASES)
        ],
    }
    data_dir = tmp_path_factory.mktemp("random")
    for name, table in tables.items():
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(table)]
        pq.write_table(
            make_arrow_table(name, rows_with_ids), data_dir / f"{name}.parquet"
        )
    pq.write_table(make_arrow_table("lexicon", lexicon()), data_dir / "lexicon.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (schedules, "xer_export_tables"),
        (schedules, "xer_table_catalog"),
        (schedules, "xer_typed_tasks"),
        (schedules, "plan_export_tables"),
        (schedules, "schedule_file_validation"),
        (sheets, "sheet_records"),
        (sheets, "sheet_null_profile"),
        (services, "service_extract_tables"),
        (services, "service_table_columns"),
        (services, "service_pull_changes"),
        (boards, "board_backup"),
        (boards, "board_field_profile"),
        (words, "risk_sentences"),
        (words, "risk_content_words"),
    ],
)
def test_query_matches_brute_force(spark, random_folder, module, name):
    expected = getattr(module, name)(Tables(random_folder))
    assert len(expected) > 10
    assert_same_rows(collect_dicts(QUERIES[name](spark, random_folder)), expected)


def test_request_validation_matches_brute_force(spark, random_folder):
    requests = risk_models.deduplicate_requests(Tables(random_folder))
    expected = [(request["request_id"], request["is_valid"]) for request in requests]
    parsed_df = parse_requests(load(spark, random_folder, "score_requests"))
    assert rows(parsed_df, "request_id", "is_valid") == expected
