"""Builders for a small dataset of edge cases.

All rows are synthetic, and the malformed files and payloads are intentional.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq

from tests.support import make_arrow_table

MAIN_BOARD = "bdVelorTakHux"
NAN = float("nan")
WORDS = (
    """crane delay budget flood steel permit concrete design labour piling tunnel bridge
    supplier weather claim rework 설계변경 보고서 도면""".split()
)
STOP_WORDS = ["the", "with", "because"]


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def generate_text(seed, num_sentences=3):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 9) for _ in range(num_sentences)]
    return " ".join(
        " ".join(rng.choices(WORDS + STOP_WORDS, k=n)) + "." for n in lengths
    )


def xer(*lines, ending="\n"):
    """Build XER text from lines that use '|' in place of tabs."""
    return "".join(
        line.replace("|", "\t") + ending for line in ("ERMHDR|19.12", *lines, "%E")
    )


def add_row_ids(rows, start=1):
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def make_schedule_tables():
    nodes = [
        ("plant", 4, "Piling", 3),
        ("plant", 2, "Plant", 1),
        ("plant", 3, "Civil", 2),
        ("plant", 3, "Civil again", 4),
        ("plant", None, "No id", 2),
        ("plant", 5, "Root", None),
        ("plant", 5, "Root again", 2),
        ("plant", -6, " 한글 ", 5),
        ("plant", 7, "Below a negative id", -6),
        ("loops", 2, "Own parent", 2),
        ("loops", 3, "Loop", 4),
        ("loops", 4, "Loop", 5),
        ("loops", 5, "Loop", 3),
        ("loops", 1, "Below a loop", 6),
        ("loops", 6, "Below a loop", 5),
        ("loops", 7, "Sound", 99),
        *(("deep", wbs_id, None, wbs_id + 1) for wbs_id in range(45)),
    ]
    calendars = [
        ("plant", 1, 8.0),
        ("plant", 2, 10.0),
        ("plant", 2, -4.0),
        ("plant", None, 7.5),
        ("plant", 0, 0.0),
        ("plant", 3, None),
        ("loops", 1, 8.0),
        ("deep", 1, 8.0),
        ("no nodes", 1, 8.0),
    ]
    projects = ["plant", "loops", "deep", "no nodes", "no calendars"]
    rng, tasks = random.Random(0), []
    for project, wbs_id, calendar_id in product(
        projects, [None, -6, *range(1, 10)], [None, 0, 1, 2, 3]
    ):
        tasks.append(
            {
                "row_id": 1000 - len(tasks),
                "project": project,
                "task_code": rng.choice(["A1", "A2", None]),
                "task_name": " padded ",
                "wbs_id": wbs_id,
                "clndr_id": calendar_id,
                "target_drtn_hr_cnt": rng.choice([None, 0.0, 8.0, 25.0]),
                "total_float_hr_cnt": rng.choice([None, -5.0, 0.0, 16.0]),
                "phys_complete_pct": rng.choice([None, 0.0, 35.0]),
                "act_end_date": rng.choice([None, None, day(3)]),
                "early_start_date": rng.choice([None, day(1), day(2)]),
                "early_end_date": rng.choice([None, day(5), day(9)]),
                "target_end_date": rng.choice([None, day(3.5), day(5)]),
            }
        )
    wbs = add_row_ids(nodes)[::-1]
    return {"xer_task": tasks, "xer_wbs": wbs, "xer_calendar": add_row_ids(calendars)}


def schedule_files():
    wbs_lines = [
        "%T|PROJWBS",
        "%F|wbs_id|wbs_name|parent_wbs_id",
        "%R|2|한갂|1",
        "%R|3||2",
        "%R|8|x|8",
    ]
    base_lines = [
        *wbs_lines,
        "%T|CALENDAR",
        "%F|day_hr_cnt|clndr_id",
        "%R|8|1",
        "%R|10",
    ]
    task_header = (
        "%F|task_code|wbs_id|clndr_id|target_drtn_hr_cnt|early_end_date|task_name"
    )
    task_lines = [
        "%T|TASK",
        task_header,
        '%R|A1|+3|1|4e1|2024-03-05 08:00| say "%R %T", twice ',
        "%R|A1|3|1|.5|2024-03-06 08:00",
        "%R||2|1|5d|2024-02-30 08:00",
        "%R|A2|2||12,5|2024-03-05",
        "%R|A3|99999999999999999999|1| 8|2024-03-05 8:00",
        "%R|A4|8|1|NaN|2024-03-05 24:00|",
        "%R|A5|2|1|8|2024-03-05 08:00|one|too many",
        "%R",
        "%Rx|not a row",
    ]
    revised_task_lines = [
        "%T|TASK",
        task_header,
        "%R|A1|3|1|8|2024-04-01 08:00",
        "%R|A2|2|1|8",
        "%R|A9|7|1|8",
    ]
    outline = [
        {"wbs": wbs_code, "unique_id": i, "name": "작업", "duration": 43200}
        for i, wbs_code in enumerate(
            ["1", "1.1", "1.1.1", "1.1.2", "1.2", None, "1.9", "1.10"]
        )
    ]
    outline[0] |= {
        "early_finish": "2024-01-02T17:00:00.0",
        "late_finish": "2024-01-02T08:00:00.0",
    }
    outline[1] |= {
        "early_finish": "2024-01-02T17:00:00.0",
        "late_finish": "2024-01-03T08:00:00.25",
    }
    outline[2] |= {"start": "NA", "duration": "8", "Name": 'a "b",\nc'}
    outline[2] |= {"x.y": {"b": [1], "a": None}}
    plan_json = json.dumps(
        {"tasks": [*outline, {}], "empty": [], "a/../b": {"on": True, "n": 1.5}}
    )
    network_lines = [
        "%T|TASK",
        "%F|task_id|task_code|target_drtn_hr_cnt",
        *(
            "%R|1|dig|8",
            "%R|2|pour|16",
            "%R|3|cure|4.5",
            "%R|4|fence|5d",
            "%R|1|again|99",
            "%R||x|9",
        ),
        "%T|TASKPRED",
        "%F|pred_task_id|task_id|pred_type|lag_hr_cnt",
        *(
            "%R|2|3|PR_FF|1",
            "%R|1|2|PR_FS",
            "%R|1|2|PR_SS|10",
            "%R|1|4|PR_SF|-3",
            "%R|9|1|PR_FS|50",
        ),
        *("%R|3|1|PR_XX|0", "%R|3|1", "%R||1|PR_FS|7"),
    ]
    contents = [
        ("in/network.xer", None, 1, xer(*network_lines)),
        ("in/circular.xer", None, 1, xer(*network_lines, "%R|3|1|PR_SS|-99")),
        ("in/links only.xer", None, 1, xer(*network_lines[8:])),
        (
            "in/v1/site.rev1.xer",
            "KO",
            1,
            xer(*base_lines, *task_lines, ending="\r\n").encode("cp949"),
        ),
        ("in/v2/site.rev1.xer", "en", 9, xer(*base_lines, *revised_task_lines)),
        (
            "in/v3/site.rev1.xer",
            None,
            5,
            xer(*base_lines, *task_lines).encode().replace(b"A2", b"A\xff2"),
        ),
        ("in/v4/site.rev1.xer", "en", 9, xer(*base_lines, *revised_task_lines)),
        (
            "in/v5/site.rev1.xer",
            "en",
            20,
            xer(*base_lines, *task_lines, "%T|TASK", task_header),
        ),
        ("in/v0/site.rev1.json", "ko", 0, plan_json),
        (
            "in/odd 1공구.xer",
            "fr",
            1,
            xer("%R|early", "%T", "%R|lost", "%T|BARE", "%R|x", "%T|task"),
        ),
        ("in/no tree.xer", "en", 1, xer(*base_lines[len(wbs_lines) :], *task_lines)),
        ("in/cut.xer", "en", 1, xer(*base_lines, *task_lines)[:230]),
        ("in/empty.xer", "en", 1, ""),
        ("in/header.xer", "en", 1, xer()),
        ("in/upper.XER", "en", 1, xer(*base_lines, *task_lines)),
        ("outline.json", "en", 1, plan_json),
        ("in/single.json", "en", 1, ' {"tasks": [{"wbs": "1"}]}\n'),
        ("in/cut.json", "en", 1, plan_json[:90]),
        ("in/trailing.json", "en", 1, plan_json + " x"),
        ("in/list.json", "en", 1, "[{}]"),
        ("in/bytes.json", "en", 1, b'{"tasks": [{"name": "\xff"}]}'),
        ("in/none.json", "en", 1, '{"tasks": []}'),
        ("in/object.json", "en", 1, '{"tasks": {"wbs": "1"}, "Tasks": []}'),
    ]
    return add_row_ids(
        (path, lang, day(day_offset), body.encode() if isinstance(body, str) else body)
        for path, lang, day_offset, body in contents
    )


def sheet_files():
    base_columns = (
        "Risk No.,regions,Risk Description,Risk Rating (Pre.),Cost / Time,Closed Y/N"
    )
    header = f"{base_columns},Owner - Team,dropcolumn"
    body = '0001,North,"a,""b""\r\nc\nd",6.50, ,"NA",한글,x\r\n\r\n""\n2,n/a\n1,2,3,4,5,6,7,8,9\nlast'
    long_cell = '"' + 'word, ""quoted""\n' * 4000 + '"'
    tsv_rows = "".join(
        f'{"North" if n % 4 else "north"}\t"{generate_text(n)}"\tx\r\n'
        for n in range(80)
    )
    tsv_text = f"regions\tRisk Description\tRisk Description\n{tsv_rows}North\tNULL\na\tb\tc\td\n"
    contents = [
        ("a/usual.csv", f"{header}\n{body}".encode("utf-8-sig")),
        (
            "a/reordered.csv",
            f"dropcolumn,Owner - Team,{base_columns}\n,{long_cell},7\n".encode(),
        ),
        ("a/no drop.csv", f"{base_columns},Owner - Team\n1\n".encode()),
        ("a/collides.csv", f"{header},Cost Time,a - b\n1\n".encode()),
        ("a/extra.csv", f"{header},more\n1\n".encode()),
        ("a/header only.csv", header.encode()),
        ("a/empty.csv", b""),
        ("b/little.txt", b"\xff\xfe" + tsv_text.encode("utf-16-le")),
        (
            "b/big.txt",
            b"\xfe\xff"
            + f"Risk Description\t\n{generate_text(99)}\t \n".encode("utf-16-be"),
        ),
        ("b/header only.txt", "a.b\t한 글\r\n".encode("utf-16")),
        ("b/other.xlsx", b"\x00\xff"),
    ]
    return add_row_ids(contents)


def risks():
    edge_case_texts = [
        None,
        "",
        " \t\r\n",
        "<p>Crane delay must impact budget.</p>\r\n<P>Flood flood.</P>",
        "The 2 cost-overrun ref. A is 3.5!\u00a0Really?\n\n1. Steel\n2) permit_log  ",
        "ÜBERFLUTUNG cafés ４５６７ 설계변경 보고서※도면",
        "island lagoon. lagoon atoll. lonely lonely.",
        "crane " * 76 + "delay. " + "crane  " * 37 + "crane delay.",
        "unknownword otherword",
        "delay " + " ".join("chain" + a + b for a, b in product("abcde", repeat=2)),
        "Budget crane.",
        "Budget crane.",
        "crane   BUDGET",
    ]
    regions = ["North", "South", "", "north ", None]
    rng, records = random.Random(1), []
    for i, text in enumerate(
        edge_case_texts + [generate_text(seed) for seed in range(110)]
    ):
        records.append(
            {
                "risk_id": 3 * i - 20,
                "board_id": rng.choice(
                    [MAIN_BOARD, MAIN_BOARD, "other", None, f"own {i}"]
                ),
                "regions": rng.choices(regions, [9, 9, 3, 0.5, 1])[0],
                "risk_category": rng.choices(["Design", "Safety", "Rare"], [9, 9, 1])[
                    0
                ],
                "stakeholder": rng.choices(
                    ["Client", "발주처", "Rare", None], [9, 9, 1, 1]
                )[0],
                "risk_type": rng.choices(["Threat", "Rare"], [20, 1])[0],
                "risk_description": text,
                "risk_driver": rng.choice([generate_text(-i, 1)] * 9 + [""]),
                "risk_impact": rng.choice([generate_text(i + 500, 1)] * 19 + [None]),
                "cost_share": rng.choice([rng.random()] * 18 + [None, NAN]),
                "risk_rating": rng.choice([*map(float, range(1, 11)), None, NAN]),
                "logged_at": rng.choice([day(i), day(-400), None]),
            }
        )
    duplicates = [
        {**risk, "risk_id": 2**40 + i} for i, risk in enumerate(records[20:26])
    ]
    return duplicates + records[::-1]


def lexicon():
    rng = random.Random(2)
    words = [(word, word in STOP_WORDS) for word in WORDS + STOP_WORDS]
    entries = [(*word, [rng.gauss(0, 1) for _ in range(4)]) for word in words]
    return [*entries, ("lonely", False, [0.0] * 4)]


def score_requests():
    payloads = [
        '{"data":"Design","nlpData":"Crane delay."}',
        '{"nlpData":"","data":"","extra":{"a":1,"a":2}}',
        '{"data":"design","nlpData":"flood \\uc124\\uacc4\\ubcc0\\uacbd"}',
        '{"data":1,"data":"Safety","nlpData":"steel"}',
        '{"data":"Safety","data":null,"nlpData":"steel"}',
        '{"data":"Safety","nlpData":["steel"]}',
        '{"Data":"Safety","nlpData":"steel"}',
        '{"data":"Safety","nlpData":"steel"',
        '{"data":"Safety","nlpData":"steel"} trailing',
        '{"data":"Safety","nlpData":"steel","n":NaN}',
        "{'data':'Safety','nlpData':'steel'}",
        '[{"data":"Safety","nlpData":"steel"}]',
        "null",
        "",
        None,
    ]
    requests = add_row_ids(
        (day(-n % 4 * 60.999), payload) for n, payload in enumerate(payloads)
    )
    return requests + requests[::2] + [requests[0]] * 9


def doc_register():
    rng = random.Random(3)
    keywords_by_type = {
        "보고서": "보고서 claim",
        "도면": "도면 design",
        "RFI": "permit",
    }
    typical_rows = [
        (
            f"{i}_{keywords_by_type[doc_type]}-{rng.choice(WORDS)}(v2).pdf",
            doc_type,
            rng.choice([*keywords_by_type, doc_type]),
        )
        for i, doc_type in enumerate(rng.choices(list(keywords_by_type), k=40))
    ]
    edge_case_rows = [
        ("2021_설계-보고서(v2).pdf", "준공도서", "기타"),
        ("123", "도면", None),
        ("", "보고서", "보고서"),
        ("a\\b\u3000４２\u00a0 \t[c]`d’e·", "", ""),
        (None, "도면", "도면"),
        (None, None, None),
        ("도면 design.dwg", None, "도면"),
        ("도면_design_dwg", None, None),
        ("", None, "RFI"),
    ]
    return add_row_ids(typical_rows + edge_case_rows)


def board_cards():
    flags = ["true", "1", "1.0", "1e0", "false", "2", '"true"', '"1"', "null", "[1]"]
    amounts = [
        "2.5",
        '" .5 "',
        '"5."',
        '"+4"',
        '"1e3"',
        "true",
        '"true"',
        '"1d"',
        '"1,200"',
    ]
    amounts += [
        '"NaN"',
        "null",
        "[3]",
        "-1E2",
        '"\\t7"',
        "false",
        "12345678901234567890",
    ]
    saves = []
    for i in range(32):
        raw_fields = (
            f'"field1":{flags[i % len(flags)]},"field2":{amounts[i % len(amounts)]}'
        )
        other_fields = {
            "boardId": MAIN_BOARD,
            "category": ["Design", "Safety"][i % 2] if i else 7,
            "summary": generate_text(i, 1),
            "rating": i % 10 + 1 if i != 5 else "6",
        }
        saves.append(
            (f"card {i}", day(i * 10), f"{{{raw_fields},{json.dumps(other_fields)[1:]}")
        )
    main_board_card = f'{{"boardId":"{MAIN_BOARD}"}}'
    other_board_card = '{"boardId":"other","field2":0.1}'
    saves += [
        ("moves", day(1), main_board_card),
        ("moves", day(300), other_board_card),
        ("deleted", day(1), main_board_card),
        ("deleted", day(300), None),
        ("returns", day(1), None),
        ("returns", day(300), main_board_card),
        ("late save", day(300), main_board_card),
        ("late save", day(2), None),
        ("shrinks", day(1), '{"boardId":"other","field2":1e300}'),
        ("shrinks", day(200), other_board_card),
        ("empties a board", day(1), '{"boardId":"gone","field1":true}'),
        ("empties a board", day(2), "{}"),
        (
            "cased",
            day(1),
            '{"BoardId":"other","boardId":7,"Field1":true,"a.b 한":{"field2":3}}',
        ),
    ]
    return add_row_ids(saves)[::-1] + add_row_ids(saves)[::5]


def service_responses():
    def make_body(*records):
        return json.dumps({"context": {"value": 1}, "value": records})

    names = ["Risks", "Risks", "a-b", "Empty", "Cut", "Never", "Scalar", ""]
    catalog = "".join(f'{{"name":"{name}"}},' for name in names) + '{"name": "Spaced"}'
    first_body = make_body(
        {"Id": 1, "a": 1, "b": {"x": 1, "y": 2}},
        {"Id": 2, "a": None},
        {"Id": 3, "a": "1"},
        {"Id": 4},
        {"Id": 6, "a": 1000},
        {"Id": 7, "a": True},
    )
    second_body = make_body(
        {"b": {"y": 2, "x": 1}, "a": 1.0, "Id": 1},
        {"Id": 1, "Risk Description": "Flood weather. Crane delay."},
        {"Id": 2},
        {"Id": 3, "a": 1},
        {"Id": 5, "A": "", "Risk Description": 5, "x.y": 'say "hi",\n한글'},
        {"Id": "4", "Risk Description": "delay CRANE"},
        {"Id": 6, "a": 1000.0},
        {"Id": 7, "a": 1},
        {},
    ).replace("1000.0", "1e3")
    responses = [
        ("a", "", day(1), 200, '"name":"Old"'),
        ("a", "", day(2), 200, catalog),
        ("a", "", day(3), 500, '"name":"Error"'),
        ("a", "Risks/", day(5), 200, make_body()),
        ("a", "Risks/", day(5), 200, second_body),
        ("a", "Risks/", day(4), 200, first_body),
        ("a", "Risks/", day(1), 200, make_body({"Id": 9})),
        ("a", "Risks/", day(6), 429, "<html>Try again</html>"),
        ("a", "Empty/", day(1), 200, first_body),
        ("a", "Empty/", day(2), 200, make_body()),
        ("a", "Cut/", day(1), 200, first_body),
        ("a", "Cut/", day(2), 200, first_body[:-3]),
        ("a", "Scalar/", day(1), 200, '{"value":"[{}]"}'),
        ("a", "Unlisted/", day(1), 200, first_body),
        ("a", "/", day(1), 200, make_body({"k": 1})),
        ("../b", "", day(1), 200, '"name":"Risks" "name":"Null"'),
        (
            "../b",
            "Risks/",
            day(1),
            200,
            make_body({"Risk Description": generate_text(7)}),
        ),
        ("../b", "Null/", day(1), 200, None),
        ("c", "", day(1), 200, None),
    ]
    return add_row_ids(responses)


def write_edge_case_tables(output_dir):
    queries = [
        "crane delay",
        "DELAY  crane",
        "budget crane",
        "nothing known",
        "",
        None,
        "lonely",
    ]
    tables = {
        **make_schedule_tables(),
        "schedule_files": schedule_files(),
        "sheet_files": sheet_files(),
        "risks": risks(),
        "lexicon": lexicon(),
        "risk_queries": list(enumerate(queries, 1)),
        "score_requests": score_requests(),
        "doc_register": doc_register(),
        "board_cards": board_cards(),
        "service_responses": service_responses(),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
