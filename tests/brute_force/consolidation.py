from collections import Counter

from tests.brute_force import exact
from tests.brute_force.boards import get_active_cards
from tests.brute_force.schedules import decimal, value_if_type
from tests.brute_force.services import iter_listed_tables
from tests.brute_force.sheets import sheet_records

RECORD_COLUMNS = "source origin record_key regions risk_category risk_description risk_rating".split()


def iter_source_records(tables):
    for row in sheet_records(tables):
        get_cell = dict(reversed(list(zip(row["header"], row["cells"])))).get
        source_key = (str(row["file_id"]), str(row["row_no"]))
        rating = get_cell("Risk Rating (Pre.)") or ""
        yield "sheet", *source_key, get_cell("regions"), None, get_cell(
            "Risk Description"
        ), decimal(rating)
    for key, _, records in iter_listed_tables(tables):
        for row_no, record in enumerate(key["table_name"] == "Risks" and records or []):
            texts = (
                value_if_type(record.get(name), str)
                for name in ("Category", "Risk Description")
            )
            yield "service", key["site"], str(row_no), None, *texts, None
    for card in get_active_cards(tables):
        if card["board_id"] is not None:
            texts = (
                value_if_type(card["document"].get(name), str)
                for name in ("category", "summary")
            )
            rating = value_if_type(card["document"].get("rating"), int, float)
            yield "board", card["board_id"], card["card_id"], None, *texts, rating


@exact
def consolidated_risk_register(tables):
    records = [
        dict(zip(RECORD_COLUMNS, values)) for values in iter_source_records(tables)
    ]
    counts = {**Counter(record["risk_description"] for record in records), None: None}
    return [
        {**row, "description_count": counts[row["risk_description"]]} for row in records
    ]
