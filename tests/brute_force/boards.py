import math
from collections import Counter
from datetime import datetime

from tests.brute_force import exact, group_rows, select_columns
from tests.brute_force.schedules import decimal, value_if_type
from tests.support import parse_strict_json

MAIN_BOARD = "bdVelorTakHux"
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def get_latest_card_states(saves):
    """Return each card's latest save, cleaned and keyed by ID. `document` is None if deleted."""
    cards = {}
    for save in sorted(saves, key=lambda save: save["save_id"]):
        document = parse_strict_json(save["card_json"])
        card = dict.fromkeys(["board_id", "field1", "field2"])
        if document is not None:
            amount = document.get("field2")
            amount = decimal(amount.strip(" ")) if isinstance(amount, str) else amount
            card = {
                "board_id": value_if_type(document.get("boardId"), str),
                "field1": document.get("field1") == 1,
                "field2": float(value_if_type(amount, int, float, bool) or 0),
            }
        cards[save["card_id"]] = {
            **select_columns(save, "card_id save_id"),
            **card,
            "document": document,
        }
    return cards


def get_active_cards(tables):
    return [
        card
        for card in get_latest_card_states(tables["board_cards"]).values()
        if card["document"] is not None
    ]


@exact
def board_backup(tables):
    for card in get_active_cards(tables):
        if card["board_id"] == MAIN_BOARD:
            yield select_columns(card, "card_id save_id field1 field2")


@exact
def board_backup_merge(tables):
    saves = tables["board_cards"]
    snapshot = get_latest_card_states(
        save for save in saves if save["saved_at"] < datetime(2024, 7, 1)
    )
    stored_save_ids = {
        card_id: card["save_id"]
        for card_id, card in snapshot.items()
        if card["document"] is not None
    }
    for card_id, card in get_latest_card_states(saves).items():
        if card["document"] is None:
            action = "delete" if card_id in stored_save_ids else None
        elif card_id in stored_save_ids:
            action = "keep" if stored_save_ids[card_id] == card["save_id"] else "update"
        else:
            action = "insert"
        if action:
            yield {
                **select_columns(card, "card_id save_id board_id field1 field2"),
                "merge_action": action,
            }


@exact
def board_totals_stream(tables):
    for board_id, cards in group_rows(get_active_cards(tables), "board_id").items():
        if board_id is not None:
            yield {
                "board_id": board_id,
                "card_count": len(cards),
                "flagged_count": sum(card["field1"] for card in cards),
                "amount": math.fsum(card["field2"] for card in cards),
            }


@exact
def board_field_profile(tables):
    documents = [card["document"] for card in get_active_cards(tables)]
    counts = Counter(
        (
            key,
            (
                JSON_TYPES.get(type(document[key]), "number")
                if key in document
                else "absent"
            ),
        )
        for key in set().union(*documents)
        for document in documents
    )
    for (key, json_type), count in counts.items():
        yield {"field_name": key, "json_type": json_type, "card_count": count}
