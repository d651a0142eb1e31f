import random
import re
from itertools import groupby, product

import pyarrow as pa
import pytest

from ganttry.common.workspace import stage
from ganttry.llm.decontamination import (
    LITERAL,
    NAME,
    NUMBER,
    NUMBER_WORDS,
    SENTENCE_STARTERS,
    UNIT,
    MEASUREMENT_UNITS,
    TemplateMatcher,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, rows

# All questions are synthetic and the people in them are fictional.
QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to school and {b} walks {y} {u} more than {a} does. If {b} then lends "
    "{a} a bicycle for {z} days, how far does {b} walk in those {z} days?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(a="Tom", b="Mia", x=3, y=2, z=5, u="miles")
SHORT_QUESTION = "Why is the sky so blue?"
NUMERIC_QUESTION = "17 4 96 23 8 41 5 62 70 13 28 35 next"
FRUIT_TEMPLATE = (
    "{} bought {} apples and {} bought {} pears. How many fruits do they have?"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, generate_text("item", 60, "bb")),
]
BENCHMARK_ITEMS += [
    (5, "Who painted Mona Lisa?"),
    (6, FRUIT_TEMPLATE.format("Tom", 3, "Mia", 5)),
]
ANN_VARIANT = QUESTION_TEMPLATE.format(a="Ann", b="Bob", x=7, y=8, z=9, u="km")
DI_VARIANT = QUESTION_TEMPLATE.format(a="Di", b="Ed", x=7, y=8, z=9, u="km")

CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "capitals": (ORIGINAL_QUESTION.upper().replace(" ", " \n"), 1, False),
    "new values": (
        QUESTION_TEMPLATE.format(
            a="Émile", b="Ravi", x="1,250.5", y=8, z="nine", u="km"
        ),
        1,
        True,
    ),
    "one person twice": (
        QUESTION_TEMPLATE.format(a="Bo", b="Bo", x=7, y=8, z=9, u="km")[:58],
        None,
        False,
    ),
    "mixed-up slots": (
        "Ann walks 7 km to school and Bob walks 8 hours more than Cy does. If Di then lends "
        "Ed a bicycle for 9 days, how far does Flo walk in those 4 weeks?",
        None,
        False,
    ),
    "short item": (SHORT_QUESTION.lower(), 2, False),
    "same numbers": (NUMERIC_QUESTION, 3, False),
    "other numbers": ("1 2 3 4 5 6 7 8 9 10 11 12 next", None, False),
    "long excerpt": (" ".join(BENCHMARK_ITEMS[3][1].upper().split()[20:36]), 4, False),
    "short excerpt": (" ".join(BENCHMARK_ITEMS[3][1].split()[20:30]), None, False),
    "tiny item": ("who painted MONA LISA", 5, False),
    "tiny item with another name": ("Who painted Blue Boy?", None, False),
    "other people after an inserted word": (
        f"{ANN_VARIANT.split('. ')[0]}. well, {DI_VARIANT.split('. ')[1]}",
        None,
        False,
    ),
    "the same people after an inserted word": (
        ANN_VARIANT.replace(". ", ". well. "),
        1,
        True,
    ),
    "two different copies": (f"{ANN_VARIANT} {DI_VARIANT}", 1, True),
    "numbers of several words": (
        FRUIT_TEMPLATE.format("Al", "twenty-five", "Jo", "2 million"),
        6,
        True,
    ),
    "names of several words": (
        FRUIT_TEMPLATE.format("Mary Ann", 4, "Jean-Luc Roy", 6),
        6,
        True,
    ),
    "names that are also words": (FRUIT_TEMPLATE.format("Will", 4, "An", 6), 6, True),
}


def items(spark, item_rows):
    return make_df(spark, "item_id long, text string", item_rows)


@pytest.fixture(scope="module")
def verdicts(spark):
    docs = documents(
        spark,
        [
            f"{generate_text(1)} {text} {generate_text(2)}"
            for text, _, _ in CASES.values()
        ],
    )
    flagged = flag_contaminated(
        docs, find_contamination(docs, items(spark, BENCHMARK_ITEMS))
    )
    return dict(
        zip(
            CASES, rows(flagged, "doc_id", "contaminated", "item_id", "reparameterised")
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_distinguishes_contamination_from_similar_text(verdicts, case):
    _, item_id, reparameterised = CASES[case]
    assert verdicts[case][1:] == (item_id is not None, item_id, reparameterised)


def test_detects_reparameterised_questions_with_many_slots(spark):
    # These questions are also synthetic. No window of the second contains four literal tokens.
    questions = [
        (1, "Tom has 3 kg, Mia has 5 kg and Ana has 7 kg. How much in all?"),
        (2, "Tom owes Mia 3 euros, Mia owes Ana 5 euros, Ana owes Tom 7 euros net"),
    ]
    texts = [
        "Raj has 4 lb, Zoe has 6 lb and Kim has 9 lb. How much in all?",
        "Raj owes Zoe 4 yen, Zoe owes Kim 6 yen, Kim owes Raj 9 yen net",
        "Raj has 4 lb, Raj has 6 km and Raj has 9 hours. How much in all?",
        "Raj has 4 lb, Zoe has 6 lb",
        "Raj owes Zoe 4 yen, Bo owes Kim 6 yen, Cy owes Di 9 yen net",
    ]
    docs = documents(
        spark,
        [f"{generate_text(1)} {text} {generate_text(2)}" for text in texts] + texts,
    )
    matches = find_contamination(docs.coalesce(1), items(spark, questions))
    assert rows(matches, "key.id", "item_id", "matched_tokens", "coverage") == [
        (0, 1, 17, 1.0),
        (1, 2, 16, 1.0),
        (5, 1, 17, 1.0),
        (6, 2, 16, 1.0),
    ]


def test_classifies_token_types():
    texts = pa.array(
        ["The USA paid Zoë $1,200.50 for two kg, 5km; a mile 7", "km 東京"]
    )
    (_, _, types, _, offsets), _ = TemplateMatcher().views(texts)
    assert offsets.tolist() == [0, 13, 16]
    slots = {
        position: token_type
        for position, token_type in enumerate(types)
        if token_type != LITERAL
    }
    assert slots == {
        3: NAME,
        4: NUMBER,
        6: NUMBER,
        7: UNIT,
        8: NUMBER,
        9: UNIT,
        12: NUMBER,
    }


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    last_line = generate_text(4499, 40)
    edge_case_items = [
        (None, generate_text("no id")),
        (1, None),
        (2, ""),
        (4, last_line),
        (3, last_line),
    ]
    matches = stage(
        find_contamination(
            odd_docs,
            items(spark, edge_case_items + [(5, generate_text("repeated"))] * 2),
        )
    )
    flagged = flag_contaminated(odd_docs, matches).filter("contaminated")
    assert rows(flagged, "doc_id", "n_items", "item_id", "coverage", "key") == [
        (None, 1, None, 1.0, "key"),
        (7, 1, 5, 1.0, "key"),
        (7, 1, 5, 1.0, "key"),
        (10, 2, 3, 1.0, "key"),
    ]
    clean_docs = drop_contaminated(odd_docs, matches)
    assert (
        clean_docs.columns == odd_docs.columns
        and clean_docs.count() == len(EDGE_CASE_ROWS) - 4
    )


def test_long_repetitive_text_does_not_explode_matches(spark):
    repetitive_text = "Tom ran 5 km and then he ran some more " * 3000
    matches = find_contamination(
        documents(spark, [repetitive_text]), items(spark, [(1, repetitive_text)])
    )
    assert rows(matches, "matched_tokens", "coverage") == [(30_000, 1.0)]


def test_handles_empty_tables(spark, no_docs):
    assert (
        rows(
            flag_contaminated(
                no_docs, find_contamination(no_docs, items(spark, BENCHMARK_ITEMS))
            )
        )
        == []
    )
    assert (
        rows(
            find_contamination(documents(spark, [ORIGINAL_QUESTION]), items(spark, []))
        )
        == []
    )


def test_shared_instruction_alone_is_not_contamination(spark):
    item_rows = [
        (n, f"Answer {generate_text('instruction', 30)} {generate_text(n, 6, 'bb')}")
        for n in range(300)
    ]
    texts = [
        f"Answer {generate_text('instruction', 30)} {generate_text(n, 40, 'cc')}"
        for n in range(300)
    ]
    matches = find_contamination(
        documents(spark, [*texts, item_rows[7][1]]), items(spark, item_rows)
    )
    assert rows(matches, "key.id", "item_id", "coverage") == [(300, 7, 1.0)]


def test_detects_template_shared_by_many_items(spark):
    item_rows = [
        (n, FRUIT_TEMPLATE.format("Tom", n, "Mia", 100 + n)) for n in range(20)
    ]
    matches = find_contamination(
        documents(spark, [FRUIT_TEMPLATE.format("Al", 77, "Jo", 78)]),
        items(spark, item_rows),
    )
    assert rows(matches, "item_id", "coverage") == [(n, 1.0) for n in range(20)]


def extract_units(text):
    """Return (symbol, value, token positions) for each literal word and slot in an ASCII text."""
    units = []
    for position, (separator, word) in enumerate(
        re.findall(r"(\W*)(\d+|[A-Za-z]+)", text)
    ):
        previous = units[-1] if units else [None]
        value = word.lower()
        is_adjacent = separator in (" ", "-")
        symbol = value
        if word.isdigit() or value in NUMBER_WORDS:
            symbol = NUMBER
        elif previous[0] == NUMBER and value.removesuffix("s") in MEASUREMENT_UNITS:
            symbol = UNIT
        elif (
            word.istitle()
            and not word.isupper()
            and (value not in SENTENCE_STARTERS or separator in (" ", ", "))
        ):
            symbol = NAME
        can_merge = (
            is_adjacent and symbol == previous[0] != value and not word.isdigit()
        )
        if can_merge and previous[1].split()[-1] not in SENTENCE_STARTERS:
            units[-1] = symbol, f"{previous[1]} {value}", [*previous[2], position]
        else:
            units.append((symbol, value, [position]))
    return units


def find_matching_spans(item_units, doc_units):
    """Yield maximal spans of aligned units with equal symbols that are at least one window long."""
    for offset in range(-len(item_units), len(doc_units)):
        aligned = [
            (unit, doc_units[i + offset])
            for i, unit in enumerate(item_units)
            if 0 <= i + offset < len(doc_units)
        ]
        for is_match, span in groupby(aligned, lambda pair: pair[0][0] == pair[1][0]):
            if is_match and len(span := list(span)) >= min(8, len(item_units)):
                yield span


def matched_tokens(item_text, doc_text):
    def covered_positions(pairs):
        return {position for item_unit, _ in pairs for position in item_unit[2]}

    def has_consistent_slots(pairs):
        slots = {
            (old[0], old[1], new[1], old[2][0])
            for old, new in pairs
            if old[0] != old[1]
        }
        name_pairs = {slot[1:3] for slot in slots if slot[0] == NAME}
        conflicts = len({slot[1:3] for slot in slots}) - len(
            {slot[1] for slot in slots}
        )
        one_to_one = all(len(set(side)) == len(name_pairs) for side in zip(*name_pairs))
        return one_to_one and conflicts <= 0.15 * len({slot[3] for slot in slots})

    token_lists = [
        re.findall(r"\d+|[a-z]+", text.lower()) for text in (item_text, doc_text)
    ]
    literal_units = (
        [(token, token, [i]) for i, token in enumerate(tokens)]
        for tokens in token_lists
    )
    verbatim = covered_positions(sum(find_matching_spans(*literal_units), []))
    spans = find_matching_spans(extract_units(item_text), extract_units(doc_text))
    spans = [
        span
        for span in spans
        if sum(unit[0] == unit[1] for unit, _ in span) >= 4
        and has_consistent_slots(span)
    ]
    matched = verbatim | covered_positions(sum(spans, []))
    if not has_consistent_slots(sum(spans, [])):
        single_span_match = verbatim | max(map(covered_positions, spans), key=len)
        matched = (
            single_span_match
            if len(single_span_match) >= 0.8 * len(token_lists[0])
            else verbatim
        )
    return len(matched) if len(matched) >= min(13, 0.8 * len(token_lists[0])) else 0


def test_matches_reference_template_matcher(spark):
    rng = random.Random(0)
    names = ["Tom", "Mia", "Mary Ann", "Ravi", "Jo"]
    numbers = ["3", "40", "nine", "thirty-two"]
    parts = [
        "{a}",
        "{b}",
        "{x} {u}",
        "{y}",
        "end. If",
        *generate_text("parts", 9).split(),
    ]
    templates = [
        " ".join(
            f"{rng.choice(parts)} w{tag}{letter}"
            for letter in "abcdefghijklmnop"[:size]
        )
        for tag, size in zip("qrstuvwxyz", [3, 4, 5, 6, 8, 10, 12, 14, 16, 16])
    ]

    def fill_template(template):
        (a, b), (x, y) = rng.choices(names, k=2), rng.choices(numbers, k=2)
        return template.format(a=a, b=b, x=x, y=y, u=rng.choice(["km", "hours"]))

    def make_variant(template):
        words = template.split(" ")
        split_at = rng.randrange(len(words))
        halves = (" ".join(words[:split_at]), " ".join(words[split_at:]))
        separator = rng.choice([" ", " um "])
        return rng.choice(
            [
                fill_template(separator.join(halves)),
                separator.join(map(fill_template, halves)),
            ]
        )

    item_rows = list(enumerate(map(fill_template, templates)))
    texts = [
        f"{generate_text(n, 5)}. {make_variant(templates[n % 10])} {generate_text(-n, 5)}"
        for n in range(200)
    ]
    pairs = product(enumerate(texts), item_rows)
    expected = [
        (doc_id, item_id, matched_tokens(item_text, text))
        for (doc_id, text), (item_id, item_text) in pairs
    ]
    expected = [row for row in expected if row[2]]
    matches = find_contamination(documents(spark, texts), items(spark, item_rows))
    assert rows(matches, "key.id", "item_id", "matched_tokens") == expected
    assert 50 < len(expected) < 180
