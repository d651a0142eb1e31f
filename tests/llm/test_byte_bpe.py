"""Test byte-level BPE against `tiktoken`. All texts are synthetic."""

import sys
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ganttry.common.workspace import temporary_setting
from ganttry.llm.byte_bpe import decode_ids, encode_texts, encode_words
from ganttry.llm.byte_ranks import SPLIT_PATTERN, ByteRanks, PreTokeniser
from ganttry.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows

TEXT_FRAGMENTS = [
    *"'  \n\t\r\x1c\x85\xa0　stmdlrevS7²é東😀.-́\0",
    "'ll",
    "'re",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
)
ALL_UNICODE_CHARACTERS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
]


@cache
def ranks():
    return ByteRanks.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@cache
def library():
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks().ranks, special_tokens={}
    )


def pre_tokenise(texts):
    return PreTokeniser().split(pa.array(texts, pa.string())).strings().to_pylist()


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
def test_pre_tokeniser_matches_split_pattern(texts):
    assert pre_tokenise(texts) == [
        word for t in texts for word in regex.findall(SPLIT_PATTERN, t)
    ]


def test_character_classes_match_tiktoken():
    # "'s" is a single token only when it follows a letter, a number or whitespace.
    text = "".join(f"{character}'s" for character in ALL_UNICODE_CHARACTERS[:0x40000])
    contraction_id = library().encode_single_token("'s")
    assert pre_tokenise([text]).count("'s") == library().encode_ordinary(text).count(
        contraction_id
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("aabehinstü東", min_size=1, max_size=150)
    | st.text("=-.!", min_size=1, max_size=150)
)
def test_word_encoding_matches_tiktoken(word):
    assert ranks().encode(word.encode()) == library().encode_ordinary(word)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        ByteRanks({b"a": 0})


def test_each_distinct_word_is_encoded_once(spark):
    docs = documents(spark, ["to be or not to be", " to be", None] * 50).repartition(4)
    encoded = encode_words(docs, ranks(), common_words=2)
    counts = {b" be": 150, b" not": 50, b" or": 50, b" to": 100, b"to": 50}
    ids = [ranks().ranks[word].to_bytes(4, "little") for word in counts]
    assert rows(encoded.words) == list(zip(counts, counts.values(), ids))
    assert rows(encoded.common, "word") == [(b" be",), (b" to",)]


@pytest.mark.parametrize(
    "plan", [{"waves": 1}, {"waves": 2, "common_words": 5, "section_bytes": 600}]
)
def test_edge_case_rows_round_trip_and_match_tiktoken(spark, odd_docs, plan):
    extra_rows = [
        (20, "It's <|endoftext|>,  isn't it?\n\n"),
        (21, "ab" * 30_000),
        (22, " the" * 50_000),
    ]
    docs = odd_docs.union(with_conflicting_columns(documents(spark, extra_rows)))
    encoded = encode_texts(docs, ranks(), **plan)
    actual = rows(decode_ids(encoded.selectExpr("*", "ids AS copy"), ranks()))
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows]
    expected = [
        (doc_id, library().encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decoding_preserves_rows_without_shuffle(spark):
    text = generate_text(1)
    id_lists = [
        library().encode_ordinary(text),
        [],
        None,
        [64, None],
        [64, 99_999],
        [127],
        [127],
    ]
    encoded = make_df(
        spark, "id int, ids array<long>, decoded int", enumerate(id_lists)
    ).coalesce(1)
    decoded = decode_ids(
        encoded.selectExpr("*", "'own' AS row", "map(1, 2) AS bytes"), ranks()
    )
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        actual = rows(decoded, "id", "decoded", "row")
    expected_bytes = [text.encode(), b"", None, None, None, b"\xc3", b"\xc3"]
    assert actual == [
        (row_id, value, "own") for row_id, value in enumerate(expected_bytes)
    ]
    assert "BroadcastHashJoin" in get_physical_plan(
        decoded
    ) and "hashpartitioning" not in get_physical_plan(decoded)


def test_handles_empty_tables_and_empty_texts(spark, no_docs):
    assert rows(decode_ids(encode_texts(no_docs, ranks(), waves=1), ranks())) == []
    assert rows(encode_texts(documents(spark, ["", None]), ranks(), waves=1)) == [
        (0, []),
        (1, []),
    ]
