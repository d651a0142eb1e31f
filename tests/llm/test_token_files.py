import io
import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ganttry.llm import vocabularies
from ganttry.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack,
    unpack,
)
from ganttry.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from ganttry.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import rows

WORD_BPE_FILE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aB.,' \n\t1é東Σ▁",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "\xa0",
    "\x85",
    "\x1c",
    "é",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@cache
def vocabulary(name):
    return Vocabulary(resolve_tokenizer_path(name))


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_texts(vocab, texts):
    ids, offsets = vocab.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_matches_little_endian_integer_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 150)
    packed = pack(ids, bits)
    assert len(packed) == 192 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    )
    assert np.array_equal(unpack(packed, bits)[:150], ids)


def test_bit_width_is_minimal_and_enforced():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 32_768, 32_769)] == [
        1,
        1,
        2,
        15,
        15,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_random_access_reads_only_required_blocks():
    ids, sink = np.arange(1000), io.BytesIO()
    writer = ShardWriter(sink, bits=10, block_ids=128)
    writer.append(pa.array([5, None]), ids[:300], np.array([100, 200]))
    writer.append(pa.array([7]), ids[300:], np.array([700]))
    assert writer.finish() == (3, 1000)
    # Deliberately corrupt the first block.
    sink.getbuffer()[3] ^= 1
    reader = ShardReader(sink)
    assert reader.doc_ids.to_pylist() == [5, None, 7]
    for start, stop in [(128, 128), (128, 256), (300, 1000), (999, 1000), (1000, 1000)]:
        assert np.array_equal(reader.read(start, stop), ids[start:stop])
    with pytest.raises(ValueError, match="Block 0"):
        reader.read(127, 130)
    with pytest.raises(IndexError):
        reader.read(990, 1001)
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(io.BytesIO(sink.getvalue()[:-1]))


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    expected = library(name).encode_batch(texts, add_special_tokens=False)
    assert vocabulary(name).splits_at_words
    assert encode_texts(vocabulary(name), texts) == [
        encoding.ids for encoding in expected
    ]


def test_tiktoken_and_sentencepiece_match_reference_tokenizers():
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS[:12]] + [
        "It's  here.\n\n  And, there..."
    ]
    expected = library("byte_bpe_50k.json").encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(vocabulary("byte_bpe_50k.tiktoken"), texts) == [
        encoding.ids for encoding in expected
    ]
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    space_prefixed = [text and f" {text}" for text in texts]
    assert vocabulary("piece_bpe_32k.model").splits_at_words
    assert encode_texts(
        vocabulary("piece_bpe_32k.model"), space_prefixed
    ) == model.encode(texts)


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_no_character_merges_across_split_boundaries(name):
    # CJK ideographs share one character class, as do Hangul syllables, so a sample of each is enough.
    named_chars = (
        (chr(code), unicodedata.name(chr(code), ""))
        for code in range(sys.maxunicode + 1)
    )
    characters = [
        char
        for char, char_name in named_chars
        if char_name and not char_name.startswith(("CJK U", "HANGUL SY"))
    ]
    texts = [
        f"{char}.{char},{char} a"
        for char in [*map(chr, range(160)), *characters, *"東한"]
    ]
    texts = ["".join(texts[start : start + 100]) for start in range(0, len(texts), 100)]
    texts.append("SANAYİ, TİCARET")
    expected = library(name).encode_batch_fast(texts, add_special_tokens=False)
    assert encode_texts(vocabulary(name), texts) == [
        encoding.ids for encoding in expected
    ]


def test_very_long_word_matches_reference_tokenizer():
    text = "thequickbrownfox-1" * 33_334
    assert encode_texts(vocabulary("byte_bpe_50k.tiktoken"), [text]) == [
        library("byte_bpe_50k.json").encode(text).ids
    ]


def test_tiktoken_handles_very_long_run_of_spaces():
    assert (
        len(
            encode_texts(vocabulary("byte_bpe_50k.tiktoken"), [" " * 1_200_000 + "a"])[
                0
            ]
        )
        == 1_200_000
    )


def test_tokenizer_with_cross_word_merges_encodes_full_texts(tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "own.json")
    )
    assert encode_texts(Vocabulary(str(tmp_path / "own.json")), ["s s", ""]) == [
        [2, 0],
        [],
    ]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_WORDS", 10)
    for text in (generate_text(1), generate_text(2), generate_text(1)):
        assert encode_texts(vocabulary(WORD_BPE_FILE), [text]) == [
            library(WORD_BPE_FILE).encode(text).ids
        ]


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, output):
    write_token_files(
        odd_docs, output, vocabulary(WORD_BPE_FILE), end_id=1, shards=4, block_ids=64
    )
    stored = rows(read_token_files(spark, output), "start", "doc_id", "n_tokens", "ids")
    expected = [
        (doc_id, [*library(WORD_BPE_FILE).encode(text or "").ids, 1])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted((str(doc_id), ids) for _, doc_id, _, ids in stored) == sorted(
        (str(doc_id), ids) for doc_id, ids in expected
    )
    assert [row[1] for row in stored] == [
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        7,
        9,
        10,
        11,
        None,
        None,
    ]
    assert [row[0] for row in stored] == [
        0,
        *np.cumsum([row[2] for row in stored])[:-1],
    ]
    all_tokens = [token for row in stored for token in row[3]]
    chunks = rows(read_token_range(spark, output, 100, 5000))
    assert [token for _, ids in chunks for token in ids] == all_tokens[100:5000]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output, vocabulary(WORD_BPE_FILE), end_id=1)


def test_empty_corpus_round_trips(spark, no_docs, output):
    write_token_files(no_docs, output, vocabulary(WORD_BPE_FILE), end_id=1)
    assert rows(read_token_files(spark, output)) == []
