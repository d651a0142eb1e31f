"""Wrappers for public tokenizers that cache token ids to encode each distinct word once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from ganttry.llm.arrays import counts_to_offsets, factorize, concat_ranges, shift_values
from ganttry.llm.byte_ranks import SPLIT_PATTERN, ByteRanks, PreTokeniser
from ganttry.llm.texts import SPACE, Spans, TextBatch

FOLDER_VARIABLE = "TOKENIZER_DIR"
CACHED_WORDS = 1_500_000

# The `tiktoken` regex engine overflows its stack on a million spaces. Words longer than this limit
# fall back to `byte_ranks`, which produces the same ids.
_LONGEST_LIBRARY_WORD = 100_000

_WORDS_PER_CALL = 2000
_LETTERS = ascii_letters.encode()
_BROKEN = "\N{REPLACEMENT CHARACTER}"
_PROBE = (
    "It's one of the  U.S. ports, e.g. New York.\n  Été, 3.5 km (ok)... 東京, ΟΔΟΣ. "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words: word `i` is `distinct[codes[i]]`, with `distinct` sorted by `hashes`."""

    distinct: Spans
    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, whole: bool = False) -> WordBatch:
        """Split before each run of spaces, and before a full stop or comma after an ASCII letter.

        Other letters may end in a combining mark after normalisation, which would be grouped with
        the punctuation.
        """
        batch = TextBatch(texts, after=b"")
        prev_kinds = shift_values(batch.kinds(), 1)
        data = batch.data
        split_mask = (data == ord(" ")) & (prev_kinds != SPACE)
        split_mask |= ((data == ord(".")) | (data == ord(","))) & shift_values(
            batch.among(_LETTERS), 1
        )
        spans = batch.cut_before(split_mask & (not whole))
        hashes = spans.hashes()
        codes, first_indices = factorize(hashes)
        order = np.argsort(hashes[first_indices])
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return cls(
            spans[first_indices[order]],
            hashes[first_indices[order]],
            ranks[codes],
            spans.bounds(),
        )


@dataclass(frozen=True)
class _TokenizerBackend:
    """A loaded tokenizer. `is_fallback` flags the token ids that represent a partial character."""

    encode: Callable[[list[str]], Sequence[Sequence[int]]]
    is_fallback: np.ndarray


class Vocabulary:
    """A tokenizer loaded from a `tokenizers` (.json), `tiktoken` or SentencePiece (.model) file.

    The file contents are serialised with this object, so executors do not need access to the file.
    No special tokens or leading space are added. If the tokenizer merges across word boundaries,
    texts are encoded without being split into words.
    """

    def __init__(self, path: str):
        self.name = Path(path).stem
        loaders = {
            ".json": _load_tokenizers_json,
            ".tiktoken": _load_tiktoken,
            ".model": _load_sentencepiece,
        }
        if Path(path).suffix not in loaders:
            raise ValueError(
                f"{path} is none of these kinds of file: {', '.join(loaders)}"
            )
        self._load = loaders[Path(path).suffix]
        self._content = Path(path).read_bytes()
        self._library, self._cache = None, None
        ids, _ = self._encode_words(WordBatch.cut(pa.array([_PROBE])))
        self.splits_at_words = ids.tolist() == list(self._loaded().encode([_PROBE])[0])

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_library": None, "_cache": None}

    def __len__(self) -> int:
        return len(self.is_fallback)

    @property
    def is_fallback(self) -> np.ndarray:
        """Mask of byte-fallback token ids, used when no token covers a whole character."""
        return self._loaded().is_fallback

    def encode(
        self, texts: pa.Array, words: WordBatch | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. `words` can be reused across vocabularies."""
        if words is None or not self.splits_at_words:
            words = WordBatch.cut(texts, whole=not self.splits_at_words)
        return self._encode_words(words)

    def _loaded(self) -> _TokenizerBackend:
        if self._library is None:
            self._library = self._load(self._content)
        return self._library

    def _encode_words(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        if self._cache is None or self._cache.is_full():
            self._cache = _TokenIdCache()
        cache, encode = self._cache, self._loaded().encode
        positions, is_cached = cache.find(words.hashes)
        starts = cache.starts[positions]
        if len(misses := np.flatnonzero(~is_cached)):
            uncached_words = (
                words.distinct[misses].strings().to_numpy(zero_copy_only=False).tolist()
            )
            batch_starts = range(0, len(uncached_words), _WORDS_PER_CALL)
            encoded_batches = (
                encode(uncached_words[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            )
            starts[misses] = np.concatenate(
                [cache.store(id_lists) for id_lists in encoded_batches]
            )
            cache.index(positions[misses], words.hashes[misses], starts[misses])
        counts = cache.values[starts][words.codes]
        ids = cache.values[concat_ranges(starts[words.codes] + 1, counts)]
        return ids, counts_to_offsets(counts)[words.bounds]


class _TokenIdCache:
    """Cache of token ids keyed by word hash. `values` stores each word's ids as a length-prefixed list."""

    def __init__(self) -> None:
        # The last entry is a sentinel that keeps every binary search result in bounds.
        self.hashes = np.array([2**64 - 1], np.uint64)
        self.starts = np.zeros(1, np.int32)
        self.values = np.zeros(1 << 16, np.int32)
        self._used = 1

    def is_full(self) -> bool:
        return len(self.hashes) > CACHED_WORDS or self._used > 8 * CACHED_WORDS

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's position or insertion point, and whether it is cached."""
        positions = np.searchsorted(self.hashes, hashes)
        return positions, self.hashes[positions] == hashes

    def store(self, id_lists: Sequence[Sequence[int]]) -> np.ndarray:
        """Append lists of token ids and return their start offsets."""
        counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        offsets = self._used + counts_to_offsets(counts + 1)
        starts, self._used = offsets[:-1], offsets[-1]
        if self._used > len(self.values):
            self.values = np.pad(
                self.values, (0, self._used * 3 // 2 - len(self.values))
            )
        self.values[starts] = counts
        self.values[concat_ranges(starts + 1, counts)] = np.fromiter(
            chain.from_iterable(id_lists), np.int32
        )
        return starts

    def index(self, places: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> None:
        self.hashes, self.starts = (
            np.insert(self.hashes, places, hashes),
            np.insert(self.starts, places, starts),
        )


def _load_tokenizers_json(content: bytes) -> _TokenizerBackend:
    # Disable tokenizer parallelism by default, as Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, decoders

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    decoder = tokenizer.decoder or decoders.ByteLevel()
    decoded_tokens = (
        decoder.decode([tokenizer.id_to_token(token_id) or ""])
        for token_id in range(vocab_size)
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _TokenizerBackend(
        encode, np.array([_BROKEN in token for token in decoded_tokens])
    )


def _load_tiktoken(content: bytes) -> _TokenizerBackend:
    import tiktoken

    bpe = ByteRanks.parse(content)
    pre_tokenizer = PreTokeniser()
    ranks = bpe.ranks
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(encoding.n_vocab, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = _BROKEN in token.decode(errors="replace")

    def encode(word: str) -> list[int]:
        if len(word) <= _LONGEST_LIBRARY_WORD:
            return encoding.encode_ordinary(word)
        pre_tokens = pre_tokenizer.split(pa.array([word])).strings().to_pylist()
        return [
            token_id
            for pre_token in pre_tokens
            for token_id in bpe.encode(pre_token.encode())
        ]

    return _TokenizerBackend(lambda words: list(map(encode, words)), is_fallback)


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    import sentencepiece

    # Append `normalizer_spec.add_dummy_prefix = false`; protobuf keeps the last value of a field.
    no_dummy_prefix = b"\x1a\x02\x18\x00"
    model = sentencepiece.SentencePieceProcessor(model_proto=content + no_dummy_prefix)
    is_fallback = np.array(
        [model.is_byte(i) or model.is_unknown(i) for i in range(len(model))]
    )
    # These models encode tabs and line breaks as byte tokens, which says nothing about a text, so
    # don't count them as fallbacks.
    whitespace_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in b"\t\n\r"]
    is_fallback[
        [token_id for token_id in whitespace_ids if model.is_byte(token_id)]
    ] = False
    return _TokenizerBackend(
        lambda texts: model.encode(texts, num_threads=1), is_fallback
    )
