"""Byte-level BPE encoding of single words, and pre-tokenization of texts into those words."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from ganttry.llm.arrays import concat_ranges, run_start_mask, shift_values
from ganttry.llm.texts import Spans, TextBatch

# The pre-tokenization regex that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contractions and character classes in that pattern. All other characters are class 0.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


@dataclass(frozen=True)
class ByteRanks:
    """A BPE vocabulary that maps token bytes to ranks (token ids). Lower ranks are merged first."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )

    @classmethod
    def parse(cls, content: bytes) -> ByteRanks:
        """Parse a `tiktoken` rank file, where each line is a Base64-encoded token and its rank."""
        entries = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @classmethod
    def load(cls, path: str) -> ByteRanks:
        with open(path, "rb") as file:
            return cls.parse(file.read())

    def encode(self, word: bytes) -> list[int]:
        """Encode a word in O(n log n) by merging adjacent pairs in rank order, leftmost first."""
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # Linked list: the token at byte n ends at `ends[n]`; the previous starts at `prev_starts[n]`.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(word[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        merge_heap = [pair for pair in pairs if pair[0] is not None]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if not (middle := ends[start]) or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
        return [
            get_rank(word[start:end]) for start, end in enumerate(ends[:size]) if end
        ]


class PreTokeniser:
    """Vectorized pre-tokenizer that matches `SPLIT_PATTERN` over a whole batch in linear time."""

    def __init__(self) -> None:
        import tiktoken

        # Character classes vary between Unicode versions, so use tiktoken's own regex engine.
        single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
        self._matchers = {
            char_class: tiktoken.Encoding(
                "",
                pat_str=pattern,
                mergeable_ranks=single_byte_ranks,
                special_tokens={},
            )
            for char_class, pattern in _CLASS_PATTERNS.items()
        }
        self._of_byte = np.pad(self._classes(list(map(chr, range(128)))), (0, 128))

    def split(self, strings: pa.Array) -> Spans:
        """Split all texts into pre-token spans that together cover every byte."""
        texts = TextBatch(strings, after=b"")
        data, (positions, codes, characters) = texts.data, texts.wide_characters()
        char_classes = self._of_byte.take(data)
        widths = texts.widths(positions)
        char_classes[concat_ranges(positions, widths)] = np.repeat(
            self._classes(characters)[codes], widths
        )
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[texts.bounds] = True
        is_boundary = np.append(run_start_mask(char_classes), True) | is_text_start

        # Split off the last character of a whitespace run. A plain space prefixes the next token.
        is_space = char_classes == _SPACE
        after_space = np.flatnonzero(
            shift_values(is_space, 1) & ~is_space & ~is_text_start[:-1]
        )
        is_boundary[after_space] = data[after_space - 1] != ord(" ")
        last_char_starts = after_space - 1
        while (is_continuation := (data[last_char_starts] & 0xC0) == 0x80).any():
            last_char_starts -= is_continuation
        is_boundary[last_char_starts] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        remaining_bytes = (
            texts.bounds[np.searchsorted(texts.bounds, apostrophes, "right")]
            - apostrophes
        )
        for contraction in _CONTRACTIONS:
            is_match = texts.octets[apostrophes] % 256 ** len(
                contraction
            ) == int.from_bytes(contraction, "little")
            starts = apostrophes[is_match & (remaining_bytes >= len(contraction))]
            is_boundary[starts + 1], is_boundary[starts + len(contraction)] = (
                False,
                True,
            )
        return texts.cut_before(is_boundary[:-1])

    def _classes(self, characters: list[str]) -> np.ndarray:
        class_by_char = {
            character: char_class
            for char_class, matcher in self._matchers.items()
            for character in matcher.decode(
                matcher.encode_ordinary("".join(characters))
            )
        }
        return np.array(
            [class_by_char.get(character, 0) for character in characters], np.uint8
        )
