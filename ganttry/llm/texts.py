"""Text batches stored as a single byte array, for vectorised word splitting and hashing."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ganttry.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    factorize,
    concat_ranges,
    shift_values,
    sums,
)

# Character classes. Values >= DIGIT are word characters, and values >= LOWER are letters.
SPACE, PUNCTUATION, SYMBOL, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(8)

_CHAR_CLASS_BY_CATEGORY = {"P": PUNCTUATION, "N": DIGIT, "M": MARK, "L": LOWER}
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_BYTES = 48


def classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    if category == "Lo" and unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    ):
        return IDEOGRAPH
    return _CHAR_CLASS_BY_CATEGORY.get(category[0], SYMBOL)


_ASCII_CHAR_CLASSES = bytes(classify_char(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


def concat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and each string's offsets."""
    _, offsets_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` at `offsets` into an Arrow binary array. The inverse of `concat_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextBatch:
    """UTF-8 texts concatenated in `data`, each wrapped in the delimiters `before` and `after`.

    Text `i`, including its delimiters, is `data[bounds[i]:bounds[i + 1]]`. The default trailing
    newline prevents words and lines from crossing text boundaries.
    """

    def __init__(self, strings: pa.Array, before: bytes = b"", after: bytes = b"\n"):
        before, after, separator = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        delimited = pc.binary_join_element_wise(
            before, strings.cast(pa.large_binary()), after, separator
        )
        data, self.bounds = concat_bytes(delimited)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = padded[:-8]
        # Strided view of the eight bytes starting at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return sums(mask, self.bounds)

    def among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `characters`."""
        table = bytes(code in characters for code in range(256))
        return np.frombuffer(bytearray(self.data).translate(table), bool)

    def character_starts(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def wide_characters(self) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Dictionary-encode the non-ASCII characters as (byte positions, codes, dictionary)."""
        positions = np.flatnonzero(self.data >= 0xC0)
        packed_chars = self.octets[positions] & _LOW_BYTE_MASKS[self.widths(positions)]
        codes, first_indices = factorize(packed_chars)
        characters = packed_chars[first_indices].tobytes().replace(b"\0", b"").decode()
        return positions, codes, list(characters)

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CHAR_CLASSES), np.uint8
        )
        positions, codes, characters = self.wide_characters()
        widths = self.widths(positions)
        non_ascii_classes = np.array(
            [classify_char(character) for character in characters], np.uint8
        )
        char_classes[concat_ranges(positions, widths)] = np.repeat(
            non_ascii_classes[codes], widths
        )
        return char_classes

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude each text's end."""
        boundaries = np.flatnonzero(mask != shift_values(mask, 1))
        return Spans(self, boundaries[::2].copy(), boundaries[1::2] - boundaries[::2])

    def cut_before(self, mask: np.ndarray) -> Spans:
        """Split the data into spans at the start of each text and each byte selected by `mask`."""
        mask = np.append(mask, True)
        mask[self.bounds] = True
        boundaries = np.flatnonzero(mask)
        return Spans(self, boundaries[:-1], np.diff(boundaries))

    def words(self) -> Spans:
        return self.runs(self.in_words())

    def lines(self) -> Spans:
        """Return the non-empty lines."""
        return self.runs(self.data != 0x0A)

    def widths(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte length of the non-ASCII character starting at each position."""
        lead_bytes = self.data[positions]
        return 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a `TextBatch`, ordered by position."""

    texts: TextBatch
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray) -> Spans:
        return Spans(self.texts, self.starts[index], self.lengths[index])

    def bounds(self) -> np.ndarray:
        """Return offsets such that the spans of text `i` are `bounds[i]:bounds[i + 1]`."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def strings(self) -> pa.LargeStringArray:
        data = self.texts.data[concat_ranges(self.starts, self.lengths)]
        return split_bytes(data, counts_to_offsets(self.lengths)).view(
            pa.large_string()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each span's bytes."""
        octets = self.texts.octets
        starts = self.starts
        lengths = self.lengths
        first_block = octets[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_block + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
            remaining = lengths[pending] - offset
            block = octets[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] + block)
            pending = pending[remaining > 8]
        data = memoryview(self.texts.data)
        long_spans = zip(starts[pending].tolist(), lengths[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(data[start : start + size])
            for start, size in long_spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes
