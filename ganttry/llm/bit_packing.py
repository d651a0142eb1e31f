"""A shard file format that bit-packs token ids at the minimum width for their vocabulary.

All numbers are little-endian. A shard file contains, in order:

    blocks          packed token ids, least significant bit first; padded to a multiple of 64 ids
    block offsets   int64 per block, plus an end offset: byte offset of the block in the file
    block CRCs      uint32 per block
    document ids    int64 per document
    validity mask   one byte per document: 0 if its id is null
    bounds          int64 per document, plus an end offset: token offset of the document in the file
    footer          block count, document count, ids per block (int64), bits per id (int32), b"PKID"
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from ganttry.llm.arrays import counts_to_offsets

MAGIC = b"PKID"
BLOCK_IDS = 1 << 14

# A group of this many ids is aligned to 64-bit words at any bit width.
_PACK_GROUP_SIZE = 64
_FOOTER_FORMAT = "<qqqi4s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent `vocabulary_size` distinct ids."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack `token_ids` into `bits` bits each, zero-padded to a multiple of 64 ids."""
    if len(token_ids) and (token_ids.min() < 0 or int(token_ids.max()) >> bits):
        raise ValueError(f"An id does not fit in {bits} bits.")
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % _PACK_GROUP_SIZE))
        .reshape(-1, _PACK_GROUP_SIZE)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the token ids written by `pack`, including any padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    lanes = np.empty((_PACK_GROUP_SIZE, words.shape[1]), "<u4")
    for lane_index in range(_PACK_GROUP_SIZE):
        word_index, shift = divmod(lane_index * bits, 64)
        lane = words[word_index] >> shift
        if shift + bits > 64:
            lane |= words[word_index + 1] << (64 - shift)
        lanes[lane_index] = lane & ((1 << bits) - 1)
    return lanes.T.ravel()


class ShardWriter:
    """Streaming writer for one shard file. Buffers only the index and a partial block of ids."""

    def __init__(self, sink: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        if block_ids <= 0 or block_ids % _PACK_GROUP_SIZE or not 1 <= bits <= 32:
            raise ValueError(
                f"Blocks hold a multiple of {_PACK_GROUP_SIZE} ids of 1 to 32 bits."
            )
        self._sink = sink
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.zeros(0, np.int32)
        self._sizes, self._crcs = [], []
        self._doc_ids = []
        self._counts = [np.zeros(0, np.int64)]

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        # Concatenating copies the document ids, which would otherwise pin their batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._counts.append(token_counts)
        buffered = np.concatenate([self._waiting, token_ids])
        flush_size = len(buffered) - len(buffered) % self._block_ids
        self._write_blocks(buffered[:flush_size])
        self._waiting = buffered[flush_size:]

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the index, and return the document and token counts."""
        self._write_blocks(self._waiting)
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        doc_offsets = counts_to_offsets(np.concatenate(self._counts))
        for values, dtype in (
            (counts_to_offsets(np.array(self._sizes, np.int64)), "<i8"),
            (self._crcs, "<u4"),
            (doc_ids.fill_null(0).to_numpy(), "<i8"),
            (doc_ids.is_valid().to_numpy(), "u1"),
            (doc_offsets, "<i8"),
        ):
            self._sink.write(np.asarray(values, dtype).tobytes())
        footer_fields = len(self._crcs), len(doc_ids), self._block_ids, self._bits
        self._sink.write(struct.pack(_FOOTER_FORMAT, *footer_fields, MAGIC))
        return len(doc_ids), int(doc_offsets[-1])

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        packed = pack(token_ids, self._bits)
        block_bytes = self._block_ids * self._bits // 8
        for start in range(0, len(packed), block_bytes):
            block = packed[start : start + block_bytes]
            self._sizes.append(len(block))
            self._crcs.append(zlib.crc32(block))
        self._sink.write(packed)


class ShardReader:
    """Random-access reader for one shard file. Document `i` is `read(bounds[i], bounds[i + 1])`."""

    def __init__(self, source: BinaryIO):
        self._source = source
        position = source.seek(0, 2) - _FOOTER_BYTES
        if position < 0 or not (
            footer := self._bytes(position, _FOOTER_BYTES)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete file of packed ids.")
        num_blocks, num_docs, self.block_ids, self.bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )

        def read_previous_array(dtype: str, count: int) -> np.ndarray:
            nonlocal position
            size = np.dtype(dtype).itemsize * count
            position -= size
            return np.frombuffer(self._bytes(position, size), dtype)

        self.bounds = read_previous_array("<i8", num_docs + 1)
        has_id = read_previous_array("?", num_docs)
        self.doc_ids = pa.array(read_previous_array("<i8", num_docs), mask=~has_id)
        self._crcs = read_previous_array("<u4", num_blocks)
        self._offsets = read_previous_array("<i8", num_blocks + 1)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"This file has no ids from {start} to {stop}.")
        start_block = start // self.block_ids
        end_block = -(-stop // self.block_ids)
        offsets = (
            self._offsets[start_block : end_block + 1] - self._offsets[start_block]
        )
        packed = self._bytes(self._offsets[start_block], offsets[-1])
        for block_index, (byte_start, byte_end) in enumerate(
            zip(offsets, offsets[1:]), start_block
        ):
            if zlib.crc32(packed[byte_start:byte_end]) != self._crcs[block_index]:
                raise ValueError(f"Block {block_index} is damaged.")
        return unpack(packed, self.bits)[start - start_block * self.block_ids :][
            : stop - start
        ]

    def _bytes(self, offset: int, size: int) -> bytes:
        self._source.seek(int(offset))
        return self._source.read(int(size))
