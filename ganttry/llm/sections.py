"""Explode sequences into items with positions, and reassemble them after a join.

One row per word or token occurrence would be many times larger than the text. Instead, each
*section* of a few megabytes is exploded into one row per distinct `item`, with its positions
delta-encoded in `gaps`, plus one `outline` row holding the sequence lengths and other columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ganttry.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    run_start_mask,
    sums,
)
from ganttry.llm.tasks import Columns
from ganttry.llm.texts import concat_bytes, split_bytes


def section_schema(item_type: str) -> str:
    return f"section long, item {item_type}, gaps binary, outline binary"


def explode(
    section_id: int, items: pa.Array, lengths: np.ndarray, rows: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield a section's item rows and outline row. `lengths` is the item count of each input row."""
    encoded = items.dictionary_encode("encode")
    codes = encoded.indices.to_numpy().astype(np.int64)
    num_distinct = len(encoded.dictionary)
    positions = np.sort(codes << 32 | np.arange(len(codes))).astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    offsets = counts_to_offsets(np.bincount(codes))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    yield {
        "section": np.full(num_distinct, section_id),
        "item": encoded.dictionary,
        "gaps": split_bytes(gaps, 4 * offsets),
        "outline": pa.nulls(num_distinct),
    }
    outline = pa.record_batch([lengths, *rows.columns], ["", *rows.column_names])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, outline.schema) as writer:
        writer.write(outline)
    serialized = sink.getvalue().to_pybytes()
    yield {
        "section": [section_id],
        "item": [None],
        "gaps": [None],
        "outline": [serialized],
    }


def reassemble_sections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], pa.Array]]:
    """Yield each section's original columns and each row's `value`s concatenated in position order.

    A section's rows must be contiguous. The result is null for a row if any item's value is null.
    """
    for _, parts in groupby(
        _split_batches_by_section(batches), lambda part: part["section"][0]
    ):
        section = pa.concat_batches(list(parts))
        outline = pa.ipc.open_stream(section["outline"].drop_null()[0].as_buffer())
        lengths, *columns = outline.read_next_batch().columns
        items = section.filter(section["outline"].is_null())
        gaps, offsets = concat_bytes(items["gaps"])
        prefix_sums = counts_to_offsets(gaps.view(np.int32))
        item_indices = counts_to_parent_indices(np.diff(offsets) // 4)
        item_by_position = np.empty_like(item_indices)
        item_by_position[prefix_sums[1:] - prefix_sums[offsets // 4][item_indices]] = (
            item_indices
        )

        values = items["value"].take(item_by_position)
        row_offsets = counts_to_offsets(lengths.to_numpy())
        data, value_offsets = concat_bytes(values.fill_null(b""))
        is_complete = sums(np.asarray(values.is_null()), row_offsets) == 0
        yield columns, pc.if_else(
            is_complete, split_bytes(data, value_offsets[row_offsets]), None
        )


def _split_batches_by_section(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["section"].to_numpy())).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )
