"""Build an inverted index of subsets and one-deletion neighbourhoods, and plan the cheapest lookups.

A set's ID is its digest. The `seat` column identifies a (set, band) pair: it is the set ID in the
set's own size band, or the ID plus one in the next band, where the set is a probe-only `guest`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    struct,
    when,
)

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import stage
from ganttry.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from ganttry.llm.decisions import KEY_FIELD
from ganttry.llm.tasks import Columns, map_chunks, map_partitions, slices
from ganttry.llm.universe_partition import (
    Partitioning,
    ShingleSets,
    allocate_differences,
)

_SHINGLE_BATCH_SIZE = 1 << 18

# Sets that share shingles usually share a cluster representative and are verified in bulk. Sets
# that only match on an empty subset belong to unrelated clusters and cost far more to verify.
_CROSS_CLUSTER_COST = 1_000_000

# An entry's `place` is encoded as its segment index times `_ROLES`, plus these bit flags.
_GUEST, _DELETION, _ROLES = 1, 2, 4


def find_candidate_sets(
    texts_df: DataFrame,
    distinct_sets_df: DataFrame,
    partitioning: Partitioning,
    shingle_size: int,
) -> DataFrame:
    """Return the distinct sets that have too few unique subsets to rule out a match.

    Each row has the set's `size`, the `key` of one of its documents, and flags for whether it is a
    candidate in its own band (`at_home`) and in the next band (`as_guest`).
    """

    def compute_nonempty_signatures(chunk: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(chunk["text"], shingle_size)
        rows, bands, band_offset = partitioning.seats(sets.sizes())
        subsets = partitioning.cut(sets, rows, bands)
        nonempty = subsets.segment_of[run_start_mask(subsets.segment_of)]
        set_band_ids = sets.digests()[rows] + band_offset
        counts = np.diff(nonempty.searchsorted(subsets.bounds))
        return {
            "signature": subsets.signatures[nonempty],
            "seat": set_band_ids.repeat(counts),
        }

    def compute_max_differences(batch: pa.RecordBatch) -> Columns:
        sizes = batch["size"].to_numpy()
        rows, bands, band_offset = partitioning.seats(sizes)
        return {
            "seat": batch["set"].to_numpy()[rows] + band_offset,
            "key": batch["key"].take(rows),
            "size": sizes[rows],
            "differences": partitioning.differences(sizes[rows], bands),
        }

    unique_counts_df = (
        map_chunks(
            texts_df.select("text"),
            compute_nonempty_signatures,
            "signature long, seat long",
        )
        .groupBy("signature")
        .agg(F.min("seat").alias("seat"), F.max("seat").alias("last"))
        .filter("seat = last")
        .groupBy("seat")
        .agg(count("*").alias("unshared"))
    )
    return (
        _map_set_batches(
            distinct_sets_df,
            compute_max_differences,
            f"seat long, {KEY_FIELD}, size long, differences long",
        )
        .join(unique_counts_df, "seat", "left")
        .filter("coalesce(unshared, 0) <= differences")
        .groupBy(expr("seat & ~1 AS set"), "key", "size")
        .agg(
            expr("any(seat & 1 = 0) AS at_home"), expr("any(seat & 1 = 1) AS as_guest")
        )
    )


def plan_lookups(sets_df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Plan which posting lists each candidate set is indexed in (`posted`) and probes (`looks_up`).

    The posting list of sets with a given subset is keyed by the subset's signature. The list of
    sets that have it after one deletion is keyed by the signature's bitwise complement. A set's
    cluster representative (`home`) is the most frequent minimum set ID across its subsets' lists.
    """
    schema = "signature long, set long, place int"
    entries_df = _map_set_batches(sets_df, partial(_entries, partitioning), schema)
    role = col("place") % _ROLES
    exact_count = col("wholes")
    list_stats_df = entries_df.groupBy("signature").agg(
        count_if(role == 0).alias("wholes"),
        count_if(role == _DELETION).alias("deletions"),
        F.min(when(role.isin(0, _DELETION), col("set"))).alias("first"),
        count("*").alias("entries"),
        bool_or(role == _GUEST).alias("visited"),
    )
    # Keep a posting list only if some lookup can match another set in it.
    is_matchable = when(exact_count > 0, col("entries") > 1).otherwise(
        expr("visited AND deletions > 0")
    )
    entry_struct = struct("signature", "place", "wholes", "deletions", "first")
    matchable_df = stage(list_stats_df.filter(is_matchable).drop("visited"))
    key_counts_df = matchable_df.select("signature", "entries")
    set_entries_df = (
        skew_join(
            entries_df,
            matchable_df.drop("entries"),
            ["signature"],
            key_counts=key_counts_df,
        )
        .groupBy("set")
        .agg(collect_list(entry_struct).alias("entries"))
        .join(sets_df.select("set", "size"), "set")
    )
    schema = "set long, size long, home long, posted array<long>, looks_up array<long>"
    return _map_set_batches(
        set_entries_df, partial(_allocate_lookups, partitioning), schema
    )


def _entries(partitioning: Partitioning, batch: pa.RecordBatch) -> Columns:
    """Return the subset and one-deletion signatures of each candidate (set, band) pair."""
    sets = ShingleSets.from_lists(batch["shingles"])
    rows, band_offset = np.column_stack([batch["at_home"], batch["as_guest"]]).nonzero()
    subsets = partitioning.cut(
        sets, rows, partitioning.bands(sets.sizes()[rows]) + band_offset
    )
    counts = np.diff(subsets.bounds)
    signatures = subsets.signatures
    shingle_segments = subsets.segment_of
    place_codes = _ROLES * concat_ranges(0, counts) + band_offset.repeat(counts)
    set_ids = batch["set"].to_numpy()[rows].repeat(counts)
    return {
        "signature": np.concatenate(
            [signatures, signatures[shingle_segments] - subsets.shingles]
        ),
        "set": np.concatenate([set_ids, set_ids[shingle_segments]]),
        "place": np.concatenate(
            [place_codes, place_codes[shingle_segments] + _DELETION]
        ),
    }


def _allocate_lookups(partitioning: Partitioning, batch: pa.RecordBatch) -> Columns:
    """Choose the cheapest lookups for a batch of sets. Segments without entries have zero cost."""
    set_ids = batch["set"].to_numpy()
    sizes = batch["size"].to_numpy()
    entries = batch["entries"]
    set_indices = counts_to_parent_indices(entries.value_lengths().to_numpy())
    signature, place_code, exact_counts, deletion_counts, min_set_ids = map(
        np.asarray, entries.flatten().flatten()
    )
    band_offset = place_code & _GUEST
    is_exact = (place_code & _DELETION) == 0
    # Every set gets a slot for both of its bands, and `segment` is a flat index across all slots.
    bands = (partitioning.bands(sizes)[:, None] + [0, 1]).ravel()
    slots = 2 * set_indices + band_offset
    offsets = counts_to_offsets(partitioning.segments(bands))
    segment = offsets[slots] + place_code // _ROLES

    # Number of other sets an entry matches when probing for a first and for a second difference.
    match_counts = is_exact * (exact_counts - 1 + band_offset), np.where(
        is_exact, deletion_counts, exact_counts
    )
    is_empty = signature == partitioning.empty_signatures(bands).view(np.int64)[segment]
    unit_cost = np.where(is_empty, _CROSS_CLUSTER_COST, 1)
    costs = np.array(
        [
            np.bincount(segment, counts * unit_cost, offsets[-1])
            for counts in match_counts
        ]
    )
    required_differences = partitioning.differences(sizes.repeat(2), bands) + 1
    allocation = np.zeros(offsets[-1], np.int64)
    for slot in np.unique(slots):
        slot_segments = slice(offsets[slot], offsets[slot + 1])
        allocation[slot_segments] = allocate_differences(
            *costs[:, slot_segments], required_differences[slot]
        )
    is_used = [
        (allocation[segment] > level) & (counts > 0)
        for level, counts in enumerate(match_counts)
    ]
    (lookups, levels), postings = np.column_stack(is_used).nonzero(), np.flatnonzero(
        band_offset == 0
    )

    def collect_keys_by_set(
        entry_indices: np.ndarray, is_deletion_list: np.ndarray
    ) -> pa.Array:
        list_keys = np.where(
            is_deletion_list, ~signature[entry_indices], signature[entry_indices]
        )
        return to_list_array(
            list_keys,
            set_indices[entry_indices].searchsorted(np.arange(len(batch) + 1)),
        )

    return {
        "set": set_ids,
        "size": sizes,
        "home": _mode_per_group(min_set_ids[is_exact], set_indices[is_exact], set_ids),
        "posted": collect_keys_by_set(postings, ~is_exact[postings]),
        "looks_up": collect_keys_by_set(lookups, is_exact[lookups] & (levels == 1)),
    }


def _mode_per_group(
    values: np.ndarray, group_ids: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    """Return the most frequent value in each group, breaking ties by the smallest value."""
    order = np.lexsort((values, group_ids))
    starts = np.flatnonzero(
        run_start_mask(values[order]) | run_start_mask(group_ids[order])
    )
    unique_indices = order[starts]
    counts = np.diff(starts, append=len(order))
    ranked = unique_indices[np.lexsort((-counts, group_ids[unique_indices]))]
    mode_indices = ranked[run_start_mask(group_ids[ranked])]
    modes = defaults.copy()
    modes[group_ids[mode_indices]] = values[mode_indices]
    return modes


def _map_set_batches(
    sets_df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches of sets whose total `size` is bounded."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(
                func, slices(batch, batch["size"].to_numpy(), _SHINGLE_BATCH_SIZE)
            )

    return map_partitions(sets_df, process_partition, schema)
