"""A lattice of all SentencePiece segmentations of a batch of texts, with their probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ganttry.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    factorize,
    counts_to_parent_indices,
    shift_values,
)
from ganttry.llm.texts import Spans, TextBatch, concat_bytes, split_bytes

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

_RANDOM_BITS = 32


@dataclass(frozen=True)
class PieceVocabulary:
    """A vocabulary with byte fallback. `spellings` and `log_weights` are indexed by token ID.

    `steps[n]` is the trie transition into node `n + 1`, encoded as `256 * parent + byte`.
    `joins` is a mask of the byte pairs that can be adjacent within a piece or a UTF-8 character.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray
    is_character: np.ndarray
    joins: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are only ranks, so they are
        converted to probabilities using Zipf's law.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_normal = np.array(
            [not any(check(n) for check in special_checks) for n in ids]
        )
        piece_texts = [
            model.id_to_piece(n).replace(SPACE_MARK, " ") * int(is_normal[n])
            for n in ids
        ]
        weights = np.array([model.get_score(n) for n in ids])
        if np.array_equal(weights, np.rint(weights)):
            weights = -np.log(np.clip(-weights, 0, len(model)) + 10)
            weights -= np.log(np.exp(weights[is_normal]).sum())
        return cls.of(
            piece_texts,
            np.where(is_normal, weights, weights[is_normal].min()),
            byte_ids,
        )

    @classmethod
    def of(
        cls, piece_texts: list[str], log_weights: np.ndarray, byte_ids: np.ndarray
    ) -> PieceVocabulary:
        """Build a vocabulary from each token's text, which is empty for special and byte tokens."""
        piece_bytes = [piece.encode() for piece in piece_texts]
        transitions = {}
        terminals = {}
        can_join = np.zeros((256, 256), bool)
        can_join[:, 0x80:0xC0] = True
        for token_id, encoded in enumerate(piece_bytes):
            node = 0
            for byte in encoded:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminals[node] = token_id
            can_join[list(encoded[:-1]), list(encoded[1:])] = True
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[list(terminals)] = list(terminals.values())
        for byte, token_id in enumerate(byte_ids):
            piece_bytes[token_id] = bytes([byte])
        return cls(
            pa.array(piece_bytes, pa.large_binary()),
            log_weights,
            byte_ids,
            pd.Index(list(transitions), np.int64),
            piece_at,
            np.array([len(piece) == 1 for piece in piece_texts]),
            can_join.ravel(),
        )

    def spell(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Decode each sequence of token IDs to bytes, including the leading space."""
        data, byte_offsets = concat_bytes(self.spellings.take(ids))
        return split_bytes(data, byte_offsets[id_offsets])


class Lattice:
    """The segmentations of a batch of texts. A path's weight is the product of its piece weights.

    Texts are split into `units`, usually words, at boundaries that no piece can span. Identical
    units share nodes, and `entries` holds each unit's start node. Nodes are ordered by distance from
    the end of their unit, and those below `first_inner` are terminal. `edge_bounds[n:n + 2]` gives
    the range of node `n`'s edges, sorted longest first. An edge's `log_probability` is conditional
    on reaching its source node, which makes it an exact heuristic for A* search.
    """

    def __init__(self, vocab: PieceVocabulary, texts: TextBatch, alpha: float):
        byte_pairs = shift_values(texts.data, 1).astype(np.uint16) << 8 | texts.data
        self.units = texts.cut_before(~vocab.joins.take(byte_pairs))
        codes, first_indices = factorize(self.units.hashes())
        order = np.argsort(-self.units.lengths[first_indices], kind="stable")
        unique_units = self.units[first_indices[order]]
        level_sizes = np.cumsum(np.bincount(unique_units.lengths, minlength=1)[::-1])[
            ::-1
        ]
        level_offsets = counts_to_offsets(level_sizes)
        self.first_inner = len(unique_units)
        start_nodes = np.empty(len(order), np.int64)
        start_nodes[order] = level_offsets[unique_units.lengths] + np.arange(len(order))
        self.entries = start_nodes[codes]

        remaining = counts_to_parent_indices(level_sizes)
        unit = np.arange(len(remaining)) - level_offsets[remaining]
        self._find_edges(
            vocab,
            Spans(
                texts,
                (unique_units.starts + unique_units.lengths)[unit] - remaining,
                remaining,
            ),
        )
        self.source = counts_to_parent_indices(np.diff(self.edge_bounds))
        self.target = (
            level_offsets[remaining[self.source] - self.length] + unit[self.source]
        )
        self._weigh(alpha * vocab.log_weights[self.piece], level_offsets)

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through every unit, returning the edges in text order and per-unit offsets.

        The random value at each byte depends only on the text's seed and the position in that text.
        """
        texts = self.units.texts
        sampled_edges = np.full(len(texts.data), -1, np.int32)
        base_seeds = seeds - texts.bounds[:-1].view(np.uint64) * GOLDEN_RATIO_64
        unit_seeds = np.repeat(base_seeds, np.diff(self.units.bounds()))
        node, position = self.entries, self.units.starts
        while len(node):
            draws = (
                mix64(unit_seeds + position.view(np.uint64) * GOLDEN_RATIO_64)
                >> _RANDOM_BITS
            ).astype(np.uint32)
            edge = self.edge_bounds.take(node)
            over_limit = np.flatnonzero(draws > self._limit.take(edge))
            while len(over_limit):
                edge[over_limit] += 1
                over_limit = over_limit[
                    draws[over_limit] > self._limit[edge[over_limit]]
                ]
            sampled_edges[position] = edge
            node = self.target.take(edge)
            active = np.flatnonzero(node >= self.first_inner)
            node = node[active]
            position = position[active] + self.length[edge[active]]
            unit_seeds = unit_seeds[active]
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        is_unit_start = np.zeros(len(sampled_edges), bool)
        is_unit_start[self.units.starts] = True
        return sampled_edges[piece_starts], np.append(
            np.flatnonzero(is_unit_start[piece_starts]), len(piece_starts)
        )

    def _find_edges(self, vocab: PieceVocabulary, suffixes: Spans) -> None:
        """Traverse the trie from all nodes at once. `suffixes` holds each node's remaining bytes."""
        data, matches = suffixes.texts.data, []
        active = np.arange(self.first_inner, len(suffixes))
        state = np.zeros(len(active), np.int64)
        needs_fallback = suffixes.lengths > 0
        while len(active):
            next_bytes = data[suffixes.starts[active] + len(matches)]
            state = vocab.steps.get_indexer(state * 256 + next_bytes) + 1
            in_trie = np.flatnonzero(state)
            active, state = active[in_trie], state[in_trie]
            piece = vocab.piece_at[state]
            complete = np.flatnonzero(piece >= 0)
            nodes, piece = active[complete], piece[complete]
            matches.append((nodes, piece, len(matches) + 1))
            needs_fallback[nodes[vocab.is_character[piece]]] = False
            unfinished = np.flatnonzero(suffixes.lengths[active] > len(matches))
            active = active[unfinished]
            state = state[unfinished]
        nodes = np.flatnonzero(needs_fallback)
        matches = [
            *matches[::-1],
            (nodes, vocab.byte_ids[data[suffixes.starts[nodes]]], 1),
        ]
        self.edge_bounds = counts_to_offsets(
            np.bincount(
                np.concatenate([match[0] for match in matches]), minlength=len(suffixes)
            )
        )
        self.piece, self.length = np.empty((2, self.edge_bounds[-1]), np.int32)
        next_slot = self.edge_bounds[:-1].copy()
        for nodes, piece, length in matches:
            edges = next_slot[nodes]
            self.piece[edges], self.length[edges], next_slot[nodes] = (
                piece,
                length,
                edges + 1,
            )

    def _weigh(self, log_weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Sum the path weights from each node in a backward pass and normalise its outgoing edges."""
        edge_counts = np.diff(self.edge_bounds)
        log_totals = np.zeros(level_offsets[-1])
        self.log_probability = log_weights
        for start, end in zip(level_offsets[1:].tolist(), level_offsets[2:].tolist()):
            edges = slice(self.edge_bounds[start], self.edge_bounds[end])
            edge_starts = self.edge_bounds[start:end] - edges.start
            scores = log_weights[edges] + log_totals[self.target[edges]]
            max_scores = np.maximum.reduceat(scores, edge_starts)
            scores -= max_scores.repeat(edge_counts[start:end])
            log_norm = np.log(np.add.reduceat(np.exp(scores), edge_starts))
            log_totals[start:end] = max_scores + log_norm
            self.log_probability[edges] = scores - log_norm.repeat(
                edge_counts[start:end]
            )
        # Integer sums are exact, so the sampling thresholds do not depend on the rest of the batch.
        cumulative = counts_to_offsets(
            (np.exp(self.log_probability) * (2**_RANDOM_BITS - 1)).astype(np.int64)
        )
        node_base = cumulative[self.edge_bounds[:-1]].repeat(edge_counts)
        self._limit = (cumulative[1:] - node_base).astype(np.uint32)
        self._limit[self.edge_bounds[self.first_inner + 1 :] - 1] = 2**_RANDOM_BITS - 1
