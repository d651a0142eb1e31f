"""Sample distinct SentencePiece segmentations of each text for subword regularisation.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples
them without replacement. An A* search finds the top k without enumerating the rest by sampling the
noise top-down: a set of segmentations gets the maximum of its members' perturbed scores (Maddison,
Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019).
"""

from __future__ import annotations

import heapq
import math
import random
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, lit, xxhash64

from ganttry.common.sharing import WorkerCachedValue
from ganttry.functions.core import column
from ganttry.llm.arrays import counts_to_offsets, from_lists, mix64, to_list_array
from ganttry.llm.piece_lattice import Lattice, PieceVocabulary
from ganttry.llm.tasks import Columns, map_chunks, sanitize_text
from ganttry.llm.texts import TextBatch

_SAMPLE_SCHEMA = """
    sample_no int, ids array<int>, log_probability double, perturbed_score double,
    log_inclusion double, round_trip boolean"""


def sample_segmentations(
    docs: DataFrame,
    vocab: PieceVocabulary,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `num_samples` rows per input row, or fewer if its full text has fewer segmentations.

    A segmentation's probability is proportional to the product of its piece weights raised to
    `alpha`. The output columns are `doc_id`, `sample_no` (starting at 1), the token `ids`, their
    `log_probability`, `perturbed_score` and `log_inclusion`, and `round_trip`, which is true if the
    IDs decode back to the text. Weighting samples by exp(log_probability - log_inclusion) gives
    unbiased estimates of expectations.

    The noise depends only on `seed` and the row's ID, so reruns and duplicate rows give the same
    samples. A null ID is treated like any other key. Texts are prefixed with a space but are not
    normalised. A null or empty text has one segmentation, with no tokens. No other column is read,
    and empty input gives empty output.
    """
    if num_samples < 1:
        raise ValueError("Ask for at least one sample.")
    cached_vocab = WorkerCachedValue(docs.sparkSession, vocab)

    def sample_chunk(chunk: pa.RecordBatch) -> Columns:
        seeds = chunk["seed"].to_numpy().view(np.uint64)
        samples = sample_batch(
            cached_vocab.get(), chunk["text"], seeds, num_samples, alpha
        )
        return {**samples, "doc_id": chunk["doc_id"].take(samples["row"])}

    input_df = docs.select(
        column(id_col).alias("doc_id"),
        xxhash64(lit(seed), column(id_col)).alias("seed"),
        sanitize_text(text_col).alias("text"),
    )
    return map_chunks(
        input_df, sample_chunk, f"doc_id {input_df.dtypes[0][1]}, {_SAMPLE_SCHEMA}"
    )


def decode_pieces(
    df: DataFrame,
    vocab: PieceVocabulary,
    ids_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode each row's token IDs to text, stripping the leading space added during encoding.

    Null arrays, null IDs and special tokens decode to an empty string, and invalid UTF-8 becomes the
    replacement character. An out-of-vocabulary ID raises an error. `output_col` overwrites any
    existing column of the same name.
    """
    cached_vocab = WorkerCachedValue(df.sparkSession, vocab)

    def decode(id_lists: pa.Array) -> pa.Array:
        byte_strings = cached_vocab.get().spell(*from_lists(id_lists)).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in byte_strings],
            pa.string(),
        )

    decode_udf = arrow_udf(decode, "string")
    return df.withColumn(output_col, decode_udf(array_compact(column(ids_col))))


def sample_batch(
    vocab: PieceVocabulary,
    strings: pa.Array,
    seeds: np.ndarray,
    num_samples: int,
    alpha: float,
) -> Columns:
    """Sample segmentations for a batch of texts. `row` is the index of each sample's source text."""
    strings = pc.if_else(
        pc.equal(strings, ""), strings, pc.utf8_replace_slice(strings, 0, 0, " ")
    )
    lattice = Lattice(vocab, TextBatch(strings, after=b""), alpha)
    unit_offsets = lattice.units.bounds().tolist()
    searches = [
        _SegmentationSearch(lattice, *span, seed)
        for *span, seed in zip(unit_offsets, unit_offsets[1:], seeds.tolist())
    ]
    rows, sample_numbers, paths = [], [], []
    for sample_no in range(1, num_samples + 1):
        random_paths = lattice.draw(mix64(seeds + np.uint64(sample_no)))
        for row, search in enumerate(searches):
            if path := search.next_path(*random_paths):
                rows.append(row)
                sample_numbers.append(sample_no)
                paths.append(path)
    ids = lattice.piece.take(np.concatenate([path.edges for path in paths]))
    offsets = counts_to_offsets(np.array([len(path.edges) for path in paths]))
    log_probabilities = np.array([path.rests[0] for path in paths])
    thresholds = np.array([search.best_remaining() for search in searches])
    return {
        "row": rows,
        "sample_no": sample_numbers,
        "ids": to_list_array(ids, offsets),
        "log_probability": log_probabilities,
        "perturbed_score": [path.score for path in paths],
        "log_inclusion": _gumbel_log_survival(log_probabilities - thresholds[rows]),
        "round_trip": pc.equal(
            vocab.spell(ids, offsets), strings.take(rows).cast(pa.large_binary())
        ),
    }


class _Path(NamedTuple):
    """A complete segmentation. `rests[i]` is the log probability of the suffix `edges[i:]`."""

    edges: np.ndarray
    rests: np.ndarray
    score: float


class _Branch(NamedTuple):
    """The segmentations other than `path` that share its first `depth` edges, reaching `unit`.

    If `taken` is non-empty, only segmentations whose next edge is not in `taken` are included.
    """

    path: _Path | None
    depth: int
    unit: int
    taken: tuple[int, ...] = ()


class _SegmentationSearch:
    """Enumerates the segmentations of one text in descending order of perturbed score."""

    def __init__(self, lattice: Lattice, first_unit: int, end_unit: int, seed: int):
        self._lattice, self._end_unit = lattice, end_unit
        self._random = random.Random(seed)
        self._order = count()
        self._frontier = []
        self._push(self._gumbel(), _Branch(None, 0, first_unit))

    def best_remaining(self) -> float:
        """Return the perturbed score of the next segmentation."""
        return -self._frontier[0][0] if self._frontier else -math.inf

    def next_path(
        self, sampled_edges: np.ndarray, sampled_offsets: np.ndarray
    ) -> _Path | None:
        """Return the next segmentation, if any. The arguments must come from a fresh `Lattice.draw`."""
        if not self._frontier:
            return None
        neg_score, _, branch = heapq.heappop(self._frontier)
        score, parts, depth = -neg_score, [], 0
        unit = next_unit = branch.unit
        if branch.path:
            fork = branch if branch.taken else self._descend(score, branch)
            new_edges = self._turn_off(score, fork)
            parts = [fork.path.edges[: fork.depth], np.array(new_edges, np.int32)]
            depth = fork.depth + 1
            unit = fork.unit + (len(new_edges) == 1)
            next_unit = fork.unit + 1
        # The highest-scoring path in an unexplored set is simply a random sample from that set.
        parts.append(
            sampled_edges[sampled_offsets[next_unit] : sampled_offsets[self._end_unit]]
        )
        edges = np.concatenate(parts)
        suffix_log_probs = np.zeros(len(edges) + 1)
        self._lattice.log_probability.take(edges)[::-1].cumsum(
            out=suffix_log_probs[-2::-1]
        )
        path = _Path(edges, suffix_log_probs, score)
        self._push_below(
            score, _Branch(path, depth, unit), -math.expm1(suffix_log_probs[depth])
        )
        return path

    def _descend(self, score: float, branch: _Branch) -> _Branch:
        """Find the point where the branch's highest-scoring segmentation diverges from its path.

        At each edge the branch splits into segmentations that diverge there and those that diverge
        later. One part, chosen in proportion to its probability, inherits the score, and the other
        is pushed onto the frontier.
        """
        lattice, (path, depth, unit, _) = self._lattice, branch
        while True:
            edge = path.edges.item(depth)
            p_diverge_here = -math.expm1(lattice.log_probability.item(edge))
            p_diverge_later = -math.expm1(path.rests.item(depth + 1))
            fork = _Branch(path, depth, unit, (edge,))
            depth = depth + 1
            unit = unit + (lattice.target.item(edge) < lattice.first_inner)
            if (
                self._random.random()
                * (p_diverge_here + (1 - p_diverge_here) * p_diverge_later)
                < p_diverge_here
            ):
                self._push_below(score, _Branch(path, depth, unit), p_diverge_later)
                return fork
            self._push_below(score, fork, p_diverge_here)

    def _turn_off(self, score: float, fork: _Branch) -> list[int]:
        """Sample an unused edge at the fork, then continue sampling to the end of its unit."""
        lattice = self._lattice
        candidates = self._edges(lattice.source[fork.taken[0]])
        for edge in fork.taken:
            del candidates[edge]
        new_edges = [self._choose(candidates)]
        p_remaining = sum(
            math.exp(candidates[edge]) for edge in candidates if edge not in new_edges
        )
        self._push_below(
            score, fork._replace(taken=(*fork.taken, *new_edges)), p_remaining
        )
        while (node := lattice.target[new_edges[-1]]) >= lattice.first_inner:
            new_edges.append(self._choose(self._edges(node)))
        return new_edges

    def _edges(self, node: int) -> dict[int, float]:
        start, end = self._lattice.edge_bounds[node : node + 2].tolist()
        return dict(enumerate(self._lattice.log_probability[start:end].tolist(), start))

    def _choose(self, log_probabilities: dict[int, float]) -> int:
        return max(
            log_probabilities, key=lambda edge: log_probabilities[edge] + self._gumbel()
        )

    def _push_below(
        self, upper_bound: float, branch: _Branch, probability: float
    ) -> None:
        """Push a branch with a Gumbel score truncated at `upper_bound`.

        `probability` is the branch's probability conditional on its prefix.
        """
        if probability > 0:
            prefix_log_prob = branch.path.rests.item(0) - branch.path.rests.item(
                branch.depth
            )
            raw_score = prefix_log_prob + math.log(probability) + self._gumbel()
            self._push(
                min(upper_bound, raw_score)
                - math.log1p(math.exp(-abs(upper_bound - raw_score))),
                branch,
            )

    def _push(self, score: float, branch: _Branch) -> None:
        heapq.heappush(self._frontier, (-score, next(self._order), branch))

    def _gumbel(self) -> float:
        return -math.log(-math.log(self._random.random() or 0.5))


def _gumbel_log_survival(margins: np.ndarray) -> np.ndarray:
    """Return the log probability that a Gumbel variable exceeds its location minus each margin."""
    exact = np.log(-np.expm1(-np.exp(margins.clip(-40, 40))))
    return np.where(margins < -40, margins, exact)
