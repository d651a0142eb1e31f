"""Exact search of a register's sentences for a table of queries.

A task scores a batch of sentences against a block of queries with one matrix product and keeps only
the batch's matches, so its output does not grow with sentences times queries. A single block goes
to the tasks with their code. More queries than that meet the sentences in tiles.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, expr, lit, when
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ganttry.common.ranking import top_n_per_group
from ganttry.common.scaling import collect_if_small
from ganttry.common.workspace import checkpoint
from ganttry.functions.text import piece_count
from ganttry.functions.vectors import from_matrix, is_nonzero, to_matrix, normalize_rows
from ganttry.operators.embedding import TextEncoder
from ganttry.operators.tiles import cogroup_by_cell

QUERIES_PER_BLOCK = 512
SCORE_DECIMALS = 9

# By the 'dot' metric, a sentence with this many space-separated pieces is not encoded and gets
# this score.
MAX_SENTENCE_PIECES = 77
OVERLONG_SCORE = -999.0

# From a batch of encoded sentences and a block of queries to the columns of a result, if any.
Comparison = Callable[[pa.Table, pa.Table], list | None]


def top_k_columns(
    costs: np.ndarray, count: int, owners: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, cost) of each row's `count` cheapest finite columns with distinct `owners`.

    The first column wins a tie. `costs` is overwritten.
    """
    rows, picks = np.arange(len(costs)), []
    share_owners = owners is not None and len(np.unique(owners)) < len(owners)
    for remaining in reversed(range(count)):
        columns = costs.argmin(axis=1)
        cheapest = costs[rows, columns]
        found = np.isfinite(cheapest)
        picks.append((rows[found], columns[found], cheapest[found]))
        if remaining:
            taken = (
                owners == owners[columns][:, None] if share_owners else (rows, columns)
            )
            costs[taken] = np.inf
    return tuple(np.concatenate(part) for part in zip(*picks))


def cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One minus the cosine, to nine decimals, for all pairs of rows. NaN for a zero row."""
    distances = normalize_rows(left) @ -normalize_rows(right).T
    distances += 1
    return np.abs(distances.round(SCORE_DECIMALS, out=distances), out=distances)


def factorize(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Numbers that are equal exactly where `values` are."""
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32)


class SentenceSearch:
    """Compares sentences, as from `split_sentences`, with a table of (query_id, query_text).

    By the 'cosine' metric the measure is `distance`, and texts with a zero vector match nothing.
    By 'dot' it is `score`, the plain dot product; only positive scores match, and overlong
    sentences are not encoded. Queries without text are ignored.
    """

    def __init__(
        self,
        queries: DataFrame,
        encoder: TextEncoder,
        metric: str = "cosine",
        queries_per_block: int = QUERIES_PER_BLOCK,
    ):
        if metric not in ("cosine", "dot"):
            raise ValueError(f"Unknown metric {metric!r}; use 'cosine' or 'dot'")
        self.encoder = encoder
        self.by_cosine = metric == "cosine"
        self.measure = "distance" if self.by_cosine else "score"
        self.queries_per_block = queries_per_block
        vectors = encoder.encode(
            queries.where("query_text IS NOT NULL"), "query_text", "vector"
        )
        vectors = vectors.selectExpr("query_id", "explode(array(vector)) AS vector")
        self.queries = (
            vectors.where(is_nonzero("vector")) if self.by_cosine else vectors
        )

    def best(
        self, sentences: DataFrame, id_col: str, count: int = 1, by: Sequence[str] = ()
    ) -> DataFrame:
        """For each query and group of `by`, the best sentences of `count` different texts.

        Adds query_id, the measure and `place`. Ties go to the lowest id, then the lowest sent_no.
        """
        group = [*by, "query_id"]
        order = [
            asc("distance") if self.by_cosine else desc("score"),
            id_col,
            "sent_no",
        ]
        matches = self.shortlist(sentences, id_col, count, by).drop("compared")
        if count > 1:
            matches = top_n_per_group(matches, [*group, id_col], order, 1).drop("place")
        return top_n_per_group(matches, group, order, count)

    def shortlist(
        self, sentences: DataFrame, id_col: str, count: int = 1, by: Sequence[str] = ()
    ) -> DataFrame:
        """The `best` matches of each batch, with the number of sentences `compared` in it."""
        by_cosine = self.by_cosine

        def choose(batch: pa.Table, block: pa.Table) -> list | None:
            batch = batch.filter(batch["vector"].is_valid())
            return (
                _top_k_in_batch(batch, block, by_cosine, id_col, count, by)
                if batch
                else None
            )

        return self._compare(
            sentences, choose, self._matches(sentences).add("compared", "long")
        )

    def scores(self, sentences: DataFrame, limit: float | None = None) -> DataFrame:
        """One row per sentence and query, with query_id and the measure added.

        With a `limit`, only distances up to it or scores from it on ever leave the tasks.
        """
        by_cosine = self.by_cosine

        def listed(batch: pa.Table, block: pa.Table) -> list:
            scores = _pairwise_scores(batch, block, by_cosine)
            if limit is None:
                rows, columns = np.indices(scores.shape).reshape(2, -1)
            else:
                rows, columns = np.nonzero(
                    scores <= limit if by_cosine else scores >= limit
                )
            chosen = batch.drop_columns("vector").take(rows)
            values = pa.array(scores[rows, columns], from_pandas=True)
            return [*chosen.columns, block["query_id"].take(columns), values]

        compared = self._compare(sentences, listed, self._matches(sentences))
        return compared.select("query_id", *sentences.columns, self.measure)

    def score_lists(self, sentences: DataFrame, id_col: str) -> DataFrame:
        """One row per text and query, with its sentences' `distances` or `scores` in order."""
        by_cosine = self.by_cosine

        def per_sentence(batch: pa.Table, block: pa.Table) -> list:
            asked = pa.ListArray.from_arrays(
                [0, len(block)], block["query_id"].combine_chunks()
            )
            scores = from_matrix(_pairwise_scores(batch, block, by_cosine))
            return [
                batch[id_col],
                batch["sent_no"],
                asked.take(np.zeros(len(batch), int)),
                scores,
            ]

        schema = StructType([*sentences.select(id_col, "sent_no").schema])
        schema.add("query_ids", ArrayType(self.queries.schema["query_id"].dataType))
        schema.add("scores", ArrayType(DoubleType()))
        return (
            self._compare(sentences, per_sentence, schema)
            .groupBy(id_col, "query_ids")
            .agg(
                expr(
                    "sort_array(collect_list(struct(sent_no, scores))).scores AS scores"
                )
            )
            .selectExpr("*", "posexplode(query_ids) AS (query_no, query_id)")
            .selectExpr(
                "query_id",
                id_col,
                f"transform(scores, one -> one[query_no]) AS {self.measure}s",
            )
        )

    @cached_property
    def _only_block(self) -> pa.Table | None:
        return collect_if_small(self.queries, self.queries_per_block)

    def _matches(self, sentences: DataFrame) -> StructType:
        schema = StructType([*sentences.schema, self.queries.schema["query_id"]])
        return schema.add(self.measure, "double")

    def _compare(
        self, sentences: DataFrame, compare: Comparison, schema: StructType
    ) -> DataFrame:
        """Apply `compare` so that every sentence meets every query once."""
        text = col("sentence")
        names = [*sentences.columns, "vector"]
        if not self.by_cosine:
            text = when(piece_count(text) < MAX_SENTENCE_PIECES, text)
        encoded = self.encoder.encode(sentences, text, "vector").select(*names)

        def per_tile(block: pa.Table, batch: pa.Table) -> pa.Table | None:
            columns = compare(batch.select(names), block) if batch and block else None
            return columns and pa.table(columns, names=schema.names)

        if (only_block := self._only_block) is None:
            sides = (
                checkpoint(side.withColumn("cell", lit(0)))
                for side in (self.queries, encoded)
            )
            return cogroup_by_cell(
                *sides, per_tile, schema, True, self.queries_per_block
            )

        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if result := per_tile(only_block, pa.table(batch)):
                    yield from result.to_batches()

        return encoded.mapInArrow(per_batch, schema)


def _pairwise_scores(batch: pa.Table, block: pa.Table, by_cosine: bool) -> np.ndarray:
    """The measure of each sentence for each query."""
    scores = np.full((len(batch), len(block)), OVERLONG_SCORE)
    present = batch["vector"].is_valid().to_numpy()
    if present.any():
        matrix = to_matrix(batch["vector"].drop_null())
        queries = to_matrix(block["vector"])
        scores[present] = (
            cosine_distances(matrix, queries) if by_cosine else matrix @ queries.T
        )
    return scores


def _top_k_in_batch(
    batch: pa.Table,
    block: pa.Table,
    by_cosine: bool,
    id_col: str,
    count: int,
    by: Sequence[str],
) -> list[pa.Array]:
    """The columns of the chosen sentences, then query_id, the measure and `compared`."""
    batch = batch.sort_by([(name, "ascending") for name in (*by, id_col, "sent_no")])
    queries = to_matrix(block["vector"])
    sentences = to_matrix(batch["vector"])
    if by_cosine:
        costs = cosine_distances(queries, sentences)
        costs[np.isnan(costs)] = np.inf
    else:
        costs = -(queries @ sentences.T).round(SCORE_DECIMALS)
        costs[costs >= 0] = np.inf
    owners, picks = factorize(batch[id_col]), []
    group_starts = (np.flatnonzero(np.diff(factorize(batch[name]))) + 1 for name in by)
    for start, end in pairwise(sorted({0, batch.num_rows}.union(*group_starts))):
        compared = np.isfinite(costs[:, start:end]).sum(axis=1)
        rows, columns, cost = top_k_columns(
            costs[:, start:end], count, owners[start:end]
        )
        picks.append(
            (rows, columns + start, cost if by_cosine else -cost, compared[rows])
        )
    rows, columns, values, compared = (np.concatenate(part) for part in zip(*picks))
    chosen = batch.drop_columns("vector").take(columns)
    return [
        *chosen.columns,
        block["query_id"].combine_chunks().take(rows),
        values,
        compared,
    ]
