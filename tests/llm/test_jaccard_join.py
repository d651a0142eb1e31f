import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from ganttry.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from ganttry.llm.link_verification import intersection_sizes, find_spanning_edges
from ganttry.llm.universe_partition import (
    Partitioning,
    ShingleSets,
    allocate_differences,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import rows


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def components(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(rng):
    """Generate clusters and chains of edited texts of varied length, above and below the threshold."""

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 1)] = [
                f"new{rng.randrange(30)}"
            ] * rng.randint(0, 1)
        return words

    texts = []
    for size in (1, 3, 4, 5, 7, 8, 9, 12, 16, 20, 33, 36, 64, 68, 130, 260):
        base_words = chain_words = generate_text(size, size).split()
        for _ in range(25 if size in (68, 130) else 7):
            chain_words = apply_random_edits(chain_words, 1 + size // 50)
            texts += [
                apply_random_edits(base_words, rng.randint(0, 2 + size // 12)),
                chain_words,
            ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "percent, width, tile_weight", [(80, 5, 3000), (70, 1, 500_000)]
)
def test_groups_match_brute_force(spark, percent, width, tile_weight):
    texts = generate_near_duplicates(random.Random(percent))
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    labels = components(len(texts), edges)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), percent, width, tile_weight=tile_weight
    )
    assert rows(groups_df) == [
        (n, len(shingle_sets[n]), label, labels.count(label))
        for n, label in enumerate(labels)
    ]


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_similar_sets_share_a_band_with_sufficient_difference_budget(percent):
    partitioning = Partitioning(percent)
    sizes = np.arange(1, 150)
    small, large, overlap = (axis.ravel() for axis in np.meshgrid(sizes, sizes, sizes))
    is_similar = (
        (overlap <= small)
        & (small <= large)
        & partitioning.similar(overlap, small, large)
    )
    small = small[is_similar]
    large = large[is_similar]
    overlap = overlap[is_similar]
    band = partitioning.bands(large)
    assert np.all(
        band - partitioning.bands(small) <= partitioning.visits_next_band(small)
    )
    for size in (small, large):
        max_diffs = partitioning.differences(size, band)
        assert np.all(
            (small + large - 2 * overlap <= max_diffs)
            & (max_diffs < partitioning.segments(band))
        )


def test_allocation_is_complete_and_within_one_step_of_optimal():
    rng = np.random.default_rng(0)
    for required in range(1, 9):
        first_costs, second_costs = rng.integers(0, 20, (2, 5))

        def total_cost(counts):
            return first_costs @ (np.array(counts) > 0) + second_costs @ (
                np.array(counts) > 1
            )

        min_cost = min(
            total_cost(counts)
            for counts in product(range(3), repeat=5)
            if sum(counts) == required
        )
        allocation = allocate_differences(first_costs, second_costs, required)
        assert (
            allocation.sum() == required
            and total_cost(allocation) <= min_cost + first_costs.max()
        )
    assert allocate_differences(
        np.array([900, 0, 1]), np.array([5, 2, 50]), 3
    ).tolist() == [0, 2, 1]


def test_tiles_compute_exact_intersections_and_emit_only_spanning_edges():
    texts = generate_near_duplicates(random.Random(0))
    left, right = texts[:150], texts[150:]
    overlaps = intersection_sizes(
        *(ShingleSets.of(pa.array(side), 5) for side in (left, right))
    )
    assert overlaps.tolist() == [
        [len(a & b) for b in map(shingles, right)] for a in map(shingles, left)
    ]

    def label_components(cells):
        return components(len(texts), [(row, 150 + column) for row, column in cells])

    edges = find_spanning_edges(overlaps > 0)
    assert label_components(edges) == label_components(np.argwhere(overlaps))
    assert len(edges) == len(texts) - len(set(label_components(edges)))


def test_handles_edge_case_rows(odd_docs):
    actual = rows(
        find_near_duplicate_groups(odd_docs), "doc_id", "n_shingles", "component_id"
    )
    expected = [
        (key, len(shingles(text)), -8 if key == 9 else key)
        for key, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs, no_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = {row for row in EDGE_CASE_ROWS if row[0] != 9}
    assert sorted(rows(deduped_df, "doc_id", "text", "lang"), key=str) == sorted(
        expected, key=str
    )
    assert rows(drop_near_duplicates(no_docs)) == []


def test_large_duplicate_group_does_not_skew_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    text_expr = "if(id % 3 = 0, 'the same text', md5(string(id))) AS text"
    groups_df = find_near_duplicate_groups(
        session.range(30_000).selectExpr("id AS doc_id", text_expr)
    )
    counts_df = (
        groups_df.filter("component_size = 10000").groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4000
