"""Test the forest classifier against a brute-force reference and across execution settings."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pytest

from ganttry.jobs.document_types import audit_types
from ganttry.models import groves
from ganttry.models.groves import GroveForest, grow_groves
from ganttry.models.sparse import SparseRows
from ganttry.models.training import save_arrays
from ganttry.models.trees import (
    LEAF,
    NODE_DTYPE,
    OPEN_NODE_DTYPE,
    FeatureBinner,
    TreeBuilder,
    bootstrap_weights,
    is_out_of_bag,
    splitmix64,
)
from ganttry.operators.embedding import HashingEncoder
from tests.support import make_df, rows
from tests.test_models import predicted, training_set

SLOT_COUNTS = (6,)


@pytest.fixture(scope="module")
def examples():
    """Return features and noisy labels in which a third of the rows are duplicates.

    One feature is categorical, three are numeric and four are constant.
    """
    rng = np.random.default_rng(0)
    x = np.c_[rng.integers(-1, 6, 400), rng.normal(size=(400, 3)), np.ones((400, 4))]
    y = np.where(x[:, 0] == 2, 2, x[:, 1] > 0)
    y = np.where(rng.random(400) < 0.05, rng.integers(0, 3, 400), y).astype(float)
    return np.vstack([x, np.tile(x[0], (200, 1))]), np.append(y, [y[0]] * 200)


@pytest.fixture(scope="module")
def forest(spark, examples):
    return grow_groves(
        training_set(spark, *examples, 3, slot_counts=SLOT_COUNTS), trees=9
    )


@pytest.fixture
def sent(spark, monkeypatch):
    """Track the rows and bytes `mapInArrow` emits for shuffling, and its latest task count."""
    accumulator = spark.sparkContext.accumulator
    df_class = type(spark.range(0))
    row_count = accumulator(0)
    byte_count = accumulator(0)
    original = df_class.mapInArrow
    metrics = SimpleNamespace(rows=row_count, bytes=byte_count)

    def map_and_count(df, func, schema):
        def count_batches(batches):
            for batch in func(batches):
                row_count.add(len(batch))
                byte_count.add(batch.nbytes)
                yield batch

        metrics.tasks = df.rdd.getNumPartitions()
        return original(df, count_batches, schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_and_count)
    return metrics


def asked(spark, x):
    return make_df(spark, "id long, features array<double>", enumerate([*x, None]))


def purity(labels, weights):
    totals = np.bincount(labels, weights).astype(int).tolist()
    return Fraction(sum(total**2 for total in totals), sum(totals))


@pytest.mark.parametrize("max_depth", [None, 3])
def test_selects_best_candidate_split(examples, max_depth):
    x, labels = examples[0], examples[1].astype(int)
    binner = FeatureBinner.fit(SparseRows.of(x, SLOT_COUNTS), SLOT_COUNTS, 8)
    binned = binner.cells(x)
    all_rows = np.arange(len(x))
    encoded = np.hstack([x[:, :1] == np.arange(6), binned[:, 1:]])
    weights = np.random.default_rng(1).integers(1, 4, len(x))
    roots = np.zeros(2, NODE_DTYPE)
    path_hashes = np.array([5, 6], np.uint64)
    roots["feature"] = LEAF
    builder = TreeBuilder(binner, roots, path_hashes, max_depth)
    nodes = builder.finish(binned, labels, all_rows, all_rows % 2, weights)

    def check_subtree(node_id, row_ids, path_hash):
        node, split_scores = nodes[node_id], {}
        assert node["label"] == np.bincount(labels[row_ids], weights[row_ids]).argmax()
        state = np.array([(node_id, path_hash, 0)], OPEN_NODE_DTYPE)
        can_split = len(set(labels[row_ids])) > 1 and node["depth"] != max_depth
        while can_split and not split_scores and state["tried"] < binner.width:
            for feature in binner.candidates(state)[:, 0]:
                for threshold in range(
                    encoded[row_ids, feature].min(), encoded[row_ids, feature].max()
                ):
                    sides = (
                        row_ids[encoded[row_ids, feature] <= threshold],
                        row_ids[encoded[row_ids, feature] > threshold],
                    )
                    split_scores[feature, threshold] = sum(
                        purity(labels[s], weights[s]) for s in sides
                    )
                state["tried"] += 1
        assert bool(split_scores) == (node["feature"] != LEAF)
        if not split_scores:
            return 1
        assert split_scores[node["feature"], node["cut"]] == max(split_scores.values())
        is_right = encoded[row_ids, node["feature"]] > node["cut"]
        child_hashes = splitmix64(np.arange(2, dtype=np.uint64) + path_hash)
        return 1 + sum(
            check_subtree(node["child"] + n, row_ids[is_right == n], child_hashes[n])
            for n in (0, 1)
        )

    assert (
        sum(check_subtree(n, all_rows[n::2], path_hashes[n]) for n in (0, 1))
        == len(nodes)
        > 20
    )


@pytest.mark.parametrize("width", [1, 2, 12, 97])
def test_node_samples_features_without_replacement(width):
    binner = FeatureBinner(np.zeros((width, 1)), np.zeros(0, int))
    state = np.array([(0, 2**63 + 9, 0)], OPEN_NODE_DTYPE)
    feature_order = []
    while len(feature_order) < width:
        feature_order += binner.candidates(state)[:, 0].tolist()
        state["tried"] = len(feature_order)
    assert sorted(feature_order[:width]) == list(range(width))


@pytest.mark.parametrize("copies", [1, 3, 1_000_000])
def test_bootstrap_weights_follow_poisson_distribution(copies):
    row_seeds, tree_seeds = np.split(
        splitmix64(np.arange(1100, dtype=np.uint64)), [1000]
    )
    weights = bootstrap_weights(row_seeds, np.full(1000, copies), tree_seeds)
    assert (weights.mean(), weights.var()) == pytest.approx((copies, copies), rel=0.02)
    assert np.mean(weights == 0) == pytest.approx(np.exp(-copies), abs=0.005)
    assert np.abs(np.corrcoef(weights.T) - np.eye(100)).max() < 0.15


def test_trees_and_votes_are_independent_of_task_size_and_wave_count(
    spark, examples, forest
):
    train_set = training_set(spark, *examples, 3, partitions=5, slot_counts=SLOT_COUNTS)
    model = grow_groves(train_set, trees=9, grove_rows=100, wave_groves=20)
    assert (forest.waves, model.waves) == (1, 2)
    assert rows(model.nodes()) == rows(forest.nodes())
    query_df = asked(spark, examples[0][:400] + [0, 0.2, 0, 0.1, 0, 0, 0, 9])
    expected = rows(forest.votes(query_df), "id", "code", "votes")
    assert rows(model.votes(query_df), "id", "code", "votes") == expected
    assert (
        rows(replace(forest, grove_rows=20).votes(query_df), "id", "code", "votes")
        == expected
    )


def test_votes_are_independent_of_bundle_size(spark, examples, monkeypatch):
    train_set = training_set(spark, *examples, 3, slot_counts=SLOT_COUNTS)
    model = grow_groves(train_set, trees=30, grove_rows=400)
    query_df = asked(spark, examples[0])
    bundled_votes = rows(model.votes(query_df), "id", "code", "votes")
    monkeypatch.setattr(groves, "_GROVES_PER_BUNDLE", 1)
    assert bundled_votes == rows(model.votes(query_df), "id", "code", "votes")


def test_predicts_class_with_most_votes(spark, examples, forest):
    x, y = examples
    vote_counts = [Counter() for _ in x]
    *vote_rows, null_row = rows(forest.votes(asked(spark, x)), "id", "code", "votes")
    for row_id, code, votes in vote_rows:
        vote_counts[row_id][code] = votes
    assert {counts.total() for counts in vote_counts} == {9} and null_row == (
        len(x),
        None,
        None,
    )
    predictions = predicted(spark, forest, x)
    assert predictions.tolist() == [
        counts.most_common(1)[0][0] for counts in vote_counts
    ]
    assert np.mean(predictions == y) > 0.97


def test_loaded_forest_predicts_without_collecting_groves_to_driver(
    spark, examples, forest, output, fetched_rows
):
    forest.save(spark, output)
    predictions_df = GroveForest.load(spark, output).predict(asked(spark, examples[0]))
    assert fetched_rows == [1] and spark.read.parquet(f"{output}/groves").count() > 2
    assert rows(predictions_df) == rows(forest.predict(asked(spark, examples[0])))
    assert rows(forest.predict(asked(spark, []))) == [(0, None, None)]


@pytest.mark.parametrize("labels", [[1.0], [1.0] * 30])
def test_single_class_produces_no_splits(spark, labels):
    train_set = training_set(
        spark, np.arange(len(labels), dtype=float)[:, None], labels, 2
    )
    model = grow_groves(train_set, trees=20, grove_rows=10)
    assert predicted(spark, model, [[-5.0], [7.0]]).tolist() == [1, 1]
    assert model.nodes().count() == 20


@pytest.mark.parametrize("copies", [1, 3, 1_000_000])
def test_out_of_bag_rate_is_independent_of_duplicate_count(copies):
    row_seeds, tree_seeds = np.split(
        splitmix64(np.arange(1100, dtype=np.uint64)), [1000]
    )
    oob_mask = is_out_of_bag(row_seeds, np.full(1000, copies), tree_seeds)
    never_sampled = bootstrap_weights(row_seeds, np.full(1000, copies), tree_seeds) == 0
    assert oob_mask.mean() == pytest.approx(np.exp(-1), abs=0.005)
    assert oob_mask[never_sampled].all() and (
        copies > 1 or not oob_mask[~never_sampled].any()
    )


def test_out_of_bag_votes_exclude_trees_that_sampled_the_row(spark, output):
    # Each row is its own class, so a tree predicts that class if and only if it sampled the row.
    train_set = training_set(spark, np.arange(30.0)[:, None], np.arange(30.0), 30)
    grow_groves(train_set, trees=40, seed=7, grove_rows=30, wave_groves=20).save(
        spark, output
    )
    loaded = GroveForest.load(spark, output)
    in_bag_votes = dict(
        rows(loaded.votes(train_set.rows).filter("code = label"), "label", "votes")
    )
    oob_votes = Counter()
    for label, code, votes in rows(
        loaded.out_of_bag_votes(train_set.rows), "label", "code", "votes"
    ):
        assert code != label
        oob_votes[label] += votes
    assert loaded.waves == 2 and oob_votes == {
        label: 40 - in_bag_votes[label] for label in range(30)
    }


def test_audit_flags_mislabeled_row_and_keeps_duplicates(spark, output):
    # Synthetic document list in which document 1 is labeled with the wrong type.
    records = [(0, "site plan", "drawing")] * 20 + [
        (n, "crane bill", "bill") for n in range(2, 22)
    ]
    bad_records = [
        (1, "site plan", "bill"),
        (30, None, "bill"),
        (31, "site plan", None),
    ]
    documents_df = make_df(
        spark, "doc_no long, file_name string, doc_type string", records + bad_records
    )
    release = audit_types(spark, documents_df, HashingEncoder(16), output, trees=50)
    expected = [
        (1, "drawing", True),
        *((doc_no, doc_type, False) for doc_no, _, doc_type in records),
    ]
    assert rows(release.table("audit"), "doc_no", "voted_type", "is_suspect") == sorted(
        expected
    )
    accuracy = release.table("report").filter("row_kind = 'accuracy'").first()
    assert accuracy.f1_score == pytest.approx(40 / 41)
    empty_release = audit_types(
        spark, documents_df.limit(0), HashingEncoder(16), output
    )
    assert rows(empty_release.table("audit")) == []


def test_shuffles_rows_and_histograms_in_compact_blocks(spark, sent):
    x = np.random.default_rng(0).normal(size=(3000, 32))
    grow_groves(
        training_set(spark, x, 1.0 * (x.sum(axis=1) > 0), 2), trees=4, grove_rows=1500
    )
    in_bag_count = 4 * len(x) * (1 - np.exp(-1))
    assert sent.rows.value < in_bag_count / 20 and sent.bytes.value < 50 * in_bag_count


@pytest.mark.parametrize("slot_counts", [(), (3, 125), (70_000,)])
@pytest.mark.parametrize("count", [1, 32, 128, 300])
def test_packed_binned_features_round_trip(slot_counts, count):
    category_codes = [np.linspace(-1, size - 1, 600).round() for size in slot_counts]
    x = np.column_stack(
        [*category_codes, np.random.default_rng(0).normal(size=(600, 9))]
    )
    binner = FeatureBinner.fit(SparseRows.of(x, slot_counts), slot_counts, count)
    assert np.array_equal(
        binner.unpack(binner.pack(binner.cells(x)).tobytes()), binner.cells(x)
    )


def test_limits_row_fan_out_per_task(spark, examples, forest, sent, monkeypatch):
    monkeypatch.setattr(groves, "_WAYS_PER_TASK", 300, raising=False)
    model = grow_groves(
        training_set(spark, *examples, 3, slot_counts=SLOT_COUNTS), trees=9
    )
    distinct_count = len(np.unique(model.bins.cells(examples[0]), axis=0))
    assert sent.tasks >= 9 * distinct_count / 300 and rows(model.nodes()) == rows(
        forest.nodes()
    )
    model.votes(asked(spark, examples[0]))
    assert sent.tasks >= 9 * distinct_count / 300


def test_shuffles_query_row_once_for_many_small_groves(
    spark, examples, sent, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    train_set = training_set(spark, *examples, 3, slot_counts=SLOT_COUNTS)
    model = grow_groves(train_set, trees=16, grove_rows=400)
    query_df = asked(spark, examples[0])
    rows_before = sent.rows.value
    bundled_votes = rows(model.votes(query_df), "id", "code", "votes")
    assert sent.rows.value - rows_before <= 400
    monkeypatch.setattr(groves, "_NODES_PER_BUNDLE", 500)
    assert rows(model.votes(query_df), "id", "code", "votes") == bundled_votes
    assert sent.rows.value - rows_before > 800


def test_shuffles_training_row_once_for_many_trees(spark, sent, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    x = np.random.default_rng(0).normal(size=(2000, 32))
    for num_rows in (500, 2000):
        bytes_before = sent.bytes.value
        train_set = training_set(spark, x[:num_rows], 1.0 * (x[:, 0] > 0), 2)
        grow_groves(train_set, trees=24, grove_rows=2000)
        assert sent.bytes.value - bytes_before < 2 * 32 * num_rows


def test_splits_oversized_bundle(spark, examples, forest, monkeypatch):
    original_received = groves._received
    row_bytes = 8 + 3 * 8

    def receive_with_row_limit(binner, batches):
        task_rows, binned = original_received(binner, batches)
        if len(task_rows) > 150:
            raise MemoryError(f"A task holds {len(task_rows)} rows")
        return task_rows, binned

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(groves, "_ROW_BYTES_PER_BUNDLE", 150 * row_bytes)
    monkeypatch.setattr(groves, "_WALKED_AT_ONCE", 37)
    monkeypatch.setattr(groves, "_received", receive_with_row_limit)
    train_set = training_set(spark, *examples, 3, slot_counts=SLOT_COUNTS)
    assert rows(grow_groves(train_set, trees=9, grove_rows=70).nodes()) == rows(
        forest.nodes()
    )


def test_packed_nodes_are_compact_and_round_trip():
    rng = np.random.default_rng(0)
    all_rows = np.arange(5000)
    x = rng.normal(size=(5000, 9))
    labels = rng.integers(0, 9, 5000)
    binner = FeatureBinner.fit(SparseRows.of(x), (), 32)
    roots = np.zeros(2, NODE_DTYPE)
    roots["feature"] = LEAF
    builder = TreeBuilder(binner, roots, np.array([5, 6], np.uint64), None)
    nodes = builder.finish(
        binner.cells(x), labels, all_rows, all_rows % 2, np.ones(5000)
    )
    packed = groves._pack_nodes(3, nodes)
    assert packed.nbytes < 3 * len(nodes)
    [(grove_id, unpacked)] = groves._unpack_nodes(packed)
    assert grove_id == 3 and np.array_equal(unpacked, nodes)


def test_loads_forest_saved_in_legacy_node_list_format(spark, examples, forest, output):
    fields = ", ".join(f"{name}: int" for name in NODE_DTYPE.names)
    legacy_rows = [
        (grove_id, nodes.tolist())
        for grove_id, nodes in groves._unpack_nodes(
            spark.read.parquet(forest.path).toArrow()
        )
    ]
    legacy_df = make_df(spark, f"grove int, nodes array<struct<{fields}>>", legacy_rows)
    legacy_df.write.parquet(f"{output}/groves/wave=0")
    arrays = {"edges": forest.bins.edges, "slot_counts": forest.bins.slot_counts}
    save_arrays(spark, f"{output}/forest.npz", {**arrays, "waves": 1, "seed": 0})
    loaded = GroveForest.load(spark, output)
    query_df = asked(spark, examples[0])
    assert rows(loaded.nodes()) == rows(forest.nodes())
    assert rows(loaded.predict(query_df)) == rows(forest.predict(query_df))


def test_shuffled_query_rows_have_no_per_tree_overhead(
    spark, examples, sent, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(groves, "_COUNTED_BYTES", 10_000)
    model = grow_groves(
        training_set(spark, *examples, 3, slot_counts=SLOT_COUNTS), trees=40
    )
    bytes_before = sent.bytes.value
    votes_df = model.votes(asked(spark, examples[0])).groupBy("id").sum("votes")
    assert rows(votes_df) == [*((row_id, 40) for row_id in range(600)), (600, None)]
    assert sent.bytes.value - bytes_before < 20 * 400


def test_saved_forest_uses_few_bytes_per_node(spark, tmp_path):
    rng = np.random.default_rng(0)
    train_set = training_set(
        spark, rng.normal(size=(4000, 9)), 1.0 * rng.integers(0, 3, 4000), 3
    )
    grow_groves(train_set, trees=24).save(spark, str(tmp_path))
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 2.5 * GroveForest.load(spark, str(tmp_path)).nodes().count()


def test_vote_output_excludes_binned_features(spark, monkeypatch):
    original_vote = groves._vote
    output_bytes = spark.sparkContext.accumulator(0)

    def vote_with_metrics(*args):
        result = original_vote(*args)
        output_bytes.add(result.nbytes)
        return result

    monkeypatch.setattr(groves, "_vote", vote_with_metrics)
    x = np.random.default_rng(0).normal(size=(5000, 32))
    model = grow_groves(training_set(spark, x, 1.0 * (x[:, 0] > 0), 2), trees=8)
    votes_df = model.votes(asked(spark, x)).groupBy("id").sum("votes")
    assert rows(votes_df) == [
        *((row_id, 8) for row_id in range(len(x))),
        (len(x), None),
    ]
    assert 0 < output_bytes.value < 2 * 8 * len(x)


def test_upper_levels_reuse_cached_rows_and_shuffle_few_histograms(
    spark, sent, monkeypatch
):
    x = np.random.default_rng(0).random((3000, 4))
    train_set = training_set(spark, x, np.floor(8 * x[:, 0] ** 3), 8)
    baseline = grow_groves(train_set, trees=2)
    original_split_level = groves._split_level
    level_metrics = []

    def split_level_with_metrics(examples, upper_levels, level):
        rows_before = sent.rows.value
        result = original_split_level(examples, upper_levels, level)
        level_metrics.append(
            (
                (sent.rows.value - rows_before) / len(level),
                sent.tasks,
                examples.is_cached,
            )
        )
        return result

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    monkeypatch.setattr(groves, "_ROUTED_AT_ONCE", 500)
    monkeypatch.setattr(groves, "_split_level", split_level_with_metrics)
    assert rows(grow_groves(train_set, trees=2, grove_rows=700).nodes()) == rows(
        baseline.nodes()
    )
    histograms_per_node, task_counts, is_cached = zip(*level_metrics)
    assert max(histograms_per_node) < 8 + 6
    assert len(level_metrics) > 1 and set(task_counts) == {6} and all(is_cached)
