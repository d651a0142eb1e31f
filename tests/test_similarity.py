import sys
from types import SimpleNamespace

import numpy as np
import pytest
import regex

from ganttry.jobs import risk_search
from ganttry.models import pretrained
from ganttry.operators import vector_index
from ganttry.operators.embedding import (
    HashingEncoder,
    LexiconEncoder,
    PretrainedEncoder,
)
from ganttry.operators.similarity import SentenceSearch
from ganttry.operators.vector_index import VectorIndex, nearest_neighbours
from ganttry.sources.tables import load
from tests.brute_force import Tables, similarity
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    get_physical_plan,
    rows,
    write_files,
)


@pytest.fixture(scope="module")
def compass(spark):
    vectors = {"slant": [3, 4], "east": [1, 0], "far": [2, 0], "west": [-1, 0]}
    return LexiconEncoder(
        make_df(spark, "word string, embedding array<float>", vectors.items())
    )


def make_clustered_vectors(count, seed):
    centres = np.random.default_rng(0).normal(size=(40, 16))
    rng = np.random.default_rng(seed)
    points = centres[rng.integers(40, size=count)] + 0.5 * rng.normal(size=(count, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_finds_similar_risks_in_csv_register(spark, compass, tmp_path):
    csv_text = "Risk Description\nSlant.\nUnknown. East!\nfar\nwest"
    register_path = write_files(tmp_path, {"register.csv": csv_text})

    def find_best_matches(metric, query):
        args = (
            spark,
            register_path,
            "Risk Description",
            [query, "nothing"],
            compass,
            metric,
        )
        return rows(risk_search.find_similar_risks(*args))

    assert find_best_matches("cosine", "EAST") == [(0, 1, 1, 1, "East!", 0)]
    assert find_best_matches("dot", "east") == [(0, 1, 0, 0, "Slant.", 3)]


def test_dot_metric_flags_overlong_sentences_and_requires_positive_score(
    spark, compass
):
    sentence_rows = [(1, 0, " ".join(["west"] * 76)), (1, 1, " ".join(["east"] * 77))]
    sentences_df = make_df(
        spark, "id long, sent_no int, sentence string", sentence_rows
    )
    search = SentenceSearch(
        make_df(spark, "risk_queries", [(5, "east")]), compass, "dot"
    )
    scores_df = search.scores(sentences_df)
    assert rows(scores_df, "query_id", "sent_no", "score") == [(5, 0, -1), (5, 1, -999)]
    assert rows(search.best(sentences_df, "id")) == []


def test_score_limit_is_applied_in_tasks_with_single_embedding_pass(spark, compass):
    sentences_df = make_df(
        spark, "id long, sent_no int, sentence string", [(1, 0, "far"), (2, 0, "west")]
    )
    search = SentenceSearch(make_df(spark, "risk_queries", [(5, "east")]), compass)
    matches_df = search.scores(sentences_df, limit=0.15)
    assert get_physical_plan(matches_df).count(
        "ArrowEvalPython"
    ) == 1 and "Filter" not in get_physical_plan(matches_df)
    assert rows(matches_df) == [(5, 1, 0, "far", 0)]


def test_null_and_out_of_vocabulary_queries_return_no_rows(spark, compass):
    sentences_df = make_df(
        spark, "id long, sent_no int, sentence string", [(1, 0, "east")]
    )
    search = SentenceSearch(
        make_df(spark, "risk_queries", [(1, None), (2, "unknown")]), compass
    )
    assert (
        rows(search.best(sentences_df, "id"))
        == rows(search.score_lists(sentences_df, "id"))
        == []
    )


def test_batched_query_search_matches_brute_force(spark, odd_folder, encoder):
    risks_df = load(spark, odd_folder, "risks")
    queries_df = load(spark, odd_folder, "risk_queries")
    sentences_df = risk_search.split_register_sentences(
        risks_df, "risk_id", "risk_description"
    )
    search = SentenceSearch(queries_df, encoder, queries_per_block=2)
    tables = Tables(odd_folder)
    best_matches_df = search.best(sentences_df, "risk_id").drop("place")
    assert_same_rows(
        collect_dicts(best_matches_df), similarity.similar_risk_cosine(tables)
    )
    score_lists_df = search.score_lists(sentences_df, "risk_id")
    assert_same_rows(
        collect_dicts(score_lists_df), similarity.sentence_distance_lists(tables)
    )


def test_large_lexicon_join_matches_brute_force(spark, odd_folder, output):
    risks_df = load(spark, odd_folder, "risks")
    join_encoder = LexiconEncoder(
        load(spark, odd_folder, "lexicon"), max_broadcast_words=3
    )
    assert "Python" not in get_physical_plan(
        join_encoder.encode(risks_df, "risk_description", "vector")
    )
    stored = risk_search.store_text_vectors(
        risks_df, "risk_id", similarity.TEXT_COLUMNS, join_encoder, output
    )
    expected = similarity.risk_text_vectors(Tables(odd_folder))
    assert_same_rows(collect_dicts(stored.table("vectors")), expected)


def test_hashed_vectors_ignore_case_and_order(spark):
    texts_df = make_df(
        spark, "id long, text string", enumerate(["a b", "B, a", "", None])
    )
    encoded_df = HashingEncoder(8).encode(texts_df, "text", "vector")
    first, second, blank, missing = (
        vector for _, vector in rows(encoded_df, "id", "vector")
    )
    assert first == second and np.linalg.norm(first) == pytest.approx(1)
    assert (blank, missing) == ([0] * 8, None)


def test_texts_are_routed_to_encoder_by_language(spark, output):
    def make_length_encoder(encoder_id):
        return PretrainedEncoder(
            lambda: lambda texts: np.array([[encoder_id, len(t)] for t in texts])
        )

    records = [
        (1, "Crane delay", "RFI 설계 변경"),
        (2, None, ""),
        (3, "Crane delay", None),
    ]
    register_df = make_df(spark, "id long, a string, b string", records)
    encoders = {"en": make_length_encoder(1), "ko": make_length_encoder(2)}
    stored = risk_search.store_vectors_by_language(
        register_df, "id", ["a", "b"], encoders, output
    )
    assert rows(stored.table("vectors")) == [
        (1, "a", "en", [1, 11]),
        (1, "b", "ko", [2, 9]),
        (2, "b", "en", [1, 0]),
        (3, "a", "en", [1, 11]),
    ]


def test_mean_pooling_covers_all_windows_and_excludes_padding():
    token_windows = [[[1, 2], [6]], [[]], [[10]] * 70]
    pooled = pretrained.mean_pool(
        token_windows, lambda ids, mask: ids[..., None] + 100.0
    )
    assert pooled.tolist() == [[103], [0], [110]]


def test_sentence_transformer_encodes_long_text_without_truncation(monkeypatch):
    class FakeSentenceTransformer:
        max_seq_length = 4

        def __init__(self, name):
            assert name == pretrained.SENTENCE_MODELS["ko"]

        def tokenizer(self, text, **kwargs):
            return {
                "offset_mapping": [word.span() for word in regex.finditer(r"\S+", text)]
            }

        def encode(self, chunks):
            return np.array([[sum(map(int, chunk.split()[:2]))] for chunk in chunks])

    fake_module = SimpleNamespace(SentenceTransformer=FakeSentenceTransformer)
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    assert pretrained.sentence_transformer_loader("ko")()(
        ["1 2 3 4 50", ""]
    ).tolist() == [[20], [0]]


def test_multilevel_index_has_high_recall_after_reload(spark, output):
    points = make_clustered_vectors(3000, 1)
    query_vectors = make_clustered_vectors(50, 2)
    vector_rows = [(i // 2, i % 2, point) for i, point in enumerate(points)]
    vectors_df = make_df(
        spark, "item long, part int, vector array<double>", vector_rows
    )
    VectorIndex.build(vectors_df, cell_vectors=20, fanout=6).save(output)
    index = VectorIndex.load(spark, output)
    assert index.routers and index.members.count() == 3000
    queries_df = make_df(
        spark, "query_id long, vector array<double>", enumerate(query_vectors)
    )
    matches = rows(index.search(queries_df, 5), "query_id", "item", "part", "distance")
    distances = (1 - query_vectors @ points.T).reshape(50, -1, 2)
    assert len({row[:2] for row in matches}) == len(matches) == 250
    assert all(abs(distances[row[:3]] - row[3]) < 1e-9 for row in matches)
    kth_distances = np.sort(distances.min(axis=2))[:, 4]
    assert np.mean([row[3] <= kth_distances[row[0]] + 1e-6 for row in matches]) >= 0.9


def test_search_probes_more_cells_when_too_few_items_are_found(spark):
    points = make_clustered_vectors(200, 1)
    vector_rows = [(max(i - 196, 0), i, point) for i, point in enumerate(points)]
    vectors_df = make_df(
        spark, "item long, part int, vector array<double>", vector_rows
    )
    queries_df = make_df(spark, "query_id long, vector array<double>", [(1, points[0])])
    matches_df = VectorIndex.build(vectors_df, cell_vectors=10).search(
        queries_df, 10, probes=1
    )
    assert rows(matches_df, "item") == [(0,), (1,), (2,), (3,)]


def test_many_duplicate_vectors_are_searched_in_tiles(spark):
    vectors_df = spark.range(9000).selectExpr(
        "id AS item", "0 AS part", "array(1D, if(id < 8990, 0, id - 8989)) AS vector"
    )
    queries_df = make_df(
        spark, "query_id long, vector array<double>", [(1, [2, 0]), (2, [0, 1])]
    )
    matches_df = VectorIndex.build(vectors_df).search(queries_df, 2)
    assert [item for *_, item in rows(matches_df, "query_id", "place", "item")] == [
        0,
        1,
        8999,
        8998,
    ]


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[1, 0], [0, 0], None], []),
        (
            [[1, 0], [1, 0], [1, 0], [0, 2]],
            [(0, 2, 0), (1, 0, 0), (2, 0, 0), (3, 0, 1)],
        ),
    ],
)
def test_nearest_neighbours_handles_empty_and_small_inputs(spark, vectors, expected):
    vectors_df = make_df(spark, "item long, vector array<double>", enumerate(vectors))
    assert rows(nearest_neighbours(vectors_df)) == expected


def test_routing_ranks_branches_without_shuffling_vectors(spark, monkeypatch):
    points = make_clustered_vectors(300, 1)
    vector_rows = [(i, 0, point) for i, point in enumerate(points)]
    vectors_df = make_df(
        spark, "item long, part int, vector array<double>", vector_rows
    )
    index = VectorIndex.build(vectors_df, cell_vectors=2, fanout=13)
    query_rows = [(1, points[0], ""), (None, points[1], "")]
    queries_df = make_df(
        spark, "query_id long, vector array<double>, cell string", query_rows
    )
    routes_df = index._routes(queries_df, 3)
    expected = 3 * [(None, [*points[1]])] + 3 * [(1, [*points[0]])]
    assert index.routers and rows(routes_df, "query_id", "vector") == expected
    plan = routes_df._jdf.queryExecution().optimizedPlan().toString()
    assert regex.search(r"WindowGroupLimit.*\n.*Project (?!.*vector)", plan)
    assert "CoGroups" not in plan
    monkeypatch.setattr(vector_index, "MAX_SHARED_VALUES", 0)
    assert rows(index._routes(queries_df, 3), "query_id", "cell") == rows(
        routes_df, "query_id", "cell"
    )
