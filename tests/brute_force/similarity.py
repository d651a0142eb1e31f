from functools import cache

import numpy as np

from tests.brute_force import exact, group_rows, judged, select_columns
from tests.brute_force.schedules import value_if_type
from tests.brute_force.services import iter_listed_tables
from tests.brute_force.words import risk_sentences, split_sentences, tokenize

TEXT_COLUMNS = ("risk_description", "risk_driver", "risk_impact")


@cache
def word_vectors(tables):
    return {row["word"]: np.array(row["embedding"]) for row in tables["lexicon"]}


def lookup_word_vectors(tables, text):
    lexicon = word_vectors(tables)
    return [lexicon[word] for word in sorted(tokenize(text)) if word in lexicon]


@cache
def vector_of(tables, text):
    vectors = lookup_word_vectors(tables, text)
    return (
        sum(vectors) / len(vectors)
        if vectors
        else np.zeros(len(tables["lexicon"][0]["embedding"]))
    )


def cosine_distance(tables, first, second):
    left = vector_of(tables, first)
    right = vector_of(tables, second)
    sq_norm_product = (left @ left) * (right @ right)
    return (
        round(float(1 - left @ right / sq_norm_product**0.5), 9)
        if sq_norm_product
        else None
    )


def dot_product(tables, query, sentence):
    if len(sentence.split(" ")) >= 77:
        return -999.0
    return float(vector_of(tables, query) @ vector_of(tables, sentence))


def iter_query_texts(tables, need_direction=True):
    for query in tables["risk_queries"]:
        text = query["query_text"]
        if text is not None and (vector_of(tables, text).any() or not need_direction):
            yield query["query_id"], text


def rank_by_distance(tables, query, sentences):
    """Sort sentences by cosine distance, dropping null distances. Ties keep their input order."""
    rows = [
        {**row, "distance": cosine_distance(tables, query, row["sentence"])}
        for row in sentences
    ]
    return sorted(
        (row for row in rows if row["distance"] is not None),
        key=lambda r: r["distance"],
    )


@cache
def rankings(tables):
    sentences = risk_sentences(tables)
    return {
        query_id: rank_by_distance(tables, text, sentences)
        for query_id, text in iter_query_texts(tables)
    }


@exact
def risk_text_vectors(tables):
    for risk in tables["risks"]:
        for column in TEXT_COLUMNS:
            if risk[column] is not None:
                yield {
                    "risk_id": risk["risk_id"],
                    "text_column": column,
                    "known_tokens": len(lookup_word_vectors(tables, risk[column])),
                    "text_vector": vector_of(tables, risk[column]).tolist(),
                }


@exact
def similar_risk_cosine(tables):
    return [
        {"query_id": query_id, **rows[0]}
        for query_id, rows in rankings(tables).items()
        if rows
    ]


@exact
def similar_risk_stream(tables):
    for row in similar_risk_cosine(tables):
        num_compared = len(rankings(tables)[row["query_id"]])
        yield {
            **select_columns(row, "query_id risk_id sent_no distance"),
            "compared": num_compared,
        }


@exact
def similar_risks_top_ten(tables):
    ratings = {risk["risk_id"]: risk["risk_rating"] for risk in tables["risks"]}
    for query_id, rows in rankings(tables).items():
        for rank, (best, *_) in zip(range(1, 11), group_rows(rows, "risk_id").values()):
            match = select_columns(best, "risk_id sent_no distance")
            rating = ratings[best["risk_id"]]
            yield {"query_id": query_id, "place": rank, **match, "risk_rating": rating}


@exact
def similar_risk_dot(tables):
    sentences = risk_sentences(tables)
    for query_id, text in iter_query_texts(tables):
        scores = [
            round(dot_product(tables, text, row["sentence"]), 9) for row in sentences
        ]
        if (max_score := max(scores, default=0)) > 0:
            yield {
                "query_id": query_id,
                **sentences[scores.index(max_score)],
                "score": max_score,
            }


@exact
def sentence_distance_lists(tables):
    for risk_id, rows in group_rows(risk_sentences(tables), "risk_id").items():
        for query_id, text in iter_query_texts(tables):
            distances = [cosine_distance(tables, text, row["sentence"]) for row in rows]
            yield {"query_id": query_id, "risk_id": risk_id, "distances": distances}


@exact
def sentence_dot_lists(tables):
    for risk_id, rows in group_rows(risk_sentences(tables), "risk_id").items():
        for query_id, text in iter_query_texts(tables, need_direction=False):
            scores = [dot_product(tables, text, row["sentence"]) for row in rows]
            yield {"query_id": query_id, "risk_id": risk_id, "scores": scores}


@exact
def service_risk_search(tables):
    for key, _, records in iter_listed_tables(tables):
        texts = [
            value_if_type(record.get("Risk Description"), str)
            for record in records or []
        ]
        sentences = [
            {"row_no": row_no, "sent_no": sent_no, "sentence": sentence}
            for row_no, text in enumerate(texts if key["table_name"] == "Risks" else [])
            for sent_no, sentence in enumerate(split_sentences(text))
        ]
        for query_id, text in iter_query_texts(tables):
            for best in rank_by_distance(tables, text, sentences)[:1]:
                yield {"site": key["site"], "query_id": query_id, **best}


@judged
def similar_risks_indexed(tables, result):
    expected = group_rows(similar_risks_top_ten(tables), "query_id")
    actual = group_rows(result, "query_id")
    assert set(actual) == set(expected)
    hits = 0
    for query_id, rows in actual.items():
        rows.sort(key=lambda row: (row["distance"], row["risk_id"]))
        assert [row["place"] for row in rows] == [
            row["place"] for row in expected[query_id]
        ]
        assert len(group_rows(rows, "risk_id")) == len(rows)
        ground_truth = group_rows(rankings(tables)[query_id], "risk_id", "sent_no")
        for row in rows:
            assert (
                abs(
                    row["distance"]
                    - ground_truth[row["risk_id"], row["sent_no"]][0]["distance"]
                )
                < 2e-9
            )
            hits += row["distance"] <= expected[query_id][-1]["distance"] + 1e-6
    assert hits >= 0.9 * len(result)


@judged
def risk_nearest_neighbour(tables, result):
    texts = {
        risk["risk_id"]: risk["risk_description"] or "" for risk in tables["risks"]
    }
    risk_ids = sorted(
        risk_id for risk_id, text in texts.items() if vector_of(tables, text).any()
    )
    result = sorted(result, key=lambda row: row["risk_id"])
    assert [row["risk_id"] for row in result] == (risk_ids if len(risk_ids) > 1 else [])
    vectors = [vector_of(tables, texts[risk_id]) for risk_id in risk_ids]
    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    hits = 0
    for i, row in enumerate(result):
        assert row["neighbour_id"] != row["risk_id"]
        true_distance = cosine_distance(
            tables, texts[row["risk_id"]], texts[row["neighbour_id"]]
        )
        assert abs(row["distance"] - true_distance) < 2e-9
        hits += (
            true_distance
            <= 1 - np.delete(unit_vectors @ unit_vectors[i], i).max() + 0.02
        )
    assert hits >= 0.9 * len(result)


@exact
def related_risk_sentences(tables):
    for query_id, rows in rankings(tables).items():
        yield from (
            {"query_id": query_id, **row} for row in rows if row["distance"] <= 0.15
        )
