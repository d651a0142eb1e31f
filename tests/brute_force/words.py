from collections import Counter, defaultdict
from functools import cache

import numpy as np
import regex

from tests.brute_force import exact, group_rows, judged, select_columns
from tests.brute_force.sheets import parse_sheets

PUNCTUATION = '-=+#/?:^$@*"※~&%ㆍ!』|…》().,'


def split_sentences(text):
    pieces = regex.split(r"(?<=[.!?])[ \t\r\n]+", text or "")
    return [piece.strip(" \t\r\n") for piece in pieces if piece.strip(" \t\r\n")]


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}_]+", text.lower())


@cache
def stop_list(tables):
    stop_words = {row["word"] for row in tables["lexicon"] if row["stop_word"]}
    return stop_words | {"must", "would", "might"}


def extract_words(tables, sentence):
    untagged = regex.sub("\n[1-9]", "", sentence.replace("<p>", "").replace("</p>", ""))
    cleaned = "".join(
        char for char in untagged if char not in PUNCTUATION + "\n\r0123456789"
    )
    return [
        word
        for word in tokenize(cleaned)
        if len(word) > 3 and word not in stop_list(tables)
    ]


def extract_word_pairs(tables, texts):
    pairs = []
    for sentence in (sentence for text in texts for sentence in split_sentences(text)):
        words = extract_words(tables, sentence)
        if len(words) == 2:
            pairs.append(tuple(words))
        for first, second, third in zip(words, words[1:], words[2:]):
            pairs += [(first, second), (first, third)]
    return pairs


@cache
def register_pairs(tables):
    risks = sorted(tables["risks"], key=lambda risk: risk["risk_id"])
    return extract_word_pairs(tables, [risk["risk_description"] for risk in risks])


def iter_region_pairs(tables):
    for region, risks in group_rows(tables["risks"], "regions").items():
        if region is not None:
            yield region, extract_word_pairs(
                tables, [risk["risk_description"] for risk in risks]
            )


def build_adjacency(pairs):
    adjacency = defaultdict(set)
    for first, second in pairs:
        adjacency[first].add(second)
        adjacency[second].add(first)
    return adjacency


def compute_degrees(pairs):
    return {
        word: len(neighbours) + (word in neighbours)
        for word, neighbours in build_adjacency(pairs).items()
    }


def count_undirected_pairs(pairs):
    return Counter(tuple(sorted(pair)) for pair in pairs)


def last_direction_weights(pairs):
    counts = Counter(pairs)
    return {tuple(sorted(pair)): counts[pair] for pair in pairs}


def prune_edges(weights):
    degrees = compute_degrees(weights)
    for (src, dst), weight in weights.items():
        if min(degrees[src], degrees[dst]) >= 10:
            yield {"src": src, "dst": dst, "weight": weight}


def search(adjacency, start):
    """Return the hop count to every word reachable from `start`, using breadth-first search."""
    hops, queue = {start: 0}, [start]
    for word in queue:
        for neighbour in adjacency[word] - hops.keys():
            hops[neighbour] = hops[word] + 1
            queue.append(neighbour)
    return hops


def components_of(pairs):
    adjacency, visited = build_adjacency(pairs), set()
    for root in sorted(adjacency):
        if root not in visited:
            members = search(adjacency, root)
            visited.update(members)
            for word in members:
                yield {"word": word, "component": root, "component_size": len(members)}


def core_of(pairs, min_degree):
    edges = set(pairs)
    while low_degree_words := {
        word for word, degree in compute_degrees(edges).items() if degree < min_degree
    }:
        edges = {edge for edge in edges if low_degree_words.isdisjoint(edge)}
    return [
        {"word": word, "core_degree": degree}
        for word, degree in compute_degrees(edges).items()
    ]


def hops_of(pairs, start):
    adjacency = build_adjacency(pairs)
    hops = search(adjacency, start) if start in adjacency else {}
    for word, distance in hops.items():
        predecessors = (
            neighbour
            for neighbour in adjacency[word]
            if hops[neighbour] == distance - 1
        )
        yield {"word": word, "hops": distance, "via": min(predecessors, default=None)}


@exact
def risk_sentences(tables):
    for risk in sorted(tables["risks"], key=lambda risk: risk["risk_id"]):
        for sent_no, sentence in enumerate(split_sentences(risk["risk_description"])):
            yield {"risk_id": risk["risk_id"], "sent_no": sent_no, "sentence": sentence}


@exact
def risk_content_words(tables):
    for row in risk_sentences(tables):
        if len(words := extract_words(tables, row["sentence"])) > 1:
            yield {**select_columns(row, "risk_id sent_no"), "words": words}


@exact
def risk_vocabulary(tables):
    risk_ids_by_word = defaultdict(list)
    for row in risk_content_words(tables):
        for word in row["words"]:
            risk_ids_by_word[word].append(row["risk_id"])
    for word, risk_ids in risk_ids_by_word.items():
        counts = {"occurrences": len(risk_ids), "risk_count": len(set(risk_ids))}
        yield {"word": word, **counts, "first_risk_id": min(risk_ids)}


@exact
def word_pair_counts(tables):
    for (first, second), count in Counter(register_pairs(tables)).items():
        yield {"first_word": first, "second_word": second, "pair_count": count}


@exact
def word_graph_edges(tables):
    for edge in prune_edges(last_direction_weights(register_pairs(tables))):
        yield {**edge, "width": 2 * edge["weight"]}


@exact
def word_graph_nodes(tables):
    pruned_degrees = Counter(
        edge[endpoint]
        for edge in word_graph_edges(tables)
        for endpoint in ("src", "dst")
    )
    for word, degree in compute_degrees(register_pairs(tables)).items():
        if degree >= 10:
            plot_attrs = {
                "kept_degree": pruned_degrees[word],
                "node_size": 10 * pruned_degrees[word],
            }
            yield {"word": word, "full_degree": degree, **plot_attrs}


@exact
def word_degrees(tables):
    ranked = sorted(
        (degree, word)
        for word, degree in compute_degrees(register_pairs(tables)).items()
    )
    for rank, (degree, word) in enumerate(ranked, 1):
        yield {"word": word, "degree": degree, "place": rank}


@exact
def word_graph_by_region(tables):
    for region, pairs in iter_region_pairs(tables):
        for edge in prune_edges(count_undirected_pairs(pairs)):
            yield {"regions": region, **edge}


@exact
def region_top_words(tables):
    for region, pairs in iter_region_pairs(tables):
        ranked = sorted(
            compute_degrees(pairs).items(), key=lambda node: (-node[1], node[0])
        )
        for rank, (word, degree) in enumerate(ranked[:20], 1):
            yield {"regions": region, "place": rank, "word": word, "degree": degree}


@exact
def word_graph_components(tables):
    return components_of(register_pairs(tables))


@exact
def word_graph_core(tables):
    return core_of(register_pairs(tables), 10)


@exact
def word_hops(tables):
    return hops_of(register_pairs(tables), "delay")


@exact
def word_pair_stream(tables):
    risk_ids_by_pair = defaultdict(list)
    for risk in tables["risks"]:
        for pair in extract_word_pairs(tables, [risk["risk_description"]]):
            risk_ids_by_pair[tuple(sorted(pair))].append(risk["risk_id"])
    for (src, dst), risk_ids in risk_ids_by_pair.items():
        yield {
            "src": src,
            "dst": dst,
            "weight": len(risk_ids),
            "last_risk_id": max(risk_ids),
        }


@exact
def sheet_word_graph(tables):
    records = [
        dict(reversed(list(zip(header, cells))))
        for _, header, rows in parse_sheets(tables, ".txt")
        for cells in rows.values()
    ]
    north_records = [record for record in records if record.get("regions") == "North"]
    for area, area_records in (("total", records), ("North", north_records)):
        pairs = extract_word_pairs(
            tables, [record.get("Risk Description") for record in area_records]
        )
        for edge in prune_edges(last_direction_weights(pairs)):
            yield {"area": area, **edge}


@judged
def word_degrees_approx(tables, result):
    pairs = register_pairs(tables)
    endpoint_counts = Counter(word for pair in pairs for word in pair)
    degrees = compute_degrees(pairs)
    assert sorted((row["word"], row["pair_ends"]) for row in result) == sorted(
        endpoint_counts.items()
    )
    errors = [
        (abs(r["degree_estimate"] - degrees[r["word"]]), degrees[r["word"]])
        for r in result
    ]
    assert all(row["degree_estimate"] >= 1 for row in result)
    assert all(error <= max(0.3 * degree, 3) for error, degree in errors)
    assert sum(error <= max(0.1 * degree, 1) for error, degree in errors) >= 0.99 * len(
        errors
    )


@judged
def frequent_word_pairs_approx(tables, result):
    counts = count_undirected_pairs(register_pairs(tables))
    total = len(register_pairs(tables))
    reported = {(row["src"], row["dst"]): row for row in result}
    assert len(reported) == len(result)
    assert {pair for pair, count in counts.items() if count >= total / 2000} <= set(
        reported
    )
    for pair, row in reported.items():
        assert row["total_pairs"] == total
        assert abs(row["count_estimate"] - counts[pair]) <= total / 4000 <= counts[pair]


@exact
def word_graph_of_area(tables):
    risks = sorted(
        group_rows(tables["risks"], "regions")["North"],
        key=lambda risk: risk["risk_id"],
    )
    pairs = extract_word_pairs(tables, [risk["risk_description"] for risk in risks])
    return [
        {**edge, "width": 2 * edge["weight"]}
        for edge in prune_edges(last_direction_weights(pairs))
    ]


def compute_layout_stress(nodes, edges):
    """Compute layout stress over all connected node pairs, using Floyd-Warshall graph distances."""
    node_index = {row["word"]: i for i, row in enumerate(nodes)}
    points = np.array([complex(row["x"], row["y"]) for row in nodes])
    assert (
        abs(points.mean()) < 1e-6 and abs(np.abs(points.view(float)).max() - 1) < 1e-6
    )
    distances = np.full((len(nodes), len(nodes)), np.inf, np.float32)
    for edge in edges:
        endpoints = node_index[edge["src"]], node_index[edge["dst"]]
        distances[endpoints] = distances[endpoints[::-1]] = edge["weight"]
    np.fill_diagonal(distances, 0)
    for pivot_row in distances:
        np.minimum(distances, pivot_row[:, None] + pivot_row, out=distances)
    connected = (distances > 0) & np.isfinite(distances)
    ratios = np.abs(points[:, None] - points)[connected] / distances[connected]
    return 1 - ratios.mean() ** 2 / (ratios**2).mean()


@judged
def word_graph_layout(tables, result):
    node_lists = (word_graph_nodes(tables), result)
    expected, actual = (
        [select_columns(row, "word kept_degree node_size") for row in nodes]
        for nodes in node_lists
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert compute_layout_stress(result, word_graph_edges(tables)) <= 0.19
