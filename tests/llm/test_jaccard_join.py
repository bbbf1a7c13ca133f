"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from quintal.llm import jaccard_join
from quintal.llm.chosen_path import compute_depth, compute_repetitions
from quintal.llm.components import find_component_roots
from quintal.llm.jaccard_join import JaccardJoinSettings, SimilarityJoin
from tests.llm.corpora import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    random_words,
)


def shingles(text):
    words = text.lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(rows):
    sets = [shingles(text) for _, text in rows]
    pairs = itertools.combinations(
        [i for i, shingle_set in enumerate(sets) if shingle_set], 2
    )
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in pairs}
    similarities = {
        (a, b): n / (len(sets[a]) + len(sets[b]) - n) for (a, b), n in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def connected_components(nodes, edges):
    labels = dict(nodes)
    for _ in nodes:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_corpus():
    rng, texts = random.Random(4), []
    for cluster_id, size in enumerate([40, 8, 3, 2, 2, 1, 1]):
        for _ in range(size):
            variant = random_words(cluster_id, 150)
            for _ in range(rng.randrange(4)):
                variant[rng.randrange(150)] = f"edit{rng.random()}"
            texts.append(" ".join(variant))
    base_words = random_words(50, 400)
    texts += [" ".join(base_words[i : i + 100]) for i in range(0, 160, 8)]
    texts += [
        " ".join(random_words(60, 44)),
        " ".join(random_words(60, 54)),
        "tiny",
        " TINY\n",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "settings",
    [
        JaccardJoinSettings(recall=0.999999),
        JaccardJoinSettings(recall=0.999999, small_bucket=4, block_sets=7),
    ],
    ids=["whole buckets", "split and tiled"],
)
def test_links_and_classes_match_brute_force(spark, settings):
    rows = normalize_rows(make_corpus())
    links = brute_force_similar_pairs(rows)
    assert 0.8 in links.values()
    classes = connected_components(
        [(i, doc_id) for i, (doc_id, _) in enumerate(rows)], links
    )
    join = SimilarityJoin.of(documents(spark, make_corpus()), settings)
    actual = join.classes().collect()
    assert sorted((row.doc_id, row.class_id, row.n_links) for row in actual) == sorted(
        (doc_id, classes[i], sum(i in pair for pair in links))
        for i, (doc_id, _) in enumerate(rows)
    )
    without_links = [{**row.asDict(), "n_links": None} for row in sorted(actual)]
    components = sorted(join.components().collect())
    assert [{**row.asDict(), "n_links": None} for row in components] == without_links

    canonical_ids = {row.doc_id: row.copy_of for row in actual}
    expected_links = {
        (*sorted(canonical_ids[rows[i][0]] for i in pair), similarity)
        for pair, similarity in links.items()
        if similarity < 1
    }
    assert sorted(expected_links) == sorted(
        (*sorted([row.doc_id, neighbor_id]), similarity)
        for row in join.links().collect()
        for neighbor_id, similarity in zip(row.partners, row.similarities)
    )


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of rows each join sends to its brute-force tiles."""
    counts, original = [], jaccard_join._plausible

    def spy(tiles_df, threshold):
        counts.append(tiles_df.count())
        return original(tiles_df, threshold)

    monkeypatch.setattr(jaccard_join, "_plausible", spy)
    return counts


def make_near_duplicates(count, n_unique_words):
    shared_words = random_words(1, 104)
    return [
        (n, " ".join(shared_words + [f"{n}.{k}" for k in range(n_unique_words)]))
        for n in range(count)
    ]


def test_counts_links_in_tight_cluster_without_pairwise_comparison(spark, tiled_rows):
    join = SimilarityJoin.of(
        documents(spark, make_near_duplicates(600, 2)),
        JaccardJoinSettings(block_sets=32),
    )
    actual = join.classes().groupBy("class_id", "n_links").count().collect()
    assert actual == [(0, 599, 600)] and tiled_rows == [0]


def test_connects_loose_cluster_without_pairwise_comparison(spark, tiled_rows):
    join = SimilarityJoin.of(
        documents(spark, make_near_duplicates(600, 10)),
        JaccardJoinSettings(block_sets=32),
    )
    actual = join.components().groupBy("class_id", "class_size").count().collect()
    assert actual == [(0, 600, 600)] and tiled_rows == [0]


def test_meets_target_recall_at_similarity_threshold(spark):
    rows = [
        (2 * n + is_longer, " ".join(random_words(n, 44 + 10 * is_longer)))
        for n in range(1500)
        for is_longer in (0, 1)
    ]
    assert SimilarityJoin.of(documents(spark, rows)).links().count() >= 0.999 * 1500


def test_repetitions_increase_with_recall_and_corpus_size():
    assert (
        compute_repetitions(0.8, 3, 0.9)
        < compute_repetitions(0.8, 3, 0.999)
        < compute_repetitions(0.8, 8, 0.999)
    )
    assert compute_depth(0, 256) == 3 and compute_depth(10**10, 256) == 8


def test_finds_components_of_shuffled_chain_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(500), 90)
    edges = [*zip(nodes[:29], nodes[1:30]), *((nodes[30], leaf) for leaf in nodes[31:])]
    roots_df = find_component_roots(
        spark.createDataFrame(edges + [(3000, 3000)], "a long, b long")
    )
    expected = connected_components([(node, node) for node in nodes], edges)
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
