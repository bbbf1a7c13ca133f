"""Tests for the CRF against brute force and for the quality classifier on held-out documents."""

import itertools

import numpy as np
import pytest

from quintal.llm import crf, quality
from tests.llm.corpora import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    prose,
    random_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed):
    words = random_words(seed, 40)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 40)][
        seed % 3
    ]


def page(make_line, seed):
    return "\n".join(make_line(seed + 300 * i) for i in range(4))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, page(prose if n % 2 else junk, n)) for n in range(120)
    ] + make_edge_case_rows(100)
    labels = [(n, n % 2) for n in range(120)]
    labels += [
        (9001, 1),
        (9004, None),
        (None, 0),
        (9005, 0),
        (9005, 1),
        (1, 1),
        (77777, 0),
    ]
    return quality.train(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(7)
    model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(8, 3))
    offsets = np.array([0, 5, 6, 8])
    label_seqs = np.array(list(itertools.product((0, 1), repeat=8)))
    successors = np.array([1, 2, 3, 4, 7])
    transition_scores = model.transitions[
        label_seqs[:, successors - 1], label_seqs[:, successors]
    ].sum(axis=1)
    probs = np.exp(label_seqs @ (features @ model.weights) + transition_scores)
    probs /= probs.sum()
    assert model.marginals(features, offsets) == pytest.approx(probs @ label_seqs)

    def compute_perturbed_loss(delta):
        perturbed = crf.LinearChainCRF(
            model.weights + delta[4:], model.transitions + delta[:4].reshape(2, 2)
        )
        return crf.negative_log_likelihood(perturbed, features, label_seqs[77], offsets)

    loss, gradient = compute_perturbed_loss(np.zeros(7))
    assert loss == pytest.approx(-np.log(probs[77]))
    numerical_gradient = [
        (compute_perturbed_loss(delta)[0] - loss) / 1e-6 for delta in np.eye(7) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_held_out_documents(spark, model):
    rows = [(n, page(prose if n % 2 else junk, n)) for n in range(2000, 2060)]
    scored = quality.score(documents(spark, rows), model).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scored)


def test_bad_lines_are_reported_and_weighted_by_length(spark, model):
    lines = [prose(1), prose(2), prose(3), prose(4), "", junk(1), junk(4), junk(7)]
    (row,) = quality.score(documents(spark, [(1, "\n".join(lines))]), model).collect()
    assert (row.n_lines, row.bad_lines) == (7, [5, 6, 7])
    assert row.score == pytest.approx(
        len("".join(lines[:4])) / len("".join(lines)), abs=0.05
    )


def test_scores_edge_case_rows(spark, model):
    scored = quality.score(
        documents(spark, make_edge_case_rows(), partitions=9), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(normalize_rows(make_edge_case_rows()))
    assert [scores[doc_id] for doc_id in (9001, 9002, 9003)] == [0, 0, 0]
    assert scores[2**63 - 1] > 0.9 and all(0 <= score <= 1 for score in scores.values())


def test_model_without_labels_accepts_all_texts_with_neutral_score(spark):
    docs_df = documents(spark, [(1, prose(1)), (2, junk(1))])
    untrained = quality.train(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert {
        (row.score, row.predicted)
        for row in quality.score(docs_df, untrained).collect()
    } == {(0.5, 1)}
