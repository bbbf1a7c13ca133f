"""Tests for language model counts (against brute force), gradients, normalization and predictions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quintal.llm import language_model
from quintal.llm.bilinear import Parameters, contrastive_gradient
from quintal.llm.language_model import LanguageModel, LanguageModelSettings
from tests.llm.corpora import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    random_words,
)

SMALL_SETTINGS = LanguageModelSettings(word_units=30, class_units=10, head_tokens=50)
WORD_CYCLE = [f"w{i}" for i in range(25)]


def tokens(text):
    return [word.decode() for word in text.encode().lower().split()] + [""]


def make_cyclic_words(seed):
    """Generate text that follows a fixed word cycle, with about 5% replaced by rare words."""
    rng = random.Random(seed)
    rare_words = random_words(seed, 600)
    return " ".join(
        rare_words[n] if rng.random() < 0.05 else WORD_CYCLE[(seed + n) % 25]
        for n in range(600)
    )


@pytest.fixture(scope="module")
def training():
    return [(n, make_cyclic_words(n)) for n in range(300)] + make_edge_case_rows(2000)


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.train(documents(spark, training), SMALL_SETTINGS)


def test_scores_match_brute_force(spark, training, model):
    counts = Counter(
        token for _, text in normalize_rows(training) for token in tokens(text)
    )
    assert (model.total_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    rows = [(1, make_cyclic_words(1000)), (2, "NEVER seen W3"), *make_edge_case_rows()]
    scored = model.score(documents(spark, rows, partitions=9)).collect()
    assert len(scored) == len(normalize_rows(rows))
    lexicon, params = model.lexicon, model.parameters
    for row in scored:
        text = dict(normalize_rows(rows))[row.doc_id]
        token_counts = np.array([counts[token] for token in tokens(text)])
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        unigram_score = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert row.base_score == pytest.approx(unigram_score, rel=1e-11)
        encoded, units, offsets = lexicon.tokenize(pa.array([text]))
        inputs, _ = lexicon.look_up(encoded, units)
        unit_probs = np.exp(
            params.log_probabilities(params.histories(inputs, offsets), units)
        )
        within_unit_probs = (
            np.where(token_counts, token_counts, lexicon.unseen[units])
            / lexicon.masses[units]
        )
        assert row.score == pytest.approx(
            np.log10(unit_probs * within_unit_probs).sum(), rel=1e-5
        )


def test_probabilities_sum_to_one(model):
    all_units = np.arange(len(model.lexicon.masses))
    history = np.tile([3, 7, 35], (len(all_units), 1))
    assert np.exp(
        model.parameters.log_probabilities(history, all_units)
    ).sum() == pytest.approx(1)
    vocabulary = model.vocabulary.toArrow()
    _, units, offsets = model.lexicon.tokenize(vocabulary["token"].combine_chunks())
    unit_counts = np.bincount(units[offsets[:-1]], vocabulary["count"].to_numpy())
    assert np.array_equal(unit_counts + model.lexicon.unseen, model.lexicon.masses)


def test_learns_word_order(spark, model):
    held_out_text = make_cyclic_words(5000)
    shuffled_text = " ".join(random.Random(9).sample(held_out_text.split(), 600))
    ordered, shuffled = sorted(
        model.score(
            documents(spark, [(1, held_out_text), (2, shuffled_text)])
        ).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score


def test_distinguishes_context_words_in_same_class(spark):
    rng = random.Random(4)
    rows = [
        (n, " ".join(rng.choices(["cat purrs", "cot creaks"], k=300)))
        for n in range(300)
    ]
    class_model = LanguageModel.train(
        documents(spark, rows), LanguageModelSettings(word_units=0)
    )
    _, units, _ = class_model.lexicon.tokenize(pa.array(["cat cot"]))
    assert units[0] == units[1]
    texts = [(1, "cat purrs cot creaks"), (2, "cot purrs cat creaks")]
    original, swapped = sorted(class_model.score(documents(spark, texts)).collect())
    assert original.score > swapped.score + 1


def test_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(10)
    noise_probs = np.array([0.1, 0.2, 0.3, 0.4])
    model = Parameters(
        *(rng.normal(size=shape) for shape in [(5, 3), (6, 3), (4, 3), 4])
    )
    histories = rng.integers(5, size=(9, 2))
    units = rng.integers(4, size=9)
    noise_samples = [3, 3, 1]

    def compute_loss():
        scores = (
            model.embed(histories) @ model.positions @ model.outputs.T + model.biases
        )
        logits = scores - np.log(len(noise_samples) * noise_probs)
        positive_loss = np.logaddexp(0, -logits[np.arange(9), units])
        return positive_loss.sum() + np.logaddexp(0, logits[:, noise_samples]).sum()

    gradient = contrastive_gradient(
        model, histories, units, np.array(noise_samples), noise_probs
    )
    for param, grad in zip(model, gradient):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-3
            )


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_model = LanguageModel.train(documents(spark, []))
    (row,) = empty_model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(0.5))
    assert empty_model.score(documents(spark, [])).collect() == []


def test_parameter_updates_are_packed_compactly_and_averaged_exactly(spark):
    indices = np.arange(3_000)
    values = np.arange(48_000, dtype=np.float32).reshape(-1, 16)
    batches = [
        language_model._pack_blocks(indices, values, 1),
        language_model._pack_blocks(indices[::2], values[::2] + 4, 3),
        language_model._pack_blocks(indices[:0], values[:0], 0),
    ]
    assert batches[0].nbytes < 1.05 * values.nbytes
    packed_df = spark.createDataFrame(pa.Table.from_batches(batches))
    actual_indices, means = language_model._average_parameters(packed_df, 16)
    values[::2] += 3
    assert np.array_equal(np.sort(actual_indices), indices) and np.array_equal(
        means, values[actual_indices]
    )
