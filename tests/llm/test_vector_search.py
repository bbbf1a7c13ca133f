"""Tests for vector approximation file (VA-file) search against brute-force top-k."""

import math

import numpy as np
import pytest

from quintal.llm.vector_search import ApproximationFile, to_fixed_point
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_valid_rows():
    vectors = np.random.default_rng(6).normal(0, 0.2, (260, 8)).tolist()
    vectors += [vectors[0]] * 40 + [[0.0] * 8, [0.3, -0.1], []]
    return [*enumerate(vectors), (400, [0.5])]


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id in quantized
        if query_id % 100 == 0
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
                for vec_id, vector in quantized.items()
                if vec_id != query_id
            )[:k],
            1,
        )
    )


def search(spark, rows, bits=8, **options):
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    index = ApproximationFile.build(to_fixed_point(vectors_df), bits)
    results_df = index.search(index.vectors.filter("vec_id % 100 = 0"), **options)
    return sorted(map(tuple, results_df.collect()))


@pytest.mark.parametrize(
    "options", [{}, {"bits": 2, "rows_per_block": 70, "queries_per_block": 2}]
)
def test_matches_brute_force_with_ties_and_edge_case_rows(spark, options):
    rows = make_valid_rows()
    edge_cases = [
        (500, None),
        (501, [1.0, None]),
        (600, [math.nan]),
        (601, [math.inf]),
        (700, [1e30]),
    ]
    edge_cases += [(None, [9.0] * 8), rows[5]]
    assert search(spark, rows + edge_cases, **options) == brute_force_top_k(rows, 10)


def test_handles_scores_beyond_double_precision_and_fewer_rows_than_k(spark):
    rows = [
        (0, [1e6, 1 / 1024]),
        (1, [1e6, 1 / 1024]),
        (2, [1e6, 2 / 1024]),
        (3, [-1e6, 0.0]),
    ]
    assert search(spark, rows) == brute_force_top_k(rows, 10)


def test_empty_input_returns_no_results(spark):
    assert search(spark, []) == []
