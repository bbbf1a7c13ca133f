"""Bucketing for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

A set's tokens are the (position, value) pairs of its MinHash signature. Each repetition starts with
all sets in one bucket. A bucket uses a hash of its path to sample 1 / threshold positions on
average, and has one child per distinct token at those positions, so a similar pair is expected to
share at least one child. Small buckets are not split further. The number of repetitions is chosen
to reach the target recall.
"""

import functools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, xxhash64

from quintal.llm.shingles import SIGNATURE_LENGTH
from quintal.llm.skew import join_totals
from quintal.operators.sieve import filter_possible_matches
from quintal.scratch import materialize

_MIN_DEPTH = 3
_MAX_REPETITIONS = 1000


def compute_depth(set_count: int, target_bucket_size: int) -> int:
    """Return the depth at which sets sharing only 10% of their tokens fit target-size buckets."""
    return max(
        _MIN_DEPTH, math.ceil(math.log10(max(set_count, 1) / target_bucket_size))
    )


def compute_repetitions(threshold: float, depth: int, recall: float) -> int:
    """Return the repetitions needed to reach ``recall`` at the threshold, even at full depth."""
    match_counts = np.arange(SIGNATURE_LENGTH + 1)
    binomial_coeffs = np.array(
        [math.comb(SIGNATURE_LENGTH, count) for count in match_counts], float
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** match_counts[::-1]
    )
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(len(match_counts))
    for _ in range(depth):
        child_miss_prob = 1 - survival_prob * match_counts / SIGNATURE_LENGTH
        survival_prob = 1 - child_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * child_miss_prob
        )
    for repetitions in range(1, _MAX_REPETITIONS):
        if match_pmf @ (1 - survival_prob) ** repetitions <= 1 - recall:
            return repetitions
    raise ValueError(
        f"A recall of {recall} is out of reach at a threshold of {threshold}."
    )


def build_leaf_buckets(
    sets: DataFrame, threshold: float, recall: float, target_bucket_size: int
) -> DataFrame:
    """Build the non-singleton leaf buckets from materialized rows of set_id, size and signature.

    Returns path and set_id, with the bucket's number of ``members`` and their total ``weight`` in
    shingles. A bucket that is still oversized at full depth is returned as is.
    """
    depth = compute_depth(sets.count(), target_bucket_size)
    repetition_ids = sequence(
        lit(1).cast("long"), lit(compute_repetitions(threshold, depth, recall))
    )
    sets = sets.select("set_id", "size", "signature")
    buckets = _split_buckets(
        sets.withColumn("path", explode(repetition_ids)), threshold
    )
    leaf_buckets = []
    for _ in range(1, depth):
        oversized = buckets.filter(col("members") > target_bucket_size).select(
            "path", "set_id"
        )
        if oversized.isEmpty():
            break
        leaf_buckets.append(buckets.filter(col("members") <= target_bucket_size))
        buckets = _split_buckets(
            oversized.join(
                filter_possible_matches(sets, oversized, "set_id"), "set_id"
            ),
            threshold,
        )
    return functools.reduce(DataFrame.union, leaf_buckets, buckets)


def _split_buckets(buckets: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket into child buckets, dropping those with a single set."""
    uniform_draw = pmod(xxhash64("path"), lit(2**30)) / 2**30
    branch = explode(sequence(lit(1), floor(uniform_draw + 1 / threshold)))
    signature_index = pmod(xxhash64("path", "branch"), lit(SIGNATURE_LENGTH)).cast(
        "int"
    )
    child_path = xxhash64("path", "branch", col("signature")[signature_index])
    children = buckets.withColumn("branch", branch).select(
        child_path.alias("path"), "set_id", "size"
    )
    bucket_sizes = children.groupBy("path").agg(
        F.count("*").alias("members"), F.sum("size").alias("weight")
    )
    non_singletons = bucket_sizes.filter(col("members") > 1)
    return materialize(join_totals(children.drop("size"), non_singletons, ["path"]))
