"""Generalized suffix array over integer sequences, built by prefix doubling on DataFrames.

Suffixes are first keyed by their leading symbols. Each iteration then doubles the prefix length
covered by the sort key, by pairing a suffix's rank with the rank of the suffix one prefix length
ahead (Manber and Myers, 1993). Sequences with no tied suffixes are skipped in later iterations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from quintal.operators.ranking import add_row_numbers
from quintal.scratch import materialize

HEAD_SYMBOLS = 8
SUFFIX_KEY = ["sequence_id", "offset"]


def build_suffix_array(
    sequences: DataFrame, head_symbols: int = HEAD_SYMBOLS
) -> DataFrame:
    """Sort all suffixes of ``symbols``, an array of longs keyed by a unique ``sequence_id``.

    Returns sequence_id, offset (0-based), slot (1-based sort position) and lcp, the length of the
    longest common prefix with the previous suffix. Equal suffixes occupy adjacent slots.
    """
    prefixes = transform(
        "symbols", lambda _, i: F.slice("symbols", i + 1, head_symbols)
    )
    suffixes = (
        sequences.withColumn("size", size("symbols"))
        .select("sequence_id", "size", posexplode(prefixes).alias("offset", "key"))
        .select(*SUFFIX_KEY, (col("size") - col("offset")).alias("remaining"), "key")
    )
    levels: dict[int, DataFrame] = {}
    current_level, prefix_len = suffixes, head_symbols
    while not (
        tied_ids := materialize(_find_tied_sequences(current_level, prefix_len))
    ).isEmpty():
        current_level = levels[prefix_len] = materialize(
            _double_prefixes(current_level.join(tied_ids, "sequence_id"), prefix_len)
        )
        prefix_len *= 2

    # Each level is a subset of the previous one. Join smallest first so the full table joins once.
    level_keys = [
        level.select(*SUFFIX_KEY, col("key").alias(f"key_{n}"))
        for n, level in levels.items()
    ]
    joined, *larger_levels = reversed(
        [suffixes.select(*SUFFIX_KEY, "key"), *level_keys]
    )
    for level in larger_levels:
        joined = level.join(joined, SUFFIX_KEY, "left")
    sorted_suffixes = add_row_numbers(
        joined,
        ["key", *(f"key_{prefix_len}" for prefix_len in levels), *SUFFIX_KEY],
        "slot",
    )
    return _with_lcp(sorted_suffixes, levels, head_symbols)


def _find_tied_sequences(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Return the ids of sequences with a suffix tied on its first ``prefix_len`` symbols."""
    candidates = suffixes.filter(col("remaining") >= prefix_len)
    duplicate_keys = candidates.groupBy("key").count().filter(col("count") > 1)
    sequence_keys = candidates.select("key", "sequence_id")
    return (
        sequence_keys.join(duplicate_keys, "key", "left_semi")
        .select("sequence_id")
        .distinct()
    )


def _double_prefixes(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Replace keys covering ``prefix_len`` symbols with rank pairs covering twice as many.

    Only distinct keys are sorted, which avoids skew and keeps ranks stable across task retries.
    """
    ranks = suffixes.select("key").distinct().orderBy("key")
    ranks = ranks.withColumn("rank", monotonically_increasing_id())
    next_rank = lead("rank", prefix_len, -1).over(
        Window.partitionBy("sequence_id").orderBy("offset")
    )
    doubled_key = array("rank", next_rank).alias("key")
    return suffixes.join(ranks, "key").select(*SUFFIX_KEY, "remaining", doubled_key)


def _with_lcp(
    sorted_suffixes: DataFrame, levels: dict[int, DataFrame], head_symbols: int
) -> DataFrame:
    """Add the longest common prefix (LCP) length between each suffix and its predecessor.

    Most pairs differ within the first ``head_symbols`` symbols. The rest use each level's ranks to
    skip equal blocks, longest first, and then compare the symbols that follow.
    """
    previous = sorted_suffixes.select(
        (col("slot") + 1).alias("slot"),
        col("sequence_id").alias("other_sequence_id"),
        col("offset").alias("other_offset"),
        col("key").alias("other_ahead"),
    )
    current = sorted_suffixes.select(
        *SUFFIX_KEY, "slot", lit(0).alias("lcp"), col("key").alias("ahead")
    )
    pairs = materialize(_extend_lcp(current.join(previous, "slot", "left")))
    is_tied = col("lcp") == head_symbols
    tied_pairs = pairs.filter(is_tied)
    for prefix_len, level in reversed(levels.items()):
        tied_pairs = _lookup_after_prefix(
            tied_pairs, level.filter(col("remaining") >= prefix_len), col("key")[0]
        )
        match_len = when(col("ahead") == col("other_ahead"), prefix_len).otherwise(0)
        tied_pairs = tied_pairs.withColumn("lcp", col("lcp") + match_len).drop(
            "ahead", "other_ahead"
        )
    tied_pairs = _extend_lcp(
        _lookup_after_prefix(tied_pairs, sorted_suffixes, col("key"))
    )
    return (
        pairs.filter(~is_tied)
        .unionByName(tied_pairs)
        .select(*SUFFIX_KEY, "slot", "lcp")
    )


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    matches = zip_with("ahead", "other_ahead", lambda x, y: x.eqNullSafe(y))
    match_len = zeroifnull(
        array_position(array_append(matches, False), False) - 1
    ).cast("int")
    return pairs.withColumn("lcp", col("lcp") + match_len).drop("ahead", "other_ahead")


def _lookup_after_prefix(
    pairs: DataFrame, suffixes: DataFrame, value: Column
) -> DataFrame:
    """Look up ``value`` for both suffixes of each pair, just past their known common prefix."""
    for side in ("", "other_"):
        lookup = suffixes.select(
            col("sequence_id").alias("at_sequence"),
            col("offset").alias("at_offset"),
            value.alias(f"{side}ahead"),
        )
        join_condition = (col("at_sequence") == col(f"{side}sequence_id")) & (
            col("at_offset") == col(f"{side}offset") + col("lcp")
        )
        pairs = pairs.join(lookup, join_condition, "left").drop(
            "at_sequence", "at_offset"
        )
    return pairs
