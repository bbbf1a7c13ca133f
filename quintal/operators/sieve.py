"""A fixed-size, single-hash Bloom filter that prunes rows of a wide table before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# The bitmap has at most this many rows of two integers, regardless of the key count. Beyond tens of
# millions of keys it saturates and prunes fewer rows, but it never produces false negatives.
BITMAP_WORDS = 1 << 20


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, join_key: Column | str
) -> DataFrame:
    """Return every row whose ``join_key`` value occurs in ``keys_df``, plus a few false positives."""
    return _join_bitmap(df, keys_df, join_key, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, join_key: Column | str
) -> DataFrame:
    """Return exactly the rows that ``filter_possible_matches`` excludes."""
    return _join_bitmap(df, keys_df, join_key, "left_anti")


def _join_bitmap(
    df: DataFrame, keys_df: DataFrame, join_key: Column | str, how: str
) -> DataFrame:
    word_index, bit_mask = _bit_address(join_key)
    bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    is_bit_set = (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(col("sieve_bits")) != 0
    )
    return df.join(broadcast(bitmap), is_bit_set, how)


def _bit_address(join_key: Column | str) -> tuple[Column, Column]:
    key_hash = xxhash64(join_key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1), bit_mask
