"""A minimal perfect hash function for 64-bit keys, queried in place (Limasset et al., 2017).

Each level is a bitmap. A key is assigned to the first level where it does not collide with another
unassigned key, and its index is the rank of its bit (the number of set bits before it). Each 64-bit
word is stored with its cumulative rank, so a lookup reads 16 bytes per level and visits fewer than
two levels on average.
"""

from collections.abc import Callable, Sequence

import numpy as np

from quintal.llm.arrays import lengths_to_offsets, mix64

WORD_DTYPE = np.dtype([("bits", "<u8"), ("before", "<u8")])
_BITS_PER_KEY = 2


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Build the hash for distinct keys, returning per-level word counts and concatenated words."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("A perfect hash needs distinct keys.")
    levels = []
    while len(keys):
        num_words = -(-len(keys) * _BITS_PER_KEY // 64)
        bit_positions = _hash_to_bit_positions(keys, len(levels), num_words)
        has_single_key = np.bincount(bit_positions, minlength=num_words * 64) == 1
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        keys = keys[~has_single_key[bit_positions]]
    words = np.zeros(sum(map(len, levels)), WORD_DTYPE)
    words["bits"] = np.concatenate(levels) if levels else 0
    words["before"] = lengths_to_offsets(np.bitwise_count(words["bits"]))[:-1]
    return list(map(len, levels)), words


def numbers(
    keys: np.ndarray,
    level_sizes: Sequence[int],
    read_words: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Look up each key's unique index in [0, n). Unknown keys return an arbitrary index or -1."""
    indices = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    for level, (level_offset, num_words) in enumerate(
        zip(lengths_to_offsets(level_sizes), level_sizes)
    ):
        word_index, bit_index = np.divmod(
            _hash_to_bit_positions(keys[pending], level, num_words), 64
        )
        words = read_words(level_offset + word_index)
        mask = np.uint64(1) << bit_index.astype(np.uint64)
        is_hit = words["bits"] & mask != 0
        ranks = words["before"] + np.bitwise_count(words["bits"] & (mask - 1))
        indices[pending[is_hit]] = ranks[is_hit]
        pending = pending[~is_hit]
    return indices


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (mix64(keys, level + 1) % np.uint64(num_words * 64)).astype(np.int64)
