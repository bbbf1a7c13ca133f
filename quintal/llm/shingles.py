"""Shingle sets (hashed word n-grams), their MinHash signatures and exact intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quintal.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
    split_words,
)

SIGNATURE_LENGTH = 128
_MULTIPLIERS = (mix64(np.arange(SIGNATURE_LENGTH)) >> 32).astype(np.uint32) | 1
_COLUMNS_PER_PRODUCT = 2048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word n-grams.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words, word_offsets = split_words(pc.utf8_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = word_offsets + np.arange(len(word_offsets)) * shingle_size
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[
        np.arange(len(words)) + offsets_to_row_indices(word_offsets) * shingle_size
    ] = word_hashes[encoded.indices.to_numpy()]
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(shingle_size), seed=1) | 1):
        shingle_hashes += padded[offset : offset + len(shingle_hashes)] * multiplier
    counts = np.maximum(
        np.diff(word_offsets) - shingle_size + 1, np.diff(word_offsets) > 0
    )
    return [
        _sorted_unique(shingle_hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def compute_minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return the MinHash signature of each non-empty set: its minimum under each permutation."""
    if not sets:
        return np.empty((0, SIGNATURE_LENGTH), np.uint32)
    shingles = (np.concatenate(sets) >> 32).astype(np.uint32)
    starts = lengths_to_offsets(list(map(len, sets)))[:-1]
    return np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )


def compute_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compute 1-bit MinHash sketches. Bits differ with probability (1 - Jaccard) / 2."""
    return np.packbits((mix64(signatures) & 1).astype(np.uint8), axis=1)


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the left and right sketches."""
    word_pairs = zip(left.view(np.uint64).T, right.view(np.uint64).T)
    return sum(np.bitwise_count(x[:, None] ^ y) for x, y in word_pairs)


def compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes between the left and right sets.

    Multiplies incidence matrices restricted to the shingles that could be shared. If both sides
    are the same list, the diagonal is meaningless.
    """
    sizes = np.zeros((len(left), len(right)), np.int64)
    if left is right:
        postings = [_build_postings(left)]
        shingles = postings[0][0]
    else:
        postings = [_build_postings(left), _build_postings(right)]
        shingles = np.sort(
            np.concatenate([_sorted_unique(shingles) for shingles, _ in postings])
        )
    shared_shingles = _sorted_unique(shingles[1:][shingles[1:] == shingles[:-1]])
    for start in range(0, len(shared_shingles), _COLUMNS_PER_PRODUCT):
        columns = shared_shingles[start : start + _COLUMNS_PER_PRODUCT]
        matrices = [
            _build_incidence_matrix(*side, n_sets, columns)
            for side, n_sets in zip(postings, sizes.shape)
        ]
        sizes += (matrices[0] @ matrices[-1].T).astype(np.int64)
    return sizes


def _build_postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles in ascending order, with the index of the set each came from."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    return (
        shingles[order],
        offsets_to_row_indices(lengths_to_offsets(list(map(len, sets))))[order],
    )


def _build_incidence_matrix(
    shingles: np.ndarray, set_indices: np.ndarray, n_sets: int, columns: np.ndarray
) -> np.ndarray:
    in_range = slice(
        shingles.searchsorted(columns[0]), shingles.searchsorted(columns[-1], "right")
    )
    column_indices = np.searchsorted(columns, shingles[in_range])
    is_match = columns[column_indices] == shingles[in_range]
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_indices[in_range][is_match], column_indices[is_match]] = 1
    return matrix


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
