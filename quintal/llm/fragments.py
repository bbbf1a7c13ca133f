"""Encode texts with the tokenizers library, tokenizing each distinct word only once.

Neither a byte-level BPE nor a SentencePiece vocabulary has a token that spans a visible character
and the space after it. Texts can therefore be split before such spaces, and concatenating the
fragments' token ids gives the token ids of the text. Most fragments recur, which makes this several
times faster than encoding the texts directly.
"""

import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from quintal.llm.arrays import to_binary_array, lengths_to_offsets, unpack_bytes

FRAGMENT_CACHE_SIZE = 500_000
_MAX_CACHED_FRAGMENT_LENGTH = 32
_FRAGMENTS_PER_INPUT = 128
_INPUTS_PER_BATCH = 64
# No fragment can contain this string, because texts are split at the space inside it.
_SEPARATOR = "\x7f \x02"
_SPACE = ord(" ")
# The last two bytes of each non-ASCII whitespace character, and of SentencePiece's space marker.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class FragmentEncoder:
    """A broadcastable encoder; each worker's copy keeps a bounded cache of encoded fragments.

    Each worker calls ``tokenizer_factory`` to create its own tokenizer. ``may_cut`` indicates that
    texts can safely be split for this tokenizer, as described in the module docstring; otherwise
    they are encoded whole. ``adds_space`` indicates that the tokenizer prepends a space to every
    input.
    """

    def __init__(
        self,
        tokenizer_factory: Callable[[], Tokenizer],
        may_cut: bool,
        adds_space: bool,
        num_threads: int = 1,
        cache_size: int = FRAGMENT_CACHE_SIZE,
    ):
        self._build = tokenizer_factory
        self._may_cut = may_cut
        self._adds_space = adds_space
        self._threads = num_threads
        self._remembered = cache_size
        self._tokenizer: Tokenizer | None = None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if not self._may_cut:
            id_lists = self._encode_batch(texts.to_pylist())
            return np.fromiter(
                itertools.chain(*id_lists), np.int32
            ), lengths_to_offsets(list(map(len, id_lists)))
        fragments, text_offsets = self._cut(texts)
        dict_encoded = fragments.dictionary_encode()
        unique_fragments = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        packed_ids = list(map(self._known.get, unique_fragments))
        cache_misses = {
            index: unique_fragments[index]
            for index, ids in enumerate(packed_ids)
            if ids is None
        }
        for index, ids in zip(
            cache_misses,
            self._encode_fragments(list(cache_misses.values())),
            strict=True,
        ):
            packed_ids[index] = ids
            if (
                len(self._known) < self._remembered
                and len(cache_misses[index]) <= _MAX_CACHED_FRAGMENT_LENGTH
            ):
                self._known[cache_misses[index]] = ids
        data, byte_offsets = unpack_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.int32), byte_offsets[text_offsets] // 4

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = unpack_bytes(texts)
        if self._adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], _SPACE)
            offsets = offsets + lengths_to_offsets(non_empty)
        space_positions = (
            np.flatnonzero((data[1:] == _SPACE) & (data[:-1] > _SPACE)) + 1
        )
        preceding_bytes = (
            data[space_positions - 2].astype(np.uint16) << 8 | data[space_positions - 1]
        )
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[space_positions] = ~np.isin(
            preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES
        )
        # Splitting off a trailing space would produce an empty input, which gets no prefix space.
        is_split_point[offsets - 1] = False
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return to_binary_array(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """Return each fragment's packed token ids, joining fragments to reduce per-input overhead."""
        packed_ids = []
        for batch in _chunks(fragments, _FRAGMENTS_PER_INPUT * _INPUTS_PER_BATCH):
            delimited = [
                fragment[self._adds_space :].decode() + _SEPARATOR for fragment in batch
            ]
            id_lists = self._encode_batch(
                list(map("".join, _chunks(delimited, _FRAGMENTS_PER_INPUT)))
            )
            ids = np.fromiter(itertools.chain(*id_lists), np.int32)
            separator_offsets = (
                np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR)) * 4
            ).tolist()
            id_bytes = ids.tobytes()
            packed_ids += [
                id_bytes[start + 4 : end]
                for start, end in zip([-4, *separator_offsets], separator_offsets)
            ]
        return packed_ids

    def _encode_batch(self, inputs: list[str]) -> list[list[int]]:
        if self._tokenizer is None:
            # The library sizes its thread pool only once, and uses every core by default.
            os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
            self._tokenizer = self._build()
            if self._may_cut:
                self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _chunks(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]
