"""SentencePiece encoding and decoding of a corpus, with the tokenizers library as the backend.

Edge cases: documents are read as described in ``quintal.llm.documents``, and each input row
produces one output row without a shuffle. Null or empty texts produce no ids, and long texts are
never truncated. When decoding, a null list is treated as empty, null or out-of-range ids map to the
unknown piece, and invalid UTF-8 is replaced with U+FFFD. Empty input produces no rows.
"""

import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, crc32, lit, transform
from sentencepiece import SentencePieceProcessor

from quintal.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unpack_bytes,
    unpack_lists,
)
from quintal.llm.character_map import CharacterMap
from quintal.llm.documents import texts
from quintal.llm.fragments import FragmentEncoder
from quintal.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from quintal.llm.workers import map_texts, prepare_session

PARITY_FRACTION = 1.0
# Each task holds two tokenizers and also decodes, so use a smaller cache and slice size.
_FRAGMENT_CACHE_SIZE = 160_000
_SLICE_SIZE = 512 << 10


class PieceCodec:
    """Encodes and decodes Arrow columns with one model, using ``threads`` threads per task."""

    def __init__(self, model: PieceModel, threads: int = 2):
        can_split = model.adds_space and model.keeps_words_apart
        self._encoder = FragmentEncoder(
            model.tokenizer, can_split, model.adds_space, threads, _FRAGMENT_CACHE_SIZE
        )
        self._content = model.content
        self._characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        # The dummy prefix space remains even if the character map deletes the entire text.
        keeps_dummy_prefix = model.adds_space and not model.removes_extra_spaces
        marker_ids = (
            token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.text == SPACE_MARKER
        )
        self._lone_space = next(marker_ids, None) if keeps_dummy_prefix else None
        self._surfaces = pa.array(
            [*model.surfaces(), model.unknown_surface], pa.large_binary()
        )
        # Decoding strips the leading space from the first non-skippable piece of each text.
        is_skippable = [
            kind == PieceType.CONTROL
            or (model.removes_extra_spaces and text == SPACE_MARKER)
            for text, _, kind in model.pieces
        ]
        has_leading_space = [
            piece.text.startswith(SPACE_MARKER) for piece in model.pieces
        ]
        strips_leading_space = model.adds_space or model.removes_extra_spaces
        self._begins = ~np.array([*is_skippable, False])
        self._loses_space = np.array([*has_leading_space, False]) & strips_leading_space

    @classmethod
    def from_file(cls, path: str, threads: int = 2) -> "PieceCodec":
        """Load a codec from a model file, which only needs to exist on the calling machine."""
        return cls(PieceModel.parse(Path(path).read_bytes()), threads)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self._characters is None:
            return to_list_array(*self._encoder.encode(column))
        normalized = pa.array(
            list(map(self._characters.apply, column.to_pylist())), pa.string()
        )
        ids, offsets = self._encoder.encode(normalized)
        if self._lone_space is not None:
            became_empty = (np.diff(offsets) == 0) & (
                pc.binary_length(column).to_numpy() > 0
            )
            ids = np.insert(ids, offsets[:-1][became_empty], self._lone_space)
            offsets = offsets + lengths_to_offsets(became_empty)
        return to_list_array(ids, offsets)

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = unpack_lists(column)
        ids = np.minimum(ids.astype(np.uint32), len(self._surfaces) - 1)
        data, byte_offsets = unpack_bytes(self._surfaces.take(ids))
        start_candidates = np.append(np.flatnonzero(self._begins.take(ids)), len(ids))
        token_starts = np.minimum(
            start_candidates[np.searchsorted(start_candidates, offsets[:-1])],
            offsets[1:],
        )
        byte_starts = byte_offsets[token_starts]
        has_tokens = token_starts < offsets[1:]
        byte_starts[has_tokens] += self._loses_space[ids[token_starts[has_tokens]]]
        content = data.tobytes()
        decoded = [
            content[start:end].decode(errors="replace")
            for start, end in zip(byte_starts, byte_offsets[offsets[1:]])
        ]
        return pa.array(decoded, pa.string())

    def agrees_with_sentencepiece(
        self, text: str, ids: list[int], decoded: str
    ) -> bool:
        """Return whether SentencePiece encodes ``text`` to ``ids`` and decodes them to ``decoded``."""
        return (
            self._library.encode(text) == ids and self._library.decode(ids) == decoded
        )

    @functools.cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)


def encode(
    documents: DataFrame, codec: PieceCodec, parity_share: float = PARITY_FRACTION
) -> DataFrame:
    """Encode each document, returning doc_id, ids, n_tokens, round_trip and parity.

    ``round_trip`` is true if decoding reproduces the original text. It is false if normalisation
    changes the text or the text contains the space marker. ``parity`` is true if encoding and
    decoding the full text both match the SentencePiece library. A ``parity_share`` below 1 checks
    only a hash-based sample of the texts and leaves ``parity`` null for the rest.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = broadcast_codec.value.encode(batch["text"])
        decoded = broadcast_codec.value.decode(ids)
        parity = [None] * len(batch)
        flat_ids, offsets = unpack_lists(ids)
        for i in pc.indices_nonzero(batch["drawn"]).to_pylist():
            token_ids = flat_ids[offsets[i] : offsets[i + 1]].tolist()
            parity_args = batch["text"][i].as_py(), token_ids, decoded[i].as_py()
            parity[i] = broadcast_codec.value.agrees_with_sentencepiece(*parity_args)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "round_trip": pc.equal(decoded, batch["text"]),
                "parity": pa.array(parity, pa.bool_()),
            }
        )

    is_sampled = crc32("text") < parity_share * 2**32
    schema = (
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    )
    return map_texts(
        texts(documents).withColumn("drawn", is_sampled),
        encode_batch,
        schema,
        _SLICE_SIZE,
    )


def decode(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode rows of doc_id and ids into rows of doc_id and text."""
    prepare_session(encoded.sparkSession)
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    ids = transform("ids", lambda token_id: coalesce(token_id.try_cast("int"), lit(-1)))
    return encoded.select("doc_id", decode_ids(coalesce(ids, array())).alias("text"))
