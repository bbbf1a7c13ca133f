"""Parse a SentencePiece model file and build an equivalent with the tokenizers library."""

import enum
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

from quintal.errors import InputError

SPACE_MARKER = "▁"

# Protobuf field numbers used in the model file.
_PIECES = 1
_TRAINER_SPEC = 2
_NORMALIZER_SPEC = 3
_DENORMALIZER_SPEC = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(enum.IntEnum):
    """Piece types, with values matching the protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and encoding settings. A piece's id is its index in ``pieces``."""

    content: bytes
    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_space: bool
    removes_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise InputError if its encoding cannot be reproduced."""
        try:
            fields = list(_iter_protobuf_fields(content))
            pieces = [
                _parse_piece(value)
                for field_number, value in fields
                if field_number == _PIECES
            ]
            trainer, normalizer, denormalizer = (
                dict(
                    _iter_protobuf_fields(
                        b"".join(
                            value
                            for field_number, value in fields
                            if field_number == spec_field
                        )
                    )
                )
                for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC, _DENORMALIZER_SPEC)
            )
        except (LookupError, TypeError, ValueError, struct.error) as error:
            raise InputError("This is not a SentencePiece model.") from error
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        piece_types = {piece.kind for piece in pieces}
        unsupported = {
            "no unknown piece": PieceType.UNKNOWN not in piece_types,
            "user-defined or unused pieces": piece_types
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
            "a word or character vocabulary": model_type not in (_UNIGRAM, _BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unmarked spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "denormalisation rules": denormalizer.get(_CHARACTER_MAP),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise InputError(
                f"Cannot use a SentencePiece model with {', '.join(reasons)}."
            )
        return cls(
            content=content,
            pieces=pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            removes_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece crosses the boundary between a word and the following space."""
        boundary_pattern = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
        return not any(boundary_pattern.search(piece.text) for piece in self.pieces)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same ids. The character map must be applied first."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = self._normalizer()
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface.encode(),
        }
        return [
            (
                bytes.fromhex(text[3:-1])
                if kind == PieceType.BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    def _normalizer(self) -> normalizers.Normalizer:
        steps = []
        if self.removes_extra_spaces:
            steps.append(normalizers.Replace(Regex(r"(?<![^ ]) +"), ""))
            steps.append(normalizers.Replace(Regex(rf"[ {SPACE_MARKER}]+\z"), ""))
        if self.adds_space:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _spellings(self) -> list[str]:
        """Return the token strings, prefixing unknown and control tokens with a literal space.

        Normalised text has no literal spaces, so input can never match these tokens.
        """
        special_types = (PieceType.UNKNOWN, PieceType.CONTROL)
        return [
            f" {text}" if kind in special_types else text
            for text, _, kind in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Model:
        # A byte token such as <0x41> must score below any other segmentation of that literal text.
        min_score = min(piece.score for piece in self.pieces)
        scores = [
            min_score * len(text) - 1 if kind == PieceType.BYTE else score
            for text, score, kind in self.pieces
        ]
        vocabulary = list(zip(self._spellings(), scores))
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, inferring the merge rules because the file does not store them.

        Two pieces merge if their concatenation is also a piece, ranked by that piece's score. Ties
        go to the leftmost pair, so merges with a longer left part sort first.
        """
        piece_scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in piece_scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in piece_scores and text[split_pos:] in piece_scores
        )
        tokens = self._spellings()
        return models.BPE(
            vocab={text: token_id for token_id, text in enumerate(tokens)},
            merges=[(left, right) for _, _, left, right in merges],
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Values are integers for varints and bytes otherwise."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        if offset > len(message):
            raise ValueError("The message is cut short.")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
