"""Parity tests for the reimplemented tokenizer against the SentencePiece library."""

import math
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quintal.errors import InputError
from quintal.llm import pieces, queries
from quintal.llm.fragments import resolve_tokenizer_path
from quintal.llm.piece_model import PieceModel, _iter_protobuf_fields
from tests.llm.awkward_text import EDGE_CASE_TEXTS
from tests.llm.corpora import documents, normalize_rows, make_edge_case_rows, prose

# Later protobuf fields override earlier ones, so appending these bytes creates model variants.
VARIANTS = {
    "as published": b"",
    "unigram": b"\x12\x02\x18\x01",
    "no added space": b"\x1a\x02\x18\x00",
    "extra spaces removed": b"\x1a\x02\x20\x01",
}


def read_model_bytes():
    return Path(resolve_tokenizer_path(queries.PIECE_VOCABULARY)).read_bytes()


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    varint_groups = [
        len(payload) >> shift & 0x7F for shift in range(0, len(payload).bit_length(), 7)
    ]
    return (
        bytes(
            [
                field_number * 8 + 2,
                *(group | 0x80 for group in varint_groups[:-1]),
                varint_groups[-1],
            ]
        )
        + payload
    )


def with_log_probabilities(model_bytes):
    """Yield the model's fields with Zipfian scores, quantized so their sums have no rounding error."""
    for rank, piece in enumerate(PieceModel.parse(model_bytes).pieces):
        score = struct.pack("<f", round(-256 * math.log(rank + 2)) / 256)
        yield encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.text.encode())
            + b"\x15"
            + score
            + bytes([0x18, piece.kind]),
        )
    yield from (
        encode_protobuf_field(number, value)
        for number, value in _iter_protobuf_fields(model_bytes)
        if number != 1
    )


@pytest.mark.parametrize("variant", VARIANTS)
def test_parity_on_edge_case_text(variant):
    model_bytes = read_model_bytes()
    if variant == "unigram":
        model_bytes = b"".join(with_log_probabilities(model_bytes))
    model = PieceModel.parse(model_bytes + VARIANTS[variant])
    codec = pieces.PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model.content)

    @given(EDGE_CASE_TEXTS)
    @example(["\n the"])
    @settings(max_examples=150, deadline=None, derandomize=True, database=None)
    def check_parity(texts):
        ids = codec.encode(pa.array(texts))
        actual = ids.to_pylist()
        expected = reference.encode(texts, num_threads=1)
        assert actual == expected
        assert codec.decode(ids).to_pylist() == [
            reference.decode(row) for row in actual
        ]

    check_parity()


def test_finds_best_segmentation_when_scores_exceed_single_precision():
    """The published space marker scores -1e9, so SentencePiece loses the other scores to rounding."""
    model = PieceModel.parse(read_model_bytes() + VARIANTS["unigram"])
    (ids,) = pieces.PieceCodec(model).encode(pa.array(["\n the"])).to_pylist()
    scores = {piece.text: piece.score for piece in model.pieces}
    assert scores["▁t"] + scores["he"] > scores["▁the"]
    assert [model.pieces[token_id].text for token_id in ids] == [
        "▁",
        "<0x0A>",
        "▁t",
        "he",
    ]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    "variant", ["as published", "no added space", "extra spaces removed"]
)
def test_parity_with_precompiled_charsmap(rules, variant):
    charsmap = (
        Path(sentencepiece.__file__).parent / f"package_data/{rules}.bin"
    ).read_bytes()
    model = PieceModel.parse(
        read_model_bytes()
        + encode_protobuf_field(3, encode_protobuf_field(2, charsmap))
        + VARIANTS[variant]
    )
    codec = pieces.PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model.content)
    combining_text = st.text(
        "eAﬁｶﾞ¨ \r\n\x02\u0301\u0302\u0323\u1112\u1161\u11ab", max_size=12
    )

    @given(EDGE_CASE_TEXTS | st.lists(combining_text, min_size=1, max_size=6))
    @example(["a\r\nb", "Vie\u0323\u0302t", "ｶﾞｷﾞ", "\u1112\u1161\u11ab", "\x02", ""])
    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    def check_parity(texts):
        assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
            texts, num_threads=1
        )

    check_parity()


@pytest.mark.parametrize(
    "damage", [lambda m: m[:1000], lambda m: m + b"\x12\x02\x18\x03"]
)
def test_rejects_corrupt_or_unsupported_model(damage):
    with pytest.raises(InputError):
        PieceModel.parse(damage(read_model_bytes()))


def test_edge_case_documents_round_trip(spark):
    codec = queries.load_piece_codec()
    rows = make_edge_case_rows()
    encoded_df = pieces.encode(
        documents(spark, rows, partitions=9), codec, parity_share=1
    )
    assert {(row.round_trip, row.parity) for row in encoded_df.collect()} == {
        (True, True)
    }
    assert sorted(map(tuple, pieces.decode(encoded_df, codec).collect())) == sorted(
        normalize_rows(rows)
    )


def test_checks_parity_for_every_text_by_default(spark):
    rows = [(n, prose(n)) for n in range(50)]
    encoded_df = pieces.encode(documents(spark, rows), queries.load_piece_codec())
    assert [row.parity for row in encoded_df.collect()] == [True] * len(rows)


def test_decode_handles_null_control_and_invalid_ids(spark):
    lead_byte_id = 3 + 0xE6
    rows = [(1, None), (2, [1, 2]), (3, [None, 10**12]), (4, [lead_byte_id])]
    df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    decoded = dict(pieces.decode(df, queries.load_piece_codec()).collect())
    assert decoded == {1: "", 2: "", 3: " ⁇  ⁇ ", 4: "�"}
