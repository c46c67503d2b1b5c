"""Tests for the rebuilt SentencePiece models, checked against the ``sentencepiece`` library."""

import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from caregap.errors import InputError
from caregap.llm import queries
from caregap.llm.piece_model import PieceType, PieceModel
from caregap.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from caregap.llm.tokenizing import get_vocabulary_path

MODEL_PATH = get_vocabulary_path(queries.PIECE_MODEL)

FRAGMENTS = [*"ab \n.,)éﬁ漢🙂", "ab", "the", " " * 7, "<s>", "<0x41>", "12"]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def build_unigram_model(byte_fallback: bool, normalizer: bytes) -> bytes:
    """Build a serialized unigram model with synthetic scores whose sums never tie."""
    normal_pieces = [*"▁abthe<s>fi", "ab", "▁a", "▁ab", "the", "▁th"]
    pieces = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -((3 + 2 * n) ** 0.51), PieceType.NORMAL)
        for n, text in enumerate(normal_pieces)
    ]
    serialized_pieces = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    )
    return (
        b"".join(serialized_pieces)
        + field(2, field(35, byte_fallback))
        + field(3, normalizer)
    )


MODELS = {
    "bpe": Path(MODEL_PATH).read_bytes(),
    "unigram with bytes": build_unigram_model(True, field(4, False)),
    "unigram without prefix": build_unigram_model(
        True, field(3, False) + field(4, False)
    ),
    "unigram with unknowns": build_unigram_model(False, b""),
    "unigram with NFKC": build_unigram_model(
        True,
        SentencePieceNormalizer(
            rule_name="nmt_nfkc",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=True,
        ).serialized_normalizer_spec(),
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_codec_matches_sentencepiece_library(name):
    codec = PieceCodec(MODELS[name])
    reference = SentencePieceProcessor(model_proto=MODELS[name])

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=3
        )
    )
    @settings(deadline=None, max_examples=300, derandomize=True)
    def check_parity(texts):
        ids = codec.encode(texts)
        assert ids.to_pylist() == reference.encode(texts)
        assert codec.decode(ids).to_pylist() == list(
            map(reference.decode, ids.to_pylist())
        )

    check_parity()


def test_parity_check_detects_mismatch():
    codec = PieceCodec(MODELS["bpe"])
    assert codec.parity(["one", "two"], codec.encode(["one", "three"])) == [True, False]


@pytest.mark.parametrize(
    "content", [b"", b"{}", MODELS["bpe"][:1000], field(2, field(3, 4))], ids=len
)
def test_rejects_invalid_model_files(content):
    with pytest.raises(InputError):
        PieceModel.parse(content)


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    rows = decode_pieces(encode_pieces(odd_docs, MODEL_PATH), MODEL_PATH).collect()
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert (row.ids, row.decoded) == (
            reference.encode(row.text or ""),
            row.text or "",
        )
        assert (row.parity, row.round_trip, row.row) == (True, True, "mine")
    assert decode_pieces(encode_pieces(no_docs, MODEL_PATH), MODEL_PATH).count() == 0


def test_decodes_null_special_and_out_of_range_ids(table):
    id_lists = [None, [], [1, 272, 2], [None], [-5], [32_000], [3 + 0xFF]]
    decoded_df = decode_pieces(
        table("n int, ids array<int>", enumerate(id_lists)), MODEL_PATH
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "the",
        *[" ⁇ "] * 3,
        "�",
    ]


def test_query_has_parity_and_round_trips_on_full_sample(spark, sample_folder):
    encoded_df = queries.sentencepiece_round_trip(spark, str(sample_folder))
    valid_df = encoded_df.filter("parity AND round_trip")
    assert (
        valid_df.count()
        == queries.read_table(spark, sample_folder, "documents").count()
    )
