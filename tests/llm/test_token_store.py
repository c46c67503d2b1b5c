"""Tests for directly addressable codes and the token store built on them."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caregap.errors import InputError
from caregap.llm import queries
from caregap.llm.addressable_codes import CodeFileReader, find_optimal_widths, encode
from caregap.llm.token_store import TokenStore
from caregap.llm.tokenizing import TextEncoder, get_vocabulary_path
from caregap.llm.word_memo import WordCache, find_word_ends
from tests.llm.corpora import to_multiset, edge_case_rows

TOKENIZER_PATH = get_vocabulary_path(queries.BYTE_TOKENIZER)


def make_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


class ByteCountingFile:
    def __init__(self, content: bytes):
        self.content, self.bytes_read = content, 0

    def read_at(self, count: int, offset: int) -> bytes:
        self.bytes_read += count
        return self.content[offset : offset + count]


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=40),
    st.integers(1, 40),
)
@settings(deadline=None, max_examples=50)
def test_codes_round_trip_values_and_ranges(pattern, repeats):
    values = pattern * repeats
    reader = CodeFileReader(pa.BufferReader(encode(np.array(values, np.uint32))))
    assert [reader[position] for position in range(0, len(reader), 7)] == values[::7]
    assert reader.read(0, len(values)).tolist() == values
    assert (
        reader.read(len(values) // 3, len(values)).tolist()
        == values[len(values) // 3 :]
    )


def test_random_access_reads_few_bytes_from_compressed_file():
    values = np.minimum(np.random.default_rng(1).zipf(1.3, 500_000), 50_000).astype(
        np.uint32
    )
    source = ByteCountingFile(encode(values))
    reader = CodeFileReader(source)
    position = int(np.flatnonzero(values == 50_000)[-1])
    assert reader[position] == 50_000
    assert source.bytes_read < 100 * len(find_optimal_widths(values))
    assert len(source.content) < 1.1 * len(values)
    with pytest.raises(IndexError):
        reader.read(0, len(values) + 1)
    with pytest.raises(InputError):
        CodeFileReader(ByteCountingFile(b"PAR1"))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    with open(get_vocabulary_path(name), "rb") as vocab_file:
        encoder = TextEncoder(vocab_file.read())
        reference = make_reference_encoder(vocab_file.name)

    @given(st.lists(st.text("as'1.,!é漢 \n\t\r  \x85\x1f", max_size=30), max_size=4))
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        ids, lengths = encoder.stream(pa.array(texts, pa.large_binary()), 0)
        assert ids.tolist() == [
            token_id for text in texts for token_id in reference(text)
        ]
        assert lengths.tolist() == [len(reference(text)) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize(("megabytes", "conversions"), [(1, 3), (0, 6)])
def test_word_cache_recomputes_only_when_capacity_is_exceeded(megabytes, conversions):
    converted = []
    texts = pa.array([b"to be or be", b"", b"to"], pa.large_binary())
    cache = WordCache(
        lambda words: converted.extend(words) or map(bytes.upper, words), megabytes
    )
    for _ in range(2):
        assert cache.apply(texts, find_word_ends(texts, b" ")).to_pylist() == [
            b"TO BE OR BE",
            b"",
            b"TO",
        ]
    assert len(converted) == conversions


def test_store_contains_all_rows_in_doc_id_order(odd_docs, table, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    store_dir = str(tmp_path / "a 100% store")
    reference = make_reference_encoder(TOKENIZER_PATH)
    store = TokenStore.write(odd_docs, store_dir, TOKENIZER_PATH, 0)
    rows = store.documents().orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        ((i, reference(t)) for i, t in edge_case_rows()), key=repr
    )
    assert [doc_id for doc_id, _ in actual] == [
        -2,
        3,
        4,
        4,
        4,
        5,
        6,
        7,
        8,
        9,
        2**40,
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum([0, *(len(i) for _, i in actual)])[
        :-1
    ].tolist()

    lookup_keys = [
        (2**40, 123_456),
        (5, 0),
        (5, 1),
        (5, -1),
        (1, 0),
        (None, 0),
        (5, None),
    ]
    assert set(
        to_multiset(store.tokens_at(table("doc_id long, position long", lookup_keys)))
    ) == {
        (2**40, 123_456, dict(actual)[2**40][123_456]),
        (5, 0, 0),
    }
    with pytest.raises(InputError, match="already"):
        TokenStore.write(odd_docs, store_dir, TOKENIZER_PATH, 0)


def test_empty_input_produces_empty_store(no_docs, tmp_path):
    assert (
        TokenStore.write(no_docs, str(tmp_path), TOKENIZER_PATH, 0).documents().count()
        == 0
    )


def test_query_round_trips_all_sample_documents(spark, sample_folder):
    reference = make_reference_encoder(TOKENIZER_PATH)
    expected = set()
    start = 0
    for row in (
        queries.read_table(spark, sample_folder, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array(reference(row.text), "<u4")
        expected.add((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        set(to_multiset(queries.stored_token_ids(spark, str(sample_folder))))
        == expected
    )
