"""SentencePiece encoding and decoding of a corpus, with the ``tokenizers`` library as backend."""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from caregap.llm.documents import pack_rows, unpack_rows
from caregap.llm.piece_model import SPACE_MARKER, PieceModel
from caregap.llm.tokenizing import (
    encode_words,
    broadcast_vocabulary,
    configure_task_threads,
)
from caregap.llm.word_memo import WordCache
from caregap.llm.workers import iter_byte_slices, cut, flatten, ship_library

_ID_BYTES = 4
_ENCODED_SCHEMA = "ids array<int>, parity boolean, round_trip boolean"


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = True) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``ids``, ``parity`` and ``round_trip`` columns.

    ``parity`` is true if the ``sentencepiece`` library produces identical ids, and ``round_trip``
    is true if the ids decode to the original text. Both are null if ``verify`` is false, which cuts
    the runtime by more than half. Null text is treated as empty and has no ids. No BOS or EOS token
    is added, and control piece names are encoded as ordinary text. Rows are processed
    independently: duplicates are kept, and empty input gives empty output.

    Each task encodes its batches using ``spark.task.cpus`` threads.
    """
    packed = pack_rows(docs)
    schema = StructType([*packed.schema, *StructType.fromDDL(_ENCODED_SCHEMA)])
    encoded = packed.mapInArrow(
        partial(_encode_batches, _broadcast_model(docs, model_path), verify), schema
    )
    return unpack_rows(encoded, {name: col(name) for name in schema.names[1:]})


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    This restores the original text unless the model normalized it or it contained the space
    marker. Control ids are dropped, invalid UTF-8 bytes become U+FFFD, and null or
    out-of-vocabulary ids decode as the unknown piece. A null or empty list gives an empty string.
    """
    model = _broadcast_model(df, model_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_codec(model.value).decode(ids)

    decode_udf = arrow_udf(decode_batch, "string").asNondeterministic()
    return unpack_rows(
        pack_rows(df, decode_udf("ids").alias("decoded")), {"decoded": col("decoded")}
    )


class PieceCodec:
    """Batch encoder and decoder for one SentencePiece model, with per-word caching."""

    def __init__(self, content: bytes, threads: int = 1):
        model = PieceModel.parse(content)
        decoder = model.decoder()
        surfaces = [*model.surfaces(), model.unknown_text]

        def decode_word(ids: bytes) -> bytes:
            return decoder.decode(
                [surfaces[token_id] for token_id in memoryview(ids).cast("I")]
            ).encode()

        self._normalizer = model.normalizer()
        self._breaks = model.breaks().T.ravel()
        self._strips_prefix = model.adds_prefix or model.squeezes_spaces
        self._starts_word = np.array(
            [surface.startswith(SPACE_MARKER) for surface in surfaces]
        )
        self._is_visible = np.array([surface != "" for surface in surfaces])
        self._starts_character = ~np.isin(
            surfaces, [f"<0x{n:X}>" for n in range(0x80, 0xC0)]
        )
        self._to_ids = WordCache(partial(encode_words, model.encoder()), megabytes=128)
        self._to_text = WordCache(lambda words: map(decode_word, words), megabytes=16)
        self._original = SentencePieceProcessor(
            model_proto=content, num_threads=threads
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = pa.array(
            map(self._normalizer.normalize_str, texts), pa.large_binary()
        )
        data, _ = flatten(normalized)
        byte_pairs = data[:-1] | data[1:].astype(np.uint16) << 8
        word_starts = np.flatnonzero(self._breaks.take(byte_pairs)) + 1
        data, offsets = flatten(self._to_ids.apply(normalized, word_starts))
        return pa.ListArray.from_arrays(offsets // _ID_BYTES, data.view(np.int32))

    def parity(self, texts: list[str], ids: pa.ListArray) -> list[bool]:
        """Check whether the ``sentencepiece`` library encodes each text to the given ids."""
        ids_per_text = np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
        pairs = zip(ids_per_text, self._original.encode(texts), strict=True)
        return [actual.tolist() == expected for actual, expected in pairs]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        offsets = (
            np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
            * _ID_BYTES
        )
        values = ids.flatten().cast(pa.int32()).fill_null(-1).to_numpy()
        chunks = iter_byte_slices(cut(values, offsets))
        return pa.concat_arrays([self._decode(chunk) for _, chunk in chunks])

    def _decode(self, packed_ids: pa.LargeBinaryArray) -> pa.StringArray:
        data, offsets = flatten(packed_ids)
        ids = np.minimum(data.view(np.uint32), len(self._starts_word) - 1)
        # Only byte pieces that belong to the same UTF-8 character need to be decoded together.
        char_starts = np.flatnonzero(self._starts_character.take(ids)) * _ID_BYTES
        texts = self._to_text.apply(cut(ids, offsets), char_starts).cast(pa.string())
        if not self._strips_prefix:
            return texts
        visible_positions = np.flatnonzero(self._is_visible[ids])
        first_visible = np.searchsorted(visible_positions, offsets[:-1] // _ID_BYTES)
        has_prefix = np.append(self._starts_word[ids[visible_positions]], False)[
            first_visible
        ]
        return pc.if_else(has_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast a model file, validating it on the driver to fail before any task starts."""
    model = broadcast_vocabulary(df.sparkSession, model_path)
    PieceModel.parse(model.value)
    ship_library(df.sparkSession)
    return model


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content, configure_task_threads())


def _encode_batches(
    model: Broadcast, verify: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codec = _get_codec(model.value)
        for row_slice, values in iter_byte_slices(batch["row"].field("text")):
            texts = [value.decode(errors="replace") for value in values.to_pylist()]
            ids = codec.encode(texts)
            parity = round_trip = pa.nulls(len(texts), pa.bool_())
            if verify:
                parity = codec.parity(texts, ids)
                round_trip = pc.equal(codec.decode(ids).cast(values.type), values)
            yield pa.record_batch(
                {
                    "row": batch["row"][row_slice],
                    "ids": ids,
                    "parity": parity,
                    "round_trip": round_trip,
                }
            )
