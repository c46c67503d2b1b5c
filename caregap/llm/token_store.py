"""Compressed on-disk storage for a tokenized corpus, with random access to individual tokens.

``codes/`` holds the ids in :mod:`~caregap.llm.addressable_codes` segment files, whose names sort in
corpus order. ``index/`` is a Parquet table with one row per document: ``doc_id``, ``start`` within
the corpus, ``n_tokens``, ``segment`` and ``offset`` within that segment.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caregap.errors import InputError
from caregap.llm import addressable_codes
from caregap.llm.addressable_codes import CodeFileReader
from caregap.llm.documents import materialize_compressed
from caregap.llm.raw_files import open_file, write_file_atomically
from caregap.llm.tokenizing import ID_DTYPE, broadcast_vocabulary, text_encoder
from caregap.llm.workers import iter_byte_slices, ship_library
from caregap.operators.ranking import ascending, add_running_totals
from caregap.session import get_shuffle_partitions
from caregap.sources.files import Folder

_INDEX_SCHEMA = "doc_id long, segment string, offset long, n_tokens long"


class TokenStore:
    """Reads and writes the token ids of a corpus stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder).qualified

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
    ) -> "TokenStore":
        """Tokenize each text, append ``end_id``, and store all ids in ascending ``doc_id`` order.

        A null or empty text is stored as just the end id. All rows are stored, including
        duplicates. Null ids sort last, and rows with the same id are ordered by a hash of their
        text. Empty input produces an empty store. ``folder`` must be accessible from all executors
        and must not already contain a store.
        """
        spark = docs.sparkSession
        output_folder = Folder(spark, folder)
        if output_folder.has("codes") or output_folder.has("index"):
            raise InputError(f"{folder} already holds a token store")
        ship_library(spark)
        sort_cols = ascending("doc_id", "text_hash")
        sorted_docs = (
            docs.selectExpr(
                "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS text_hash"
            )
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        vocabulary = broadcast_vocabulary(spark, tokenizer_path)
        write_fn = partial(_write_segments, output_folder.qualified, vocabulary, end_id)
        doc_locations = materialize_compressed(
            sorted_docs.mapInArrow(write_fn, _INDEX_SCHEMA)
        )
        segment_sizes = doc_locations.groupBy("segment").agg(
            F.sum("n_tokens").alias("size")
        )
        segment_ends = add_running_totals(
            segment_sizes, [], ascending("segment"), {"through": col("size")}
        )
        index = doc_locations.join(segment_ends, "segment").selectExpr(
            "doc_id",
            "through - size + offset AS start",
            "n_tokens",
            "segment",
            "offset",
        )
        index.write.parquet(output_folder / "index")
        return cls(spark, folder)

    @property
    def index(self) -> DataFrame:
        """The index table, with the location of each document."""
        return self._spark.read.parquet(f"{self._folder}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and ``ids`` (packed little-endian uint32)."""
        return self._read(
            self.index, ["doc_id", "start"], "ids binary", _read_documents
        )

    def tokens_at(self, requests: DataFrame) -> DataFrame:
        """Look up the ``token_id`` for each requested ``doc_id`` and zero-based ``position``.

        Requests that contain a null or refer to a nonexistent token are dropped.
        """
        lookup_keys = requests.selectExpr(
            "bigint(doc_id) AS doc_id", "bigint(position) AS position"
        )
        token_locations = lookup_keys.join(self.index, "doc_id").filter(
            "position BETWEEN 0 AND n_tokens - 1"
        )
        return self._read(
            token_locations, ["doc_id", "position"], "token_id long", _read_tokens
        )

    def _read(
        self,
        places: DataFrame,
        key_cols: list[str],
        result_schema: str,
        read_fn: Callable[[CodeFileReader, pa.RecordBatch], pa.Array],
    ) -> DataFrame:
        folder = self._folder
        result_col = result_schema.split()[0]

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_offset = 0
                for segment in batch["segment"].value_counts().to_pylist():
                    rows = batch.slice(row_offset, segment["counts"])
                    row_offset += len(rows)
                    with open_file(f"{folder}/codes/{segment['values']}") as source:
                        values = read_fn(CodeFileReader(source), rows)
                    yield rows.select(key_cols).append_column(result_col, values)

        ship_library(self._spark)
        sort_cols = ["segment", "offset", *key_cols]
        return (
            places.repartitionByRange(get_shuffle_partitions(self._spark), *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(
                read_segments,
                ", ".join([*(f"{key} long" for key in key_cols), result_schema]),
            )
        )


def _write_segments(
    folder: str, vocabulary: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition, write its segment files and yield their index rows.

    File names and contents depend only on the sorted rows, so task retries are idempotent.
    """
    encoder = text_encoder(vocabulary.value)
    partition_id = TaskContext.get().partitionId()
    chunks = (
        (batch["doc_id"][rows], texts)
        for batch in batches
        for rows, texts in iter_byte_slices(batch["text"])
    )
    for chunk_index, (doc_ids, texts) in enumerate(chunks):
        ids, lengths = encoder.stream(texts, end_id)
        segment = f"{partition_id:08d}-{chunk_index:08d}.dac"
        write_file_atomically(
            f"{folder}/codes/{segment}", addressable_codes.encode(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "segment": pa.repeat(segment, len(texts)),
                "offset": lengths.cumsum() - lengths,
                "n_tokens": lengths,
            }
        )


def _read_documents(codes: CodeFileReader, places: pa.RecordBatch) -> pa.Array:
    starts = places["offset"].to_numpy()
    stops = starts + places["n_tokens"].to_numpy()
    base_offset = int(starts[0])
    ids = codes.read(base_offset, int(stops[-1])).astype(ID_DTYPE, copy=False)
    bounds = zip(starts - base_offset, stops - base_offset, strict=True)
    return pa.array([ids[start:stop].tobytes() for start, stop in bounds], pa.binary())


def _read_tokens(codes: CodeFileReader, places: pa.RecordBatch) -> pa.Array:
    positions = places["offset"].to_numpy() + places["position"].to_numpy()
    return pa.array([codes[position] for position in positions.tolist()], pa.int64())
