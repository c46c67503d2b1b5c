"""Queries that apply each corpus operator to full tables in a folder of Parquet files.

The folder contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caregap.llm.decontamination import SpacedSeedMatcher
from caregap.llm.documents import materialize_compressed
from caregap.llm.licenses import scan_licenses
from caregap.llm.neighbors import find_nearest_neighbors
from caregap.llm.pieces import encode_pieces
from caregap.llm.repeats import remove_duplicate_substrings
from caregap.llm.sharding import assign_stratified_shards, write_shards
from caregap.llm.simhash import SimHash
from caregap.llm.token_store import TokenStore
from caregap.llm.tokenizing import get_vocabulary_path
from caregap.llm.toxicity import ToxicityModel
from caregap.session import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 16
RELAXATION = 5.0

# Deterministic 20% holdout of the documents, reserved for evaluating the classifier.
_HOLDOUT_SQL = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a classifier on ``docs`` using the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return ToxicityModel.fit(docs, labels.filter(f"NOT {_HOLDOUT_SQL}"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and CRC."""
    docs = read_table(spark, folder, "documents")
    store = TokenStore.write(
        docs, scratch_folder(spark), get_vocabulary_path(BYTE_TOKENIZER), end_id=0
    )
    return store.documents().selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = SimHash().groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the labeled examples that support it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = train_toxicity_model(docs, folder).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_SQL} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "evidence",
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids with the parity and round-trip check results."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, get_vocabulary_path(PIECE_MODEL)).selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "parity", "round_trip"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate-substring statistics and the hash of its remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, balanced by row count and stratified by source.

    Assignment is by row count rather than by key, so ``grown_shard`` (a row's shard after adding
    one more shard) is always null. Full documents are written to the shard files, and the result
    is computed by reading them back.
    """
    sharded = materialize_compressed(
        assign_stratified_shards(read_table(spark, folder, "documents"), NUM_SHARDS)
    )
    return write_shards(sharded, f"{scratch_folder(spark)}/shards").selectExpr(
        "doc_id",
        "zeroifnull(octet_length(text)) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten approximate nearest neighbors for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    neighbors = find_nearest_neighbors(
        vectors, vectors.filter("vec_id % 100 = 0"), 10, RELAXATION
    )
    return neighbors.withColumnRenamed("distance", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document overlaps with benchmark items, and which ones."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return SpacedSeedMatcher().report(docs, benchmark)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licenses that match each document's full text or a notice within it."""
    return scan_licenses(read_table(spark, folder, "documents"))
