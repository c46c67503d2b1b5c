"""Pipeline that filters, deduplicates and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is materialized as Parquet and read back, so losing an executor only recomputes part of one
stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from caregap.llm.decontamination import SpacedSeedMatcher
from caregap.llm.documents import pack_rows, materialize_compressed, unpack_rows
from caregap.llm.pieces import encode_pieces
from caregap.llm.queries import PIECE_MODEL, read_table, train_toxicity_model
from caregap.llm.repeats import remove_duplicate_substrings
from caregap.llm.simhash import SimHash
from caregap.llm.tokenizing import get_vocabulary_path

# Minimum length of a duplicate passage: roughly fifty short words.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null texts are scored as empty."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster. Null and blank texts share a cluster."""
    return SimHash(shingle_words=3, radius=3).keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left empty as a result.

    ``n_chars`` is updated to match the new text. Rows with no duplicate passages, including null
    and empty texts, are unchanged.
    """
    deduped = remove_duplicate_substrings(
        pack_rows(docs, col("doc_id"), col("text")), PASSAGE_BYTES
    )
    column_updates = {"text": col("kept_text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = expr(
            "if(size(spans) = 0, row.n_chars, length(kept_text))"
        )
    return unpack_rows(
        deduped.filter("size(spans) = 0 OR kept_text != ''"), column_updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts never match."""
    return SpacedSeedMatcher().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ``ids`` and a ``parity`` flag. Null texts get no ids."""
    return encode_pieces(docs, get_vocabulary_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_compressed(stage(spark, docs, sf_dir))
    return docs
