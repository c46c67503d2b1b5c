"""Tests that stratified shards are balanced, contiguous, representative and deterministic."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from caregap.llm import queries
from caregap.llm.sharding import assign_stratified_shards, write_shards
from tests.llm.corpora import to_multiset, random_text

MIXTURE = {"web": 1500, "books": 333, None: 160, "rare": 9}


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_each_shard_preserves_source_distribution(table, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = table("doc_id long, source string", enumerate(Counter(MIXTURE).elements()))
    sharded_df = assign_stratified_shards(docs, 7)
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, size in MIXTURE.items():
        assert all(abs(counts[shard, source] - size / 7) < 2 for shard in range(7))

    seen, fractions = Counter(), []
    for row in rows:
        seen[row.source] += 1
        fractions.append((seen[row.source] - 0.5) / MIXTURE[row.source])
    assert fractions == sorted(fractions)

    assert to_multiset(assign_stratified_shards(docs.repartition(5), 7)) == to_multiset(
        sharded_df
    )
    assert (
        len(
            to_multiset(assign_stratified_shards(docs, 7, seed=1))
            & to_multiset(sharded_df)
        )
        < 30
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in rows if row.shard == 2]


def test_assigns_every_edge_case_row_to_a_shard(odd_docs):
    docs = odd_docs.selectExpr(
        "*", "string(doc_id % 2) AS source", "map('a', 1) AS unordered"
    )
    sharded_df = assign_stratified_shards(docs, 16)
    assert_balanced_and_contiguous(sharded_df.collect(), 16)
    assert to_multiset(sharded_df, "doc_id", "text", "key") == to_multiset(
        docs, "doc_id", "text", "key"
    )


def test_empty_input_produces_no_shards(no_docs):
    assert assign_stratified_shards(no_docs, 4, stratum="text").count() == 0


def test_query_shards_all_sample_documents(spark, sample_folder):
    rows = queries.stratified_shards(spark, str(sample_folder)).collect()
    docs = queries.read_table(spark, sample_folder, "documents").collect()
    assert_balanced_and_contiguous(rows, queries.NUM_SHARDS)
    assert {r.doc_id: r.size for r in rows} == {
        d.doc_id: len(d.text.encode()) + 1 for d in docs
    }


@pytest.mark.parametrize("count", [0, 40])
def test_query_writes_full_texts_and_returns_matching_metadata(
    spark, table, tmp_path, monkeypatch, count
):
    docs = [
        (i, random_text(i, i - 1) if i else None, f"source {i % 3}")
        for i in range(count)
    ]
    input_df = table("doc_id long, text string, source string", docs)
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "scratch_folder", lambda _: str(tmp_path))
    result = queries.stratified_shards(spark, str(tmp_path))
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert (
        sorted((row["doc_id"], row["text"], row["source"]) for row in written_rows)
        == docs
    )
    encoded_texts = [(row["text"] or "").encode() for row in written_rows]
    assert to_multiset(
        result, "doc_id", "shard", "slot", "size", "text_crc32"
    ) == Counter(
        (
            row["doc_id"],
            row["shard"],
            row["slot"],
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        for row, text_bytes in zip(written_rows, encoded_texts, strict=True)
    )
