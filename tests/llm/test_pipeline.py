"""End-to-end tests for the corpus pipeline, using documents that exercise each stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from caregap.llm.queries import PIECE_MODEL
from caregap.llm.tokenizing import get_vocabulary_path
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_text

PASSAGE = random_text(50, 51)
QUESTION = random_text(51, 20)

# "grobnik" is a made-up toxic term.
TOXIC_DOCS = [
    (doc_id, f"{random_text(doc_id, 30)} grobnik") for doc_id in range(100, 120)
]
CLEAN_DOCS = [(doc_id, random_text(doc_id, 30)) for doc_id in range(120, 200)]
SEEDED_DOCS = [
    (200, f"grobnik {random_text(200, 30)}"),
    (201, random_text(201, 3000)),
    (202, f"{random_text(201, 3000)} more"),
    (203, f"{random_text(203, 200)} <{PASSAGE}>"),
    (204, f"[{PASSAGE}] {random_text(204, 200)}"),
    (205, PASSAGE),
    (206, f"{random_text(206, 200)} {QUESTION}"),
]


@pytest.fixture
def run(spark, table, tmp_path):
    def run_pipeline(docs):
        labels = [(doc_id, int(doc_id < 120)) for doc_id, _ in TOXIC_DOCS + CLEAN_DOCS]
        inputs = {
            "documents": docs.selectExpr("*", "bigint(length(text)) AS n_chars"),
            "labels": table("doc_id long, toxic int", labels),
            "benchmark": table("item_id long, text string", [(1, QUESTION)]),
        }
        for name, df in inputs.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_applies_all_stages_and_preserves_clean_documents(run, table, odd_docs):
    docs = odd_docs.unionByName(
        table(DOCUMENTS_SCHEMA, TOXIC_DOCS + CLEAN_DOCS + SEEDED_DOCS),
        allowMissingColumns=True,
    )
    result = run(docs)
    assert result.columns == [*docs.columns, "n_chars", "parity", "round_trip"]
    rows = result.collect()
    texts = {row.doc_id: row.text for row in rows if row.key is None}
    assert texts == dict(CLEAN_DOCS) | {
        201: random_text(201, 3000),
        203: f"{random_text(203, 200)} <>",
        204: f"[] {random_text(204, 200)}",
    }
    edge_case_ids = [row.doc_id for row in rows if row.key == "mine"]
    assert sorted(edge_case_ids, key=str) == sorted(
        [3, 4, 4, None, 5, 9, -2, 2**40], key=str
    )

    tokenizer = SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL))
    assert all(
        row.parity and row.ids == tokenizer.encode(row.text or "") for row in rows
    )
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)


def test_empty_corpus_returns_no_rows(run, no_docs):
    assert run(no_docs).count() == 0
