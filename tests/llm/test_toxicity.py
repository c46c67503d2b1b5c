"""Tests for the block-max index (against brute force) and the classifier (on held-out labels)."""

import math
import pickle
import random
import sys
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from caregap.llm import queries
from caregap.llm.block_max import BlockMaxIndex, SparseVector
from caregap.llm.dot_products import DotProductIndex
from caregap.llm.toxicity import INDICATIVE_TERM_WEIGHT, ToxicityModel, extract_terms
from caregap.llm.vocabulary import Vocabulary
from tests.llm.corpora import DOCUMENTS_SCHEMA, to_multiset, random_text

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic words that stand in for real insults.
INSULTS = ["grobnik", "grobniks", "Zwerp", "quaxle"]


def make_labelled_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    insults = rng.choices(INSULTS, k=rng.randint(1, 4)) if doc_id % 5 == 0 else []
    return ", ".join([random_text(doc_id + 100, 40), *insults])


@pytest.fixture(scope="module")
def corpus(table):
    return table(
        DOCUMENTS_SCHEMA,
        [(doc_id, make_labelled_text(doc_id)) for doc_id in range(400)],
    )


@pytest.fixture(scope="module")
def model(table, corpus):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (5, 1), (999, 1)]
    return ToxicityModel.fit(corpus, table(LABELS_SCHEMA, labels + edge_case_labels))


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_index_returns_exact_top_k(block_size):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (300, 12)) * (rng.random((300, 12)) < 0.2) / 4
    rows = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(rows, 12, block_size)
    for query, products in zip(rows, dense @ dense.T, strict=True):
        expected = sorted(np.flatnonzero(products), key=(-products).__getitem__)[:7]
        actual, scores = index.top(query, 7)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            products[expected].tolist(),
        )


@pytest.mark.parametrize("dense_terms", [0, 3, 20])
def test_top_k_includes_scores_from_unindexed_terms(dense_terms):
    rng = np.random.default_rng(dense_terms)
    dense = rng.integers(1, 4, (300, 12)) * (rng.random((300, 12)) < 0.2) / 4
    rows = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    indexed, unindexed = zip(*(row.split(row.terms < 4) for row in rows), strict=True)
    index = BlockMaxIndex(indexed, 4, 4)
    dot_index = DotProductIndex(unindexed, 12, dense_terms)
    for query, base_scores, totals in zip(
        indexed, dot_index.of(unindexed), dense @ dense.T, strict=True
    ):
        expected = sorted(np.flatnonzero(totals), key=(-totals).__getitem__)[:7]
        actual, scores = index.top(query, 7, base_scores)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            totals[expected].tolist(),
        )


@pytest.mark.parametrize("step", [1, 3, 1000])
def test_vocabulary_counts_known_words_and_stems(step):
    # All inputs are synthetic, including the invalid UTF-8.
    samples = [
        "",
        "Grobniks, grob GROBNIK_s grobniks",
        "ΟΔΟΣ.Α İris—Éclair’s",
        "…",
        "字句 𝒜𝒷𝒸𝒹😀x9",
    ]
    texts = [text.encode() for text in samples] + [
        b"grob\xffnik\xc3",
        random_text(1, 50).encode(),
        b"",
    ]
    expected = [Counter(extract_terms(text.decode(errors="replace"))) for text in texts]
    known_terms = sorted(set().union(*expected))[step - 1 :: step]
    offsets, term_ids, counts = Vocabulary(pa.array(known_terms, pa.string())).tally(
        pa.array(texts)
    )
    for doc_counts, start, stop in zip(
        expected, offsets[:-1], offsets[1:], strict=True
    ):
        actual = list(zip(term_ids[start:stop], counts[start:stop], strict=True))
        assert actual == [
            (i, doc_counts[term])
            for i, term in enumerate(known_terms)
            if term in doc_counts
        ]


def test_deserialized_model_allocates_no_python_object_per_term(table):
    texts = [(i, " ".join(f"w{i}x{n}" for n in range(1000))) for i in range(20)]
    docs = table(DOCUMENTS_SCHEMA, texts)
    serialized = pickle.dumps(
        ToxicityModel.fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    )
    blocks_before = sys.getallocatedblocks()
    deserialized = pickle.loads(serialized)
    assert sys.getallocatedblocks() - blocks_before < 2000
    assert len(deserialized.terms) == 20_000


def test_non_toxic_excerpt_retrieves_its_source_example(model, table):
    words = {
        word for doc_id in range(300) for word in random_text(doc_id + 100, 40).split()
    }
    assert words <= set(model.terms)
    excerpts = table(
        DOCUMENTS_SCHEMA,
        [(doc_id, random_text(doc_id + 100, 20)) for doc_id in (2, 3, 4)],
    )
    nearest = model.score(excerpts).selectExpr("doc_id", "get(evidence, 0).doc_id")
    assert to_multiset(nearest) == {(2, 2): 1, (3, 3): 1, (4, 4): 1}


def test_classifies_unlabelled_texts(model, corpus):
    rows = model.score(corpus.filter("doc_id >= 300")).collect()
    assert all(
        row.score > 0.9 if row.doc_id % 5 == 0 else row.score < 0.1 for row in rows
    )
    assert to_multiset(model.drop_toxic(corpus)) == to_multiset(
        corpus.filter("doc_id % 5 != 0")
    )


def test_evidence_lists_nearest_neighbors_by_tf_idf_cosine(model, corpus):
    counts = [
        Counter(extract_terms(make_labelled_text(doc_id))) for doc_id in range(400)
    ]
    idf = {
        term: 1 + math.log(401 / (1 + sum(term in c for c in counts)))
        for term in model.terms
    }
    for term in model.terms[: model.examples.n_telling]:
        idf[term] *= INDICATIVE_TERM_WEIGHT

    @cache
    def vectorize(doc_id: int) -> np.ndarray:
        tf = counts[doc_id]
        weights = np.array(
            [tf[term] and (1 + math.log(tf[term])) * idf[term] for term in idf]
        )
        return weights / (np.linalg.norm(weights) or 1)

    for row in model.score(corpus.filter("doc_id >= 300 AND doc_id % 5 = 0")).collect():
        cosines = [
            vectorize(row.doc_id) @ vectorize(example_id) for example_id in range(300)
        ]
        assert [e.cosine for e in row.evidence] == pytest.approx(
            sorted(cosines)[::-1][:15]
        )
        assert all(
            e.toxic and e.cosine == pytest.approx(cosines[e.doc_id])
            for e in row.evidence
        )


def test_flags_unseen_inflection_but_not_its_benign_prefix(table):
    # Synthetic insults that all start with the benign word "blim".
    words = [f"blim{random_text(i, 1)}" if i % 5 == 0 else "blim" for i in range(200)]
    docs = table(
        DOCUMENTS_SCHEMA,
        [(i, f"{random_text(i + 900, 20)} {word}") for i, word in enumerate(words)],
    )
    model = ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    unseen_df = table(DOCUMENTS_SCHEMA, [(1, "what a blimwock"), (2, "what a blim")])
    assert to_multiset(model.drop_toxic(unseen_df), "doc_id") == {(2,): 1}


def test_scores_and_retains_edge_case_rows(model, odd_docs, no_docs):
    rows = model.score(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    known_terms = set(model.terms)
    example_terms = [
        known_terms.intersection(extract_terms(make_labelled_text(doc_id)))
        for doc_id in range(300)
    ]
    for row in rows:
        row_terms = set(extract_terms(row.text or ""))
        candidate_ids = {
            doc_id for doc_id, terms in enumerate(example_terms) if terms & row_terms
        }
        assert 0 < row.score < 0.1 and len(row.evidence) == min(15, len(candidate_ids))
        assert {e.doc_id for e in row.evidence} <= candidate_ids
    assert to_multiset(model.drop_toxic(odd_docs)) == to_multiset(odd_docs)
    assert model.score(no_docs).count() == 0


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)]], ids=["none", "clean"])
def test_scores_are_zero_without_toxic_training_examples(table, odd_docs, labels):
    scored_df = ToxicityModel.fit(odd_docs, table(LABELS_SCHEMA, labels)).score(
        odd_docs
    )
    assert set(to_multiset(scored_df, "score")) == {(0.0,)}


def test_fit_respects_max_examples_and_max_terms(corpus):
    labels = corpus.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    model = ToxicityModel.fit(corpus, labels, max_examples=120, max_terms=2)
    assert (len(model.examples.doc_ids), len(model.terms)) == (120, 2)


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, sample_folder):
    data_dir = str(sample_folder.with_name("sf0.1"))
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
    assert np.mean([row.score - row.toxic for row in rows]) == pytest.approx(
        0, abs=0.02
    )
