"""Toxicity scoring by k-nearest neighbors, with the matched labelled examples as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors over the words of all
examples. An insult is only a few words of a text, so with equal weights the nearest examples would
be those on the same topic. Indicative terms, which the labels associate with toxicity, are
therefore upweighted. They include both words and stems that cover their inflections.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from caregap.llm.block_max import BlockMaxIndex, SparseVector
from caregap.llm.documents import pack_rows, materialize_compressed, unpack_rows
from caregap.llm.dot_products import DotProductIndex
from caregap.llm.vocabulary import STEM_LENGTHS, WORD_PATTERN, Vocabulary
from caregap.llm.workers import bytes_udf, cut

MAX_EXAMPLES = 20_000
MAX_TERMS = 1_000_000
NUM_NEIGHBORS = 15
MIN_ODDS_RATIO = 24
INDICATIVE_TERM_WEIGHT = 24

# Weights quantized to this scale are exact in float32, and their products sum in float64 without
# rounding error, so equal cosine similarities tie regardless of batching.
_QUANTIZATION_SCALE = 2.0**24

_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.bool_(), "cosine": pa.float64()}
)
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class Examples:
    """Labelled examples, indexed by indicative terms (the first ``n_telling``) and other words."""

    doc_ids: np.ndarray
    toxic: np.ndarray
    n_telling: int
    index: BlockMaxIndex
    ordinary: DotProductIndex

    @classmethod
    def of(
        cls, rows: Iterable[Row], weights: np.ndarray, n_indicative: int
    ) -> "Examples":
        """Build the indexes from rows of ``doc_id``, ``toxic`` and packed (term ID, count) pairs."""
        doc_ids, toxic, vectors = [], [], []
        for doc_id, label, pairs in rows:
            term_ids, values = _compute_tf_idf(
                *np.frombuffer(pairs, "<i4").reshape(-1, 2).T, weights
            )
            vectors.append(
                SparseVector(term_ids, values.astype(np.float32)).split(
                    term_ids < n_indicative
                )
            )
            doc_ids.append(doc_id)
            toxic.append(label)
        # Sort so that examples with the same indicative terms share blocks, tightening block bounds.
        sort_keys = [
            (indicative.terms.tolist(), doc_id)
            for (indicative, _), doc_id in zip(vectors, doc_ids)
        ]
        order = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
        return cls(
            np.array(doc_ids, np.int64)[order],
            np.array(toxic, bool)[order],
            n_indicative,
            BlockMaxIndex([vectors[i][0] for i in order], n_indicative),
            DotProductIndex([vectors[i][1] for i in order], len(weights)),
        )

    def nearest(
        self, vectors: Sequence[SparseVector], k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices and cosine similarities of each vector's ``k`` nearest examples."""
        split_vectors = [
            vector.split(vector.terms < self.n_telling) for vector in vectors
        ]
        dot_products = self.ordinary.of([ordinary for _, ordinary in split_vectors])
        for (indicative, _), base_scores in zip(
            split_vectors, dot_products, strict=True
        ):
            yield self.index.top(indicative, k, base_scores)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted nearest-neighbor classifier, small enough to broadcast.

    Attributes:
        terms: The vocabulary, with the indicative terms first. A stem ends in ``*``.
        weights: Each term's smoothed inverse document frequency in the whole corpus, multiplied by
            ``INDICATIVE_TERM_WEIGHT`` for indicative terms.
        examples: The labelled examples.
        neighbors: The number of nearest examples that vote on a text.
        calibration: Slope and intercept of the logistic function that maps a vote to a probability.
    """

    terms: Vocabulary
    weights: np.ndarray
    examples: Examples
    neighbors: int
    calibration: tuple[float, float]
    _shared: dict[SparkContext, Broadcast] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __getstate__(self) -> dict:
        """Exclude cached broadcast variables from the pickled state."""
        return vars(self) | {"_shared": {}}

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        num_neighbors: int = NUM_NEIGHBORS,
        min_odds_ratio: float = MIN_ODDS_RATIO,
    ) -> "ToxicityModel":
        """Fit the model on ``labels``, a DataFrame of ``doc_id`` and ``toxic`` (0 or 1).

        At most ``max_examples`` labelled rows, sampled by a hash of their ID, become examples and
        supply at most ``max_terms`` terms; these two limits bound the model size. Document
        frequencies are computed over all of ``docs``. Labels with a null or without a matching
        document are ignored. Identical texts are deduplicated, and conflicting labels resolve to
        toxic. If there are no toxic examples, every score is 0.

        A term is indicative if it multiplies the odds of toxicity by at least ``min_odds_ratio``.
        This determines a word's weight, not whether it is in the vocabulary. If there are more
        than ``max_terms`` terms, the rarest non-indicative words are dropped.
        """
        sample_df = materialize_compressed(
            _sample_labeled_examples(docs, labels, max_examples)
        )
        term_counts_df = _count_terms(sample_df)
        indicative_terms = _select_indicative_terms(
            sample_df, term_counts_df, max_terms, min_odds_ratio
        )
        ranked_terms = pa.concat_arrays(
            [
                pa.array(indicative_terms, pa.string()),
                _get_frequent_words(term_counts_df, max_terms),
            ]
        )
        vocabulary = Vocabulary(ranked_terms.unique()[:max_terms])
        vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
        weights = _compute_idf(docs, vocabulary_broadcast, len(vocabulary))
        weights[: len(indicative_terms)] *= INDICATIVE_TERM_WEIGHT

        term_counts_udf = bytes_udf(
            docs.sparkSession,
            partial(_pack_term_counts, vocabulary_broadcast),
            "binary",
        )
        encoded_df = materialize_compressed(
            sample_df.select("doc_id", "toxic", term_counts_udf("text").alias("counts"))
        )
        vocabulary_broadcast.destroy()
        pa.default_memory_pool().release_unused()
        examples = Examples.of(
            encoded_df.toLocalIterator(), weights, len(indicative_terms)
        )
        model = cls(vocabulary, weights, examples, num_neighbors, (0.0, 0.0))
        return replace(
            model, calibration=_fit_platt_scaling(*model._votes_of_others(sample_df))
        )

    def _votes_of_others(self, sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's leave-one-out vote and its label."""
        scored_df = replace(self, neighbors=self.neighbors + 1).score(sample_df)
        leave_one_out_expr = f"slice(filter(evidence, e -> e.doc_id != doc_id), 1, {self.neighbors}) AS voters"
        neighbors_df = scored_df.selectExpr(
            "doc_id", "toxic AS label", leave_one_out_expr
        )
        table = neighbors_df.select(
            "doc_id", "label", "voters.toxic", "voters.cosine"
        ).toArrow()
        _, labels, *neighbor_columns = table.sort_by("doc_id").columns
        votes = [
            _compute_weighted_vote(*row)
            for row in zip(*(c.to_numpy() for c in neighbor_columns), strict=True)
        ]
        return np.array(votes), labels.to_numpy()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a row is toxic, and the supporting ``evidence``.

        The evidence lists the examples that voted, nearest first, with ``doc_id``, ``toxic`` and
        ``cosine``. A text with no vocabulary terms, such as a null or empty one, has no evidence
        and gets the calibrated score of a zero vote. The score depends only on the text, and no
        shuffle is needed.
        """
        spark = docs.sparkSession
        if (context := spark.sparkContext) not in self._shared:
            self._shared[context] = context.broadcast(self)
        predict_fn = partial(
            _predict_batch, self._shared[context], self.neighbors, self.calibration
        )
        predict_udf = bytes_udf(spark, predict_fn, _PREDICTION_SCHEMA)
        scored_df = pack_rows(docs, predict_udf("text").alias("verdict"))
        return unpack_rows(
            scored_df, {name: col("verdict")[name] for name in ("score", "evidence")}
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unpack_rows(
            self.score(pack_rows(docs, col("text"))).filter(col("score") < threshold)
        )


def extract_terms(text: str) -> list[str]:
    """Return the lowercase words of the text and their stems.

    A word is not its own stem, since a harmless word may be a prefix of an insult.
    """
    return _add_stems(WORD_PATTERN.findall(text.lower()))


def _add_stems(words: Collection[str]) -> list[str]:
    stems = [
        f"{word[:length]}*"
        for word in words
        for length in STEM_LENGTHS
        if length < len(word)
    ]
    return [*words, *stems]


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts with their lowest ``doc_id`` and ``toxic`` label."""
    valid_labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample_key = pmod(xxhash64("doc_id"), 1 << 52) / (1 << 52)
    # Prefilter so that the task selecting the lowest keys does not grow with the number of labels.
    candidates_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * sample_size + 100
    )
    sampled_labels_df = (
        candidates_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key)
        .limit(sample_size)
    )
    distinct_texts_df = materialize_compressed(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    return distinct_texts_df.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )


def _count_terms(sample_df: DataFrame) -> DataFrame:
    """Count the texts that contain each ``term``, in total (``n``) and labelled ``toxic``."""
    distinct_terms_udf = bytes_udf(
        sample_df.sparkSession, _extract_distinct_terms, "array<string>"
    )
    return materialize_compressed(
        sample_df.select("toxic", explode(distinct_terms_udf("text")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n"), count_if("toxic").alias("toxic"))
    )


def _get_frequent_words(term_counts_df: DataFrame, limit: int) -> pa.StringArray:
    """Return up to ``limit`` whole words (no stems), most frequent first."""
    words_df = term_counts_df.filter(~col("term").endswith("*")).orderBy(
        desc("n"), "term"
    )
    return (
        words_df.limit(limit)
        .select("term")
        .toArrow()["term"]
        .combine_chunks()
        .cast(pa.string())
    )


def _compute_idf(docs: DataFrame, vocabulary: Broadcast, n_terms: int) -> np.ndarray:
    """Compute each term's smoothed IDF. An extra sentinel term ID counts the documents."""
    term_ids_udf = bytes_udf(
        docs.sparkSession, partial(_lookup_term_ids, vocabulary), "array<int>"
    )
    term_id = explode(array_append(term_ids_udf("text"), n_terms))
    doc_counts = docs.select(term_id).groupBy("col").count().toArrow()
    frequencies = np.zeros(n_terms + 1)
    frequencies[doc_counts["col"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _select_indicative_terms(
    sample_df: DataFrame, term_counts_df: DataFrame, limit: int, min_odds_ratio: float
) -> tuple[str, ...]:
    """Select the terms that are strongly and significantly associated with toxicity.

    Significance is tested by the binomial log-likelihood ratio, corrected for the number of terms
    tested.
    """
    base_rate = sample_df.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return ()
    candidates_df = term_counts_df.filter("n > 2")
    toxic = col("toxic")
    clean = col("n") - col("toxic")
    n = col("n")
    log_likelihood_ratio = toxic * log(toxic / n / base_rate) + zeroifnull(
        clean * log(clean / n / (1 - base_rate))
    )
    indicative_df = candidates_df.filter(
        (toxic * (1 - base_rate) >= clean * base_rate * min_odds_ratio)
        & (log_likelihood_ratio > math.log(1 + candidates_df.count()))
    )
    return tuple(
        row.term
        for row in indicative_df.orderBy(log_likelihood_ratio.desc(), "term").take(
            limit
        )
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    lowercase_texts = (
        text.decode(errors="replace").lower() for text in texts.to_pylist()
    )
    terms_per_text = [
        pa.array(set(_add_stems(set(WORD_PATTERN.findall(text)))), pa.string())
        for text in lowercase_texts
    ]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, terms_per_text)]), pa.concat_arrays(terms_per_text)
    )


def _lookup_term_ids(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    offsets, term_ids, _ = vocabulary.value.tally(texts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), term_ids.astype(np.int32))


def _pack_term_counts(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    offsets, *ids_and_counts = vocabulary.value.tally(texts)
    pairs = np.stack(ids_and_counts, axis=1).astype("<i4")
    return cut(pairs.ravel().view(np.uint8), 8 * offsets).cast(pa.binary())


def _compute_tf_idf(
    term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    weights = (1 + np.log(counts)) * idf[term_ids]
    return SparseVector(
        term_ids,
        np.floor(weights / math.sqrt(weights @ weights) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE,
    )


def _compute_weighted_vote(toxic: np.ndarray, cosines: np.ndarray) -> float:
    """Return the toxic share of the neighbors' votes, weighted by squared cosine similarity.

    The denominator is smoothed by 1 so that a few distant neighbors cannot form a majority.
    """
    weights = np.square(cosines)
    return weights[toxic].sum() / (1 + weights.sum())


def _predict_batch(
    shared: Broadcast, k: int, calibration: Sequence[float], texts: pa.Array
) -> pa.Array:
    model: ToxicityModel = shared.value
    examples = model.examples
    offsets, term_ids, counts = model.terms.tally(texts)
    vectors = [
        _compute_tf_idf(term_ids[start:stop], counts[start:stop], model.weights)
        for start, stop in pairwise(offsets)
    ]
    neighbors = list(examples.nearest(vectors, k))
    votes = np.array(
        [
            _compute_weighted_vote(examples.toxic[indices], cosines)
            for indices, cosines in neighbors
        ]
    )
    example_indices, cosines = (
        np.concatenate(arrays) for arrays in zip(*neighbors, strict=True)
    )
    evidence_columns = [
        examples.doc_ids[example_indices],
        examples.toxic[example_indices],
        cosines,
    ]
    evidence = pa.ListArray.from_arrays(
        np.cumsum([0, *(len(indices) for indices, _ in neighbors)]),
        pa.StructArray.from_arrays(evidence_columns, fields=list(_EVIDENCE_TYPE)),
    )
    scores = _logistic(votes, calibration)
    return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _logistic(votes: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    slope, intercept = coefficients
    return np.exp(-np.logaddexp(0, -(slope * votes + intercept)))


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to the leave-one-out votes and return the slope and intercept."""
    if not toxic.any():
        return 0.0, -math.inf
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    design_matrix = np.stack([votes, np.ones(len(votes))], axis=1)

    def log_loss(coefficients: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design_matrix @ coefficients)
            - targets * (design_matrix @ coefficients)
        )

    # The loss is convex and has a minimum, so Newton's method with backtracking converges.
    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        probabilities = _logistic(votes, coefficients)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        step = np.linalg.lstsq(hessian, design_matrix.T @ (targets - probabilities))[0]
        while step.any() and not log_loss(coefficients + step) < log_loss(coefficients):
            step = step / 2 if np.abs(step).max() > 1e-7 else np.zeros(2)
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])
