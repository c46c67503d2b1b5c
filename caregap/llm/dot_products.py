"""Exact dot products of sparse vectors with every row of a matrix with skewed term frequencies."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa

from caregap.llm.block_max import SparseVector
from caregap.llm.workers import cut, flatten

DENSE_TERMS = 192

_QUERY_BATCH_SIZE = 48


class DotProductIndex:
    """A term index with the most frequent terms in a dense matrix and the rest in posting lists.

    A few terms occur in most documents, and one matrix multiplication is far cheaper than scanning
    their posting lists. ``dense_terms`` trades memory for speed and does not affect the results.
    Weights are stored as float32 to halve the data sent to executors, and multiplied as float64.
    """

    def __init__(
        self, rows: Sequence[SparseVector], n_terms: int, dense_terms: int = DENSE_TERMS
    ):
        posting_counts = np.zeros(n_terms, np.int64)
        for row in rows:
            posting_counts[row.terms] += 1
        frequent_terms = np.argsort(-posting_counts, kind="stable")[:dense_terms]
        posting_counts[frequent_terms] = 0
        self._lines = np.full(n_terms, -1, np.min_scalar_type(-1 - dense_terms))
        self._lines[frequent_terms] = np.arange(len(frequent_terms))
        self._frequent = np.zeros((len(frequent_terms), len(rows)), np.float32)
        self._bounds = np.append(0, posting_counts.cumsum()).astype(
            np.min_scalar_type(-1 - posting_counts.sum())
        )
        self._rows = np.empty(posting_counts.sum(), np.min_scalar_type(len(rows)))
        self._weights = np.empty(posting_counts.sum(), np.float32)
        write_offsets = self._bounds[:-1].copy()
        for row_id, row in enumerate(rows):
            dense, sparse = row.split(self._lines[row.terms] >= 0)
            self._frequent[self._lines[dense.terms], row_id] = dense.weights
            positions = write_offsets[sparse.terms]
            self._rows[positions], self._weights[positions] = row_id, sparse.weights
            write_offsets[sparse.terms] += 1

    def of(self, queries: Sequence[SparseVector]) -> Iterator[np.ndarray]:
        """Yield each query's dot products with all rows, in query order."""
        for batch in batched(queries, _QUERY_BATCH_SIZE):
            split_queries = [
                query.split(self._lines[query.terms] >= 0) for query in batch
            ]
            query_matrix = np.zeros((len(batch), len(self._dense)))
            for query_row, (dense, _) in zip(query_matrix, split_queries, strict=True):
                query_row[self._lines[dense.terms]] = dense.weights
            for products, (_, sparse) in zip(
                query_matrix @ self._dense, split_queries, strict=True
            ):
                if len(sparse.terms):
                    self._add_lists(sparse, products)
                yield products

    @cached_property
    def _dense(self) -> np.ndarray:
        return self._frequent.astype(np.float64)

    @cached_property
    def _lists(self) -> list[pa.LargeBinaryArray]:
        """Zero-copy Arrow arrays of row IDs and weights, one value per term, for a bulk ``take``."""
        offsets = self._bounds.astype(np.int64)
        return [
            cut(array.view(np.uint8), offsets * array.itemsize)
            for array in (self._rows, self._weights)
        ]

    def _add_lists(self, query: SparseVector, products: np.ndarray) -> None:
        terms = pa.array(query.terms)
        row_id_bytes, weight_bytes = (
            flatten(postings.take(terms))[0] for postings in self._lists
        )
        contributions = np.repeat(
            query.weights, self._bounds[query.terms + 1] - self._bounds[query.terms]
        )
        contributions *= weight_bytes.view(np.float32)
        np.add.at(
            products, row_id_bytes.view(self._rows.dtype).astype(np.intp), contributions
        )
