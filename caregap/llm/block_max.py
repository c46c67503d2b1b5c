"""A block-max inverted index (Ding and Suel, 2011) for exact top-k dot product search."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 32

_MIN_SCORE = np.nextafter(0, 1)


class SparseVector(NamedTuple):
    """Term IDs in ascending order and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray

    def split(self, mask: np.ndarray) -> tuple["SparseVector", "SparseVector"]:
        """Split into the entries selected by a boolean mask and the remaining entries."""
        return tuple(
            SparseVector(self.terms[selector], self.weights[selector])
            for selector in (mask, ~mask)
        )


class BlockMaxIndex:
    """Posting lists partitioned into blocks of consecutive rows, with each block's maximum weight.

    The maxima give an upper bound on the score of any row in a block. Blocks are scored in
    descending order of upper bound, and the search terminates early once no remaining bound
    reaches the k-th best score.
    """

    def __init__(
        self, rows: Sequence[SparseVector], n_terms: int, block_size: int = BLOCK_SIZE
    ):
        self._block_size = block_size
        self._n_blocks = len(rows) // block_size + 1
        row_ids = np.repeat(np.arange(len(rows)), [len(row.terms) for row in rows])
        terms = np.concatenate([np.empty(0, np.int64), *(row.terms for row in rows)])
        weights = np.concatenate([np.empty(0), *(row.weights for row in rows)])
        term_order = np.argsort(terms, kind="stable")
        blocks, self._places = np.divmod(row_ids[term_order], block_size)
        self._weights = weights[term_order]

        # A run holds the postings of one term within one block.
        run_keys, run_starts = np.unique(
            terms[term_order] * self._n_blocks + blocks, return_index=True
        )
        run_terms, self._run_blocks = np.divmod(run_keys, self._n_blocks)
        self._run_bounds = np.append(run_starts, len(terms))
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_bounds = np.searchsorted(run_terms, np.arange(n_terms + 1))

    def top(
        self, query: SparseVector, k: int, base_scores: Sequence[float] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` rows scoring above 0; lower IDs win ties.

        ``base_scores`` holds each row's partial score from terms outside this index.
        """
        base_by_block = np.zeros((self._n_blocks, self._block_size))
        base_by_block.ravel()[: len(base_scores)] = base_scores
        upper_bounds = np.maximum.reduceat(
            base_by_block.ravel(), np.arange(0, base_by_block.size, self._block_size)
        )
        # Each block has a row scoring at least its maximum base score, so k rows meet the threshold.
        threshold = max(
            np.partition(upper_bounds, -k)[-k] if k <= len(upper_bounds) else 0,
            _MIN_SCORE,
        )
        if not len(query.terms):
            row_ids = np.flatnonzero(base_by_block.ravel() >= threshold)
            return _select_top_k(row_ids, base_by_block.ravel()[row_ids], k)
        runs, query_weights = _expand_ranges(
            self._term_bounds, query.terms, query.weights
        )
        run_blocks = self._run_blocks[runs]
        upper_bounds += np.bincount(
            run_blocks, query_weights * self._run_maxima[runs], self._n_blocks
        )
        block_order = np.argsort(-upper_bounds)
        run_ranks = np.argsort(block_order)[run_blocks]
        row_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        n_scored = 0
        n_candidates = np.count_nonzero(upper_bounds >= threshold)
        while n_scored < n_candidates:
            batch_end = min(n_candidates, 4 * n_scored + k)
            in_batch = (run_ranks >= n_scored) & (run_ranks < batch_end)
            postings, run_indices = _expand_ranges(
                self._run_bounds, runs[in_batch], np.flatnonzero(in_batch)
            )
            score_indices = (
                run_ranks[run_indices] - n_scored
            ) * self._block_size + self._places[postings]
            batch_scores = base_by_block[block_order[n_scored:batch_end]].ravel()
            batch_scores += np.bincount(
                score_indices,
                query_weights[run_indices] * self._weights[postings],
                len(batch_scores),
            )
            hits = np.flatnonzero(batch_scores >= threshold)
            batch_ranks, row_offsets = np.divmod(hits, self._block_size)
            row_ids = np.append(
                row_ids,
                block_order[n_scored + batch_ranks] * self._block_size + row_offsets,
            )
            scores = np.append(scores, batch_scores[hits])
            (row_ids, scores), n_scored = _select_top_k(row_ids, scores, k), batch_end
            if len(scores) == k:
                threshold = scores[-1]
                n_candidates = np.count_nonzero(upper_bounds >= threshold)
        return row_ids, scores


def _select_top_k(
    row_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    top_indices = np.lexsort((row_ids, -scores))[:k]
    return row_ids[top_indices], scores[top_indices]


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return every position in the given ranges, delimited by ``offsets``, with its range's tag."""
    starts = offsets[range_ids]
    lengths = offsets[range_ids + 1] - starts
    positions = np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )
    return positions, np.repeat(tags, lengths)
