"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from demandyard.llm.arrays import lengths_to_offsets, concat_ranges

# Scores are rounded to this many decimals so that floating-point summation order cannot break a tie.
_DECIMALS = 12
_INITIAL_BLOCKS = 4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with nonzero entries sorted by row and term."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> SparseRows:
        """Filter entries by ``mask``, preserving the number of rows."""
        return SparseRows(
            self.n_rows, self.rows[mask], self.terms[mask], self.values[mask]
        )

    def offsets(self) -> np.ndarray:
        """Return the offsets that delimit each row's entries (CSR row pointers)."""
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks of adjacent examples and stores each block's max weight.

    The maxima give an upper bound on the score of any example in a block. Search scans blocks by descending bound
    and stops once no remaining block can reach the k-th best score, so results match a brute-force search.
    """

    def __init__(
        self, examples: SparseRows, n_terms: int, block_rows: int = 64
    ) -> None:
        # Cluster examples by their highest-weight term to keep the upper bounds of other blocks low.
        weight_order = np.argsort(examples.values, kind="stable")
        top_terms = np.full(examples.n_rows, n_terms)
        top_terms[examples.rows[weight_order]] = examples.terms[weight_order]
        self._example_at = np.argsort(top_terms, kind="stable")
        positions = np.argsort(self._example_at)[examples.rows]

        self._n_blocks = int(positions.max(initial=0)) // block_rows + 1
        list_ids = (
            examples.terms.astype(np.int64) * self._n_blocks + positions // block_rows
        )
        order = np.argsort(list_ids, kind="stable")
        self._places = positions[order]
        self._weights = examples.values[order]
        self._list_starts = lengths_to_offsets(
            np.bincount(list_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), list_ids, examples.values)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of up to ``k`` examples with the highest positive inner product.

        Weights must be non-negative. Ties are broken by the lowest example index.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        example_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            batch_ids, batch_scores = self._score_blocks(
                terms, weights, pending_blocks[:batch_size]
            )
            example_ids = np.concatenate([example_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((example_ids, -scores))[:k]
            example_ids = example_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return example_ids, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        list_ids = (terms[:, None] * self._n_blocks + blocks).ravel()
        starts = self._list_starts[list_ids]
        lengths = self._list_starts[list_ids + 1] - starts
        postings = concat_ranges(starts, lengths)
        partial_scores = self._weights[postings] * weights.repeat(len(blocks)).repeat(
            lengths
        )
        scores = np.bincount(self._places[postings], partial_scores)
        positions = np.flatnonzero(scores)
        return self._example_at[positions], scores[positions].round(_DECIMALS)
