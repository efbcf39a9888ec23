"""Exact top-k dot products over sparse, non-negative vectors with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from plantseries.llm.common.ragged import concat_ranges

# Round similarities to this many decimals so that floating-point summation order cannot break a tie.
_DECIMALS = 12
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """An inverted index that splits posting lists at shared block boundaries and stores each block's maximum weight.

    The maxima give an upper bound on the score of any vector in a block, so most blocks can be skipped.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 128,
    ) -> None:
        """Build the index from postings, where vector ``vector_ids[i]`` has weight ``weights[i]`` for ``terms[i]``."""
        self._n_blocks = int(vector_ids.max(initial=0)) // block_size + 1
        term_block_keys = (
            terms.astype(np.int64) * self._n_blocks + vector_ids // block_size
        )
        sort_idx = np.lexsort((vector_ids, term_block_keys))
        self._vectors = vector_ids[sort_idx].astype(np.int32)
        self._weights = weights[sort_idx]
        self._starts = np.searchsorted(
            term_block_keys[sort_idx], np.arange(n_terms * self._n_blocks + 1)
        ).astype(np.int32)
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_keys, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of up to ``k`` vectors that share a term with the query, highest score first.

        Ties are broken by the smaller id. The vector with id ``without`` is excluded.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            vector_ids, dot_products = self._products(
                terms, weights, pending_blocks[:batch_size]
            )
            top_ids = np.concatenate([top_ids, vector_ids[vector_ids != without]])
            scores = np.concatenate([scores, dot_products[vector_ids != without]])
            top_idx = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_idx]
            scores = scores[top_idx]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return top_ids, scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_keys = (terms[:, None] * self._n_blocks + blocks).ravel()
        lengths = self._starts[term_block_keys + 1] - self._starts[term_block_keys]
        postings = concat_ranges(self._starts[term_block_keys], lengths)
        term_scores = self._weights[postings] * np.repeat(
            np.repeat(weights, len(blocks)), lengths
        )
        dot_products = np.bincount(self._vectors[postings], term_scores)
        vector_ids = np.flatnonzero(dot_products)
        return vector_ids, dot_products[vector_ids].round(_DECIMALS)
