"""Exact nearest neighbour search over sparse unit vectors using a block-max inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import (
    RaggedArray,
    chunk_slices,
    concat_ranges,
    prefix_sums,
    mix64,
)

_TERMS_PER_BATCH = 8192
_EPSILON = 1e-12


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors with at least one term each, and a positive weight per term."""

    terms: RaggedArray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    def take(self, indices: np.ndarray) -> SparseVectors:
        return SparseVectors(
            self.terms.take(indices),
            self.terms.holding(self.weights).take(indices).values,
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row index of each distinct vector and the inverse mapping from rows to distinct vectors."""
        entry_hashes = mix64(mix64(self.terms.values) + self.weights.view(np.uint64))
        return np.unique(
            self.terms.holding(entry_hashes).sums(),
            return_index=True,
            return_inverse=True,
        )[1:]


class BlockMaxIndex:
    """Inverted index that stores the maximum weight per term and block.

    Vectors are sorted by their highest-weighted term to keep the per-block upper bounds tight.
    """

    def __init__(
        self, vectors: SparseVectors, vocabulary_size: int, block_size: int = 64
    ) -> None:
        terms, weights = vectors.terms, vectors.weights
        max_weight_idx = np.lexsort([-weights, terms.rows])[terms.offsets[:-1]]
        order = np.lexsort([weights[max_weight_idx], terms.values[max_weight_idx]])
        num_blocks = len(vectors) // block_size + 1
        self._rows = np.full((num_blocks, block_size), -1)
        self._rows.flat[: len(order)] = order

        block_ids, positions = np.divmod(np.argsort(order)[terms.rows], block_size)
        self._block_max = np.zeros((vocabulary_size, num_blocks))
        np.maximum.at(self._block_max, (terms.values, block_ids), weights)
        posting_list_ids = terms.values * num_blocks + block_ids
        posting_order = np.argsort(posting_list_ids, kind="stable")
        self._offsets = prefix_sums(
            np.bincount(posting_list_ids, minlength=self._block_max.size)
        )
        self._places = positions[posting_order]
        self._weights = weights[posting_order]

    def _cosines(self, queries: SparseVectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query i and every vector in block ``block_ids[i]``."""
        num_blocks, block_size = self._rows.shape
        query_ids = queries.terms.rows
        posting_list_ids = queries.terms.values * num_blocks + block_ids[query_ids]
        lengths = self._offsets[posting_list_ids + 1] - self._offsets[posting_list_ids]
        postings = concat_ranges(self._offsets[posting_list_ids], lengths)
        flat_indices = (
            np.repeat(query_ids * block_size, lengths) + self._places[postings]
        )
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        return np.bincount(flat_indices, products, len(queries) * block_size).reshape(
            -1, block_size
        )

    def _search(
        self, queries: SparseVectors, rows: np.ndarray, cosines: np.ndarray
    ) -> None:
        """Scan each query's blocks by descending upper bound, stopping once no block can improve its top k."""
        term_bounds = queries.weights[:, None] * self._block_max[queries.terms.values]
        bounds = np.add.reduceat(term_bounds, queries.terms.offsets[:-1])
        active = np.arange(len(queries))
        for block_ids in np.argsort(-bounds).T:
            bound = bounds[active, block_ids[active]]
            active = active[(bound > 0) & (bound + _EPSILON >= cosines[active, -1])]
            if not len(active):
                return
            candidates = np.hstack([rows[active], self._rows[block_ids[active]]])
            scores = np.hstack(
                [
                    cosines[active],
                    self._cosines(queries.take(active), block_ids[active]),
                ]
            )
            topk = np.lexsort([candidates, -scores])[:, : rows.shape[1]]
            rows[active], cosines[active] = np.take_along_axis(
                candidates, topk, 1
            ), np.take_along_axis(scores, topk, 1)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's ``k`` nearest neighbours.

        Ties are broken by lowest row index. If fewer than ``k`` vectors share a term with the query, the result is
        padded with row -1 and cosine 0.
        """
        rows = np.full((len(queries), k), -1)
        cosines = np.zeros((len(queries), k))
        for batch in chunk_slices(queries.terms.lengths, _TERMS_PER_BATCH):
            self._search(
                queries.take(np.arange(batch.start, batch.stop)),
                rows[batch],
                cosines[batch],
            )
        return rows, cosines
