"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

The indexed vectors are partitioned into blocks, and each term's posting list stores its maximum weight per block.
These maxima give an upper bound on the score of any vector in a block, so a search scores blocks in descending bound
order and stops once all remaining bounds are below the k-th best score (Ding and Suel, "Faster top-k document
retrieval using block-max indexes", 2011).
"""

import numpy as np

from accessgov.llm.arrays import SparseRows, concat_ranges

BLOCK_SIZE = 32

# Blocks are scored in batches that double from this size, since a few large array operations beat many small ones.
_INITIAL_BATCH_SIZE = 16


class BlockMaxIndex:
    """A block-max inverted index of positively weighted vectors over ``num_terms`` terms."""

    def __init__(self, vectors: SparseRows, num_terms: int):
        # Cluster vectors by their highest-weighted term to tighten the per-block upper bounds.
        top_terms = np.zeros(len(vectors), np.int64)
        nonempty_rows = np.flatnonzero(vectors.lengths)
        weight_order = np.lexsort((-vectors.values, vectors.row_numbers))
        top_terms[nonempty_rows] = vectors.columns[
            weight_order[vectors.offsets[nonempty_rows]]
        ]
        self._rows = nonempty_rows[
            np.lexsort((vectors.lengths[nonempty_rows], top_terms[nonempty_rows]))
        ]
        sorted_vectors = vectors.take(self._rows)

        term_order = np.argsort(sorted_vectors.columns, kind="stable")
        terms = sorted_vectors.columns[term_order]
        blocks, offsets_in_block = np.divmod(
            sorted_vectors.row_numbers[term_order], BLOCK_SIZE
        )
        self._block_count = -(-len(sorted_vectors) // BLOCK_SIZE)
        self._seats = offsets_in_block.astype(np.int16)
        self._weights = sorted_vectors.values[term_order]

        # A run is the contiguous range of postings for one (term, block) pair.
        self._run_starts = np.flatnonzero(
            np.diff(terms * self._block_count + blocks, prepend=-1)
        )
        self._run_lengths = np.diff(self._run_starts, append=len(terms))
        self._run_blocks = blocks[self._run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_run = np.searchsorted(
            terms[self._run_starts], np.arange(num_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` vectors by positive inner product; lower rows win ties."""
        run_counts = self._first_run[terms + 1] - self._first_run[terms]
        runs = concat_ranges(self._first_run[terms], run_counts)
        run_weights = np.repeat(weights, run_counts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, run_weights * self._run_maxima[runs], self._block_count
        )
        pending = np.flatnonzero(upper_bounds)
        pending = pending[np.argsort(-upper_bounds[pending])]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_rows, batch_scores = self._score_blocks(batch, runs, run_weights)
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            batch_size = 2 * batch_size
            if len(top_k) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score_blocks(
        self, blocks: np.ndarray, runs: np.ndarray, run_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and exact scores of the vectors in ``blocks`` that have a posting in ``runs``."""
        block_positions = np.full(self._block_count, -1)
        block_positions[blocks] = np.arange(len(blocks))
        run_positions = block_positions[self._run_blocks[runs]]
        selected = np.flatnonzero(run_positions >= 0)
        lengths = self._run_lengths[runs[selected]]
        postings = concat_ranges(self._run_starts[runs[selected]], lengths)
        flat_indices = (
            np.repeat(run_positions[selected] * BLOCK_SIZE, lengths)
            + self._seats[postings]
        )
        scores = np.bincount(
            flat_indices,
            np.repeat(run_weights[selected], lengths) * self._weights[postings],
        )
        nonzero = np.flatnonzero(scores)
        return (
            self._rows[
                blocks[nonzero // BLOCK_SIZE] * BLOCK_SIZE + nonzero % BLOCK_SIZE
            ],
            scores[nonzero],
        )
