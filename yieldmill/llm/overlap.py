"""Multiply one block of a sparse incidence matrix by the transpose of another within a single task."""

from __future__ import annotations

import numpy as np

from yieldmill.llm.arrays import RaggedArray, iter_batch_bounds

# Dense multiplication is cheaper than pairwise updates for columns shared by over 1 / _DENSE_SHARE of all row pairs.
_DENSE_SHARE = 200
_MAX_BATCH_CELLS = 1 << 20


def compute_weighted_overlaps(
    left: RaggedArray, right: RaggedArray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Sum the left `weights` over the shared columns of each pair of left and right rows."""
    weights = np.ones(len(left.values)) if weights is None else weights
    column_ids, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_columns, right_columns = np.split(codes, [len(left.values)])
    left_entries = _group_by_column(left_columns, len(column_ids))
    right_entries = _group_by_column(right_columns, len(column_ids))
    right_postings = right_entries.with_values(right.rows[right_entries.values])
    left_rows = left.rows
    result = np.zeros((len(left), len(right)))
    n_pairs = left_entries.lengths * right_postings.lengths
    is_dense = n_pairs * _DENSE_SHARE > result.size

    dense_columns = np.flatnonzero(is_dense)
    batch_size = max(1, _MAX_BATCH_CELLS // max(result.shape))
    for offset in range(0, len(dense_columns), batch_size):
        entries = left_entries.take(dense_columns[offset : offset + batch_size])
        postings = right_postings.take(dense_columns[offset : offset + batch_size])
        left_block = np.zeros((len(entries), len(left)))
        right_block = np.zeros((len(postings), len(right)))
        left_block[entries.rows, left_rows[entries.values]] = weights[entries.values]
        right_block[postings.rows, postings.values] = 1
        result += left_block.T @ right_block

    sparse_entries = np.flatnonzero(((n_pairs > 0) & ~is_dense)[left_columns])
    for start, stop in iter_batch_bounds(
        right_postings.lengths[left_columns[sparse_entries]], _MAX_BATCH_CELLS
    ):
        postings = right_postings.take(left_columns[sparse_entries[start:stop]])
        entries = np.repeat(sparse_entries[start:stop], postings.lengths)
        np.add.at(
            result.ravel(),
            left_rows[entries] * len(right) + postings.values,
            weights[entries],
        )
    return result


def find_min_reachable_nodes(
    adjacency: np.ndarray, left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest row node id (from `left`) reachable from each row and column of a biadjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.broadcast_to(left[:, None], adjacency.shape).min(
            0, where=adjacency, initial=sentinel
        )
        next_left = np.minimum(
            left,
            np.broadcast_to(right, adjacency.shape).min(
                1, where=adjacency, initial=sentinel
            ),
        )
        if (next_left == left).all():
            return left, right
        left = next_left


def _group_by_column(columns: np.ndarray, n_columns: int) -> RaggedArray:
    return RaggedArray.of_rows(np.argsort(columns), columns, n_columns)
