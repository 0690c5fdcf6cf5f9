"""Distributed linear algebra on matrices with any number of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from yieldmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_BATCH_CELLS = 1 << 20
_PARTIAL_SUMS = 16
_OVERSAMPLING_VECTORS = 61
_MAX_BASIS_BLOCKS = 6


def densify_rows(
    col_indices: pa.Array, values: pa.Array, n_cols: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch of sparse rows to a zero-filled dense matrix and a mask that is 1 where a value is present."""
    indices = (
        pc.list_parent_indices(col_indices).to_numpy(),
        pc.list_flatten(col_indices).to_numpy(),
    )
    dense, mask = np.zeros((2, len(col_indices), n_cols or indices[1].max() + 1))
    dense[indices], mask[indices] = pc.list_flatten(values).to_numpy(), 1
    return dense, mask


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    batch_size: int,
) -> np.ndarray:
    """Sum the fixed-shape results of `batch_fn` by tree aggregation: per partition, per group, then on the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, batch_size)
            for batch in batches
            for offset in range(0, len(batch), batch_size)
        )
        total = sum(map(batch_fn, chunks), np.zeros(shape))
        if total.any():
            yield pa.record_batch(
                {
                    "group": [TaskContext.get().partitionId() % _PARTIAL_SUMS],
                    "sum": [total.tobytes()],
                }
            )

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(sum_bytes.as_buffer())
            for batch in batches
            for sum_bytes in batch["sum"]
        )
        yield pa.record_batch({"sum": [total.tobytes()]})

    groups = df.mapInArrow(sum_partition, "group long, sum binary").groupBy("group")
    partial_sums = groups.applyInArrow(sum_group, "sum binary")
    return sum(
        (
            np.frombuffer(sum_bytes).reshape(shape)
            for (sum_bytes,) in partial_sums.collect()
        ),
        np.zeros(shape),
    )


def top_singular_vectors(
    df: DataFrame, n_cols: int, k: int, tolerance: float = 1e-9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` singular values and right singular vectors (as columns), zero-padded beyond the matrix rank.

    `df` has two array columns: 0-based column indices and values. This uses block Krylov iteration. Each pass over
    the rows multiplies a narrow block of vectors by the Gram matrix, until the residual norms of the top `k` vectors
    are at most `tolerance` times the largest squared singular value. Memory use is linear in `n_cols`.
    """
    block_size = min(k + _OVERSAMPLING_VECTORS, n_cols)
    basis, gram_products = np.zeros((2, n_cols, 0))
    residuals = np.random.default_rng(0).normal(size=(n_cols, block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_products = np.hstack([gram_products, _multiply_by_gram(df, block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        top_indices = np.argsort(-eigenvalues)[: _MAX_BASIS_BLOCKS * block_size]
        eigenvalues = eigenvalues[top_indices]
        eigenvectors = eigenvectors[:, top_indices]
        basis = basis @ eigenvectors
        gram_products = gram_products @ eigenvectors
        residuals = (gram_products - basis * eigenvalues)[:, :block_size]
        if (
            basis.shape[1] == n_cols
            or np.linalg.norm(residuals[:, :k], axis=0).max()
            <= tolerance * eigenvalues[0]
        ):
            break
    singular_values = np.sqrt(eigenvalues[:k].clip(0))
    # With the Gram matrix, a singular value that should be 0 comes out as the square root of the rounding error.
    rank = int((singular_values > singular_values[0] * 1e-7).sum())
    values = np.zeros(k)
    vectors = np.zeros((n_cols, k))
    values[:rank], vectors[:, :rank] = singular_values[:rank], basis[:, :rank]
    return values, vectors


def _multiply_by_gram(df: DataFrame, block: np.ndarray) -> np.ndarray:
    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        dense, _ = densify_rows(*batch.columns, len(block))
        return dense.T @ (dense @ block)

    return sum_over_batches(
        df, multiply_batch, block.shape, _MAX_BATCH_CELLS // len(block) + 1
    )
