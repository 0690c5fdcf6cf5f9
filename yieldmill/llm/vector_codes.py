"""Compress embeddings to one byte per subvector by product quantization (Jégou, Douze and Schmid, 2011).

Components are scaled and floored to integers, and each vector is split into equal-width subvectors (*parts*). Each
subvector is replaced by the index of the nearest entry in its subspace's codebook, found with `orchard`. All
arithmetic is exact, so codes and codebooks don't depend on partitioning or task retries. Vectors are never shuffled:
each task emits only one partial sum per codebook component.

Rows whose `embedding` is null or contains a null or non-finite component are dropped. Shorter vectors, including
empty ones, are zero-padded. Duplicate rows are all counted, and other columns are ignored regardless of their names.
A component large enough for squared distances to overflow 64 bits raises an error; use a smaller `scale` in that case.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    forall,
    isnotnull,
    size,
    when,
)

from yieldmill.llm.arrays import RaggedArray, matrix_to_lists
from yieldmill.llm.frames import unique_column_name
from yieldmill.llm.orchard import OrchardIndex

_BATCH_ROWS = 1 << 13
_SUMS_SCHEMA = "part long, entry long, position long, total long, n long"


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. `entries` has shape (n_parts, n_entries, width), in units of `1 / scale`."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return the SHA-256 of all components as text, used to check whether two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def parts_of(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Scale embeddings to integers and split them into subvectors, with shape (n_parts, n_rows, width)."""
        n_parts, _, width = self.entries.shape
        vectors = RaggedArray.from_lists(embeddings)
        dim = n_parts * width
        scaled = np.floor(vectors.values.astype(np.float64) * self.scale)
        if vectors.lengths.max(initial=0) > dim:
            raise ValueError(
                f"The codebooks were fitted on vectors of at most {dim} components"
            )
        if np.abs(scaled).max(initial=0) > math.isqrt(2**58 // dim):
            raise ValueError(
                f"A component is too large for exact distances at scale {self.scale}"
            )
        matrix = np.zeros((len(vectors), dim), np.int64)
        matrix[np.arange(dim) < vectors.lengths[:, None]] = scaled
        return np.ascontiguousarray(
            matrix.reshape(len(vectors), n_parts, width).swapaxes(0, 1)
        )


def fit_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_iterations: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Fit codebooks with k-means on all rows of a DataFrame with `vec_id` and `embedding` columns.

    Centroids are initialized from the `n_entries` vectors with the smallest ids, or all vectors if there are fewer.
    Null ids sort last, and ties are broken by embedding. Each iteration updates every centroid to the floored mean of
    its assigned subvectors, leaving empty clusters unchanged. An empty table gives codebooks with no entries.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError(
            "An index must fit in one byte, so a codebook has 1 to 256 entries"
        )
    valid_vectors = _filter_finite_vectors(vectors.select("vec_id", "embedding"))
    max_dim = valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1
    empty_codebooks = Codebooks(
        np.empty((n_parts, 0, -(-max_dim // n_parts)), np.int64), scale
    )
    seed_vectors = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    codebooks = replace(
        empty_codebooks, entries=empty_codebooks.parts_of(seed_vectors["embedding"])
    )
    for _ in range(n_iterations):
        codebooks = _refine_codebooks(codebooks, valid_vectors.select("embedding"))
    return codebooks


def compress(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each `embedding` with its binary `code` and its `error`, the squared distance to the assigned entries.

    Ties between equidistant entries are broken by lowest index.
    """

    @arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = (
                batch.slice(start, _BATCH_ROWS)
                for start in range(0, len(batch), _BATCH_ROWS)
            )
            yield pa.concat_arrays(
                [_encode_embeddings(codebooks, chunk) for chunk in chunks]
            )

    temp_col = unique_column_name(vectors, "coded")
    encoded = _filter_finite_vectors(vectors).withColumn(temp_col, encode("embedding"))
    return encoded.withColumns(
        {name: col(temp_col)[name] for name in ("code", "error")}
    ).drop("embedding", temp_col)


def decompress(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the `embedding` reconstructed from each `code`, using the midpoint of each component's quantization bin."""

    @arrow_udf("array<double>")
    def decode(column: pa.Array) -> pa.Array:
        n_parts, _, width = codebooks.entries.shape
        indices = RaggedArray.from_binary(
            column.fill_null(bytes(n_parts)), np.uint8
        ).values.reshape(-1, n_parts)
        quantized = codebooks.entries[np.arange(n_parts), indices].reshape(
            -1, n_parts * width
        )
        return matrix_to_lists((quantized + 0.5) / codebooks.scale)

    return codes.withColumn("embedding", when(isnotnull("code"), decode("code")))


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(forall("embedding", lambda x: F.abs(x) < math.inf))


def _encode_embeddings(codebooks: Codebooks, embeddings: pa.Array) -> pa.Array:
    matches = [
        OrchardIndex(codebook).nearest(subvectors)
        for codebook, subvectors in zip(
            codebooks.entries, codebooks.parts_of(embeddings)
        )
    ]
    indices = np.column_stack([nearest.entries for nearest in matches]).astype(np.uint8)
    codes = RaggedArray(
        indices.ravel(), np.arange(len(indices) + 1) * len(matches)
    ).to_binary()
    return pa.record_batch(
        {"code": codes, "error": sum(nearest.distances for nearest in matches)}
    ).to_struct_array()


def _refine_codebooks(codebooks: Codebooks, embeddings: DataFrame) -> Codebooks:
    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(codebooks.entries)
        counts = np.zeros_like(codebooks.entries)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                for part, subvectors in enumerate(
                    codebooks.parts_of(batch["embedding"].slice(start, _BATCH_ROWS))
                ):
                    assignments = (
                        OrchardIndex(codebooks.entries[part])
                        .nearest(subvectors)
                        .entries
                    )
                    np.add.at(totals[part], assignments, subvectors)
                    counts[part] += np.bincount(
                        assignments, minlength=len(counts[part])
                    )[:, None]
        indices = np.nonzero(counts)
        yield pa.record_batch(
            [*indices, totals[indices], counts[indices]],
            ["part", "entry", "position", "total", "n"],
        )

    components = embeddings.mapInArrow(compute_partial_sums, _SUMS_SCHEMA).groupBy(
        "part", "entry", "position"
    )
    *indices, totals, counts = (
        column.to_numpy() for column in components.sum("total", "n").toArrow().columns
    )
    entries = codebooks.entries.copy()
    entries[tuple(indices)] = totals // counts
    return replace(codebooks, entries=entries)
