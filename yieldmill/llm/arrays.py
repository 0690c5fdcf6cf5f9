"""NumPy helpers for the tasks: rows of unequal length, runs of equal values and hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `[start, start + length)`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    begins = np.ones(len(values) + 1, bool)
    begins[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def iter_batch_bounds(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive spans of bounded total size. A row above the bound is a span of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(fitting, max_rows or fitting))
        yield start, stop
        start = stop


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[places] == values, places, -1)


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit hash of whole numbers; the constants are those of the SplitMix64 generator."""
    bits = numbers.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """The indices of each group's `k` highest scores, by group and best first; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    offsets = run_offsets(groups[order])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length: row `i` is `values[offsets[i]:offsets[i + 1]]`, and the first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, values: np.ndarray, rows: np.ndarray, n_rows: int) -> RaggedArray:
        """From values that are sorted by the row they belong to."""
        return cls.of_lengths(values, np.bincount(rows, minlength=n_rows))

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        return cls.of_lengths(
            np.concatenate([p.values for p in parts]),
            np.concatenate([p.lengths for p in parts]),
        )

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lists = _combine_chunks(column)
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype
    ) -> RaggedArray:
        """From a column whose values are the bytes of arrays."""
        cells = _combine_chunks(column).cast(pa.large_binary())
        size = np.dtype(dtype).itemsize
        if not len(cells):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = cells.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(cells) + 1, 8 * cells.offset)
        return cls(
            np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype),
            (offsets - offsets[0]) // size,
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values.tobytes())]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def slice(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Put the row of `table` that each value names in its place."""
        taken = table.take(self.values)
        return RaggedArray(taken.values, taken.offsets[self.offsets])

    def reduce(self, operation: np.ufunc, empty: float = 0) -> np.ndarray:
        """One value per row, such as its sum or its maximum."""
        filled = self.lengths > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][filled])
        result = np.full((len(self), *reduced.shape[1:]), empty, reduced.dtype)
        result[filled] = reduced
        return result


def lists_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of one length, as doubles."""
    return (
        RaggedArray.from_lists(column)
        .values.astype(np.float64)
        .reshape(len(column), width)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
