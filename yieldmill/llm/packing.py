"""Pack tokenized documents into training sequences by multiway differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import bisect
import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    lit,
    repeat,
    unhex,
    when,
)

from yieldmill.llm.arrays import (
    RaggedArray,
    top_k_per_group,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from yieldmill.llm.frames import select_id_and_text
from yieldmill.llm.memory import release_memory
from yieldmill.llm.tokens import SharedTokenizer, rebatch_documents

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, offset long, ids binary"
)
_SEQUENCE_SCHEMA = (
    f"sequence_id long, n_tokens long, pieces array<struct<{_PIECE_SCHEMA}>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    pool_windows: int = 512,
    max_padding: float = 0.015,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens, using each token exactly once.

    Each sequence has a unique `sequence_id`, `n_tokens`, and an ordered array of `pieces`. A piece holds `length` of
    the `doc_tokens` tokens in document `doc_id`, beginning at `start`. It is located at `offset` in the sequence, and
    its `ids` are encoded as little-endian uint32. Documents longer than `capacity` are always split; others are split
    only as needed to keep a pool's padding within the fraction `max_padding`, or within one sequence.

    Consecutive rows are packed in pools of about `pool_windows` sequences, which avoids a shuffle and preserves the
    mixture's order across pools. A retried task produces the same sequences if its input order is the same, as it is
    for files and sorted data. Each row is a separate document, even with a null or duplicate id, and null or empty
    text is encoded as just `end_id`. Pieces of equal size are merged in input order. Other columns are ignored, and
    empty input gives no sequences.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, end_id)
    pack = partial(_pack_partition, tokenizer, capacity, pool_windows, max_padding)
    return select_id_and_text(docs).mapInArrow(pack, _SEQUENCE_SCHEMA)


def with_padded_ids(
    sequences: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Add each sequence's `ids`, padded to `capacity` unless its length is a power of two."""
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return sequences.withColumn("ids", concat(token_ids, padding))


class Pieces(NamedTuple):
    """Parallel arrays, in input order, of each piece's source item, start within it, length and assigned window."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray


def assign_windows(
    sizes: np.ndarray, capacity: int, max_padding: float = 0.015
) -> Pieces:
    """Assign items to context windows using multiway differencing.

    The window count starts at its lower bound and increases whenever a window overflows. If another increase would
    exceed `max_padding`, each overflowing window is instead reduced towards the mean load by splitting the tail off
    its longest piece. The next differencing pass uses these smaller pieces to balance the windows.
    """
    offsets = lengths_to_offsets(sizes)
    n_parts = -(-sizes // capacity)
    bounds = np.append(
        np.repeat(offsets[:-1], n_parts)
        + concat_ranges(np.zeros_like(sizes), n_parts) * capacity,
        offsets[-1],
    )
    n_windows = -(-int(offsets[-1]) // capacity)
    while True:
        lengths = np.diff(bounds)
        is_full = lengths == capacity
        windows = np.cumsum(is_full) - 1
        windows[~is_full] = is_full.sum() + difference(
            lengths[~is_full], n_windows - int(is_full.sum())
        )
        loads = np.bincount(windows, lengths).astype(int)
        overflow = np.maximum(loads - capacity, 0)
        if not overflow.any():
            items = np.searchsorted(offsets, bounds[:-1], "right") - 1
            return Pieces(items, bounds[:-1] - offsets[items], lengths, windows)
        candidate_counts = (
            np.arange(n_windows, n_windows + -(-overflow.sum() // capacity)) + 1
        )
        if len(
            valid_counts := candidate_counts[
                candidate_counts * capacity * (1 - max_padding) <= offsets[-1]
            ]
        ):
            n_windows = int(valid_counts[-1])
        else:
            longest = top_k_per_group(windows, lengths, np.arange(len(lengths)), 1)
            tail_lengths = np.minimum(
                loads - offsets[-1] // n_windows, lengths[longest] // 2
            )
            bounds = np.union1d(
                bounds, (bounds[longest + 1] - tail_lengths)[overflow > 0]
            )


class _PartialPartition(NamedTuple):
    """A partition of a subset of the items, storing the load and a representative item for each non-empty window."""

    negative_imbalance: int
    tie_breaker: int
    windows: list[tuple[int, int]]


def difference(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """Return a 0-based window index for each item, approximately balancing the loads and leaving no window empty.

    Each item starts as its own partial partition. The two partitions with the largest imbalance are repeatedly merged,
    pairing the least loaded windows of one with the most loaded of the other, until one partition remains.
    """
    heap = [
        _PartialPartition(-size, item, [(size, item)])
        for item, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(heap)
    parents = list(range(len(sizes)))
    while len(heap) > 1:
        first = heapq.heappop(heap)
        second = heapq.heappop(heap)
        smaller, larger = sorted((first.windows, second.windows), key=len)
        # The most loaded windows on each side pair with empty ones, so only the least loaded need merging.
        n_merged = max(len(smaller) + len(larger) - n_windows, 0)
        for index, (load, item) in enumerate(reversed(smaller[:n_merged])):
            other_load, parents[item] = larger[index]
            smaller[n_merged - 1 - index] = (load + other_load, parents[item])
        del larger[:n_merged]
        for window in smaller:
            bisect.insort(larger, window)
        imbalance = larger[-1][0] - (larger[0][0] if len(larger) == n_windows else 0)
        heapq.heappush(heap, _PartialPartition(-imbalance, first.tie_breaker, larger))
    roots = np.array(parents, int)
    while (roots[roots] != roots).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]


def _pack_partition(
    tokenizer: SharedTokenizer,
    capacity: int,
    pool_windows: int,
    max_padding: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    release_memory()
    next_id = TaskContext.get().partitionId() << 32
    for doc_ids, token_ids in rebatch_documents(
        tokenizer.encode(batches), pool_windows * capacity, max_rows=1 << 17
    ):
        release_memory()
        sequences = _pack_pool(
            doc_ids,
            token_ids,
            assign_windows(token_ids.lengths, capacity, max_padding),
            next_id,
        )
        next_id += len(sequences)
        yield sequences


def _pack_pool(
    doc_ids: pa.Array, token_ids: RaggedArray, assignments: Pieces, first_id: int
) -> pa.RecordBatch:
    doc_indices, starts, lengths, windows = assignments
    # Order windows by their first piece so that the output is not sorted by window contents.
    first_pieces = np.unique(windows, return_index=True)[1]
    order = np.argsort(first_pieces[windows], kind="stable")
    doc_indices = doc_indices[order]
    starts = starts[order]
    lengths = lengths[order]
    bounds = run_offsets(windows[order])
    positions = lengths_to_offsets(lengths)
    pieces = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_ids.lengths[doc_indices],
        "offset": positions[:-1] - np.repeat(positions[bounds[:-1]], np.diff(bounds)),
        "ids": RaggedArray(
            token_ids.values[
                concat_ranges(token_ids.offsets[doc_indices] + starts, lengths)
            ],
            positions,
        ).to_binary(),
    }
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(first_pieces)),
            "n_tokens": np.diff(positions[bounds]),
            "pieces": pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.record_batch(pieces).to_struct_array()
            ),
        }
    )
