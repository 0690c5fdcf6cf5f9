"""An inverted index shard and batched block-max WAND search over it (Ding and Suel, 2011).

A shard's documents are numbered and split into blocks. Each query has a *threshold*, its k-th best score so far,
which increases from block to block and carries over between shards. A document is scored only if it is a *pivot*,
meaning the summed upper bounds of the query's posting lists reach the threshold. Pruning has three stages:

1. The maximum impact of each posting list determines whether a query can skip the shard entirely.
2. A long list is bounded by its maximum in the current block. A short list has too few postings to form blocks,
   so each posting is its own bound. A block's long-list postings are read only for queries with a pivot there.
3. Those postings are summed in single precision, with a tolerance for rounding error. The few documents that are
   still pivots at the end of the shard are scored exactly.

Traversal is vectorized: instead of moving one cursor at a time, all cursors of all queries advance block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from yieldmill.llm.arrays import (
    RaggedArray,
    top_k_per_group,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    run_offsets,
)

SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<long>, n_docs array<int>, postings binary, counts binary"

# Both factors of a term's score are quantized to this step, so sums are exact in any order and ties compare equal.
RESOLUTION = 2.0**-16

_BLOCK_DOCS = 128
_LONG_LIST_SHARE = 10
_QUERY_BATCH_SIZE = 512
_FRAME_POSTINGS = 8

_POSTING_LIST_DTYPE = np.dtype(
    [("maximum", "f4"), ("column", "i4"), ("first_frame", "i4"), ("n_frames", "i4")]
)


@dataclass(frozen=True)
class Bm25:
    k1: float
    b: float
    n_docs: int
    mean_length: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return _quantize(np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)))

    def impacts(self, term_freqs: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b / self.mean_length * doc_lengths)
        return _quantize(term_freqs * (self.k1 + 1) / (term_freqs + length_norm))


def build_inverted_shard(
    doc_ids: np.ndarray, terms: RaggedArray, term_freqs: np.ndarray
) -> pa.RecordBatch:
    """Build one `SHARD_SCHEMA` row from each document's distinct terms and their frequencies."""
    order = np.argsort(terms.values, kind="stable")
    list_offsets = run_offsets(terms.values[order])
    return pa.record_batch(
        {
            "doc_ids": [doc_ids],
            "lengths": [terms.with_values(term_freqs.astype(np.int64)).reduce(np.add)],
            "terms": [terms.values[order[list_offsets[:-1]]]],
            "n_docs": [np.diff(list_offsets).astype(np.int32)],
            "postings": [terms.rows[order].astype("<u2").tobytes()],
            "counts": [term_freqs[order].astype("<u4").tobytes()],
        }
    )


class Shard:
    """A deserialized shard, with impacts and upper bounds computed from corpus-wide statistics.

    A long posting list is a column of `long_impacts`. A short list is split into fixed-size *frames*, which are
    read whole; the last frame is padded with zero-impact postings. List -1 is an empty sentinel for missing terms.
    """

    def __init__(self, row: pa.RecordBatch, bm25: Bm25):
        self.doc_ids, lengths, self.terms, sizes = (
            RaggedArray.from_lists(column).values for column in row.columns[:4]
        )
        sizes = np.append(sizes, 0)
        postings = RaggedArray.of_lengths(
            RaggedArray.from_binary(row["postings"], "<u2").values, sizes
        )
        term_freqs = RaggedArray.from_binary(row["counts"], "<u4").values
        impacts = bm25.impacts(term_freqs, lengths.take(postings.values)).astype(
            np.float32
        )
        maxima = postings.with_values(impacts).reduce(np.maximum)

        is_long = sizes * _LONG_LIST_SHARE >= max(len(lengths), _BLOCK_DOCS)
        in_long = np.repeat(is_long, sizes)
        n_long = is_long.sum()
        n_blocks = -(-len(lengths) // _BLOCK_DOCS)
        self.long_impacts = np.zeros((n_blocks * _BLOCK_DOCS, n_long), np.float32)
        self.long_impacts[
            postings.values[in_long], np.repeat(np.arange(n_long), sizes[is_long])
        ] = impacts[in_long]
        self.blocks = self.long_impacts.reshape(n_blocks, _BLOCK_DOCS, n_long)
        self.block_maxima = self.blocks.max(axis=1)

        n_frames = np.where(is_long, 0, -(-sizes // _FRAME_POSTINGS))
        frame_offsets = lengths_to_offsets(n_frames)
        slots = concat_ranges(
            frame_offsets[:-1][~is_long] * _FRAME_POSTINGS, sizes[~is_long]
        )
        self.frame_docs = np.tile(
            np.arange(_FRAME_POSTINGS, dtype=np.uint16), (frame_offsets[-1], 1)
        )
        self.frame_impacts = np.zeros(self.frame_docs.shape, np.float32)
        self.frame_docs.ravel()[slots], self.frame_impacts.ravel()[slots] = (
            postings.values[~in_long],
            impacts[~in_long],
        )

        columns = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self.directory = np.asarray(
            np.rec.fromarrays(
                [maxima, columns, frame_offsets[:-1], n_frames], _POSTING_LIST_DTYPE
            )
        )


class TopKSearch:
    """Tracks the top `k` documents per query. Each query is a list of weighted indices into the sorted `vocabulary`.

    A query's floor is a score that `k` documents elsewhere are known to reach. Its result slots are initialized to
    `vacant`, just below the floor, so lower scores are pruned from the first block while ties are still accepted.
    """

    def __init__(
        self,
        vocabulary: np.ndarray,
        queries: RaggedArray,
        weights: np.ndarray,
        k: int,
        floors: np.ndarray | float = 0.0,
    ):
        self.vocabulary = vocabulary
        self.queries = queries
        self.weights = queries.with_values(weights)
        self.k = k
        self.vacant = np.nextafter(floors, np.zeros(len(queries)))[:, None]
        self.scores = np.repeat(self.vacant, k, axis=1)
        self.doc_ids = np.zeros((len(queries), k), np.int64)
        self.blocks_read = 0

    def visit(self, shard: Shard) -> None:
        directory = shard.directory.take(lookup_indices(shard.terms, self.vocabulary))
        for start in range(0, len(self.queries), _QUERY_BATCH_SIZE):
            terms, weights = (
                rows.slice(start, start + _QUERY_BATCH_SIZE)
                for rows in (self.queries, self.weights)
            )
            self._traverse(
                shard,
                start + np.arange(len(terms)),
                directory.take(terms.values),
                weights,
            )

    def _traverse(
        self,
        shard: Shard,
        query_ids: np.ndarray,
        posting_lists: np.ndarray,
        weights: RaggedArray,
    ) -> None:
        upper_bounds = weights.with_values(
            posting_lists["maximum"] * weights.values
        ).reduce(np.add)
        active = np.flatnonzero(
            upper_bounds >= _get_score_thresholds(self.scores[query_ids])
        )
        scores = _score_short_lists(shard, active, posting_lists, weights)
        long_weights = _get_long_list_weights(shard, posting_lists, weights)[active]
        pivots = self._pivots(
            shard,
            self.scores[query_ids[active]],
            scores,
            long_weights.astype(np.float32),
        )
        for query in np.flatnonzero(pivots.lengths):
            docs = pivots[query]
            scores[query, docs] += shard.long_impacts[docs] @ long_weights[query]
        self._admit(
            query_ids[active[pivots.rows]],
            scores[pivots.rows, pivots.values],
            shard.doc_ids[pivots.values],
        )

    def _pivots(
        self,
        shard: Shard,
        top_scores: np.ndarray,
        short_scores: np.ndarray,
        long_weights: np.ndarray,
    ) -> RaggedArray:
        """Return each query's top-k candidate documents in the shard."""
        # A sum of n positive products has a relative error below n + 1 epsilons, and so does the threshold.
        safety_factor = 1 - 2 * (long_weights.shape[1] + 1) * float(
            np.finfo(np.float32).eps
        )
        short_scores = short_scores.reshape(
            len(top_scores), len(shard.blocks), _BLOCK_DOCS
        )
        upper_bounds = short_scores.max(axis=2) + long_weights @ shard.block_maxima.T
        thresholds = _get_score_thresholds(top_scores * safety_factor)
        candidates = []
        for block_index, block in enumerate(shard.blocks):
            active = np.flatnonzero(upper_bounds[:, block_index] >= thresholds)
            self.blocks_read += len(active)
            estimates = (
                short_scores[active, block_index] + long_weights[active] @ block.T
            )
            meets_threshold = estimates.max(axis=1) >= thresholds[active]
            updated = active[meets_threshold]
            estimates = estimates[meets_threshold]
            top_scores[updated] = np.partition(
                np.hstack([top_scores[updated], estimates]), -self.k, axis=1
            )[:, -self.k :]
            thresholds[updated] = _get_score_thresholds(
                top_scores[updated] * safety_factor
            )
            candidates.append(
                (updated, np.full(len(updated), block_index * _BLOCK_DOCS), estimates)
            )

        updated, block_starts, estimates = (
            np.concatenate(parts) for parts in zip(*candidates)
        )
        order = np.argsort(updated, kind="stable")
        rows, doc_offsets = np.nonzero((estimates >= thresholds[updated, None])[order])
        return RaggedArray.of_rows(
            block_starts[order[rows]] + doc_offsets,
            updated[order[rows]],
            len(top_scores),
        )

    def _admit(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        updated = np.flatnonzero(np.bincount(query_ids))
        query_ids = np.append(query_ids, np.repeat(updated, self.k))
        scores = np.append(scores, self.scores[updated])
        doc_ids = np.append(doc_ids, self.doc_ids[updated])
        top_indices = top_k_per_group(query_ids, scores, doc_ids, self.k).reshape(
            len(updated), self.k
        )
        self.scores[updated], self.doc_ids[updated] = (
            scores[top_indices],
            doc_ids[top_indices],
        )


def _get_score_thresholds(top_scores: np.ndarray) -> np.ndarray:
    """Return each query's k-th best score, clamped above 0. An equal score qualifies, as it may win the tie-break."""
    return np.maximum(top_scores.min(axis=1), RESOLUTION**2)


def _get_long_list_weights(
    shard: Shard, posting_lists: np.ndarray, weights: RaggedArray
) -> np.ndarray:
    """Return a weight matrix with one row per query and one column per long posting list."""
    matrix = np.zeros((len(weights), shard.long_impacts.shape[1]))
    long_indices = np.flatnonzero(posting_lists["column"] >= 0)
    matrix[weights.rows[long_indices], posting_lists["column"][long_indices]] = (
        weights.values[long_indices]
    )
    return matrix


def _score_short_lists(
    shard: Shard, queries: np.ndarray, posting_lists: np.ndarray, weights: RaggedArray
) -> np.ndarray:
    """Compute every document's exact score from the short posting lists for each of the given queries."""
    scores = np.empty((len(queries), len(shard.long_impacts)))
    short_indices = np.flatnonzero(posting_lists["n_frames"] > 0)
    n_frames = posting_lists["n_frames"][short_indices]
    bounds = np.searchsorted(short_indices, weights.offsets)
    frames = concat_ranges(posting_lists["first_frame"][short_indices], n_frames)
    frame_bounds = lengths_to_offsets(n_frames)[bounds].tolist()
    frame_weights = np.repeat(weights.values[short_indices], n_frames)
    for row, query in enumerate(queries.tolist()):
        query_slice = slice(*frame_bounds[query : query + 2])
        term_scores = frame_weights[query_slice].repeat(_FRAME_POSTINGS)
        term_scores *= shard.frame_impacts.take(frames[query_slice], axis=0).ravel()
        scores[row] = np.bincount(
            shard.frame_docs.take(frames[query_slice], axis=0).ravel(),
            term_scores,
            scores.shape[1],
        )
    return scores


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.maximum(np.rint(values / RESOLUTION), 1) * RESOLUTION
