"""A k-d tree (Bentley, 1975) over the letter counts of words, with batched search.

Counts are unary-encoded: the bit for *occurrence* `(letter, k)` is set if the word contains the letter more than `k`
times. The L1 distance between two vectors is then their Hamming distance, splitting on a count tests a single bit,
and the corners of a node's bounding box are the bitwise AND and OR of its vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from yieldmill.llm.arrays import run_offsets


def encode_letter_occurrences(words: np.ndarray) -> np.ndarray:
    """Encode each letter occurrence as `letter << 32 | k`, given equal-length words as rows of code points."""
    letters = np.sort(words, axis=1).astype(np.int64)
    positions = np.arange(words.shape[1])
    is_first = np.diff(letters, axis=1, prepend=-1) != 0
    return letters << 32 | positions - np.maximum.accumulate(
        positions * is_first, axis=1
    )


def count_vectors(occurrences: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Pack each row into a uint64 bitset with one bit per value in the sorted `axes`, ignoring other occurrences."""
    bits = np.minimum(np.searchsorted(axes, occurrences), len(axes) - 1)
    vectors = np.zeros((len(occurrences), -(-len(axes) // 64)), np.uint64)
    rows = np.arange(len(occurrences))[:, None]
    np.bitwise_or.at(
        vectors,
        (rows, bits >> 6),
        (axes[bits] == occurrences) << (bits & 63).astype(np.uint64),
    )
    return vectors


def single_bit_index(vectors: np.ndarray) -> np.ndarray:
    """Return the index of the only set bit in each row."""
    return 64 * vectors.argmax(axis=1) + np.bitwise_count(
        vectors.max(axis=1) - np.uint64(1)
    )


class LetterTree(NamedTuple):
    """An array-backed k-d tree rooted at node 0.

    `low` and `high` hold each node's bounding box. `children` holds the index of the first of its two adjacent
    children, or -1 for a leaf.
    """

    low: np.ndarray
    high: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, leaf_size: int = 1, tight: bool = True
    ) -> LetterTree:
        """Build a tree, splitting each node as evenly as possible until it has at most `leaf_size` vectors or all are equal.

        If `tight` is false, the bounding boxes partition the whole space, so any vector falls in exactly one leaf.
        """
        levels = []
        n_nodes = 0
        node_indices = np.zeros(len(vectors), int)
        low = np.zeros_like(vectors[:1])
        high = ~np.zeros_like(vectors[:1])
        while len(vectors):
            offsets = run_offsets(node_indices)
            starts = offsets[:-1]
            sizes = np.diff(offsets).astype(np.int32)
            tight_low = np.bitwise_and.reduceat(vectors, starts)
            tight_high = np.bitwise_or.reduceat(vectors, starts)
            should_split = (sizes > leaf_size) & (tight_low != tight_high).any(axis=1)
            n_nodes = n_nodes + len(starts)
            left_children = 2 * (np.cumsum(should_split) - 1)
            levels.append(
                (
                    *((tight_low, tight_high) if tight else (low, high)),
                    np.where(should_split, n_nodes + left_children, -1),
                )
            )

            bits = np.unpackbits(vectors.view(np.uint8), axis=1, bitorder="little")
            split_axes = np.abs(
                2 * np.add.reduceat(bits, starts, dtype=np.int32) - sizes[:, None]
            ).argmin(axis=1)
            split_masks = count_vectors(
                split_axes[should_split, None], np.arange(bits.shape[1])
            )
            low = np.repeat(low[should_split], 2, axis=0)
            high = np.repeat(high[should_split], 2, axis=0)
            high[::2] &= ~split_masks
            low[1::2] |= split_masks

            active_rows = np.flatnonzero(should_split[node_indices])
            node_indices = (
                left_children[node_indices[active_rows]]
                + bits[active_rows, split_axes[node_indices[active_rows]]]
            )
            order = np.argsort(node_indices, kind="stable")
            vectors = vectors[active_rows[order]]
            node_indices = node_indices[order]
        return cls(*map(np.concatenate, zip(*levels)))

    def search(
        self, vectors: np.ndarray, surplus: int, shortfall: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) pairs where the row has at most `surplus` extra and `shortfall` missing letters.

        Both counts are relative to the leaf's bounding box and sum to the L1 distance from it. A node that exceeds
        either limit is pruned along with its subtree.
        """
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), int)
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            queries = vectors.take(rows, axis=0)
            in_range = _popcount(queries & ~self.high.take(nodes, axis=0)) <= surplus
            in_range &= _popcount(self.low.take(nodes, axis=0) & ~queries) <= shortfall
            rows, nodes = rows[in_range], nodes[in_range]
            children = self.children[nodes]
            is_internal = children >= 0
            matches.append((rows[~is_internal], nodes[~is_internal]))
            rows = np.repeat(rows[is_internal], 2)
            nodes = (children[is_internal, None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches)))


def _popcount(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(vectors), dtype=np.int32)
