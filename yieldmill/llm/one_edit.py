"""Find words at edit distance 1 by searching a k-d tree of letter counts, then verifying letter order.

The difference between two count vectors identifies the letters to remove and add. Candidates are verified by applying
that edit at each occurrence of the letter and looking up the result, which avoids comparing anagram groups pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from yieldmill.llm.arrays import RaggedArray, lookup_indices, iter_batch_bounds
from yieldmill.llm.letter_tree import (
    LetterTree,
    count_vectors,
    encode_letter_occurrences,
    single_bit_index,
)

_SEARCH_BATCH_LETTERS = 1 << 15
_VERIFY_BATCH_LETTERS = 1 << 21

Pairs = tuple[np.ndarray, np.ndarray]


class OneEditIndex:
    """Index of distinct, equal-length words, given as sorted rows of code points.

    `axes` must contain every encoded letter occurrence that can appear in an indexed or query word.
    """

    def __init__(self, words: np.ndarray, axes: np.ndarray):
        self._length, self._axes = words.shape[1], axes
        self._texts = self._as_texts(words)
        self._tree = LetterTree.build(
            np.unique(count_vectors(encode_letter_occurrences(words), axes), axis=0)
        )

    def matches(self, words: np.ndarray) -> Iterator[Pairs]:
        """Yield batches of row indices into `words`, paired with the rows of indexed words one edit away.

        `words` must be the same length as the indexed words or one letter longer. Equal-length pairs would match in
        both directions, so only the direction that replaces the smaller letter is emitted.
        """
        length = words.shape[1]
        is_substitution = words.shape[1] == self._length
        vectors, group_ids = np.unique(
            count_vectors(encode_letter_occurrences(words), self._axes),
            axis=0,
            return_inverse=True,
        )
        group_sizes = np.bincount(group_ids)
        anagrams = RaggedArray.of_lengths(
            np.argsort(group_ids, kind="stable"), group_sizes
        )
        for batch_start, batch_stop in iter_batch_bounds(
            np.full(len(vectors), length), _SEARCH_BATCH_LETTERS
        ):
            query_rows, leaves = self._tree.search(
                vectors[batch_start:batch_stop],
                surplus=1,
                shortfall=int(is_substitution),
            )
            query_vectors = vectors[batch_start + query_rows]
            leaf_vectors = self._tree.low[leaves]
            removed = self._letter(query_vectors & ~leaf_vectors)
            added = self._letter(leaf_vectors & ~query_vectors)
            edits = np.column_stack([batch_start + query_rows, removed, added])[
                (removed < added) | (not is_substitution)
            ]
            for start, stop in iter_batch_bounds(
                group_sizes[edits[:, 0]] * length, _VERIFY_BATCH_LETTERS
            ):
                members = anagrams.take(edits[start:stop, 0])
                yield from self._verified(
                    words, members.values, *edits[start + members.rows, 1:].T
                )

    def _letter(self, differences: np.ndarray) -> np.ndarray:
        """Return the letter encoded by each row's single set bit, or 0 if no bit is set."""
        letters = np.zeros(len(differences), int)
        differs = differences.any(axis=1)
        letters[differs] = self._axes[single_bit_index(differences[differs])] >> 32
        return letters

    def _verified(
        self,
        words: np.ndarray,
        rows: np.ndarray,
        removed: np.ndarray,
        added: np.ndarray,
    ) -> Iterator[Pairs]:
        words, is_deletion = words[rows], words.shape[1] > self._length
        editable = words == removed[:, None]
        if is_deletion:
            # Deleting any letter in a run of repeats gives the same word, so only try the first.
            editable[:, 1:] &= words[:, 1:] != words[:, :-1]
        edits = np.argwhere(editable)
        for start, stop in iter_batch_bounds(
            np.full(len(edits), self._length), _VERIFY_BATCH_LETTERS
        ):
            word_indices, positions = edits[start:stop].T
            edited = words[word_indices]
            if is_deletion:
                edited = np.where(
                    np.arange(self._length) < positions[:, None],
                    edited[:, :-1],
                    edited[:, 1:],
                )
            else:
                edited[np.arange(len(word_indices)), positions] = added[word_indices]
            match_indices = lookup_indices(self._texts, self._as_texts(edited))
            yield rows[word_indices[match_indices >= 0]], match_indices[
                match_indices >= 0
            ]

    def _as_texts(self, words: np.ndarray) -> np.ndarray:
        return words.view(f"<U{self._length}").ravel()
