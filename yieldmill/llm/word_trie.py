"""Byte-pair encode a batch of words by traversing their trie.

Dropping the last token of an encoding leaves the encoding of the text before that token. A prefix's encoding can
therefore be recovered from its last token, whichever word it belongs to, so one token per trie node encodes all the
words. Of the tokens that end at a node, exactly one does not merge with the last token of the preceding prefix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldmill.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from yieldmill.llm.byte_vocabulary import ByteVocabulary, MemoCache


class Trie(NamedTuple):
    """The last byte and length of every distinct prefix, in depth-first order, and each word's terminal node."""

    labels: np.ndarray
    depths: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Trie:
        """Build a trie from distinct, non-empty words, sorting them so that each branches off the previous one."""
        order = pc.sort_indices(words).to_numpy()
        word_bytes = RaggedArray.from_binary(words.take(order), np.uint8)
        lengths = word_bytes.lengths
        depths = concat_ranges(np.ones_like(lengths), lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (depths > prev_lengths) | (
            word_bytes.values
            != word_bytes.values[np.arange(len(depths)) - prev_lengths]
        )
        branch_depths = word_bytes.with_values(
            np.where(differs, depths, len(depths))
        ).reduce(np.minimum)
        is_new = depths >= np.repeat(branch_depths, lengths)
        terminal_nodes = np.empty_like(lengths)
        terminal_nodes[order] = np.cumsum(lengths - branch_depths + 1) - 1
        return cls(word_bytes.values[is_new], depths[is_new], terminal_nodes)


class TrieEncoder:
    """Encodes batches of words. Vocabulary lookups are cached across batches; encoded words are not."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._steps = MemoCache(vocabulary.advance)
        self._apart = MemoCache(
            lambda pair: vocabulary.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        )

    def encode(self, words: pa.Array) -> RaggedArray:
        """Encode distinct, non-empty words as token IDs. Time and memory are linear even for very long words."""
        trie = Trie.of(words)
        tokens, start_nodes, counts = self._walk(trie)
        offsets = lengths_to_offsets(counts[trie.ends])
        token_ids = np.empty(offsets[-1], np.uint32)
        nodes = trie.ends
        positions = offsets[1:] - 1
        while len(nodes):
            token_ids[positions] = tokens[nodes]
            has_previous = counts[nodes] > 1
            nodes = start_nodes[nodes[has_previous]]
            positions = positions[has_previous] - 1
        return RaggedArray(token_ids, offsets)

    def _walk(self, trie: Trie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's last token, the node at which that token starts, and its token count."""
        transitions = self._steps
        is_compatible = self._apart
        tokens, start_nodes, counts = [], [], []
        # Ancestors of the current node, indexed by depth: (state, node, last token << 32, token count).
        path = [(0, -1, 0, 0)] * (trie.depths.max(initial=0) + 1)
        for node, (label, depth) in enumerate(
            zip(trie.labels.tobytes(), trie.depths.tolist())
        ):
            state, suffix_tokens = transitions[path[depth - 1][0] + label]
            for token, size in suffix_tokens:
                _, start_node, prev_token_bits, count = path[depth - size]
                if not count or is_compatible[prev_token_bits + token]:
                    break
            path[depth] = state, node, token << 32, count + 1
            tokens.append(token)
            start_nodes.append(start_node)
            counts.append(count + 1)
        return (
            np.array(tokens, np.uint32),
            np.array(start_nodes, int),
            np.array(counts, int),
        )
