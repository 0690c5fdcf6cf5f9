"""Pre-tokenize text into the words that byte-level BPE encodes independently.

A word is an added token, an English contraction, whitespace, or a run of letters, numerals or other symbols with an
optional leading space. The last character of a whitespace run is split off when non-whitespace follows it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from yieldmill.llm.arrays import RaggedArray, concat_ranges
from yieldmill.llm.words import Words

# Suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMERAL, _SIGN, _SPACE = range(5)


class PreTokenizer:
    """A vectorized pre-tokenizer for batches of text. Each of `added_tokens` is always treated as a single word."""

    def __init__(self, added_tokens: Collection[bytes]):
        self._added = (
            re.compile(
                b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            )
            if added_tokens
            else None
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def cut(self, texts: pa.Array) -> Words:
        """Split each text into words, represented as bytes. Null text produces no words."""
        text_bytes = RaggedArray.from_binary(texts.fill_null(""), np.uint8)
        added_spans = self._find_added(text_bytes)
        # Splitting rules never cross a hard boundary: the end of a text, or either end of an added token.
        hard_boundaries = np.zeros(len(text_bytes.values) + 1, bool)
        hard_boundaries[text_bytes.offsets] = hard_boundaries[added_spans] = True

        is_char_start = np.append(text_bytes.values & 0xC0 != 0x80, True)
        code_points = np.frombuffer(
            str(text_bytes.values, "utf-8").encode("utf-32-le"), "<u4"
        )
        is_word_start = np.zeros_like(hard_boundaries)
        is_word_start[is_char_start] = _word_start_mask(
            code_points, self._kinds_of(code_points), hard_boundaries[is_char_start]
        )
        is_word_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False

        word_offsets = np.flatnonzero(is_word_start)
        words = (
            RaggedArray(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        )
        return Words(
            words.dictionary,
            RaggedArray(
                words.indices.to_numpy(),
                np.searchsorted(word_offsets, text_bytes.offsets),
            ),
        )

    def _find_added(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return the `[start, stop)` byte span of each added token occurrence."""
        spans = []
        if self._added and self._added.search(text_bytes.values):
            for start, stop in zip(
                text_bytes.offsets[:-1].tolist(), text_bytes.offsets[1:].tolist()
            ):
                spans += (
                    match.span()
                    for match in self._added.finditer(text_bytes.values, start, stop)
                )
        return np.array(spans, int).reshape(-1, 2)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points]


def _classify_character(character: str) -> int:
    """Classify a character by probing `tokenizers`, since what counts as a letter varies by Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    samples = {_LETTER: "a", _NUMERAL: "1", _SIGN: "!"}
    return next(
        (
            char_class
            for char_class, x in samples.items()
            if len(pre_tokenizer.pre_tokenize_str(x + character)) == 1
        ),
        _SPACE,
    )


def _word_start_mask(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word. Like `hard_boundaries`, it has an extra entry for the end."""
    is_word_start = hard_boundaries.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~hard_boundaries[1:-1]
    )
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start
