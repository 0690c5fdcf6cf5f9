"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldmill.llm.arrays import RaggedArray, splitmix64
from yieldmill.llm.words import Words, count_distinct, split_lines, split_words

_SENTENCE_ENDS = ".!?…。"
_PUNCTUATION = _SENTENCE_ENDS + ",;:'\"()-"
_DIGITS = b"0123456789"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. All statistics are 0 for a null or blank text."""
    words = split_words(texts)
    lines = split_lines(texts)
    vocabulary = words.vocabulary
    n_words = words.texts.lengths
    n_lines = lines.texts.lengths
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    n_characters = _sum_per_text(words, word_lengths)
    distinct, counts = count_distinct(words.texts)
    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(_safe_ratio(n_characters, n_words)),
        "log_words_per_line": np.log1p(_safe_ratio(n_words, n_lines)),
        "short_words": _safe_ratio(_sum_per_text(words, word_lengths <= 3), n_words),
        "long_words": _safe_ratio(_sum_per_text(words, word_lengths > 15), n_words),
        "plain_words": _safe_ratio(
            _sum_per_text(
                words, pc.utf8_is_alpha(pc.utf8_trim(vocabulary, _PUNCTUATION))
            ),
            n_words,
        ),
        "sentence_ends": _safe_ratio(
            _sum_per_text(words, _ends_sentence(vocabulary)), n_words
        ),
        "digits": _safe_ratio(
            _sum_per_text(words, _count_bytes(vocabulary, _DIGITS)), n_characters
        ),
        "capitals": _safe_ratio(
            _sum_per_text(words, _count_bytes(vocabulary, _CAPITALS)), n_characters
        ),
        "symbols": _safe_ratio(
            _sum_per_text(words, _count_bytes(vocabulary, _SYMBOLS)), n_characters
        ),
        "repeated_words": _safe_ratio(n_words - distinct.lengths, n_words),
        "commonest_word": _safe_ratio(
            distinct.with_values(counts).reduce(np.maximum), n_words
        ),
        "repeated_pairs": _duplicate_ratio(_hash_bigrams(words.texts)),
        "repeated_lines": _duplicate_ratio(lines.texts) * (n_words > 0),
        "finished_lines": _safe_ratio(
            _sum_per_text(
                lines, _ends_sentence(pc.ascii_rtrim_whitespace(lines.vocabulary))
            ),
            n_lines,
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _sum_per_text(words: Words, word_values: np.ndarray | pa.Array) -> np.ndarray:
    return words.texts.with_values(
        np.asarray(word_values).take(words.texts.values)
    ).reduce(np.add)


def _ends_sentence(strings: pa.Array) -> pa.Array:
    return pc.less(
        pc.binary_length(pc.utf8_rtrim(strings, _SENTENCE_ENDS)),
        pc.binary_length(strings),
    )


def _count_bytes(strings: pa.Array, target_bytes: bytes) -> np.ndarray:
    string_bytes = RaggedArray.from_binary(strings, np.uint8)
    return string_bytes.with_values(
        np.isin(np.arange(256), list(target_bytes)).take(string_bytes.values)
    ).reduce(np.add)


def _hash_bigrams(texts: RaggedArray) -> RaggedArray:
    """Return a 32-bit hash of each word paired with the previous word in the same text."""
    previous_ids = np.roll(texts.values, 1).astype(np.int64)
    previous_ids[texts.offsets[:-1][texts.lengths > 0]] = -1
    return texts.with_values(
        (splitmix64(previous_ids << 32 | texts.values) >> 32).astype(np.int64)
    )


def _duplicate_ratio(texts: RaggedArray) -> np.ndarray:
    return _safe_ratio(texts.lengths - count_distinct(texts)[0].lengths, texts.lengths)
