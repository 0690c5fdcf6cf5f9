"""Split batches of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yieldmill.llm.arrays import RaggedArray, lengths_to_offsets, iter_batch_bounds
from yieldmill.llm.memory import release_memory

# A task's working arrays are roughly twenty times the size of the text chunk it is processing.
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Dictionary-encoded texts: a vocabulary of distinct words, and each text as indices into it."""

    vocabulary: pa.Array
    texts: RaggedArray


def chunk_texts(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded `text` size. An oversized text is kept intact in its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_batch_bounds(sizes, max_bytes, max_rows):
            yield batch.slice(start, stop - start)
        if sizes.sum() > max_bytes:
            release_memory()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Words:
    """Split texts into non-empty lines."""
    return _dictionary_encode(pc.split_pattern(texts, "\n"))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into *terms*: lowercased runs of Unicode letters, marks and digits."""
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    needs_cleaning = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleaning), r"[^\pL\pM\pN]+", " "
    )
    terms = split_words(pc.replace_with_mask(lowercased, needs_cleaning, cleaned))
    return Words(terms.vocabulary, words.texts.expand(terms.texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def count_distinct(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, with their counts. Values must be below 2**32."""
    pairs, counts = np.unique(texts.rows << 32 | texts.values, return_counts=True)
    return RaggedArray.of_rows(pairs & 0xFFFFFFFF, pairs >> 32, len(texts)), counts


def _dictionary_encode(token_lists: pa.ListArray) -> Words:
    offsets = lengths_to_offsets(token_lists.value_lengths().fill_null(0).to_numpy())
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_code = encoded.dictionary.index("").as_py()
    if empty_code >= 0:
        empty_positions = np.flatnonzero(codes == empty_code)
        codes = np.delete(codes, empty_positions)
        offsets = offsets - np.searchsorted(empty_positions, offsets)
    return Words(encoded.dictionary, RaggedArray(codes, offsets))
