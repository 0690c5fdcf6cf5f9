"""Encode texts to token ids, without truncation, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from yieldmill.llm.arrays import RaggedArray, lookup_indices, iter_batch_bounds
from yieldmill.llm.words import Words, hash_strings, split_words, chunk_texts

_MAX_CACHED_IDS = 1 << 24
_WORDS_PER_CALL = 256
_PROBE_TEXT = " One\ttwo,  3\n\nfour's\r\n\x0b\x0c(five) SIX. Éé?! "
_PUNCTUATION = ".,;:!?"
_SEPARATOR = "~"


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    A tokenizer that ignores whitespace and case, and splits letters from punctuation, gives a word the same ids in
    any context, so it only needs to be called on cache misses. A probe text checks for this behavior; other
    tokenizers bypass the cache and receive the texts unchanged.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._remembers = (
            len(self._separator) == 1
            and self._ids(_PROBE_TEXT) == self._by_word(probe)[0].tolist()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text without adding special tokens. Null texts are treated as empty."""
        return (
            self._by_word(texts)
            if self._remembers
            else self._each(texts.fill_null("").to_pylist())
        )

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        if len(self._known.values) > _MAX_CACHED_IDS:
            self._forget()
        words = split_words(texts)
        parts = _split_plain_words(words.vocabulary)
        cache_rows = self._rows_of(parts.vocabulary)
        return words.texts.expand(
            parts.texts.with_values(cache_rows[parts.texts.values]).expand(self._known)
        )

    def _forget(self) -> None:
        self._known, self._hashes, self._rows = (
            self._each([]),
            np.empty(0, np.uint64),
            np.empty(0, np.int32),
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache row index for each of the distinct `words`, encoding and caching any misses."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = lookup_indices(self._hashes, hashes[order])
        misses = order[positions < 0]
        cache_rows = np.empty(len(words), np.int32)
        cache_rows[order[positions >= 0]] = self._rows[positions[positions >= 0]]
        cache_rows[misses] = len(self._known) + np.arange(len(misses))
        uncached = words.take(misses).to_numpy(zero_copy_only=False).tolist()
        word_batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        cached_ids = RaggedArray.stack(
            [self._known, *map(self._together, word_batches)]
        )
        insert_at = np.searchsorted(self._hashes, hashes[misses])
        self._known, self._hashes = cached_ids, np.insert(
            self._hashes, insert_at, hashes[misses]
        )
        self._rows = np.insert(self._rows, insert_at, cache_rows[misses])
        return cache_rows

    def _together(self, words: list[str]) -> RaggedArray:
        """Encode words in one tokenizer call, falling back to one call per word if any produces the separator id."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        separator_indices = np.flatnonzero(ids == self._separator[0])
        if len(separator_indices) != len(words):
            return self._each(words)
        return RaggedArray.of_lengths(
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _each(self, texts: list[str]) -> RaggedArray:
        ids = [self._ids(text) for text in texts]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            np.array([len(x) for x in ids], int),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_plain_words(words: pa.Array) -> Words:
    """Lowercase alphabetic words and split off trailing punctuation, e.g. `Then,` becomes `then` and `,`.

    Words containing digits or other symbols are left unchanged.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stems)
    word_bytes = RaggedArray.from_binary(
        pc.if_else(is_alpha, pc.ascii_lower(words), words), np.uint8
    )
    stem_ends = word_bytes.offsets[:-1] + pc.binary_length(stems).to_numpy()
    should_split = np.asarray(is_alpha) & (stem_ends < word_bytes.offsets[1:])
    # Only ASCII letters are guaranteed to remain letters after normalization, and so be split from the punctuation.
    should_split[should_split] = word_bytes.values[stem_ends[should_split] - 1] < 128
    offsets = np.insert(
        word_bytes.offsets, np.flatnonzero(should_split) + 1, stem_ends[should_split]
    )
    parts = (
        RaggedArray(word_bytes.values, offsets)
        .to_binary()
        .view(pa.string())
        .dictionary_encode()
    )
    return Words(
        parts.dictionary,
        RaggedArray.of_lengths(parts.indices.to_numpy(), 1 + should_split),
    )


class SharedTokenizer:
    """A tokenizer broadcast to the executors, so they need no copy of the file. Appends `end_id` to each document."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.min_scalar_type(self.n_ids - 1)
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield the `doc_id` values and token ids for each chunk of input rows. Runs on the executors."""
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for chunk in chunk_texts(batches):
            ids = worker_state["encoder"].encode(chunk["text"])
            terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
            yield chunk["doc_id"], RaggedArray.of_lengths(
                terminated_ids, ids.lengths + 1
            )


def rebatch_documents(
    chunks: Iterable[tuple[pa.Array, RaggedArray]],
    max_tokens: int,
    max_rows: int | None = None,
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Regroup a stream of documents into batches of bounded size, regardless of the input chunk boundaries."""
    buffer: list[tuple[pa.Array, RaggedArray]] = []
    for chunk in chain(chunks, [None]):
        buffer += [chunk] if chunk else []
        n_tokens = sum(len(ids.values) for _, ids in buffer)
        n_rows = sum(len(ids) for _, ids in buffer)
        if (
            not n_rows
            or chunk
            and n_tokens <= max_tokens
            and n_rows <= (max_rows or n_rows)
        ):
            continue
        doc_ids, ids = pa.concat_arrays(
            [part for part, _ in buffer]
        ), RaggedArray.stack([part for _, part in buffer])
        batches = [
            (doc_ids[start:stop], ids.slice(start, stop))
            for start, stop in iter_batch_bounds(ids.lengths, max_tokens, max_rows)
        ]
        buffer = [batches.pop()] if chunk else []
        yield from batches
