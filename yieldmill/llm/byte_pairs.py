"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

Each task pre-tokenizes a few megabytes of text at a time and encodes the distinct words using a trie. This needs no
shuffle and makes frequent words and duplicate texts very cheap. Token ids are stored as little-endian uint32 values
in a binary column, as in `packing` and `token_store`. All input rows and columns are returned, including duplicate
rows. Empty input produces an empty result.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode, expr

from yieldmill.llm.arrays import RaggedArray
from yieldmill.llm.byte_vocabulary import ByteVocabulary
from yieldmill.llm.byte_words import PreTokenizer
from yieldmill.llm.word_trie import TrieEncoder
from yieldmill.llm.words import chunk_texts


class BytePairCodec:
    """A BPE codec that validates the vocabulary once and broadcasts it, so executors don't need the file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        vocabulary = ByteVocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text` of any length, adding `ids` and `n_tokens` columns. Null text is treated as empty.

        No tokens are inserted, and there is no truncation or padding. Added tokens in the text, such as an
        end-of-text marker, are encoded as their ids.
        """

        @arrow_udf("binary")
        def encode_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._encode(chunk).to_binary() for chunk in _split_into_chunks(texts)]
            )

        # The explode generator stops Catalyst from inlining the UDF into downstream expressions and running it twice.
        return _with_token_count(
            docs.withColumn(
                "ids", explode(array(encode_udf(col("text").cast("string"))))
            )
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids` into a `text` column. Null ids decode to an empty string.

        Added tokens are included in the output, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._decode(RaggedArray.from_binary(chunk, "<u4"))
                    for chunk in _split_into_chunks(ids)
                ]
            )

        return df.withColumn("text", decode_udf("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` using one Python worker per task instead of two."""

        @arrow_udf("ids binary, text string")
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            chunk_results = (
                [ids.to_binary(), self._decode(ids)]
                for ids in map(self._encode, _split_into_chunks(texts))
            )
            return pa.concat_arrays(
                [
                    pa.StructArray.from_arrays(columns, ["ids", "text"])
                    for columns in chunk_results
                ]
            )

        result_df = docs.withColumn("ids", round_trip_udf(col("text").cast("string")))
        return _with_token_count(
            result_df.withColumns({"ids": col("ids.ids"), "text": col("ids.text")})
        )

    def _encode(self, texts: pa.Array) -> RaggedArray:
        # Workers reuse the broadcast value across tasks, which preserves the pre-tokenizer and encoder caches.
        worker_state = self._shared.value
        added_tokens = worker_state["vocabulary"].added
        if "encoder" not in worker_state:
            worker_state.update(
                cutter=PreTokenizer(added_tokens),
                encoder=TrieEncoder(worker_state["vocabulary"]),
            )
        words = worker_state["cutter"].cut(texts)
        added_indices = (
            pc.index_in(words.vocabulary, pa.array(list(added_tokens), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = np.where(
            added_indices >= 0,
            added_indices,
            len(added_tokens) + np.arange(len(added_indices)),
        )
        added_ids = RaggedArray(
            np.array(list(added_tokens.values()), np.uint32),
            np.arange(len(added_tokens) + 1),
        )
        lookup_table = RaggedArray.stack(
            [added_ids, worker_state["encoder"].encode(words.vocabulary)]
        )
        return words.texts.with_values(row_indices[words.texts.values]).expand(
            lookup_table
        )

    def _decode(self, ids: RaggedArray) -> pa.Array:
        token_bytes = self._shared.value["vocabulary"].spellings
        lookup_with_unknown = RaggedArray(
            token_bytes.values, np.append(token_bytes.offsets, token_bytes.offsets[-1])
        )
        decoded_bytes = (
            ids.with_values(np.minimum(ids.values, len(token_bytes)))
            .expand(lookup_with_unknown)
            .to_binary()
        )
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
                pa.string(),
            )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", expr("octet_length(ids) DIV 4"))


def _split_into_chunks(column: pa.Array) -> list[pa.Array]:
    return [
        chunk["text"] for chunk in chunk_texts([pa.record_batch({"text": column})])
    ] or [column]
