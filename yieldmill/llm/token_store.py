"""Store a corpus as one entropy-coded stream of token ids, in `doc_id` order, and read it back in parallel.

Directory layout of a store:

    blocks/        one row per block of whole documents: its offset, document metadata and encoded bytes (see `rans`)
    manifest.json  the frequency table shared by all blocks, and the start offset of each shard in the stream

Parquet is only a container for the blocks, so that Spark can commit them on any file system and task retries leave
no partial output. The manifest is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from yieldmill.files import Folder
from yieldmill.llm.arrays import RaggedArray, lengths_to_offsets
from yieldmill.llm.frames import select_id_and_text
from yieldmill.llm.rans import FrequencyTable, decode_block, encode_block
from yieldmill.llm.tokens import SharedTokenizer, rebatch_documents
from yieldmill.session import materialize_as_table

_TOKENIZED_SCHEMA = "doc_id long, ids binary, counts map<long, long>"
_BLOCK_SCHEMA = "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, bytes binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# The manifest lists every shard, so the shard count is capped. Larger corpora get larger shards instead.
_MAX_SHARDS = 1 << 18


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 21,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the result to a new store at `path`.

    A null or empty text is stored as just `end_id`. Every row is stored: null ids sort first, and rows with the same
    id are adjacent in a deterministic order. Other columns are ignored, and an empty table produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file, end_id)
    tokenized = materialize_as_table(
        select_id_and_text(docs).mapInArrow(
            partial(_tokenize, tokenizer), _TOKENIZED_SCHEMA
        )
    )
    tokens = tokenized.where("ids IS NOT NULL").drop("counts")
    counts = _sum_token_counts(tokenized)
    table = FrequencyTable.from_counts(counts)

    n_shards = min(int(counts.sum()) // shard_tokens + 1, _MAX_SHARDS)
    ordered = tokens.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    blocks = ordered.mapInArrow(
        partial(_encode_shard, table, tokenizer.id_type, block_tokens), _BLOCK_SCHEMA
    )
    blocks.write.option("parquet.enable.dictionary", False).parquet(
        f"{path}/blocks", compression="none"
    )

    shard_sizes = np.zeros(_MAX_SHARDS, np.int64)
    for shard, n_tokens in (
        _read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect()
    ):
        shard_sizes[shard] = n_tokens
    manifest = {
        "frequencies": table.frequencies.tolist(),
        "shard_starts": lengths_to_offsets(np.trim_zeros(shard_sizes, "b")).tolist(),
    }
    Folder(spark, path).write_json("manifest.json", manifest)


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents whose first token is at a stream offset in [`start`, `stop`), or all documents by default.

    Returns `doc_id`, the stream offset `start`, `n_tokens`, and `ids` packed as little-endian uint32 values.
    Raises `CorruptBlock` if a block fails checksum validation.
    """
    manifest = Folder(spark, path).read_json("manifest.json")
    table = FrequencyTable(manifest["frequencies"])
    shard_starts = np.array(manifest["shard_starts"])
    stop = int(shard_starts[-1]) if stop is None else stop
    first_shard, last_shard = np.searchsorted(shard_starts, [start, stop], "right") - 1
    blocks = _read_blocks(spark, path).where(
        col("shard").between(int(first_shard), int(last_shard))
    )
    return blocks.mapInArrow(
        partial(_decode, table, shard_starts, start, stop), _DOCUMENT_SCHEMA
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _tokenize(
    tokenizer: SharedTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of token `ids` per document, then a summary row with the partition's token `counts`."""
    counts = np.zeros(tokenizer.n_ids, np.int64)
    counts_type = pa.map_(pa.int64(), pa.int64())
    for doc_ids, ids in tokenizer.encode(batches):
        counts += np.bincount(ids.values, minlength=len(counts))
        packed = ids.with_values(ids.values.astype(tokenizer.id_type)).to_binary()
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "ids": packed,
                "counts": pa.nulls(len(ids), counts_type),
            }
        )
    seen_ids = np.flatnonzero(counts)
    counts_map = pa.MapArray.from_arrays([0, len(seen_ids)], seen_ids, counts[seen_ids])
    yield pa.record_batch(
        {
            "doc_id": pa.nulls(1, pa.int64()),
            "ids": pa.nulls(1, pa.binary()),
            "counts": counts_map,
        }
    )


def _sum_token_counts(tokenized: DataFrame) -> np.ndarray:
    """Sum the per-partition token counts into corpus-wide counts, indexed by token id."""
    aggregated = (
        tokenized.select(explode("counts")).groupBy("key").sum("value").toArrow()
    )
    ids, totals = (column.to_numpy() for column in aggregated.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode_shard(
    table: FrequencyTable,
    id_type: np.dtype,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = pa.array([TaskContext.get().partitionId()], pa.int32())
    start = 0
    chunks = (
        (batch["doc_id"], RaggedArray.from_binary(batch["ids"], id_type))
        for batch in batches
    )
    for doc_ids, ids in rebatch_documents(chunks, block_tokens):
        yield pa.record_batch(
            {
                "shard": shard,
                "start_in_shard": [start],
                "n_tokens": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays([0, len(ids)], doc_ids),
                "lengths": [ids.lengths],
                "bytes": [encode_block(ids.values, table)],
            }
        )
        start += len(ids.values)


def _decode(
    table: FrequencyTable,
    shard_starts: np.ndarray,
    start: int,
    stop: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, start_in_shard, _, doc_ids, lengths, block in zip(*batch.columns):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            doc_starts = (
                shard_starts[shard.as_py()] + start_in_shard.as_py() + offsets[:-1]
            )
            first, last = np.searchsorted(doc_starts, [start, stop])
            if first < last:
                values = decode_block(
                    block.as_py(), table, offsets[first], offsets[last]
                )
                ids = RaggedArray(values, offsets[first : last + 1] - offsets[first])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[first:last],
                        "start": doc_starts[first:last],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_binary(),
                    }
                )
