"""Build a compressed document-by-shingle incidence matrix for similarity joins.

Shingles unique to one document contribute to no overlap, and shingles that occur in exactly the same documents can be
merged into one weighted column. Finding them requires transposing the matrix and back, in packed blocks, not rows:

1. Each *row block* of documents sends each distinct shingle once to its *column block*, so even a shingle found in a
   third of the corpus arrives only once per row block. Row membership is sent alongside as block metadata (`roster`).
2. Each column block counts its shingles and responds only for those that occur in multiple documents.
3. Each row block combines the responses with its metadata to build compact rows.

The number of messages between row blocks and column blocks grows quadratically with the corpus, until each holds only
a few shingles. At that point they are routed through *relays*: a row block writes to groups of column blocks, and a
relay collects one group's messages from a subset of row blocks and sends a *bundle* to each column block in the group.
With `n` blocks, the fan-out at either level is about `sqrt(n)`, and a relay holds about as much data as a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from yieldmill.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    sorted_distinct,
)
from yieldmill.llm.words import count_distinct, hash_strings, split_words, chunk_texts

# An *entry* is a 64-bit integer: the shingle hash in the high bits and the row index within its block in the low bits.
_ROW_BITS = 12
_ROW_MASK = np.uint64((1 << _ROW_BITS) - 1)

# `party` identifies a *row group*, a set of rows in one row block. For `i` below the row count, group `i` is just row `i`.
_ROW_GROUP_DTYPE = np.dtype([("entry", "u8"), ("party", "u4"), ("n_rows", "u2")])
_RESPONSE_DTYPE = np.dtype(
    [
        ("column", "u8"),
        ("leader", "u8"),
        ("n_rows", "u8"),
        ("party", "u4"),
        ("weight", "u4"),
    ]
)

_BLOCKS_PER_TASK = 16

# Below this much text per message (about 40 shingles), bundling the messages is worth an extra shuffle.
_MESSAGE_TEXT_BYTES = 256

_PAYLOAD_DTYPES = {"singles": np.uint64, "crowds": _ROW_GROUP_DTYPE, "roster": np.int64}
_BUNDLE_ARROW_SCHEMA = pa.schema(
    {"row_block": pa.int64(), **dict.fromkeys(_PAYLOAD_DTYPES, pa.binary())}
)

_MESSAGE_SCHEMA = (
    "column_block long, row_block long, singles binary, crowds binary, roster binary"
)
_BUNDLE_SCHEMA = "column_block long, bundle binary"
_RESPONSE_SCHEMA = "row_block long, answers binary, roster binary"
_ROW_SCHEMA = "row_id long, doc_id long, n_shingles long, n_shared long, columns binary, weights binary, anchors array<long>"


def build_incidence_rows(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's unique `row_id`, shingle counts (`n_shingles`, `n_shared`) and weighted `columns`.

    Two documents can only meet the threshold if they share a column among the rarest of each (prefix filtering,
    Bayardo et al., 2007). `anchors` identifies each such column by the first row containing it, so matching documents
    have an anchor in common. A document with too few shared shingles for its size has no anchors or columns.
    """
    n_blocks = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    n_partitions = max(
        n_blocks // _BLOCKS_PER_TASK,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(n_partitions, *keys).groupBy(*keys)

    use_relays = block_bytes < n_blocks * _MESSAGE_TEXT_BYTES
    fan_out = math.isqrt(n_blocks) if use_relays else n_blocks
    # Sort so that a retried task produces the same row blocks.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    messages = sorted_docs.mapInArrow(
        partial(_emit_shingle_messages, width, fan_out, block_bytes), _MESSAGE_SCHEMA
    )
    if use_relays:
        messages = messages.withColumn(
            "relay", pmod(xxhash64("row_block"), lit(fan_out))
        )
        bundles = repartition_and_group(messages, "column_block", "relay").applyInArrow(
            lambda table: _route_messages(table, n_blocks), _BUNDLE_SCHEMA
        )
        responses = repartition_and_group(bundles, "column_block").applyInArrow(
            lambda table: _aggregate_column_block(_unpack_bundles(table)),
            _RESPONSE_SCHEMA,
        )
    else:
        responses = repartition_and_group(messages, "column_block").applyInArrow(
            _aggregate_column_block, _RESPONSE_SCHEMA
        )
    return repartition_and_group(responses, "row_block").applyInArrow(
        lambda table: _assemble_rows(table, threshold), _ROW_SCHEMA
    )


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each shingle of `width` words after ASCII lowercasing. A shorter, non-blank text yields one shingle."""
    words = split_words(pc.ascii_lower(texts))
    n_words = words.texts.lengths
    # Zero-pad each text so that shingles do not cross into the next one.
    pad_positions = np.repeat(words.texts.offsets[1:], width)
    padded = np.insert(
        hash_strings(words.vocabulary)[words.texts.values], pad_positions, 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes += padded[offset : offset + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return RaggedArray.of_lengths(
        hashes[concat_ranges(lengths_to_offsets(n_words + width)[:-1], n_shingles)],
        n_shingles,
    )


def _emit_shingle_messages(
    width: int, n_blocks: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_index, chunk in enumerate(
        chunk_texts(batches, block_bytes, 1 << _ROW_BITS)
    ):
        row_block = TaskContext.get().partitionId() << 24 | chunk_index
        shingles = RaggedArray.stack(
            [shingle_hashes(part["text"], width) for part in chunk_texts([chunk])]
        )
        entries = sorted_distinct(
            shingles.values & ~_ROW_MASK | shingles.rows.view(np.uint64)
        )
        postings = RaggedArray(
            (entries & _ROW_MASK).astype(np.uint16), run_offsets(entries >> _ROW_BITS)
        )
        first_entries = entries[postings.offsets[:-1]]
        doc_freqs = postings.lengths

        shared_postings = postings.take(np.flatnonzero(doc_freqs > 1))
        fingerprints = shared_postings.with_values(
            splitmix64(shared_postings.values)
        ).reduce(np.add)
        _, unique_indices, group_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        group_entries = np.rec.fromarrays(
            [
                first_entries[doc_freqs > 1],
                len(chunk) + group_ids,
                shared_postings.lengths,
            ],
            _ROW_GROUP_DTYPE,
        )
        metadata = _pack_block_metadata(
            chunk["doc_id"],
            np.bincount(postings.values, minlength=len(chunk)),
            shared_postings.take(unique_indices),
        )

        # Column blocks are hash ranges, so each block's entries are already contiguous.
        column_blocks = _assign_column_blocks(first_entries, n_blocks)
        metadata_block = int(splitmix64(np.array([row_block]))[0]) % n_blocks
        destinations = np.union1d(
            column_blocks[run_offsets(column_blocks)[:-1]], [metadata_block]
        )
        single_entries = RaggedArray(
            first_entries[doc_freqs == 1],
            np.searchsorted(
                column_blocks[doc_freqs == 1], np.append(destinations, n_blocks)
            ),
        )
        group_entries = RaggedArray(
            group_entries,
            np.searchsorted(
                column_blocks[doc_freqs > 1], np.append(destinations, n_blocks)
            ),
        )
        yield pa.record_batch(
            {
                "column_block": destinations,
                "row_block": np.full(len(destinations), row_block),
                "singles": single_entries.to_binary(),
                "crowds": group_entries.to_binary(),
                "roster": RaggedArray.of_lengths(
                    metadata, (destinations == metadata_block) * len(metadata)
                ).to_binary(),
            }
        )


def _assign_column_blocks(entries: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((entries >> 32) * n_blocks >> 32).view(np.int64)


def _route_messages(messages: pa.Table, n_blocks: int) -> pa.Table:
    """Split messages for a group of column blocks into one per block, then bundle them by destination."""
    row_blocks = messages["row_block"].to_numpy()
    single_entries, group_entries, metadata = payloads = [
        RaggedArray.from_binary(messages[name], dtype)
        for name, dtype in _PAYLOAD_DTYPES.items()
    ]
    hashes = (
        single_entries.values,
        group_entries.values["entry"],
        splitmix64(row_blocks)[metadata.rows],
    )
    # A route encodes (column block, sender) as one integer that sorts by column block.
    routes = [
        _assign_column_blocks(payload_hashes, n_blocks) * len(messages) + payload.rows
        for payload_hashes, payload in zip(hashes, payloads)
    ]
    distinct_routes = sorted_distinct(np.concatenate(routes))

    def split_by_route(payload: RaggedArray, payload_routes: np.ndarray) -> pa.Array:
        order = np.argsort(payload_routes, kind="stable")
        return RaggedArray.of_rows(
            payload.values[order],
            np.searchsorted(distinct_routes, payload_routes[order]),
            len(distinct_routes),
        ).to_binary()

    destinations, senders = np.divmod(distinct_routes, len(messages))
    routed_batch = pa.record_batch(
        [row_blocks[senders], *map(split_by_route, payloads, routes)],
        schema=_BUNDLE_ARROW_SCHEMA,
    )
    offsets = run_offsets(destinations)
    bundles = [
        routed_batch[start:stop].serialize().to_pybytes()
        for start, stop in pairwise(offsets)
    ]
    return pa.table({"column_block": destinations[offsets[:-1]], "bundle": bundles})


def _unpack_bundles(bundles: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        pa.ipc.read_record_batch(bundle.as_py(), _BUNDLE_ARROW_SCHEMA)
        for bundle in bundles["bundle"]
    )


def _aggregate_column_block(messages: pa.Table) -> pa.Table:
    """Build each row block's response: the shingle count and document frequency per row group and merged column."""
    row_blocks = messages["row_block"].to_numpy().astype(np.uint64)
    single_entries = RaggedArray.from_binary(messages["singles"], np.uint64)
    group_entries = RaggedArray.from_binary(messages["crowds"], _ROW_GROUP_DTYPE)
    hashes = (
        np.concatenate([single_entries.values, group_entries.values["entry"]])
        >> _ROW_BITS
    )
    order = np.argsort(hashes)
    run_lengths = np.diff(run_offsets(hashes[order]))
    order = order[
        np.repeat(run_lengths > 1, run_lengths) | (order >= len(single_entries.values))
    ]

    is_single = order < len(single_entries.values)
    postings = np.empty(len(order), _ROW_GROUP_DTYPE)
    shared_singles = single_entries.values[order[is_single]]
    postings[is_single] = np.rec.fromarrays(
        [shared_singles, shared_singles & _ROW_MASK, np.ones(len(shared_singles))],
        _ROW_GROUP_DTYPE,
    )
    postings[~is_single] = group_entries.values[
        order[~is_single] - len(single_entries.values)
    ]
    senders = np.concatenate([single_entries.rows, group_entries.rows])[order]

    shingles = RaggedArray(order, run_offsets(hashes[order]))
    column_ids = shingles.with_values(
        splitmix64(splitmix64(row_blocks)[senders] + postings["party"])
    ).reduce(np.add)
    min_row_ids = shingles.with_values(
        row_blocks[senders] << _ROW_BITS | postings["entry"] & _ROW_MASK
    ).reduce(np.minimum)
    doc_freqs = shingles.with_values(postings["n_rows"].astype(np.int64)).reduce(np.add)
    _, unique_indices, weights = np.unique(
        column_ids, return_index=True, return_counts=True
    )

    column_postings = shingles.with_values(np.arange(len(order))).take(unique_indices)
    sender_order = np.argsort(senders[column_postings.values], kind="stable")
    posting_indices = column_postings.values[sender_order]
    column_indices = column_postings.rows[sender_order]
    shingle_indices = unique_indices[column_indices]
    fields = [
        column_ids[shingle_indices],
        min_row_ids[shingle_indices],
        doc_freqs[shingle_indices],
        postings["party"][posting_indices],
        weights[column_indices],
    ]
    records = RaggedArray.of_rows(
        np.rec.fromarrays(fields, _RESPONSE_DTYPE),
        senders[posting_indices],
        len(messages),
    )
    responses = pa.table(
        {
            "row_block": messages["row_block"],
            "answers": records.to_binary(),
            "roster": messages["roster"],
        }
    )
    return responses.filter(
        records.lengths + pc.binary_length(messages["roster"]).to_numpy() > 0
    )


def _assemble_rows(responses: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids, sizes, row_groups = _unpack_block_metadata(
        RaggedArray.from_binary(responses["roster"], np.int64).values
    )
    records = RaggedArray.from_binary(responses["answers"], _RESPONSE_DTYPE).values
    records = records[np.lexsort((records["column"], records["n_rows"]))]
    partial_weights = RaggedArray(
        records["weight"].astype(np.int64), run_offsets(records["column"])
    )
    columns = records[partial_weights.offsets[:-1]]

    postings = row_groups.take(columns["party"])
    # Order each row's columns by ascending document frequency. Its unique shingles implicitly come first.
    rows = RaggedArray.of_rows(
        postings.rows[np.argsort(postings.values, kind="stable")],
        postings.values,
        len(doc_ids),
    )
    weights = partial_weights.reduce(np.add)[rows.values]
    row_indices = rows.rows
    cumulative_weights = lengths_to_offsets(weights)
    n_shared = np.diff(cumulative_weights[rows.offsets])
    suffix_weights = (
        cumulative_weights[rows.offsets[1:]][row_indices] - cumulative_weights[:-1]
    )
    in_prefix = (
        suffix_weights * threshold.denominator
        >= sizes[row_indices] * threshold.numerator
    )
    anchor_ids, codes = np.unique(
        columns["leader"][rows.values[in_prefix]].astype(np.int64), return_inverse=True
    )
    anchors, _ = count_distinct(
        RaggedArray.of_rows(codes, row_indices[in_prefix], len(doc_ids))
    )

    has_anchors = (anchors.lengths > 0)[row_indices]
    candidate_columns = RaggedArray.of_rows(
        columns["column"][rows.values[has_anchors]],
        row_indices[has_anchors],
        len(doc_ids),
    )
    return pa.table(
        {
            "row_id": responses["row_block"][0].as_py() << _ROW_BITS
            | np.arange(len(doc_ids)),
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "columns": candidate_columns.to_binary(),
            "weights": candidate_columns.with_values(
                weights[has_anchors].astype(np.uint32)
            ).to_binary(),
            "anchors": anchors.with_values(anchor_ids[anchors.values]).to_lists(),
        }
    )


def _pack_block_metadata(
    doc_ids: pa.Array, sizes: np.ndarray, row_groups: RaggedArray
) -> np.ndarray:
    return np.concatenate(
        [
            [len(sizes), len(row_groups)],
            doc_ids.to_numpy(),
            sizes,
            row_groups.lengths,
            row_groups.values,
        ]
    )


def _unpack_block_metadata(
    metadata: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return a row block's document ids, shingle set sizes and the rows in each row group."""
    n_rows, n_groups = metadata[:2]
    doc_ids, sizes, lengths, members = np.split(
        metadata[2:], np.cumsum([n_rows, n_rows, n_groups])
    )
    singleton_groups = RaggedArray(np.arange(n_rows), np.arange(n_rows + 1))
    row_groups = RaggedArray.stack(
        [singleton_groups, RaggedArray.of_lengths(members, lengths)]
    )
    return doc_ids, sizes, row_groups.with_values(row_groups.values.astype(np.uint16))
