"""Exact top-k BM25 search over a sharded inverted index.

Shards are built within the input partitions and never shuffled. Queries are packed into batches of bounded size, and
each task runs one batch against one partition of the index. Terms are weighted by corpus-wide statistics, so scores
are comparable across shards and their top hits can be merged exactly.

A sample of the shards is searched first. A query's k-th best score in the sample becomes its initial threshold
(`floor`) for the remaining shards. Hits below it are pruned, so the number to merge doesn't grow with the index.

A shard is a row of several megabytes, while Parquet and Arrow expect small rows and batch thousands at once. Shards
are therefore written, read and passed to Python one at a time, so task memory is independent of partition size.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from yieldmill.llm.arrays import RaggedArray, lookup_indices
from yieldmill.llm.frames import select_id_and_text
from yieldmill.llm.memory import release_memory
from yieldmill.llm.wand import (
    SHARD_SCHEMA,
    Bm25,
    TopKSearch,
    Shard,
    build_inverted_shard,
)
from yieldmill.llm.words import count_distinct, hash_strings, split_terms, chunk_texts
from yieldmill.operators.ordered import OrderedGroups
from yieldmill.session import overridden, new_scratch_path, materialize_as_table

# Scores are negated so that an ascending sort puts the best hit first, with ties broken by id.
_HITS_SCHEMA = "query_id long, hits array<struct<negated double, doc_id long>>"

# A packed batch is one row with these arrays as binary columns. Each is compressed because tasks copy the row often.
_PACKED_DTYPES = {
    "ids": "<i8",
    "floors": "<f8",
    "lengths": "<i4",
    "places": "<i4",
    "counts": "<i4",
    "vocabulary": "<i8",
    "idf": "<f8",
}
_BATCH_SCHEMA = "batch int, " + ", ".join(f"{name} binary" for name in _PACKED_DTYPES)

# Column statistics would make the writer retain the postings of every row group until the file is closed.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.column.statistics.enabled": False,
    "parquet.enable.dictionary": False,
}
_SHARD_TRANSFER_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_TRANSFER_LOCK = threading.Lock()

_POOL_BYTES = 32 << 20
_MERGE_FAN_IN = 1024


@dataclass(frozen=True)
class Index:
    """An inverted index: its `shards`, and the corpus-wide `terms` with their document frequencies (`n_docs`)."""

    shards: DataFrame
    terms: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Index:
        terms = spark.read.schema("term long, n_docs long").parquet(f"{path}/terms")
        return cls(spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards"), terms)


def build_index(docs: DataFrame, path: str, shard_docs: int = 2048) -> Index:
    """Build a full-text index in a new directory. Terms are lowercased alphanumeric runs, stored as 64-bit hashes.

    Rows with a null id are dropped. A null or empty text is a zero-length document that matches no query, and
    duplicate rows are indexed separately. Other columns are ignored, and empty input produces an empty index.
    """
    if not 0 < shard_docs <= 1 << 16:
        raise ValueError("A shard holds from 1 to 65,536 documents.")
    valid_docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
    shards = _stored(
        valid_docs.mapInArrow(partial(_build_shards, shard_docs), SHARD_SCHEMA),
        f"{path}/shards",
    )
    shard_terms = shards.select(inline(arrays_zip("terms", "n_docs")))
    shard_terms.groupBy(col("terms").alias("term")).agg(
        F.sum("n_docs").alias("n_docs")
    ).write.parquet(f"{path}/terms")
    return Index.open(docs.sparkSession, path)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_terms: int = 1 << 21,
    shards_per_scout: int = 16,
) -> DataFrame:
    """Return the top `k` documents per query (`query_id`, `text`) as `query_id`, 1-based `rank`, `doc_id` and `score`.

    Every occurrence of a query term contributes. A term's score is its inverse document frequency
    `ln(1 + (N - n + 0.5) / (n + 0.5))` times its saturated term frequency, each rounded to `wand.RESOLUTION`. Ties are
    broken by ascending id. Only documents that share a term with the query match, so a null or empty query returns no
    rows. Queries with a null id are dropped, and the rest are deterministically deduplicated by id. A task receives at
    most `batch_terms` query terms and hits, plus those of one query. Neither that limit nor `shards_per_scout`
    affects the result.

    Hits are computed eagerly. During the call, the session's Arrow batch size is reduced and concurrent searches block.
    """
    spark = index.shards.sparkSession
    corpus_stats = (
        index.shards.select(explode("lengths").alias("length"))
        .agg(count("*"), F.sum("length"))
        .first()
    )
    bm25 = Bm25(
        k1,
        b,
        corpus_stats[0],
        corpus_stats[1] / corpus_stats[0] if corpus_stats[1] else 1.0,
    )
    batches = _batch_queries(queries, k, batch_terms)
    query_terms = batches.select("batch", explode("terms").alias("term")).distinct()
    vocabularies = materialize_as_table(query_terms.join(index.terms, "term"))
    n_batches = (batches.agg(F.max("batch")).first()[0] or 0) + 1

    def search_shards(
        shards: DataFrame, queries_with_thresholds: DataFrame
    ) -> DataFrame:
        by_batch = queries_with_thresholds.groupBy("batch").cogroup(
            vocabularies.groupBy("batch")
        )
        paired = _pair_shards_with_batches(
            shards,
            by_batch.applyInArrow(
                lambda rows, terms: _pack_queries(rows, terms, bm25), _BATCH_SCHEMA
            ),
            n_batches,
        )
        partial_hits = paired.mapInArrow(
            partial(_search_partition, bm25, k), _HITS_SCHEMA
        )
        partial_hits = partial_hits.withColumn(
            "group", floor(spark_partition_id() / (n_batches * _MERGE_FAN_IN))
        )
        return _merge_top_hits(partial_hits, k, "group").drop("group")

    is_sampled = xxhash64("doc_ids") % shards_per_scout == 0
    sampled_shards = _stored(index.shards.where(is_sampled), new_scratch_path(spark))
    with overridden(spark, _SHARD_TRANSFER_CONF, _TRANSFER_LOCK):
        sample_hits = materialize_as_table(
            _merge_top_hits(
                search_shards(sampled_shards, batches.withColumn("floor", lit(0.0))), k
            )
        )
        thresholds = sample_hits.select(
            "query_id", (-get("hits", k - 1)["negated"]).alias("floor")
        )
        remaining_hits = search_shards(
            index.shards.where(~is_sampled),
            batches.join(thresholds, "query_id", "left"),
        )
        top_hits = materialize_as_table(
            _merge_top_hits(sample_hits.unionByName(remaining_hits), k)
        )
    hits = top_hits.select("query_id", posexplode("hits").alias("place", "hit"))
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.doc_id", "-hit.negated AS score"
    )


def _stored(shards: DataFrame, path: str) -> DataFrame:
    """Write the shards and read them back. Each gets its own row group, so writers and readers buffer one at a time."""
    shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(path, compression="zstd")
    return shards.sparkSession.read.schema(SHARD_SCHEMA).parquet(path)


def _count_terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct term hashes and their term frequencies."""
    parts = []
    for chunk in chunk_texts([pa.record_batch({"text": texts})]):
        words = split_terms(chunk["text"])
        terms, counts = count_distinct(words.texts)
        hashes = hash_strings(words.vocabulary).view(np.int64)
        parts.append((terms.with_values(hashes[terms.values]), counts.astype(np.int32)))
    return RaggedArray.stack([terms for terms, _ in parts]), np.concatenate(
        [counts for _, counts in parts]
    )


def _build_shards(
    shard_docs: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_texts(batches, _POOL_BYTES):
        terms, counts = _count_terms(chunk["text"])
        order = _order_by_similarity(terms)
        for offset in range(0, len(order), shard_docs):
            rows = order[offset : offset + shard_docs]
            yield build_inverted_shard(
                chunk["doc_id"].to_numpy()[rows],
                terms.take(rows),
                terms.with_values(counts).take(rows).values,
            )


def _order_by_similarity(terms: RaggedArray, n_groups: int = 8) -> np.ndarray:
    """Return a document order that keeps block-max bounds tight: by language or topic, then by size.

    Each group is defined by the most frequent term among unassigned documents. Order does not affect search results.
    """
    buckets = (terms.values & 0xFFFFF).astype(np.int32)
    rows = terms.rows.astype(np.int32)
    groups = np.full(len(terms), n_groups, np.uint8)
    for group in range(n_groups):
        groups[rows[buckets == np.bincount(buckets, minlength=1).argmax()]] = group
        is_unassigned = groups[rows] == n_groups
        buckets = buckets[is_unassigned]
        rows = rows[is_unassigned]
    return np.lexsort((-terms.lengths, groups))


def _batch_queries(queries: DataFrame, k: int, batch_terms: int) -> DataFrame:
    """Tokenize each query into `terms` and `counts`, and assign it a `batch` number."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_texts(batches):
            terms, counts = _count_terms(chunk["text"])
            columns = {
                "terms": terms.to_lists(),
                "counts": terms.with_values(counts).to_lists(),
            }
            yield pa.record_batch({"query_id": chunk["query_id"], **columns})

    texts = queries.select(
        col("query_id").cast("long"), col("text").cast("string")
    ).where("query_id IS NOT NULL")
    texts = texts.groupBy("query_id").agg(F.max("text").alias("text"))
    tokenized = materialize_as_table(
        texts.mapInArrow(
            tokenize, "query_id long, terms array<long>, counts array<int>"
        )
    )
    with_offsets = (
        OrderedGroups(tokenized, [], ["query_id"])
        .with_running_total(size("terms") + k, "before", "total")
        .rows
    )
    return materialize_as_table(
        with_offsets.select(
            floor(col("before") / batch_terms).cast("int").alias("batch"),
            *tokenized.columns,
        )
    )


def _pack_queries(queries: pa.Table, vocabulary: pa.Table, bm25: Bm25) -> pa.Table:
    """Serialize a batch of queries into one row, dropping out-of-vocabulary terms."""
    vocabulary = vocabulary.sort_by("term")
    terms = RaggedArray.from_lists(queries["terms"])
    indexed_terms = vocabulary["term"].to_numpy()
    term_indices = lookup_indices(indexed_terms, terms.values)
    in_vocabulary = term_indices >= 0
    arrays = {
        "ids": queries["query_id"].to_numpy(),
        "floors": queries["floor"].fill_null(0.0).to_numpy(),
        "lengths": terms.with_values(in_vocabulary).reduce(np.add),
        "places": term_indices[in_vocabulary],
        "counts": RaggedArray.from_lists(queries["counts"]).values[in_vocabulary],
        "vocabulary": indexed_terms,
        "idf": bm25.idf(vocabulary["n_docs"].to_numpy()),
    }
    columns = {
        name: [_compress_array(arrays[name].astype(dtype))]
        for name, dtype in _PACKED_DTYPES.items()
    }
    return pa.table({"batch": queries["batch"][:1], **columns})


def _unpack_queries(packed: pa.StructScalar, k: int) -> tuple[np.ndarray, TopKSearch]:
    """Deserialize a packed batch into its query ids and initial search state."""
    batch = {
        name: _decompress_array(packed[name].as_buffer(), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    terms = RaggedArray.of_lengths(batch["places"], batch["lengths"])
    weights = batch["idf"][terms.values]
    weights *= batch["counts"]
    return batch["ids"], TopKSearch(
        batch["vocabulary"], terms, weights, k, batch["floors"]
    )


def _compress_array(values: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.output_stream(sink, compression="zstd") as stream:
        stream.write(values.tobytes())
    return sink.getvalue().to_pybytes()


def _decompress_array(buffer: pa.Buffer, dtype: str) -> np.ndarray:
    with pa.input_stream(buffer, compression="zstd") as stream:
        return np.frombuffer(stream.read(), dtype)


def _pair_shards_with_batches(
    shards: DataFrame, packed: DataFrame, n_batches: int
) -> DataFrame:
    """Cross join into one partition per (batch, shard partition) pair, with `queries` set only on its first row.

    The shards are read from their files and the batch from the shuffle, so nothing is collected or broadcast.
    """
    batches = packed.repartitionById(n_batches, "batch").select(
        struct(*_PACKED_DTYPES).alias("queries")
    )
    # The lower 33 bits of this id are the row number within the partition.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    return shards.join(batches.hint("shuffle_replicate_nl")).withColumn(
        "queries", when(is_first_row, col("queries"))
    )


def _search_partition(
    bm25: Bm25, k: int, paired: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids = state = None
    for shard in (batch.slice(i, 1) for batch in paired for i in range(len(batch))):
        if state is None:
            query_ids, state = _unpack_queries(shard["queries"][0], k)
        state.visit(Shard(shard, bm25))
    if state is None:
        return
    release_memory()
    is_hit = state.scores > state.vacant
    hits = pa.StructArray.from_arrays(
        [-state.scores[is_hit], state.doc_ids[is_hit]], ["negated", "doc_id"]
    )
    hits_per_query = RaggedArray.of_lengths(hits, is_hit.sum(axis=1)).to_lists()
    yield pa.record_batch({"query_id": query_ids, "hits": hits_per_query}).filter(
        is_hit.any(axis=1)
    )


def _merge_top_hits(partial_hits: DataFrame, k: int, *group_keys: str) -> DataFrame:
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
    return partial_hits.groupBy("query_id", *group_keys).agg(top_hits.alias("hits"))
