"""Approximate nearest-neighbour search by cosine similarity, using windows along several shifted Hilbert curves.

Identical vectors are deduplicated into one *point*. Points are ranked along each curve by a range-partitioned sort.
A query's candidates are the points within its window on any curve; these are merged and reranked by exact cosine
similarity. The required window size depends on the data, so it is estimated from a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from yieldmill.llm.arrays import (
    top_k_per_group,
    matrix_to_lists,
    lists_to_matrix,
    run_offsets,
)
from yieldmill.llm.hilbert import HilbertCurves
from yieldmill.operators.merge import stack
from yieldmill.operators.ordered import OrderedGroups
from yieldmill.session import materialize_as_table

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = "query long, point long, score double"
_QUERIES_PER_TASK = 1 << 14
_MAX_BATCH_CELLS = 1 << 20


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    n_curves: int = 16,
    window: int | None = None,
    recall: float = 0.97,
    sample_size: int = 512,
    segment_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each row matching `is_query`, excluding the row itself.

    Expects `vec_id` and `embedding` columns. Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the cosine
    similarity in double precision; ties go to the smaller id. Both query and non-query rows are indexed. `window` is
    the number of points searched on each side of a query. It defaults to the smallest size that achieves the target
    `recall` on `sample_size` queries. The Hilbert grid is fitted on a sample of the same size.

    Rows with a null id are excluded, as are vectors that are null, all zero, or contain a null or non-finite value.
    Cosine similarity is undefined for vectors of different lengths, so each length is searched separately. For
    duplicate ids, the greatest vector is used. Other columns are ignored, and empty input gives an empty result.
    """

    def search(dim: int) -> DataFrame:
        rows = valid_vectors.where(F.size("embedding") == dim)
        points = materialize_as_table(_deduplicate_vectors(rows, k))
        curves = HilbertCurves.fit(
            _normalize_embeddings(
                _sample_points(points, sample_size, seed)["embedding"], dim
            ),
            n_curves,
            seed,
        )
        positions = materialize_as_table(_rank_along_curves(points, curves, dim))
        if (window_size := window) is None:
            sample_queries = _sample_points(points.where("asks"), sample_size, seed)
            window_size = _estimate_window_size(
                recall,
                _find_exact_neighbours(points, sample_queries, dim, k + 1),
                positions,
            )
        hits = _find_window_neighbours(
            points, positions, window_size, segment_size, dim, k + 1
        ).distinct()
        return _map_hits_to_rows(
            rows, points, _select_top_k(hits, "query", "point", k + 1), k
        )

    valid_vectors = _filter_valid_vectors(vectors, is_query)
    dims = valid_vectors.where("asks").select(F.size("embedding")).distinct().collect()
    results = [search(dim) for (dim,) in dims]
    return (
        stack(*results)
        if results
        else vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    )


def iter_query_blocks(
    query_positions: np.ndarray, positions: np.ndarray, window: int
) -> Iterator[tuple[slice, slice]]:
    """Yield slices of `query_positions`, each with the slice of `positions` its windows cover. Both must be sorted.

    The windows in a block mostly overlap, so a query is scored against at most `window / 8` points outside its own.
    """
    lows = np.searchsorted(positions, query_positions - window)
    highs = np.searchsorted(positions, query_positions + window, "right")
    for start, stop in pairwise(run_offsets((lows + highs) // (window // 8 + 1))):
        if size := highs[stop - 1] - lows[start]:
            for block_start in range(
                start, stop, step := max(1, _MAX_BATCH_CELLS // size)
            ):
                yield slice(block_start, min(block_start + step, stop)), slice(
                    lows[start], highs[stop - 1]
                )


def _map_hits_to_rows(
    rows: DataFrame, points: DataFrame, hits: DataFrame, k: int
) -> DataFrame:
    """Map hits between deduplicated points back to the original row ids, keeping the top `k` per query."""
    queries = (
        rows.where("asks")
        .selectExpr("vec_id AS query_id", "embedding")
        .join(points, "embedding")
    )
    matches = hits.join(points.select("point", explode("ids").alias("vec_id")), "point")
    matches = (
        queries.selectExpr("query_id", "point AS query")
        .join(matches, "query")
        .where("vec_id != query_id")
    )
    return _select_top_k(matches, "query_id", "vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Return one valid vector per `vec_id`, with queries flagged in the `asks` column."""
    rows = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        coalesce(is_query, lit(False)).alias("asks"),
    )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    rows = rows.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return materialize_as_table(
        rows.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding"), F.max("asks").alias("asks")
        )
    )


def _deduplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Return each distinct vector, keyed by its smallest id. Only its first `k + 1` ids can appear in a result."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    top_rows = (
        rows.withColumn("place", row_number)
        .where(col("place") <= k + 1)
        .select("embedding", "vec_id", "asks")
    )
    query_flags = rows.where("asks").select(
        "embedding", lit(None).cast("long").alias("vec_id"), "asks"
    )
    id_aggs = F.min("vec_id").alias("point"), collect_list("vec_id").alias("ids")
    return (
        top_rows.union(query_flags)
        .groupBy("embedding")
        .agg(*id_aggs, F.max("asks").alias("asks"))
    )


def _sample_points(points: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        points.orderBy(xxhash64("point", lit(seed)))
        .limit(size)
        .select("point", "embedding")
        .toArrow()
    )


def _rank_along_curves(points: DataFrame, curves: HilbertCurves, dim: int) -> DataFrame:
    """Return each point's rank along every curve as the array column `places`."""

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(_normalize_embeddings(batch["embedding"], dim))
            yield pa.record_batch(
                {"point": batch["point"], "keys": matrix_to_lists(keys)}
            )

    keys = points.select("point", "embedding").mapInArrow(
        compute_keys, "point long, keys array<long>"
    )
    entries = keys.select("point", posexplode("keys").alias("curve", "key"))
    ranked = (
        OrderedGroups(entries, ["curve"], ["key", "point"])
        .with_running_total(lit(1), "place", "n_points")
        .rows
    )
    by_curve = sort_array(collect_list(struct("curve", "place")))
    return ranked.groupBy("point").agg(by_curve["place"].alias("places"))


def _find_exact_neighbours(
    points: DataFrame, queries: pa.Table, dim: int, k: int
) -> DataFrame:
    """Find the exact nearest neighbours of a bounded sample of queries in a single brute-force scan."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                dim, k, None, queries, pa.Table.from_batches([batch])
            ).to_batches()

    return _select_top_k(
        points.select("point", "embedding").mapInArrow(scan, _HITS_SCHEMA),
        "query",
        "point",
        k,
    )


def _estimate_window_size(recall: float, hits: DataFrame, positions: DataFrame) -> int:
    """Estimate the window size needed to achieve `recall`, from each hit's minimum rank distance across curves."""
    pairs = (
        hits.where("query != point")
        .join(positions, "point")
        .join(positions.toDF("query", "origins"), "query")
    )
    distance = array_min(
        zip_with(
            "places",
            "origins",
            lambda point_pos, query_pos: F.abs(point_pos - query_pos),
        )
    )
    return math.ceil(pairs.agg(percentile(distance, recall)).first()[0] or 0)


def _find_window_neighbours(
    points: DataFrame,
    positions: DataFrame,
    window: int,
    segment_size: int,
    dim: int,
    k: int,
) -> DataFrame:
    """Partition the curves into segments, and search each query in the segments that its windows overlap."""
    window = max(window, k)
    n_points, n_queries = points.agg(count("*"), count_if("asks")).first()
    n_salts = min(n_queries, segment_size + 2 * window) // _QUERIES_PER_TASK + 1
    ranked = points.join(positions, "point").select(
        "point", "embedding", "asks", posexplode("places").alias("curve", "place")
    )

    def get_segment(offset: int) -> Column:
        return floor(
            least(greatest(col("place") + offset, lit(0)), lit(n_points - 1))
            / segment_size
        )

    candidate_df = ranked.withColumn("segment", get_segment(0))
    candidate_df = candidate_df.withColumn(
        "turn", explode(sequence(lit(0), lit(n_salts - 1).cast("long")))
    )
    query_df = materialize_as_table(ranked.where("asks")).withColumn(
        "turn", pmod(xxhash64("point"), lit(n_salts))
    )
    query_df = query_df.withColumn(
        "segment", explode(sequence(get_segment(-window), get_segment(window)))
    )
    cogrouped = query_df.groupBy("curve", "segment", "turn").cogroup(
        candidate_df.groupBy("curve", "segment", "turn")
    )
    return cogrouped.applyInArrow(
        lambda queries, candidates: _rerank(dim, k, window, queries, candidates),
        _HITS_SCHEMA,
    )


def _rerank(
    dim: int, k: int, window: int | None, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return the `k` nearest candidates for each query, limited to those within `window` positions if it is set."""
    if window is None:
        blocks = iter_query_blocks(np.zeros(len(queries)), np.zeros(len(candidates)), 0)
    else:
        queries = queries.sort_by("place")
        candidates = candidates.sort_by("place")
        blocks = iter_query_blocks(
            queries["place"].to_numpy(), candidates["place"].to_numpy(), window
        )
    query_vectors = _normalize_embeddings(queries["embedding"], dim)
    candidate_vectors = _normalize_embeddings(candidates["embedding"], dim)
    query_ids = queries["point"].to_numpy()
    candidate_ids = candidates["point"].to_numpy()
    results = [
        pa.table(
            {"query": query_ids[:0], "point": candidate_ids[:0], "score": np.empty(0)}
        )
    ]
    for query_slice, candidate_slice in blocks:
        approx_scores = (
            query_vectors[query_slice] @ candidate_vectors[candidate_slice].T
        )
        if window is not None:
            query_positions = queries["place"][query_slice].to_numpy()[:, None]
            approx_scores[
                np.abs(
                    candidates["place"][candidate_slice].to_numpy() - query_positions
                )
                > window
            ] = -np.inf
        threshold = np.partition(
            approx_scores, -min(k, approx_scores.shape[1]), axis=1
        )[:, -min(k, approx_scores.shape[1]), None]
        # Matrix product rounding varies between blocks, so shortlist with a tolerance and then recompute the scores.
        query_rows, candidate_rows = shortlist = np.array(
            np.nonzero(approx_scores > threshold - 1e-12)
        ) + [[query_slice.start], [candidate_slice.start]]
        chunks = np.array_split(
            shortlist, len(query_rows) * dim // _MAX_BATCH_CELLS + 1, axis=1
        )
        scores = np.concatenate(
            [(query_vectors[i] * candidate_vectors[j]).sum(axis=1) for i, j in chunks]
        )
        top_k = top_k_per_group(query_rows, scores, candidate_ids[candidate_rows], k)
        results.append(
            pa.table(
                {
                    "query": query_ids[query_rows[top_k]],
                    "point": candidate_ids[candidate_rows[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dim: int
) -> np.ndarray:
    matrix = lists_to_matrix(embeddings, dim)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _select_top_k(
    hits: DataFrame, query_col: str, candidate_col: str, k: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), candidate_col)
    )
    return hits.withColumn("rank", rank).where(col("rank") <= k)
