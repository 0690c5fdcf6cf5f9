import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents
from yieldmill.llm import queries
from yieldmill.llm.hilbert import hilbert_index
from yieldmill.llm.neighbours import iter_query_blocks, nearest_neighbours
from yieldmill.llm.tables import read_table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_modulus, k=5):
    ids = np.array([row[0] for row in rows])
    unit_vectors = np.array([row[1] for row in rows], float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    result = {}
    for i in np.flatnonzero(ids % query_modulus == 0):
        scores = np.where(
            ids == ids[i], -2, (unit_vectors * unit_vectors[i]).sum(axis=1)
        )
        result |= {(ids[i], ids[j]): scores[j] for j in np.lexsort((ids, -scores))[:k]}
    return result


def recall(result_df, expected):
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    assert len(scores) == len(expected)
    assert all(
        scores[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in scores.keys() & expected.keys()
    )
    return len(scores.keys() & expected.keys()) / len(expected)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.indices([1 << bits] * n_axes).reshape(n_axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_small_window_has_high_recall_on_clustered_vectors(spark, many_partitions):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (
                rng.normal(size=(300, 32)).repeat(10, axis=0)
                + rng.normal(0, 0.2, (3000, 32))
            ).tolist()
        )
    )
    result_df = nearest_neighbours(
        documents(spark, rows, schema=SCHEMA),
        col("vec_id") % 20 == 0,
        window=16,
        segment_size=500,
    )
    assert recall(result_df, brute_force_knn(rows, 20)) > 0.95


def test_window_tuned_on_sample_generalizes_to_all_queries(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(4000, 48)).tolist()))
    result_df = nearest_neighbours(
        documents(spark, rows, schema=SCHEMA), col("vec_id") % 5 == 0, sample_size=100
    )
    assert recall(result_df, brute_force_knn(rows, 5)) > 0.92


def test_searches_only_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, rng.normal(size=3 if vec_id % 3 else 8).tolist())
        for vec_id in range(300)
    ]
    result_df = nearest_neighbours(
        documents(spark, rows, schema=SCHEMA), col("vec_id") % 10 == 0
    )
    expected_3d, expected_8d = (
        brute_force_knn([row for row in rows if len(row[1]) == dim], 10)
        for dim in (3, 8)
    )
    assert recall(result_df, expected_3d | expected_8d) > 0.9


@pytest.mark.parametrize("window", [0, 5, 105, 2000])
def test_query_blocks_cover_window_with_bounded_overhead(window):
    positions = np.arange(1000, 5096)
    query_positions = np.sort(np.random.default_rng(0).integers(0, 7000, 900))
    coverage = np.zeros((len(query_positions), len(positions)), int)
    in_window = np.abs(query_positions[:, None] - positions) <= window
    for block in iter_query_blocks(query_positions, positions, window):
        coverage[block] += 1
    assert (coverage[in_window] == 1).all() and (
        coverage.sum(axis=1) <= in_window.sum(axis=1) + window // 8
    ).all()


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)] + [
        (7, [1e300, 1e300]),
        (7, [1e300, 1e300]),
    ]
    rows += [
        (0, None),
        (1, [0.0, 0.0]),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
        (5, [1.0]),
        (6, []),
    ]
    vectors_df = documents(spark, [*rows, (None, [1.0, 0.0])], schema=SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, (col("vec_id") < 101) | (col("vec_id") == 300), k=2
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        *[(7, 1, 100), (7, 2, 101)],
        *[(100, 1, 101), (100, 2, 102)],
        *[(300, 1, 100), (300, 2, 101)],
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [1.0])], []), ([(0, [2.0]), (1, [-1.0])], [(0, 1, 1, -1.0)])],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    result_df = nearest_neighbours(
        documents(spark, rows, schema=SCHEMA), col("vec_id") == 0
    )
    assert list(map(tuple, result_df.collect())) == expected


def test_embedding_neighbours_query_reaches_90_percent_recall(spark, data_dir):
    rows = (
        read_table(spark, data_dir, "embeddings")
        .where("embedding IS NOT NULL")
        .collect()
    )
    assert (
        recall(queries.embedding_neighbours(spark, data_dir), brute_force_knn(rows, 50))
        >= 0.9
    )
