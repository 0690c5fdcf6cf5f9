import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.support import collect_dicts, sort_rows, collect_tuples
from yieldmill.operators import merge
from yieldmill.operators.components import connected_components
from yieldmill.operators.filters import exclude_codes
from yieldmill.operators.matrices import top_singular_vectors
from yieldmill.operators.neighbours import nearest_neighbours, salt_skewed_cells
from yieldmill.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    exact_quantiles,
    compute_value_ranks,
)
from yieldmill.periods import Period
from yieldmill.statements.status import explode_period_range

keys = st.sampled_from("abcd")
values = st.none() | st.integers(0, 9)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    stored=st.dictionaries(keys, values),
    arriving=st.lists(st.tuples(keys, values), max_size=8),
)
def test_upsert_matches_row_by_row_merge_and_is_idempotent(spark, stored, arriving):
    schema = "key string, value int, place int, created int"
    existing_rows = [(key, value, None, 100) for key, value in stored.items()]
    incoming_rows = [
        (key, value, seq_no, seq_no) for seq_no, (key, value) in enumerate(arriving)
    ]
    expected = {}
    for row in existing_rows + incoming_rows:
        expected[row[0]] = (*row[:3], expected.get(row[0], row)[3])

    def apply_upsert(existing_df):
        return merge.upsert(
            existing_df,
            spark.createDataFrame(incoming_rows, schema),
            ["key"],
            ["place"],
            ["created"],
        )

    merged_df = apply_upsert(spark.createDataFrame(existing_rows, schema))
    assert (
        collect_tuples(merged_df)
        == collect_tuples(apply_upsert(merged_df))
        == sort_rows(expected.values())
    )


def test_append_new_keeps_existing_rows_and_duplicate_keys_within_batch(spark):
    existing_df = spark.createDataFrame([("a", 1), ("a", 1)], "key string, value int")
    incoming_df = spark.createDataFrame(
        [("a", 9), ("b", 2), ("b", 3)], "key string, value int"
    )
    assert collect_tuples(merge.append_new(existing_df, incoming_df, ["key"])) == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("b", 3),
    ]


def test_replace_periods_with_empty_input_deletes_period(spark):
    existing_df = spark.createDataFrame([(113, 1), (113, 2)], "year int, quarter int")
    assert collect_tuples(
        merge.replace_periods(
            existing_df, existing_df.limit(0), Period(113, 2), Period(113, 2)
        )
    ) == [(113, 1)]


def test_exclude_codes_keeps_nulls_and_compares_as_strings(spark):
    df = spark.createDataFrame([["1409"], ["01409"], ["00631L"], [None]], "code string")
    assert collect_tuples(exclude_codes(df, "code", ["1409"])) == [
        (None,),
        ("00631L",),
        ("01409",),
    ]


def test_period_range_spans_years_and_is_empty_when_reversed(spark):
    start, end = Period(112, 4), Period(113, 2)
    assert collect_tuples(explode_period_range(spark.range(1), start, end)) == [
        (0, 112, 4),
        (0, 113, 1),
        (0, 113, 2),
    ]
    assert explode_period_range(spark.range(1), end, start).isEmpty()


@pytest.fixture
def skewed_values():
    rng = random.Random(1)
    hot_key_rows = [("hot", rng.choice([0.0, rng.gauss(0, 1)])) for _ in range(900)]
    return (
        hot_key_rows
        + [("single", 3.0), ("pair", 1.0), ("pair", 2.0)]
        + [("equal", 5.0)] * 40
    )


def test_skewed_group_is_split_and_lag_and_lead_cross_slice_boundaries(
    spark, many_partitions
):
    df = spark.range(1000).select(
        when(col("id") < 900, "hot").otherwise("cold").alias("group"), "id"
    )
    groups = OrderedGroups(df, ["group"], ["id"])
    assert (
        max(
            size
            for _, size in collect_tuples(groups.rows.groupBy(SLICE_COLUMN).count())
        )
        < 250
    )
    lag_lead_df = groups.with_previous("id", "before").with_next("id", "after").rows
    expected = [
        (n, None if n in (0, 900) else n - 1, None if n in (899, 999) else n + 1)
        for n in range(1000)
    ]
    assert collect_tuples(lag_lead_df, "id", "before", "after") == expected


def test_value_ranks_are_exact_across_slices(spark, many_partitions, skewed_values):
    df = spark.createDataFrame(skewed_values, "name string, value double")
    for row in collect_dicts(compute_value_ranks(df, ["name"], "value")):
        group = [value for name, value in skewed_values if name == row["name"]]
        n_below = sum(value < row["value"] for value in group)
        assert (row["n_equal"], row["n_below"], row["n_all"]) == (
            group.count(row["value"]),
            n_below,
            len(group),
        )


def test_quantiles_are_exact_across_slices(spark, many_partitions, skewed_values):
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.83, "most": 1.0}
    df = spark.createDataFrame(skewed_values, "name string, value double")
    results = collect_tuples(exact_quantiles(df, ["name"], "value", quantiles))
    assert len(results) == 4
    for name, *actual in results:
        group = [value for key, value in skewed_values if key == name]
        assert actual == pytest.approx(np.quantile(group, list(quantiles.values())))


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((599, n) for n in range(300, 599)),
        (700, 700),
        (801, 800),
    ] * 2
    expected = (
        [(n, 0) for n in range(1, 200)]
        + [(n, 300) for n in range(301, 600)]
        + [(801, 800)]
    )
    assert (
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a int, b int")),
            "node",
            "root",
        )
        == expected
    )


def test_skewed_cell_is_salted_if_queried_and_dropped_otherwise(spark):
    points_df = spark.range(2010).selectExpr("id DIV 1000 AS cell", "id")
    queries_df, points_df = salt_skewed_cells(
        spark.range(1, 4).toDF("cell"), points_df, ["cell"], 100
    )
    bucket_sizes = collect_tuples(
        points_df.groupBy("cell", "part").count(), "cell", "count"
    )
    assert {cell for cell, _ in bucket_sizes} == {1, 2} and max(
        size for _, size in bucket_sizes
    ) < 150
    assert collect_tuples(queries_df.join(points_df, ["cell", "part"]), "id") == [
        (n,) for n in range(1000, 2010)
    ]


@pytest.mark.parametrize(
    ("size", "cell_rows"), [(0, 1000), (1, 1000), (4, 1000), (900, 1000), (900, 10)]
)
def test_nearest_neighbours_match_brute_force(spark, many_partitions, size, cell_rows):
    rng = np.random.default_rng(3)
    points = rng.random((size, 3))
    points[::3] = 1.0
    points[1::6] = 0.25 + points[1::6] * 1e-9
    points[2::6] = points[2::6].round(1)
    schema = "id int, x double, y double, z double"
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points.tolist())], schema
    )
    expected = []
    for n, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbours = sorted(
            (distance, other) for other, distance in enumerate(distances) if other != n
        )
        expected += [
            (n, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:5], 1)
        ]
    assert (
        collect_tuples(nearest_neighbours(df, "id", ["x", "y", "z"], 5, cell_rows))
        == expected
    )


@pytest.mark.parametrize("shape", [(50, 7), (50, 70), (200, 5000)])
def test_singular_values_of_narrow_and_wide_matrices_match_numpy(spark, shape):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=shape) * (rng.random(shape) < 0.6)
    sparse_rows = [
        (np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix
    ]
    df = spark.createDataFrame(sparse_rows, "at array<int>, values array<double>")
    singular_values, vectors = top_singular_vectors(df.coalesce(2), shape[1], 3)
    assert singular_values == pytest.approx(np.linalg.svd(matrix).S[:3])
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(singular_values)


def test_singular_values_beyond_matrix_rank_are_zero(spark):
    df = spark.createDataFrame(
        [([0, 3], [0.3, 0.4])], "at array<int>, values array<double>"
    )
    assert top_singular_vectors(df, 4, 3)[0].tolist() == [pytest.approx(0.5), 0, 0]
