import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import CONFLICTING_COLUMNS, documents
from tests.support import read_parquet_rows, collect_tuples
from yieldmill.llm.orchard import OrchardIndex
from yieldmill.llm.queries import embedding_codes
from yieldmill.llm.vector_codes import compress, decompress, fit_codebooks

SCHEMA = "vec_id long, embedding array<double>"


def quantize(rows, n_parts=16, n_entries=64):
    """Return the codebooks and each valid row's (id, code, error), using brute-force product quantization."""
    valid_rows = [(vec_id, vector) for vec_id, vector in rows if vector is not None]
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in valid_rows
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = math.ceil(max(len(vector) for _, vector in valid_rows) / n_parts)
    int_vectors = [
        [math.floor(256 * x) for x in vector] + [0] * (n_parts * width - len(vector))
        for _, vector in valid_rows
    ]
    codebooks, subspace_assignments = [], []
    for start in range(0, n_parts * width, width):
        subvectors = [vector[start : start + width] for vector in int_vectors]
        codebook = subvectors[:n_entries]
        for is_last in (False, False, True):
            assignments = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(subvector, entry)), index)
                    for index, entry in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for index in () if is_last else {index for _, index in assignments}:
                members = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment[1] == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        subspace_assignments.append(assignments)
    encoded = zip(valid_rows, zip(*subspace_assignments))
    return codebooks, [
        (vec_id, bytes(index for _, index in row), sum(error for error, _ in row))
        for (vec_id, _), row in encoded
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(1, 5),
    st.sampled_from([1, 3, 1000]),
)
def test_nearest_neighbor_search_is_exact_and_breaks_ties_by_lowest_index(
    seed, n_entries, width, max_abs
):
    rng = np.random.default_rng(seed)
    entries, points = (
        rng.integers(-max_abs, max_abs + 1, (n, width)) for n in (n_entries, 100)
    )
    squared_distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    result = OrchardIndex(entries).nearest(points)
    assert result.entries.tolist() == squared_distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == squared_distances.min(axis=1).tolist()
    assert result.n_measured <= squared_distances.size


def test_nearest_neighbor_search_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    entries = rng.integers(-1000, 1000, (256, 2))
    assert (
        OrchardIndex(entries).nearest(rng.integers(-1000, 1000, (1000, 2))).n_measured
        < 0.15 * 256 * 1000
    )


def test_embedding_codes_matches_brute_force(spark, data_dir):
    rows = read_parquet_rows(data_dir, "embeddings")
    codebooks, codes = quantize([(row["vec_id"], row["embedding"]) for row in rows])
    label_by_id = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[label_by_id[vec_id]] += error
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[label_by_id[vec_id]], digest)
        for vec_id, code, error in codes
    ]
    assert collect_tuples(embedding_codes(spark, data_dir)) == expected


@pytest.mark.parametrize(("n_rows", "partitions"), [(0, 1), (60, 7)])
def test_quantization_handles_invalid_ragged_and_duplicate_vectors(
    spark, n_rows, partitions
):
    rng = random.Random(1)
    rows = [
        (n + 10, [rng.randint(-3, 3) / 300 for _ in range(6)]) for n in range(n_rows)
    ]
    rows += [
        (0, None),
        (1, [1.0, None]),
        (2, [math.nan] * 6),
        (3, [-math.inf] * 9),
        (4, []),
        (5, [-0.001] * 7),
    ]
    rows += [(6, [0.5] * 6), (6, [0.5] * 6), (6, [-0.25] * 6), (None, [900.0] * 6)]
    vectors_df = documents(spark, rows, partitions, SCHEMA).withColumnsRenamed(
        {"row": "code", "key": "coded"}
    )
    expected_codebooks, expected_codes = quantize(rows, n_parts=4, n_entries=8)
    codebooks = fit_codebooks(vectors_df, n_parts=4, n_entries=8)
    codes_df = compress(vectors_df, codebooks)
    assert codebooks.entries.tolist() == expected_codebooks
    assert Counter(collect_tuples(codes_df, "vec_id", "code", "error")) == Counter(
        expected_codes
    )
    assert set(collect_tuples(codes_df, "coded", CONFLICTING_COLUMNS[-1])) == {
        ("mine", "mine")
    }


def test_codebook_vectors_round_trip_within_half_a_quantization_step(spark):
    rows = [(n, [math.sin(n * 8 + dim) for dim in range(8)]) for n in range(20)]
    vectors_df = documents(spark, rows, schema=SCHEMA)
    codebooks = fit_codebooks(vectors_df, n_parts=2)
    codes_df = (
        compress(vectors_df, codebooks)
        .select("vec_id", "code")
        .union(spark.sql("SELECT 20, NULL"))
    )
    *decoded, (_, null_embedding) = collect_tuples(
        decompress(codes_df, codebooks), "vec_id", "embedding"
    )
    assert null_embedding is None
    assert (
        np.abs(np.array([x for _, x in decoded]) - [x for _, x in rows]).max()
        <= 0.5 / 256
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    vectors_df = documents(spark, rows, schema=SCHEMA)
    codebooks = fit_codebooks(vectors_df)
    assert (
        codebooks.entries.size == 0 and compress(vectors_df, codebooks).collect() == []
    )


def test_rejects_component_that_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        fit_codebooks(documents(spark, [(1, [1e30] * 16)], schema=SCHEMA))
