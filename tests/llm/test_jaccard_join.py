import random
import re
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    WORDS,
    documents,
    create_df,
    random_words,
)
from yieldmill.llm import incidence, queries
from yieldmill.llm.arrays import RaggedArray
from yieldmill.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    assign_strips_by_size,
)
from yieldmill.llm.overlap import compute_weighted_overlaps
from yieldmill.llm.tables import read_table


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_jaccard_join(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets, roots, n_links = (
        [shingles(text, width) for _, text in rows],
        [row[0] for row in rows],
        [0] * len(rows),
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return sorted(zip((row[0] for row in rows), map(len, shingle_sets), roots, n_links))


def mutate_words(rng, text, n_words):
    words = text.split()
    for i in rng.sample(range(len(words)), n_words):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


def build_edge_case_corpus():
    rng = random.Random(1)
    base_text = random_words(rng, 150)
    prefix = random_words(rng, 60)
    chain_words = random_words(rng, 400).split()
    long_text = random_words(rng, 60_000)
    texts = [mutate_words(rng, base_text, rng.randrange(6)) for _ in range(90)]
    texts += [f"{prefix} {random_words(rng, rng.randrange(40))}" for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [random_words(rng, 30)] * 50 + [
        random_words(rng, rng.randrange(1, 80)) for _ in range(60)
    ]
    texts += [
        long_text,
        mutate_words(rng, long_text, 500),
        None,
        None,
        "",
        " \t\n",
        "a",
        "A ",
        "a b",
        "a\x0bB",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += ["x x x x", "x x x x x", "x x x x x x x"]
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    return rows + rows[:5]


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 20_000, "tile_rows": 16}, {"block_bytes": 5000}]
)
def test_finds_all_similar_pairs_regardless_of_block_size(spark, sizes):
    rows = build_edge_case_corpus()
    result_df = jaccard_join(
        documents(spark, [*rows, (None, "a")]), count_links=True, **sizes
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_join(rows)


def test_two_stage_shuffle_delivers_same_shingles_in_fewer_messages(monkeypatch):
    monkeypatch.setattr(
        incidence.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    rng = random.Random(3)
    n_blocks = 400
    n_buckets = 20
    docs = pa.record_batch(
        {
            "doc_id": range(1200),
            "text": [f"a b c d e {random_words(rng, 200)}" for _ in range(1200)],
        }
    )

    def emit_messages(n_receivers):
        return pa.Table.from_batches(
            incidence._emit_shingle_messages(
                5, n_receivers, docs.nbytes // n_blocks, [docs]
            )
        )

    def to_tuple(column_block, message):
        return column_block, message["row_block"], message["singles"], message["crowds"]

    direct = emit_messages(n_blocks)
    first_stage = emit_messages(n_buckets).combine_chunks()
    routing_keys = (
        first_stage["column_block"].to_numpy() * n_buckets
        + first_stage["row_block"].to_numpy() % n_buckets
    )
    second_stage = pa.concat_tables(
        incidence._route_messages(first_stage.filter(routing_keys == key), n_blocks)
        for key in set(routing_keys)
    )
    received = [
        (column_block, message)
        for i, column_block in enumerate(second_stage["column_block"].to_pylist())
        for message in incidence._unpack_bundles(second_stage.slice(i, 1)).to_pylist()
    ]
    expected = [
        to_tuple(row["column_block"], row)
        for row in direct.to_pylist()
        if row["singles"] or row["crowds"]
    ]
    assert sorted(
        to_tuple(block, row)
        for block, row in received
        if row["singles"] or row["crowds"]
    ) == sorted(expected)
    doc_lists = sorted(row["roster"] for _, row in received if row["roster"])
    assert doc_lists == sorted(filter(None, direct["roster"].to_pylist()))
    assert len(first_stage) + len(second_stage) < len(direct) / 5


@pytest.mark.parametrize("tile_rows", [3, 16])
def test_skipping_tiles_of_connected_rows_preserves_components(spark, tile_rows):
    rows = build_edge_case_corpus()
    result_df = jaccard_join(documents(spark, rows), tile_rows=tile_rows)
    assert sorted(map(tuple, result_df.collect())) == [
        row[:3] for row in brute_force_jaccard_join(rows)
    ]


def test_size_filter_prunes_tiles_without_losing_candidate_pairs(spark):
    rng = random.Random(0)
    rows = [
        (0, f"{n}".encode(), b"", int(5 * 2000 ** rng.random()), n % 4 > 0)
        for n in range(1000)
    ]
    members_df = create_df(
        spark,
        rows,
        "anchor long, pattern binary, columns binary, n_shingles long, is_open boolean",
    )
    assignments = assign_strips_by_size(members_df, 20, Fraction(3, 4)).collect()
    assert len(assignments) == 1000
    for a, b in combinations(assignments, 2):
        min_size, max_size = sorted((a.n_shingles, b.n_shingles))
        if 4 * min_size >= 3 * max_size and (a.is_open or b.is_open):
            assert a.strip in b.partners and b.strip in a.partners
    n_strips = len({row.strip for row in assignments})
    n_tiles = len(
        {frozenset((row.strip, other)) for row in assignments for other in row.partners}
    )
    assert n_strips <= 51 and n_tiles < 0.2 * n_strips * (n_strips + 1) / 2


def test_supports_custom_shingle_width_and_threshold(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(9))))
        for doc_id in range(120)
    ]
    result_df = jaccard_join(
        documents(spark, rows), width=2, threshold=0.6, count_links=True
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        rows, 2, Fraction(3, 5)
    )


def test_deduplicates_pair_at_exact_threshold_and_keeps_smallest_id(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "k l m n o p"),
        (4, "k l m n o p q"),
        (None, "a b c d e f g"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row.doc_id for row in deduped_df.collect()} == {1, 3, 4, None}


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_weighted_overlaps_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n, 300)) < np.geomspace(0.002, 0.9, 300) for n in (70, 90)
    )
    weights = rng.integers(1, 9, 300).astype(float)
    left_sparse, right_sparse = (
        RaggedArray.of_lengths(matrix.nonzero()[1], matrix.sum(axis=1))
        for matrix in (left, right)
    )
    assert (
        compute_weighted_overlaps(
            left_sparse, right_sparse, weights[left_sparse.values]
        )
        == left * weights @ right.T
    ).all()


def test_near_duplicate_groups_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert sorted(map(tuple, result_df.collect())) == [
        row[:3] for row in brute_force_jaccard_join(rows)
    ]
