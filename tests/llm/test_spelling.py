import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents
from tests.llm.plain_spelling import is_near, spelling_groups
from tests.support import read_parquet_rows, collect_tuples
from yieldmill.llm import spelling
from yieldmill.llm.letter_tree import (
    LetterTree,
    count_vectors,
    encode_letter_occurrences,
)
from yieldmill.llm.queries import spelling_variants
from yieldmill.llm.spelling import (
    count_words,
    group_spellings,
    find_one_edit_pairs,
    extract_word_occurrences,
)


def vocabulary(spark, rows):
    column_mapping = {"row": "near", "key": "form", "line": "cell", "place": "length"}
    return documents(
        spark, list(rows), schema="word string, n long"
    ).withColumnsRenamed(column_mapping)


def vectorize_words(words):
    occurrence_codes = encode_letter_occurrences(words)
    return count_vectors(occurrence_codes, np.unique(occurrence_codes))


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([2, 5, 150]), st.integers(1, 9))
def test_range_search_matches_brute_force_within_l1_distance_two(
    seed, n_letters, length
):
    words = np.random.default_rng(seed).integers(0, n_letters, (120, length))
    counts = np.array([np.bincount(word, minlength=n_letters) for word in words])
    vectors = vectorize_words(words)
    tree = LetterTree.build(vectors)
    rows, leaves = tree.search(vectors, 1, 1)
    expected_pairs = np.argwhere(np.abs(counts[:, None] - counts).sum(axis=2) <= 2)
    assert sorted(
        (row, tree.low[leaf].tobytes()) for row, leaf in zip(rows, leaves)
    ) == sorted(
        {(row, vectors[neighbor].tobytes()) for row, neighbor in expected_pairs}
    )


def test_sampled_tree_assigns_each_word_to_one_cell_with_low_fanout():
    vectors = vectorize_words(np.random.default_rng(0).integers(0, 20, (20_000, 10)))
    partition_tree = LetterTree.build(vectors[:2000], leaf_size=10, tight=False)
    rows, cells = partition_tree.search(vectors, 0, 0)
    assert sorted(rows) == list(range(20_000)) and np.bincount(cells).max() < 400
    assert len(partition_tree.search(vectors, 1, 1)[0]) < 0.1 * 20_000 * len(set(cells))


@pytest.mark.parametrize("cell_letters", [1 << 18, 700])
def test_spelling_groups_match_brute_force(spark, monkeypatch, cell_letters):
    monkeypatch.setattr(spelling, "_SAMPLED_LETTERS", 2000)
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abÉ😀", [5, 3, 1, 1], k=rng.randint(1, 7)))
        for _ in range(1500)
    ]
    words += [
        "".join(permutation)
        for letters in ("abcdÉ", "abcde")
        for permutation in permutations(letters)
    ]
    words += ["z" * 3000, "z" * 3001, "z" * 1500 + "y" + "z" * 1500]
    counts = {word: rng.choice([1, 1, 5, 5, 25, 125, 700]) for word in words}
    vocabulary_df = vocabulary(spark, counts.items())
    assert collect_tuples(
        group_spellings(vocabulary_df, cell_letters=cell_letters)
    ) == spelling_groups(counts)


def test_large_anagram_group_is_tiled_without_losing_pairs(spark, monkeypatch):
    def search_with_size_check(tile):
        assert len(tile) < 500
        return original_search(tile)

    original_search = spelling._search_tile
    monkeypatch.setattr(spelling, "_search_tile", search_with_size_check)
    words = sorted(
        "".join(permutation)
        for letters in ("abcdef", "abcde")
        for permutation in permutations(letters)
    ) + ["fedcbb"]
    pairs_df = find_one_edit_pairs(
        vocabulary(spark, ((word, 1) for word in words)), cell_letters=1200
    )
    actual = sorted(
        tuple(sorted(pair)) for pair in collect_tuples(pairs_df, "word", "near")
    )
    assert actual == [pair for pair in combinations(words, 2) if is_near(*pair)]


@pytest.mark.parametrize("n_steps", [1, 2, 3, 4, 8, 9])
def test_variant_chain_resolves_to_canonical_form(spark, n_steps):
    counts = {"a" * (6 + step): 5**step for step in range(n_steps + 1)}
    assert collect_tuples(
        group_spellings(vocabulary(spark, counts.items()))
    ) == spelling_groups(counts)


def test_group_spellings_handles_null_empty_and_duplicate_input(spark):
    rows = [
        (None, 9),
        ("", 9),
        ("cat", 1),
        ("cat", 1),
        ("cot", 10),
        ("cut", 10),
        ("cit", None),
        ("cet", 0),
    ]
    assert collect_tuples(group_spellings(vocabulary(spark, rows))) == [
        ("cat", "cot", "cot", 2, 2, 10),
        ("cot", None, "cot", 10, 2, None),
        ("cut", None, "cut", 10, 2, None),
    ]
    assert group_spellings(vocabulary(spark, [])).collect() == []


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        None,
        "",
        "ÉCOLES écoles, Écoles_short\nabc×def łódzkie",
        "Twenty " * 100_000,
        "copies",
        "copies",
    ]
    occurrences_df = extract_word_occurrences(
        documents(spark, list(enumerate(texts))).withColumnRenamed("row", "word")
    )
    expected = [
        ("abc×def", 1),
        ("copies", 2),
        ("twenty", 100_000),
        ("Écoles", 2),
        ("écoles", 1),
        ("ódzkie", 1),
    ]
    assert collect_tuples(count_words(occurrences_df, min_count=1)) == expected
    assert collect_tuples(count_words(occurrences_df)) == [("twenty", 100_000)]


def test_spelling_variants_groups_words_across_all_documents(spark, sample_dir):
    text = " ".join(
        doc["text"] or "" for doc in read_parquet_rows(sample_dir, "documents")
    )
    counts = Counter(re.findall("[a-zÀ-ÿ]{6,}", text.encode().lower().decode()))
    assert collect_tuples(spelling_variants(spark, sample_dir)) == spelling_groups(
        {w: n for w, n in counts.items() if n >= 5}
    )
