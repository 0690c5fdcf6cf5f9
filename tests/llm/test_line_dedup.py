import random
from collections import Counter

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_words
from tests.support import read_parquet_rows, collect_tuples
from yieldmill.llm import queries
from yieldmill.llm.line_dedup import dedup_lines


def is_within_edit_distance(a, b, max_edits):
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return (
        a == b
        or max_edits > 0
        and any(
            is_within_edit_distance(a[i:], b[j:], max_edits - 1)
            for i, j in ((1, 1), (1, 0), (0, 1))
        )
    )


def brute_force_line_dedup(rows, max_edits):
    seen, result = [], []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_within_edit_distance(line.strip(), other, max_edits)
                for other in seen
            ):
                retained_lines.append(line)
            seen += [line.strip()] if line.strip() else []
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "x", "漢", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    base_lines = [
        random_words(rng, rng.randint(1, 4 if edits == 2 else 30)) for _ in range(60)
    ]
    base_lines += ["a" * 12, "abab" * 3, "ab", "", " "]
    rows = [
        (
            n,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
                for _ in range(4)
            ),
        )
        for n in range(90)
    ]
    result_df = dedup_lines(documents(spark, rows), edits).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_line_dedup(
        rows, edits
    )


def test_handles_edge_case_rows(spark):
    long_line = random_words(random.Random(0), 40_000)
    rows = [
        (None, "rows without an id come first", "rows without an id come first"),
        (
            1,
            "rows without an id come first\nthe form\n\n the form\r\n\nthe from",
            "the form\n\n\nthe from",
        ),
        (2, None, None),
        (3, "", ""),
        (4, "the farm", ""),
        *[(5, "a repeated row\nthe form", "a repeated row")] * 2,
        (6, long_line, long_line),
        (7, f"{long_line[:150_001]}!{long_line[150_001:]}\nown", "own"),
        (8, f"!{long_line}!", f"!{long_line}!"),
    ]
    actual = dedup_lines(documents(spark, [row[:2] for row in rows])).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[::2] for row in rows)
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"mine"}


def test_deduplicated_lines_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_line_dedup(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_parquet_rows(sample_dir, "documents")
        ],
        1,
    )
    actual = collect_tuples(
        queries.deduplicated_lines(spark, sample_dir),
        "doc_id",
        "text",
        "n_removed_lines",
        "n_chars",
    )
    assert actual == [(*row, len(row[1])) for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
