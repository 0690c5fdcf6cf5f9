import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_words
from tests.support import read_parquet_rows
from yieldmill.llm import queries
from yieldmill.llm.packing import (
    difference,
    assign_windows,
    pack_sequences,
    with_padded_ids,
)
from yieldmill.llm.tables import resolve_tokenizer_file


def window_totals(sizes, windows):
    return sorted(np.bincount(windows, sizes).tolist())


def test_differencing_matches_textbook_partitions():
    sizes = np.array([8, 7, 6, 5, 4])
    assert window_totals(sizes, difference(sizes, 2)) == [14, 16]
    assert window_totals(sizes, difference(sizes, 3)) == [8, 11, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    sizes = np.array([8, 7, 6, 5, 4])
    assert window_totals(sizes, assign_windows(sizes, 16, max_padding=1).windows) == [
        14,
        16,
    ]
    assert window_totals(sizes, assign_windows(sizes, 15, max_padding=1).windows) == [
        8,
        11,
        11,
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 250), min_size=1, max_size=200),
    st.sampled_from([0, 0.015, 1]),
)
def test_windows_are_non_empty_within_capacity_and_near_minimal_in_count(
    sizes, max_padding
):
    pieces = assign_windows(np.array(sizes), 100, max_padding)
    loads = window_totals(pieces.lengths, pieces.windows)
    assert all(0 < load <= 100 for load in loads)
    assert (
        len(loads) == -(-sum(sizes) // 100)
        or sum(sizes) >= (1 - max_padding) * 100 * len(loads) - 1e-6
    )
    covered = [
        (item, pos)
        for item, start, length, _ in zip(*pieces)
        for pos in range(start, start + length)
    ]
    assert covered == [
        (item, pos) for item, size in enumerate(sizes) for pos in range(size)
    ]


@pytest.mark.parametrize(
    ("least", "most"), [(2049, 2300), (1366, 1500), (2049, 4000), (3000, 3000)]
)
def test_splits_hard_to_pack_documents_to_limit_padding(least, most):
    sizes = np.random.default_rng(0).integers(least, most + 1, 800)
    pieces = assign_windows(sizes, 4096)
    assert sizes.sum() > 0.98 * 4096 * (pieces.windows.max() + 1) and len(
        pieces.items
    ) < 2 * len(sizes)


def test_avoids_unnecessary_splits_and_merges_equal_sizes_in_input_order():
    sizes = np.random.default_rng(0).integers(1, 1000, 2000)
    assert assign_windows(sizes, 4096).lengths.tolist() == sizes.tolist()
    assert difference(np.full(4, 5), 2).tolist() == [1, 0, 0, 1]


def test_packs_every_token_exactly_once(spark, token_ids):
    rng = random.Random(0)
    rows = [
        (None, "no id"),
        (-3, None),
        (-2, ""),
        (-1, random_words(rng, 20_000)),
        (0, "twice"),
        (0, "twice"),
        (1, "a " * 255),
    ]
    rows += [
        (doc_id, random_words(rng, rng.randrange(150))) for doc_id in range(2, 300)
    ]
    packed_df = pack_sequences(
        documents(spark, rows),
        resolve_tokenizer_file(),
        2,
        capacity=256,
        pool_windows=40,
        max_padding=1,
    )
    sequences = with_padded_ids(packed_df, pad_id=9, capacity=256).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 2], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter(
            (p.doc_id, p.start, p.doc_tokens, p.ids)
            for s in sequences
            for p in s.pieces
        )
        == expected
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        offsets = np.cumsum([0, *(piece.length for piece in sequence.pieces)]).tolist()
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.n_tokens,
        ] == offsets
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 256 - sequence.n_tokens
        assert (
            sequence.ids
            == b"".join(piece.ids for piece in sequence.pieces)
            + b"\x09\0\0\0" * padding
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_sequences(documents(spark, []), resolve_tokenizer_file(), 2).collect()
        == []
    )


def test_packed_pieces_query_keeps_padding_below_2_percent(spark, data_dir):
    sizes = [
        size
        for _, size in queries.packed_pieces(spark, data_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert max(sizes) <= 4096 and sum(sizes) > 0.98 * 4096 * len(sizes)


def test_packed_pieces_checksums_match_reference_tokenizer(spark, data_dir, token_ids):
    tokens_by_doc = {
        doc["doc_id"]: np.array([*token_ids(doc["text"]), 2], "<u4")
        for doc in read_parquet_rows(data_dir, "documents")
    }
    offsets = Counter()
    for piece in sorted(queries.packed_pieces(spark, data_dir).collect()):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (offsets[piece.doc_id], len(tokens))
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        offsets[piece.doc_id] += piece.length
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
