import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_words
from yieldmill.llm import queries
from yieldmill.llm.rans import CorruptBlock, FrequencyTable, decode_block, encode_block
from yieldmill.llm.tables import read_table, resolve_tokenizer_file
from yieldmill.llm.token_store import read_tokens, write_tokens
from yieldmill.llm.tokens import CachingEncoder

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "~",
    "'s",
    "'",
    "́",
    "Σ",
    "İ",
    "\u0958",
    "e",
    "Word",
    "12",
    "...",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [actual[i].tolist() for i in range(len(texts))] == expected

    assert_same_token_ids()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=300),
    st.integers(1, 40),
)
def test_block_encoding_round_trips(ids, segment_steps):
    table = FrequencyTable.from_counts(np.bincount(np.array(ids, int), minlength=1))
    assert (
        decode_block(encode_block(np.array(ids), table, segment_steps), table).tolist()
        == ids
    )


def test_block_decodes_from_any_checkpoint_and_size_is_near_entropy():
    ids = np.random.default_rng(0).zipf(1.3, 300_001) % 49_000
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    assert (
        8 * len(encode_block(ids, table))
        < -1.04 * np.log2(counts[ids] / len(ids)).sum()
    )
    block = encode_block(ids, table, segment_steps=16)
    for start, stop in [
        (0, 1),
        (32_767, 32_769),
        (100_000, 250_000),
        (299_990, 400_000),
        (5, 5),
    ]:
        assert (decode_block(block, table, start, stop) == ids[start:stop]).all()


def test_decode_raises_on_corrupt_block_or_wrong_frequency_table():
    ids = np.arange(5000) % 7
    table = FrequencyTable.from_counts(np.bincount(ids))
    block = encode_block(ids, table)
    # Simulate corruption with truncation, a flipped bit and an empty block.
    for corrupt_block in (
        block[:-9],
        block[:99] + bytes([block[99] ^ 1]) + block[100:],
        b"",
    ):
        with pytest.raises(CorruptBlock):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlock):
        decode_block(block, FrequencyTable.from_counts(np.arange(1, 8)))


def test_token_store_round_trips_all_documents_in_order(spark, tmp_path, token_ids):
    rng = random.Random(0)
    rows = [
        (None, "no id"),
        (-3, None),
        (-2, ""),
        (-1, random_words(rng, 30_000)),
        (0, "twice"),
        (0, "twice"),
    ]
    rows += [(i, random_words(rng, rng.randrange(300))) for i in range(1, 200)]
    write_tokens(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_file(),
        1,
        block_tokens=5000,
        shard_tokens=30_000,
    )

    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert (
        list(map(tuple, read_tokens(spark, str(tmp_path)).orderBy("start").collect()))
        == expected
    )
    range_df = read_tokens(spark, str(tmp_path), expected[50][1], expected[120][1])
    assert sorted(map(tuple, range_df.collect())) == expected[50:120]


def test_reads_empty_token_store(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), resolve_tokenizer_file(), 1)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_stored_tokens_matches_reference_tokenizer(spark, data_dir, token_ids):
    expected, start = [], 0
    for doc in read_table(spark, data_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*token_ids(doc.text), 1], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, data_dir).collect())) == expected
    )
