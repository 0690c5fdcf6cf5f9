import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_words
from tests.support import read_parquet_rows, collect_tuples
from yieldmill.llm.byte_pairs import BytePairCodec
from yieldmill.llm.byte_vocabulary import ByteVocabulary
from yieldmill.llm.byte_words import PreTokenizer
from yieldmill.llm.queries import byte_pair_round_trip
from yieldmill.llm.tables import BYTE_VOCABULARY, resolve_tokenizer_file
from yieldmill.llm.word_trie import Trie, TrieEncoder

# Synthetic fragments that exercise edge cases in the pre-tokenization rules.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\0'''’!.-<|1²Ⅷsdtmaé漢😀́",
    "  ",
    "re",
    "ve",
    "ll",
    "S",
    "the",
    "ing",
]
EOS_TOKEN = "<|endoftext|>"


@pytest.fixture(scope="module")
def definition():
    return Path(resolve_tokenizer_file(name=BYTE_VOCABULARY)).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition):
    return TrieEncoder(ByteVocabulary(definition))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_file(name=BYTE_VOCABULARY))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_of(encoder, texts):
    pretokenized = PreTokenizer([]).cut(pa.array(texts, pa.string()))
    return (
        pretokenized.texts.expand(encoder.encode(pretokenized.vocabulary))
        .to_lists()
        .to_pylist()
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_merges(definition, merges):
    """Return a tokenizer definition containing only the 256 byte tokens and the given merges."""
    config = json.loads(definition)
    tokens = dict.fromkeys(
        [
            *(token for token in config["model"]["vocab"] if len(token) == 1),
            *map("".join, merges),
        ]
    )
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps(config | {"added_tokens": []})


def test_trie_stores_unique_prefixes_in_depth_first_order():
    trie = Trie.of(pa.array([b"ten", b"a", b"tea", b"to", b"te", b"\xffa"]))
    assert (trie.labels.tobytes(), trie.depths.tolist()) == (
        b"ateano\xffa",
        [1, 1, 2, 3, 3, 2, 1, 2],
    )
    assert trie.ends.tolist() == [4, 0, 3, 5, 2, 7]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
        max_size=8,
    )
)
def test_token_ids_match_reference(library, encoder, texts):
    assert ids_of(encoder, texts) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_single_and_concatenated_tokens_match_reference(library, encoder):
    tokens = library.decode_batch([[token_id] for token_id in range(50256)])
    rng = random.Random(0)
    texts = tokens + [
        "".join(token.strip() for token in rng.choices(tokens, k=3))
        for _ in range(20_000)
    ]
    assert ids_of(encoder, texts) == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_overlapping_and_unreachable_merges_match_reference(definition):
    definition = with_merges(definition, [])
    for seed in range(40):
        rng, tokens, merges = random.Random(seed), ["a", "b"], {}
        for _ in range(25):
            pair = tuple(
                rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
            )
            merges[pair] = tokens.append("".join(pair))
        small_definition = with_merges(definition, list(merges))
        texts = [
            "".join(rng.choices("ab", [seed + 1, 10], k=rng.randint(1, 30)))
            for _ in range(200)
        ]
        tokenizer = Tokenizer.from_str(small_definition)
        assert ids_of(TrieEncoder(ByteVocabulary(small_definition)), texts) == [
            reference_token_ids(tokenizer, text) for text in texts
        ]


def test_rejects_incompatible_vocabularies(definition):
    with pytest.raises(ValueError, match="not a byte-level"):
        ByteVocabulary(Path(resolve_tokenizer_file()).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="before those that make its halves"):
        ByteVocabulary(with_merges(definition, [("ab", "a"), ("a", "b")]))
    with pytest.raises(ValueError, match="normalizer"):
        ByteVocabulary(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}})
        )


def test_edge_case_rows_round_trip(spark, codec, library):
    texts = [
        None,
        "",
        " ",
        "copy",
        "copy",
        "a" * 200_001,
        random_words(random.Random(0), 400_000),
        "it'",
        "s",
        "<|endof",
    ]
    texts += [
        "text|>",
        EOS_TOKEN,
        f"a  {EOS_TOKEN}{EOS_TOKEN}'s <{EOS_TOKEN}>\n\n{EOS_TOKEN} b",
    ]
    docs = documents(spark, list(enumerate(texts)), 1).withColumnsRenamed(
        {"row": "ids", "key": "n_tokens"}
    )
    expected = [(text or "", reference_token_ids(library, text)) for text in texts]
    for result in (codec.round_trip(docs), codec.decode(codec.encode(docs))):
        rows = collect_tuples(result, "doc_id", "n_tokens", "ids", "text", "line")
        assert rows == [
            (n, len(ids), packed(ids), text, "mine")
            for n, (text, ids) in enumerate(expected)
        ]
    assert get_executed_plan(result).count("ids_of(") == 1
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []
    assert collect_tuples(
        codec.decode(codec.encode(documents(spark, [(1, None)]))), "ids", "text"
    ) == [(b"", "")]


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(100, 260), 50256, 50257, 2**32 - 1], k=rng.randint(0, 12))
        for _ in range(3000)
    ]
    encoded_df = documents(
        spark,
        [*enumerate(map(packed, id_lists)), (3000, None)],
        schema="doc_id long, ids binary",
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), ""]
    assert collect_tuples(codec.decode(encoded_df), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_query_matches_reference_and_encodes_once_without_shuffle(
    spark, data_dir, library
):
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        ids = reference_token_ids(library, doc["text"])
        contents = packed(ids), library.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    result = byte_pair_round_trip(spark, data_dir)
    assert collect_tuples(result) == sorted(expected)
    assert get_executed_plan(result).count(
        "there_and_back("
    ) == 1 and "Exchange" not in get_executed_plan(result)
