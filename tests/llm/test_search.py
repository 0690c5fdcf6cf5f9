import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import WORDS, documents, random_words
from yieldmill.llm import queries
from yieldmill.llm.arrays import RaggedArray
from yieldmill.llm.search import Index, build_index, search
from yieldmill.llm.tables import read_table
from yieldmill.llm.wand import RESOLUTION, Bm25, TopKSearch, Shard, build_inverted_shard
from yieldmill.session import overridden

QUERY_SCHEMA = "query_id long, text string"


def brute_force_search(rows, query_rows, k):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    def quantize(value):
        return max(round(value / RESOLUTION), 1) * RESOLUTION

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, doc in docs for term in doc)
    avg_doc_length = sum(doc.total() for _, doc in docs) / len(docs)
    idf = {
        term: quantize(math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)))
        for term, n in doc_freqs.items()
    }

    def score(query, doc):
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length)
        return sum(
            query[t] * idf[t] * quantize(doc[t] * 2.2 / (doc[t] + length_norm))
            for t in query.keys() & doc.keys()
        )

    result = []
    for query_id, query in (
        (query_id, count_terms(text)) for query_id, text in query_rows
    ):
        hits = sorted((-score(query, doc), doc_id) for doc_id, doc in docs)[:k]
        result += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits, 1)
            if neg_score
        ]
    return sorted(result)


@pytest.mark.parametrize(
    ("shard_docs", "batch_terms", "shards_per_scout"),
    [(2048, 1 << 20, 16), (150, 400, 16), (40, 900, 3), (2048, 900, 1)],
)
def test_search_matches_brute_force(
    spark, tmp_path, shard_docs, batch_terms, shards_per_scout
):
    rng = random.Random(0)
    zipf_weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    texts = [
        " ".join(rng.choices(WORDS, zipf_weights, k=rng.randrange(60)))
        for _ in range(900)
    ]
    texts += ["Tied, tied TEXT!"] * 300 + [
        None,
        "",
        "?!",
        random_words(rng, 50_000) + " needle",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5])]
    query_rows = [
        *rows[:40],
        (50, "needle"),
        (51, "tied"),
        (52, "unheard"),
        (53, None),
        (54, WORDS[0]),
        (55, random_words(rng, 5000)),
    ]
    build_index(documents(spark, [*rows, (None, "needle")]), str(tmp_path), shard_docs)
    queries_df = documents(
        spark, [*query_rows, query_rows[0], (None, "needle")], schema=QUERY_SCHEMA
    )
    index = Index.open(spark, str(tmp_path))
    hits_df = search(
        index,
        queries_df,
        k=7,
        batch_terms=batch_terms,
        shards_per_scout=shards_per_scout,
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_search(
        rows, query_rows, 7
    )


def test_skips_blocks_with_max_score_below_threshold():
    counts = np.ones(2048, int)
    counts[[3, 4, 1500]] = 5, 6, 7
    shard_data = build_inverted_shard(
        np.arange(2048), RaggedArray(np.zeros(2048, np.int64), np.arange(2049)), counts
    )
    top_k = TopKSearch(
        np.array([0]),
        RaggedArray(np.array([0]), np.array([0, 1])),
        np.array([1.0]),
        k=2,
    )
    top_k.visit(Shard(shard_data, Bm25(1.2, 0, 2048, 1)))
    assert top_k.doc_ids.tolist() == [[1500, 4]]
    assert top_k.blocks_read == 2


def test_min_score_prunes_from_first_block_and_keeps_ties():
    counts = np.ones(2048, int)
    bm25 = Bm25(1.2, 0, 2048, 1)
    counts[[3, 700, 1500]] = 5, 6, 7
    shard_data = build_inverted_shard(
        np.arange(2048), RaggedArray(np.zeros(2048, np.int64), np.arange(2049)), counts
    )
    min_scores = bm25.impacts(np.array([6]), 1)
    top_k = TopKSearch(
        np.array([0]),
        RaggedArray(np.array([0]), np.array([0, 1])),
        np.array([1.0]),
        5,
        min_scores,
    )
    top_k.visit(Shard(shard_data, bm25))
    assert top_k.doc_ids[top_k.scores > top_k.vacant].tolist() == [1500, 700]
    assert top_k.blocks_read == 2


def test_queries_are_neither_collected_nor_broadcast(spark, tmp_path, monkeypatch):
    rows = [(doc_id, f"common own{doc_id} pair{doc_id // 2}") for doc_id in range(60)]
    index = build_index(documents(spark, rows), str(tmp_path), 8)
    queries_df = documents(spark, rows, schema=QUERY_SCHEMA)
    df_class, collect_sizes = type(queries_df), []
    original_collect = df_class.collect

    def counting_collect(self):
        collect_sizes.append(len(collected := original_collect(self)))
        return collected

    monkeypatch.setattr(df_class, "collect", counting_collect)
    for target, name in (
        (df_class, "toArrow"),
        (df_class, "toPandas"),
        (type(spark.sparkContext), "broadcast"),
    ):
        monkeypatch.setattr(target, name, None)
    hits_df = search(index, queries_df, k=3, batch_terms=100, shards_per_scout=2)
    assert max(collect_sizes) == 1
    assert sorted(map(tuple, hits_df.collect())) == brute_force_search(rows, rows, 3)


def test_index_and_search_write_one_shard_per_row_group(spark, tmp_path, monkeypatch):
    rows = [(doc_id, f"common own{doc_id}") for doc_id in range(40)]
    monkeypatch.setattr("yieldmill.session.shared_folder", lambda _: str(tmp_path))
    index = build_index(
        documents(spark, rows, partitions=1), str(tmp_path / "index"), 8
    )
    search(
        index, documents(spark, rows[:2], schema=QUERY_SCHEMA), shards_per_scout=1
    ).collect()
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    shard_footers = [footer for footer in footers if "postings" in footer.schema.names]
    assert (
        sum(footer.num_row_groups for footer in shard_footers)
        == sum(footer.num_rows for footer in shard_footers)
        == 10
    )


def test_large_shards_use_separate_arrow_batches(spark, tmp_path, monkeypatch):
    rows = [
        (doc_id, " ".join(f"w{i}" for i in range(doc_id, 70_000 + 2 * doc_id)))
        for doc_id in range(4)
    ]
    index = build_index(documents(spark, rows, partitions=1), str(tmp_path), 1)
    query_rows = [(1, "w1 w1 w70003 w500")]
    df_class = type(index.shards)
    n_batches = spark.sparkContext.accumulator(0)
    original_map_in_arrow = df_class.mapInArrow
    original_conf = spark.conf.getAll

    def counting_map(self, function, schema):
        def count_batches(batches):
            for batch in batches:
                n_batches.add(int("postings" in batch.schema.names))
                yield batch

        return original_map_in_arrow(
            self, lambda batches: function(count_batches(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", counting_map)
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        hits = search(
            index, documents(spark, query_rows, schema=QUERY_SCHEMA), k=3
        ).collect()
    assert sorted(map(tuple, hits)) == brute_force_search(rows, query_rows, 3)
    assert n_batches.value == len(rows)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "shares", [[1, 0.5, 0.5, 0.3, 0.3], [1, 0.5, 0.5, 0.05, 0.01], [0.02] * 5]
)
def test_ranking_is_exact_for_scores_that_tie_in_float32(shares):
    rng = np.random.default_rng(0)
    bm25 = Bm25(1.2, 0, 1500, 1)
    counts = rng.integers(1, 9, (1500, 5)) * (rng.random((1500, 5)) < shares)
    counts[:, 0] = counts[:, 0] > 0
    weights = rng.integers(1, 200, (700, 5)) * RESOLUTION + [20_000, 0, 0, 0, 0]
    top_k = TopKSearch(
        np.arange(5),
        RaggedArray.of_lengths(np.tile(np.arange(5), 700), np.full(700, 5)),
        weights.ravel(),
        k=4,
    )
    for ids in np.split(rng.permutation(1500), 3):
        rows, terms = np.nonzero(counts[ids])
        top_k.visit(
            Shard(
                build_inverted_shard(
                    ids,
                    RaggedArray.of_rows(terms, rows, len(ids)),
                    counts[ids][rows, terms],
                ),
                bm25,
            )
        )
    scores = weights @ np.where(counts, bm25.impacts(counts, 1), 0).T
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    assert (top_k.doc_ids == expected).all()
    assert (top_k.scores == np.take_along_axis(scores, expected, axis=1)).all()


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_empty_corpus_or_queries_return_no_hits(spark, tmp_path, rows, asked):
    index = build_index(documents(spark, rows), str(tmp_path))
    assert search(index, documents(spark, asked, schema=QUERY_SCHEMA)).collect() == []


def test_similar_documents_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = brute_force_search(
        rows, [row for row in rows if row.doc_id % 20 == 0], 10
    )
    assert (
        sorted(map(tuple, queries.similar_documents(spark, sample_dir).collect()))
        == expected
    )
