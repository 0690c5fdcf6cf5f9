import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tests.llm.corpus import CONFLICTING_COLUMNS, documents
from yieldmill.llm import mixing, queries
from yieldmill.llm.mixing import mix_sources, repetition_rates
from yieldmill.llm.tables import read_table

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (doc_id, "x" * 10, "web" if doc_id < 9000 else "books") for doc_id in range(10_000)
]


def test_rates_follow_weights_or_temperature(spark):
    docs_df = documents(spark, ROWS, schema=SCHEMA)

    def collect_rates(**kwargs):
        return dict(
            repetition_rates(docs_df, **kwargs).select("source", "rate").collect()
        )

    assert collect_rates(
        weights={"web": 9, "books": 6, "absent": 5}, epochs=3
    ) == pytest.approx({"web": 2, "books": 12})
    assert collect_rates(temperature=2) == pytest.approx(
        {"web": 7500 / 9000, "books": 2.5}
    )


def test_copy_counts_are_poisson_and_source_proportions_match_weights(spark):
    mixed = mix_sources(
        documents(spark, ROWS, schema=SCHEMA), {"web": 0.6, "books": 0.4}, epochs=3
    ).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 18_000, "books": 12_000}, rel=0.03
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    histogram = Counter(copy_counts[doc_id] for doc_id in range(9000))
    for n in range(7):
        expected = 9000 * math.exp(-2) * 2**n / math.factorial(n)
        assert abs(histogram[n] - expected) < 4 * math.sqrt(expected)
    assert sum(row.source == "books" for row in mixed[:2000]) == pytest.approx(
        800, rel=0.1
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 30


def test_source_mixture_copy_counts_match_poisson_quantile_of_document_hash(
    spark, data_dir
):
    docs = (
        read_table(spark, data_dir, "documents")
        .withColumn("draw", xxhash64(lit(0), "doc_id", "text"))
        .collect()
    )
    source_bytes, expected = Counter(), Counter()
    for doc in docs:
        source_bytes[doc.source] += len((doc.text or "").encode())
    for doc in docs:
        rate = (
            source_bytes.total()
            / math.sqrt(source_bytes[doc.source])
            / sum(map(math.sqrt, source_bytes.values()))
        )
        count = 0
        remaining_prob = doc.draw % 2**64 / 2**64
        while (
            remaining_prob := remaining_prob
            - math.exp(-rate) * rate**count / math.factorial(count)
        ) >= 0:
            count += 1
        expected[doc[:-1]] += count
    assert (
        Counter(map(tuple, queries.source_mixture(spark, data_dir).collect()))
        == expected
    )


def test_output_order_depends_on_seed_not_partitioning(spark):
    def collect_doc_ids(n_partitions, seed):
        return (
            mix_sources(
                documents(spark, ROWS[8900:9100], n_partitions, SCHEMA), seed=seed
            )
            .select("doc_id")
            .collect()
        )

    assert collect_doc_ids(1, 0) == collect_doc_ids(5, 0) != collect_doc_ids(5, 1)


def test_handles_edge_case_rows_and_high_repetition_rate(spark):
    rows = [
        (1, "a", None),
        (2, None, None),
        (None, "", None),
        (3, "b", "twice"),
        (3, "b", "twice"),
    ]
    rows += [(4, "c" * 99_997, "unnamed"), (5, None, "no text")]
    mixed_df = mix_sources(
        documents(spark, rows, schema=SCHEMA),
        {None: 1, "twice": 1, "no text": 1},
        epochs=0.1,
    )
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    copy_counts = dict(mixed_df.groupBy("doc_id").count().collect())
    assert copy_counts == pytest.approx(dict.fromkeys([1, 2, None, 3], 5000), rel=0.08)
    assert copy_counts[3] % 2 == 0


def test_multi_stage_replication_preserves_rows_and_order(spark, monkeypatch):
    docs_df = documents(
        spark, [*ROWS[:600], (-1, "y", "tiny"), (-2, "z" * 100, "small")], schema=SCHEMA
    )
    weights = {"web": 1, "tiny": 1, "small": 1}
    multi_stage_rows = mix_sources(docs_df, weights).collect()
    assert Counter(row.source for row in multi_stage_rows)["tiny"] == pytest.approx(
        2000, rel=0.1
    )
    monkeypatch.setattr(mixing, "_FAN_OUT", math.inf)
    assert multi_stage_rows == mix_sources(docs_df, weights).collect()


def test_single_document_replication_is_balanced_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("only", 7, 1e5, 100_003)], "row string, draw long, rate double, n_copies long"
    )
    copies = (
        mixing._replicate_rows(counts_df, 1e5)
        .select("copy", spark_partition_id().alias("task"))
        .toArrow()
    )
    assert sorted(copies["copy"].to_pylist()) == list(range(100_003))
    mean_partition_size = 100_003 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(Counter(copies["task"].to_pylist()).values()) < 1.2 * mean_partition_size


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [], schema=SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        mix_sources(documents(spark, [], schema=SCHEMA), {"web": -1})
