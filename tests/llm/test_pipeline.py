import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, create_df, random_words
from yieldmill.session import materialize_as_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, path, rows, toxic_ids):
    documents(spark, rows, schema=SCHEMA).write.parquet(f"{path}/documents.parquet")
    label_rows = [(row[0], 1, int(row[0] in toxic_ids)) for row in rows[:300]]
    create_df(spark, label_rows, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, tmp_path, token_ids):
    rng = random.Random(0)
    texts = {doc_id: random_words(rng, 120) for doc_id in range(400)}
    # The insults are synthetic placeholders.
    toxic_ids = set(range(5, 400, 10))
    texts |= {doc_id: f"{texts[doc_id]} zork quib" for doc_id in toxic_ids}
    texts |= {0: f"{texts[0]}\nSubscribe today", 1: f"Subscribe today!\n{texts[1]}"}
    texts |= {
        400: texts[2],
        401: f"{texts[3]} and two more",
        402: None,
        403: "",
        404: random_words(rng, 9000),
        None: "no id",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "a", "a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    input_dir = write_data_dir(spark, tmp_path, rows, toxic_ids)

    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_as_table(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, line_deduped, doc_deduped = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[1:4]
    )
    assert non_toxic == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    assert line_deduped == {
        doc_id: text for doc_id, text in non_toxic.items() if doc_id != 400
    } | {1: texts[1][17:]}
    assert line_deduped.keys() - doc_deduped.keys() == {401}

    copy_counts = Counter(row.doc_id for row in stage_dfs[4].collect())
    assert (
        copy_counts.keys() < doc_deduped.keys()
        and copy_counts.total() == pytest.approx(len(doc_deduped), rel=0.2)
    )
    expected = {
        doc_id: n * (len(token_ids(doc_deduped[doc_id])) + 1)
        for doc_id, n in copy_counts.items()
    }
    assert dict(stage_dfs[5].groupBy("doc_id").sum("length").collect()) == expected


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], set())).collect()
        == []
    )


def test_end_to_end_run_preserves_duplicate_rows(spark, tmp_path, token_ids):
    rng = random.Random(1)
    rows = [(doc_id, random_words(rng, 50), None, "a", None) for doc_id in range(60)]
    pieces_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, rows * 3, set())
    )
    copy_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.mix(
            spark, create_df(spark, rows, SCHEMA), ""
        ).collect()
    )
    expected = {
        doc_id: 3 * n * (len(token_ids(rows[doc_id][1])) + 1)
        for doc_id, n in copy_counts.items()
    }
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected
