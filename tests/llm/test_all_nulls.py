"""Tests for inputs whose content columns are entirely null."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, labels
from yieldmill.llm.html_extraction import extract_main_text
from yieldmill.llm.jaccard_join import jaccard_join
from yieldmill.llm.line_dedup import dedup_lines
from yieldmill.llm.mixing import mix_sources
from yieldmill.llm.neighbours import nearest_neighbours
from yieldmill.llm.packing import pack_sequences
from yieldmill.llm.quality import fit_quality
from yieldmill.llm.scoring import score_documents
from yieldmill.llm.tables import resolve_tokenizer_file
from yieldmill.llm.token_store import read_tokens, write_tokens
from yieldmill.llm.toxicity import fit_toxicity


@pytest.fixture
def docs(spark):
    return documents(
        spark,
        [(1, None, None), (2, None, None)],
        1,
        "doc_id long, text string, source string",
    )


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_null_texts_are_not_duplicates(docs):
    assert rows(jaccard_join(docs), "*") == [(1, 0, 1), (2, 0, 2)]
    assert rows(dedup_lines(docs), "doc_id", "text", "n_removed_lines") == [
        (1, None, 0),
        (2, None, 0),
    ]


def test_null_texts_encode_to_eos_token_only(spark, docs, tmp_path):
    write_tokens(docs, str(tmp_path), resolve_tokenizer_file(), 1)
    assert rows(read_tokens(spark, str(tmp_path)), "*") == [
        (1, 0, 1, b"\1\0\0\0"),
        (2, 1, 1, b"\1\0\0\0"),
    ]
    assert rows(pack_sequences(docs, resolve_tokenizer_file(), 2), "n_tokens") == [(2,)]


def test_mixing_all_null_texts_returns_no_rows(docs):
    assert mix_sources(docs).collect() == []


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_null_texts_get_equal_scores(spark, docs, fit):
    (first,), (second,) = rows(
        score_documents(docs, fit(docs, labels(spark, [(1, 0), (2, 1)]))), "score"
    )
    assert 0 <= first == pytest.approx(second) and first <= 1


def test_null_html_yields_empty_text_and_null_embeddings_have_no_neighbours(spark):
    pages = documents(spark, [(None, None)], schema="url string, html string")
    assert rows(extract_main_text(pages), "text") == [("",)]
    vectors = documents(
        spark, [(0, None), (1, None)], schema="vec_id long, embedding array<float>"
    )
    assert nearest_neighbours(vectors, lit(True)).collect() == []
