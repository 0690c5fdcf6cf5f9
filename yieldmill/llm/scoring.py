"""Apply a text classifier to documents. A model is a callable that maps a batch of texts to probabilities."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, crc32

from yieldmill.llm.words import chunk_texts

Model = Callable[[pa.Array], np.ndarray]

_BATCH_ROWS = 4096


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Add a `score` column that depends only on each row's full, untruncated text.

    Other columns pass through unchanged, and empty input produces an empty result.
    """
    return docs.withColumn("score", _score_column(model))


def filter_below_threshold(
    docs: DataFrame, model: Model, threshold: float
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return docs.where(_score_column(model) < threshold)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of ids whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _score_column(model: Model) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts([pa.record_batch({"text": texts})], max_rows=_BATCH_ROWS)
        return pa.array(
            np.concatenate([np.empty(0), *(model(chunk["text"]) for chunk in chunks)])
        )

    return score(col("text").cast("string"))
