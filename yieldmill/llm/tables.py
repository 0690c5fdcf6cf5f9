"""Read corpus tables from a data directory and locate the tokenizer files used by the built-in jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yieldmill.llm.scoring import is_held_out

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the `quality` or `toxic` column as `label`, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", col(kind).alias("label"))
    )


def resolve_tokenizer_file(
    tokenizer_dir: str | None = None, name: str = WORD_VOCABULARY
) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
