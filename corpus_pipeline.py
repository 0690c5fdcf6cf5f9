"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
returns the `documents` columns and passes through any extra columns, regardless of name. All stages process texts
without truncation and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, length

from yieldmill.llm.frames import unique_column_name
from yieldmill.llm.jaccard_join import drop_near_duplicates
from yieldmill.llm.line_dedup import dedup_lines
from yieldmill.llm.mixing import mix_sources
from yieldmill.llm.packing import pack_sequences
from yieldmill.llm.scoring import filter_below_threshold
from yieldmill.llm.tables import (
    read_table,
    resolve_tokenizer_file,
    read_training_labels,
)
from yieldmill.llm.toxicity import fit_toxicity
from yieldmill.session import materialize_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a probability threshold of 0.5.

    Null and empty texts are scored like a text with no in-vocabulary terms. Duplicate rows are kept or dropped together.
    """
    return filter_below_threshold(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")), 0.5
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents that become blank as a result.

    Texts that were already null or blank are kept. Duplicate rows count as one document, so they are not deduplicated
    against each other.
    """
    removed_col = unique_column_name(docs, "removed")
    deduped_df = dedup_lines(docs, count_column=removed_col).where(
        (col(removed_col) == 0) | col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long")).drop(
        removed_col
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Rows with a null ID or no words are always kept, as are exact duplicates of a retained row. Similarity is computed
    on the text left after line deduplication, so shared lines removed by that stage do not count.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Oversampled documents keep their original ID.

    A null source is treated as its own source, and null and empty texts are sampled normally. Duplicate rows get the
    same sampling outcome.
    """
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return their segments, with token IDs, in read order.

    Each row is treated as a separate document, including duplicates. A null or empty text yields only the EOS token.
    """
    return pack_sequences(docs, resolve_tokenizer_file(), end_id=2).select(
        "sequence_id", inline("pieces")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
