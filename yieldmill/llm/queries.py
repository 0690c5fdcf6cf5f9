"""Predefined queries, each applying one corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, inline, length, lit, lower, sha2

from yieldmill.llm.byte_pairs import BytePairCodec
from yieldmill.llm.html_extraction import extract_main_text
from yieldmill.llm.jaccard_join import jaccard_join
from yieldmill.llm.line_dedup import dedup_lines
from yieldmill.llm.mixing import mix_sources
from yieldmill.llm.neighbours import nearest_neighbours
from yieldmill.llm.packing import pack_sequences
from yieldmill.llm.quality import fit_quality
from yieldmill.llm.scoring import Model, is_held_out, score_documents
from yieldmill.llm.search import build_index, search
from yieldmill.llm.spelling import (
    count_words,
    group_spellings,
    extract_word_occurrences,
)
from yieldmill.llm.tables import (
    BYTE_VOCABULARY,
    read_table,
    resolve_tokenizer_file,
    read_training_labels,
)
from yieldmill.llm.token_store import read_tokens, write_tokens
from yieldmill.llm.toxicity import fit_toxicity
from yieldmill.llm.vector_codes import compress, fit_codebooks
from yieldmill.session import new_scratch_path, materialize_as_table


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity."""
    return nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 50 == 0, k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, classifying scores of 0.3 or more as positive."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(
        docs, fit_quality(docs, read_training_labels(spark, data_dir, "quality")), 0.3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, classifying scores of 0.5 or more as positive."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic")), 0.5
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store_path = new_scratch_path(spark)
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_file(tokenizer_dir),
        end_id=1,
    )
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten BM25 matches in the corpus for every twentieth document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.where("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs, new_scratch_path(spark)), queries, k=10)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch in which each source's share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or to within one character, from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents")).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece with its position and checksum."""
    sequences = pack_sequences(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_file(tokenizer_dir),
        end_id=2,
    )
    pieces = sequences.select("sequence_id", inline("pieces")).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to the more frequent spelling it is a variant of."""
    return group_spellings(
        count_words(
            extract_word_occurrences(
                read_table(spark, data_dir, "documents"), min_length=6
            )
        )
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_file(tokenizer_dir, BYTE_VOCABULARY))
    decoded = codec.round_trip(read_table(spark, data_dir, "documents"))
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code, reporting its squared error and the total error for its label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors)
    codes = materialize_as_table(compress(vectors, codebooks))
    label_errors = codes.groupBy(col("label").alias("group")).agg(
        F.sum("error").alias("label_error")
    )
    return codes.join(label_errors, col("label").eqNullSafe(col("group"))).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _predict_labels(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
