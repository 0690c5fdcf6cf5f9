"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from yieldmill.session import materialize_as_table

# Maximum number of 64-bit words (one per row) in a Bloom filter, which keeps it small enough to broadcast.
_BLOOM_FILTER_WORDS = 1 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def binary_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one `label` per `doc_id`. Labels other than 0 and 1 are dropped, and conflicts resolve to 1."""
    typed_df = labels.select(col("doc_id").cast("long"), col("label").try_cast("int"))
    return (
        typed_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose integer `key` may be in `keys_df` and definite non-matches.

    The Bloom filter has a bounded size. A downstream join only needs to shuffle the candidate rows. The more keys
    there are in `keys_df`, the more rows pass the filter, until the cost matches that of an unfiltered join.
    """
    word_col = unique_column_name(df, "sieve_word")
    bits_col = unique_column_name(df, "sieve_bits")
    key_hash = xxhash64(col(key).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    mask = _bit_mask(pmod(key_hash, lit(64)))
    bloom_filter_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined_df = df.join(broadcast(bloom_filter_df), word_index == col(word_col), "left")
    might_contain = coalesce(col(bits_col), lit(0)).bitwiseAND(mask) != 0
    return joined_df.where(might_contain).drop(word_col, bits_col), joined_df.where(
        ~might_contain
    ).drop(word_col, bits_col)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`."""
    ids = materialize_as_table(ids.select("doc_id"))
    candidates_df, unmatched_df = split_by_bloom_filter(docs, ids)
    return unmatched_df.unionByName(candidates_df.join(ids, "doc_id", "left_anti"))


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
