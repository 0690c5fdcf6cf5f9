"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on the same non-null keys, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle. An
    aggregate is already partitioned by its keys and would skip that shuffle, so a struct join key is used to force it.
    """
    df, summary_df = (
        side.withColumn("_key", struct(*keys)) for side in (df, summary_df)
    )
    return df.join(summary_df.drop(*keys), "_key", how).drop("_key")
