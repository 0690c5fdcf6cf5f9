"""Deduplication and merge strategies that compute a table's new contents from its existing and incoming rows.

Rows are reduced per key on the map side, so a key that was fetched many times costs no more to shuffle than any
other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
)

from yieldmill.operators.filters import in_periods
from yieldmill.operators.joins import join_summary
from yieldmill.periods import Period


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. New columns are appended, and missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row by `order_by` for each key, or for the whole DataFrame if `keys` is empty."""
    sort_exprs = [desc(name) for name in order_by]
    if not keys:
        return df.orderBy(*sort_exprs).limit(1)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the earliest rows by `order_by` for each key, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", rank).where("_place = 1").drop("_place")


def get_latest_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ID of the latest row for each key, where the last `order_by` column is a unique ID.

    Unlike `newest`, this sorts and shuffles only the `keys` and `order_by` columns.
    """
    return newest(df.select(*keys, *order_by), keys, order_by).select(order_by[-1])


def get_latest_snapshots(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest rows by `order_by` for each key, including ties.

    Rows whose first `order_by` column is null are kept only if the key has no non-null value in that column.
    """
    version = struct(*order_by)
    latest_versions = (
        df.where(isnotnull(order_by[0]))
        .groupBy(*keys)
        .agg(F.max(version).alias("_latest"))
    )
    joined_df = join_summary(df, latest_versions, keys, "left")
    return joined_df.where(isnull("_latest") | (version == col("_latest"))).drop(
        "_latest"
    )


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    preserve: Sequence[str] = (),
    preserve_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert by key, keeping the latest row by `order_by`, including its nulls. Incoming rows take precedence on ties.

    The `preserve` columns instead keep their values from the earliest row by `preserve_by`, with ties resolved in
    favour of the existing row, then the smallest values.
    """
    update_cols = [
        name for name in existing_df.columns if name not in (*keys, *preserve)
    ]
    versions = existing_df.withColumn("_incoming", lit(False)).unionByName(
        incoming_df.withColumn("_incoming", lit(True))
    )
    merged_df = versions.groupBy(*keys).agg(
        max_by(struct(*update_cols), struct(*order_by, "_incoming")).alias("last"),
        min_by(struct(*preserve), struct(*preserve_by, "_incoming", *preserve)).alias(
            "first"
        ),
    )
    return merged_df.select(*keys, "last.*", "first.*").select(*existing_df.columns)


def replace_periods(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    first: Period | None,
    last: Period | None,
) -> DataFrame:
    """Overwrite a range of periods with the incoming rows. Periods in the range with no incoming rows end up empty."""
    return existing_df.where(~in_periods(first, last)).unionByName(incoming_df)


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`, without deduplicating them."""
    return incoming_df.join(
        existing_df.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*incoming_df.columns)


def append_new(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the incoming rows that have a new key, leaving existing rows unchanged."""
    return existing_df.unionByName(filter_new_rows(incoming_df, existing_df, keys))
