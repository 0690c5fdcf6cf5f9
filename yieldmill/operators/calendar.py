"""Derive the trading calendar from quotes. A market date is any date on which at least one stock has a row.

Calendars have one row per day, so their size depends on the date range, not the number of stocks or quotes (a century
is 36,525 rows). They are the only DataFrames in this library that are always safe to broadcast. For the same reason,
a stock's time series fits in a single task once it has been reduced to one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    sequence,
    sort_array,
    struct,
)


def build_market_days(prices: DataFrame) -> DataFrame:
    """Return each distinct `record_date` with its 1-based `day_index`, adjacent market dates and `n_market_days`."""
    dates = (
        prices.select("record_date")
        .distinct()
        .agg(sort_array(collect_list("record_date")).alias("dates"))
    )
    return dates.selectExpr("""inline(transform(dates, (day, at) -> struct(
            day AS record_date,
            at + 1 AS day_index,
            get(dates, at - 1) AS previous_market_date,
            get(dates, at + 1) AS next_market_date,
            size(dates) AS n_market_days)))""")


def build_calendar_days(market_days: DataFrame) -> DataFrame:
    """Fill the gaps in the output of `build_market_days` with non-trading days, forward-filling `day_index`."""
    date_range = sequence(
        "record_date", coalesce(date_sub("next_market_date", 1), "record_date")
    )
    filled_df = market_days.withColumn("calendar_date", explode(date_range))
    return filled_df.withColumn(
        "is_market_date", col("calendar_date") == col("record_date")
    ).drop("record_date")


def with_calendar_day(
    df: DataFrame, market_days: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add the calendar attributes of `date_col` as a struct, which is null outside the range of market dates."""
    calendar_struct = struct("day_index", "is_market_date", "n_market_days").alias(
        output_col
    )
    lookup_df = build_calendar_days(market_days).select(
        col("calendar_date").alias(date_col), calendar_struct
    )
    return df.join(broadcast(lookup_df), date_col, "left")


def last_market_date(prices: DataFrame) -> Column:
    """Return the latest date across all stocks as a scalar subquery."""
    return prices.select(F.max("record_date")).scalar()
