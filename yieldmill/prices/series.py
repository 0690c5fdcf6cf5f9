"""Per-stock time series metrics, computed after deduplicating prices to one row per stock and day."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from yieldmill.functions.dates import market_date
from yieldmill.functions.numbers import positive_or_null, ratio
from yieldmill.operators.calendar import build_market_days
from yieldmill.operators.merge import stack
from yieldmill.operators.timeline import cumulative_window, build_timeline
from yieldmill.schemas import PERIOD, STOCK_DAY


def filter_valid_closes(prices_df: DataFrame) -> DataFrame:
    """Select positive closing prices as `close_price`, without deduplicating."""
    return prices_df.where("closing_price > 0").select(
        *STOCK_DAY, col("closing_price").alias("close_price")
    )


def daily_closes(prices_df: DataFrame) -> DataFrame:
    """Return the highest positive closing price per stock and day as `close_price`, omitting days without one."""
    return build_timeline(filter_valid_closes(prices_df))


def price_arrays(prices_df: DataFrame) -> DataFrame:
    """Return daily highs as one array per stock, with an element for every trading day."""
    calendar_df = build_market_days(prices_df).select(
        "record_date", "day_index", "n_market_days"
    )
    daily_df = build_timeline(prices_df.select(*STOCK_DAY, "highest_price")).join(
        broadcast(calendar_df), "record_date"
    )
    stocks_df = daily_df.groupBy("stock_code").agg(
        sort_array(collect_list(struct("day_index", "highest_price"))).alias("quotes"),
        count("highest_price").cast("int").alias("n_priced"),
        F.max("n_market_days").alias("n_market_days"),
        F.max("day_index").alias("last_day"),
    )
    # Pad each quote with a leading null for every trading day missed since the previous quote.
    padded_highs_sql = """concat(
        flatten(transform(quotes, (quote, at) -> array_append(
            array_repeat(double(NULL), quote.day_index - coalesce(get(quotes, at - 1).day_index, 0) - 1),
            quote.highest_price))),
        array_repeat(double(NULL), n_market_days - last_day))"""
    return stocks_df.select(
        "stock_code", expr(padded_highs_sql).alias("highs"), "n_priced"
    )


def pivot_prices(
    prices_df: DataFrame, codes: Sequence[str], value_column: str = "highest_price"
) -> DataFrame:
    """Pivot prices to one row per trading day and one column per stock in `codes`."""
    selected_code = when(col("stock_code").isin(list(codes)), col("stock_code"))
    return (
        prices_df.withColumn("chosen", selected_code)
        .groupBy("record_date")
        .pivot("chosen", list(codes))
        .agg(F.max(value_column))
    )


def monthly_bars(prices_df: DataFrame) -> DataFrame:
    """Aggregate OHLC prices, volume and turnover per stock and month. Non-positive values are treated as null."""
    daily_df = prices_df.groupBy(*STOCK_DAY).agg(
        F.max(positive_or_null(col("opening_price"))).alias("open"),
        F.max(positive_or_null(col("highest_price"))).alias("high"),
        F.min(positive_or_null(col("lowest_price"))).alias("low"),
        F.max(positive_or_null(col("closing_price"))).alias("close"),
        F.max(positive_or_null(col("transaction_volume"))).alias("volume"),
        F.max(positive_or_null(col("transaction_amount"))).alias("amount"),
    )
    return daily_df.groupBy(
        "stock_code", trunc("record_date", "month").alias("month_start")
    ).agg(
        min_by("open", when(isnotnull("open"), col("record_date"))).alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        max_by("close", when(isnotnull("close"), col("record_date"))).alias(
            "close_price"
        ),
        zeroifnull(F.sum("volume")).alias("volume"),
        zeroifnull(F.sum("amount")).alias("amount"),
        count("close").cast("int").alias("n_days"),
    )


def rolling_stats(prices_df: DataFrame) -> DataFrame:
    """Compute moving averages over 20 and 60 closes, volatility over 20 returns, and the trailing 365-day high.

    Moving averages and volatility are null until their window is full.
    """
    stock_window = Window.partitionBy("stock_code").orderBy("day")
    close = col("close_price")
    window_20 = stock_window.rowsBetween(-19, 0)
    stats_df = (
        daily_closes(prices_df)
        .withColumn("day", unix_date("record_date"))
        .withColumns(
            {
                "n": row_number().over(stock_window),
                "change": close / lag(close).over(stock_window) - 1,
            }
        )
        .withColumns(
            {
                "mean_20": when(col("n") >= 20, avg(close).over(window_20)),
                "volatility_20": when(
                    col("n") > 20, stddev_samp("change").over(window_20)
                ),
                "high_365": F.max(close).over(stock_window.rangeBetween(-364, 0)),
            }
        )
    )
    # Spark re-aggregates a sliding frame for every row, so derive the 60-row average from three 20-row averages.
    mean_60 = (
        col("mean_20")
        + lag("mean_20", 20).over(stock_window)
        + lag("mean_20", 40).over(stock_window)
    ) / 3
    return stats_df.select(
        *STOCK_DAY,
        close,
        "mean_20",
        mean_60.alias("mean_60"),
        "volatility_20",
        "high_365",
    )


def max_drawdown(prices_df: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown in percent, with its peak, trough and recovery dates."""
    close = col("close_price")
    record_date = col("record_date")
    peaks_df = daily_closes(prices_df).withColumn(
        "peak", F.max(close).over(cumulative_window())
    )
    # Each close at the running peak starts a new episode, so a drawdown recovers when the next episode starts.
    drawdowns_df = peaks_df.withColumns(
        {
            "peak_date": F.max(when(close == col("peak"), record_date)).over(
                cumulative_window()
            ),
            "fall": (1 - close / col("peak")) * 100,
        }
    )
    trough_sort_key = struct(
        "fall",
        (-unix_date(record_date)).alias("earliness"),
        record_date.alias("trough_date"),
    )
    episodes_df = drawdowns_df.groupBy("stock_code", "peak_date").agg(
        F.max(trough_sort_key).alias("depth")
    )
    recovery_date = lead("peak_date").over(
        Window.partitionBy("stock_code").orderBy("peak_date")
    )
    max_drawdown_df = (
        episodes_df.withColumn("recovery_date", recovery_date)
        .groupBy("stock_code")
        .agg(
            max_by(struct("depth.*", "peak_date", "recovery_date"), "depth").alias(
                "spell"
            )
        )
        .select("stock_code", "spell.*")
    )
    has_drawdown = col("fall") > 0
    date_columns = (
        when(has_drawdown, col(name)).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return max_drawdown_df.select(
        "stock_code", col("fall").alias("max_drawdown"), *date_columns
    )


def _exponential_average(series: Column, span: int) -> Column:
    """Compute the EMA of an array column. Spark has no recursive window, so NumPy iterates each batch day by day."""
    alpha = 2 / (span + 1)

    @arrow_udf("array<double>")
    def compute_ema(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy(zero_copy_only=False, writable=True)
        offsets = np.concatenate([[0], np.cumsum(batch.value_lengths().to_numpy())])
        indices, ends = offsets[:-1] + 1, offsets[1:]
        while (in_bounds := indices < ends).any():
            indices = indices[in_bounds]
            ends = ends[in_bounds]
            values[indices] = values[indices - 1] + alpha * (
                values[indices] - values[indices - 1]
            )
            indices += 1
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return compute_ema(series)


def exponential_averages(
    prices_df: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute an `ema_<span>` column per span over each stock's full history, seeded with its first close."""
    series_df = (
        daily_closes(prices_df)
        .groupBy("stock_code")
        .agg(
            sort_array(collect_list(struct("record_date", "close_price"))).alias("days")
        )
        .select("stock_code", "days.record_date", "days.close_price")
    )
    ema_columns = {
        f"ema_{span}": _exponential_average(col("close_price"), span) for span in spans
    }
    daily_records = arrays_zip("record_date", "close_price", *ema_columns)
    return series_df.withColumns(ema_columns).select(
        "stock_code", inline(daily_records)
    )


def price_to_book(prices_df: DataFrame, balance_sheet_df: DataFrame) -> DataFrame:
    """Compute daily price-to-book ratios, using the book value of the latest period stored before each day."""
    book_values_df = balance_sheet_df.select(
        "stock_code",
        market_date(col("created_at")).alias("record_date"),
        struct(*PERIOD, col("reference_net_value").alias("book_value")).alias("book"),
    )
    # Closes sort before same-day balance sheets, so a balance sheet only takes effect the next day.
    as_of_window = (
        Window.partitionBy("stock_code")
        .orderBy("record_date", isnotnull("book"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_df = stack(daily_closes(prices_df), book_values_df).withColumn(
        "book", F.max("book").over(as_of_window)
    )
    return (
        as_of_df.where("close_price IS NOT NULL")
        .select(*STOCK_DAY, "close_price", "book.*")
        .withColumn(
            "price_to_book",
            ratio(col("close_price"), positive_or_null(col("book_value"))),
        )
    )
