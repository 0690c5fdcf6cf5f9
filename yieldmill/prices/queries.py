"""Price query entry points. Each takes a SparkSession and a data directory, which it treats as read-only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldmill.prices import market, quality, series
from yieldmill.schemas import BALANCE_SHEET, COMPANY_INFO, QUOTE_FILES, STOCK_PRICES
from yieldmill.sources.tables import scan_table, scan_tables
from yieldmill.warehouse import scratch_warehouse


def price_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history compacted to one quote per stock and date."""
    return quality.store_compact_prices(
        scratch_warehouse(spark).inherit(data_dir, STOCK_PRICES)
    ).read()


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stock's quotes that are duplicated, conflicting, missing a close or invalid."""
    return quality.audit_price_quality(scan_table(spark, data_dir, STOCK_PRICES))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trading days on which a stock had no closing price."""
    return quality.trading_gaps(scan_table(spark, data_dir, STOCK_PRICES))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequentially numbered trading days, with the non-trading days between them."""
    return market.trading_calendar(scan_table(spark, data_dir, STOCK_PRICES))


def price_matrix(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return daily highs as one array per stock or, given `codes`, pivoted to a row per date and a column per code."""
    prices_df = scan_table(spark, data_dir, STOCK_PRICES)
    return (
        series.price_arrays(prices_df)
        if codes is None
        else series.pivot_prices(prices_df, codes)
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one OHLC bar per stock and month."""
    return series.monthly_bars(scan_table(spark, data_dir, STOCK_PRICES))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with their moving averages, rolling volatility and 52-week high."""
    return series.rolling_stats(scan_table(spark, data_dir, STOCK_PRICES))


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with their 12-day and 26-day exponential moving averages."""
    return series.exponential_averages(scan_table(spark, data_dir, STOCK_PRICES))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's maximum drawdown with its peak, trough and recovery dates."""
    return series.max_drawdown(scan_table(spark, data_dir, STOCK_PRICES))


def daily_price_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price-to-book ratio, using point-in-time book value per share."""
    return series.price_to_book(
        *scan_tables(spark, data_dir, STOCK_PRICES, BALANCE_SHEET)
    )


def turnover_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stocks by turnover for each day."""
    return market.turnover_leaders(scan_table(spark, data_dir, STOCK_PRICES))


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily equal-weighted index for each industry."""
    return market.industry_index(
        *scan_tables(spark, data_dir, STOCK_PRICES, COMPANY_INFO)
    )


def stock_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's beta and correlation against the equal-weighted market return."""
    return market.stock_beta(scan_table(spark, data_dir, STOCK_PRICES))


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate turnover quantiles for each month."""
    return market.turnover_quantiles(scan_table(spark, data_dir, STOCK_PRICES))


def approx_traded_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded stocks per month, per year and overall from stored monthly sketches."""
    sketch_table = market.store_traded_stock_sketches(
        scratch_warehouse(spark), scan_table(spark, data_dir, STOCK_PRICES)
    )
    return market.traded_stock_counts(sketch_table.read())
