"""Entry points for the streaming jobs. Each replays tables from a data directory and returns the output table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from yieldmill.dividends.yields import store_dividend_yield
from yieldmill.schemas import (
    BALANCE_SHEET,
    CASHFLOW_RATIO,
    CASHFLOW_STATEMENT,
    DIVIDEND_ANNOUNCEMENTS,
    DIVIDEND_HISTORY,
    DIVIDEND_PAGES,
    DIVIDEND_RECOVERY,
    MARKET_BREADTH,
    QUOTE_FILES,
    STATEMENT_PAGES,
    STOCK_PRICES,
    TableSpec,
)
from yieldmill.sources.tables import scan_table
from yieldmill.streaming import figures, loads
from yieldmill.streaming.landing import Feed
from yieldmill.streaming.replay import in_any_order, in_fetch_order, replay
from yieldmill.warehouse import scratch_warehouse

_KEYS_PER_STATE_PARTITION = 250_000


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote files and return the updated price history."""
    feed = _create_stream_context(spark, data_dir, STOCK_PRICES)
    replay(feed, loads.daily_prices, data_dir, [QUOTE_FILES], in_fetch_order)
    return feed.warehouse[STOCK_PRICES].read()


def stream_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the statement pages and return the updated balance sheets."""
    feed = _create_stream_context(spark, data_dir, BALANCE_SHEET)
    replay(feed, loads.balance_sheets, data_dir, [STATEMENT_PAGES], in_any_order)
    return feed.warehouse[BALANCE_SHEET].read()


def stream_cashflow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the statement pages and return the updated cash-flow statements."""
    feed = _create_stream_context(spark, data_dir, CASHFLOW_STATEMENT)
    replay(feed, loads.cashflow_statements, data_dir, [STATEMENT_PAGES], in_any_order)
    return feed.warehouse[CASHFLOW_STATEMENT].read()


def stream_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dividend pages and return the ex-dividend announcements, with new ones deduplicated and appended."""
    feed = _create_stream_context(spark, data_dir, DIVIDEND_ANNOUNCEMENTS)
    replay(feed, loads.announcements, data_dir, [DIVIDEND_PAGES], in_fetch_order)
    return feed.warehouse[DIVIDEND_ANNOUNCEMENTS].read()


def stream_dividend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dividend pages and return the history, with each crawled stock's rows replaced by its latest crawl."""
    feed = _create_stream_context(spark, data_dir, DIVIDEND_HISTORY)
    replay(feed, loads.dividend_history, data_dir, [DIVIDEND_PAGES], in_any_order)
    return feed.warehouse[DIVIDEND_HISTORY].read()


def stream_cashflow_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay cash-flow statements and balance sheets as separate streams and return the cash-flow ratios."""
    # The state store has one entry per statement, and its partition count is fixed when the stream first starts.
    n_partitions = (
        scan_table(spark, data_dir, CASHFLOW_STATEMENT).count()
        // _KEYS_PER_STATE_PARTITION
    )
    feed = replace(
        _create_stream_context(spark, data_dir),
        state_partitions=max(n_partitions, spark.sparkContext.defaultParallelism),
    )
    replay(
        feed,
        figures.cashflow_ratio,
        data_dir,
        [CASHFLOW_STATEMENT, BALANCE_SHEET],
        in_any_order,
    )
    return feed.warehouse[CASHFLOW_RATIO].read()


def stream_fill_dividend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all quotes and return whether and when the price recovered after each distinct dividend."""
    feed = _create_stream_context(spark, data_dir, DIVIDEND_HISTORY)
    store_dividend_yield(feed.warehouse)
    replay(
        feed, figures.dividend_recovery, data_dir, [figures.QUOTED_HIGHS], in_any_order
    )
    return feed.warehouse[DIVIDEND_RECOVERY].read()


def stream_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all quotes and return the daily advance/decline counts and turnover."""
    feed = _create_stream_context(spark, data_dir)
    replay(feed, figures.market_breadth, data_dir, [figures.QUOTED_MOVES], in_any_order)
    return feed.warehouse[MARKET_BREADTH].read()


def _create_stream_context(
    spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Feed:
    warehouse = scratch_warehouse(spark).inherit(data_dir, *seed_tables)
    return Feed(warehouse, f"{warehouse.path}/landing")
