"""Built-in dividend queries. Each takes a SparkSession and a data directory, which it treats as read-only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmill.dividends import (
    announcements,
    history,
    portfolios,
    recovery,
    returns,
    studies,
    yields,
)
from yieldmill.periods import DEFAULT_RUN_DATE
from yieldmill.schemas import (
    BALANCE_SHEET,
    CASHFLOW_STATEMENT,
    COMPANY_INFO,
    DIRECTORY_PAGES,
    DIVIDEND_ANNOUNCEMENTS,
    DIVIDEND_HISTORY,
    DIVIDEND_PAGES,
    INCOME_STATEMENT,
    STOCK_PRICES,
    TableSpec,
)
from yieldmill.sources.tables import scan_table, scan_tables
from yieldmill.warehouse import scratch_warehouse


def announcements_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ex-dividend announcements from the landed pages and return the full table."""
    warehouse = scratch_warehouse(spark).inherit(data_dir, DIVIDEND_ANNOUNCEMENTS)
    return announcements.load_announcements(
        warehouse, scan_table(spark, data_dir, DIVIDEND_PAGES)
    ).read()


def announcements_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored announcements into distinct events with typed dates and amounts, quarantining invalid rows."""
    warehouse = scratch_warehouse(spark).inherit(data_dir, DIVIDEND_ANNOUNCEMENTS)
    announcements.quarantine_announcements(warehouse)
    return announcements.parse_announcements(warehouse[DIVIDEND_ANNOUNCEMENTS].read())


def announcement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exchange announcements with the crawled history, flagging matches, mismatches and missing records."""
    dividend_yields, raw_announcements = _read_yields_and_tables(
        spark, data_dir, DIVIDEND_ANNOUNCEMENTS
    )
    return announcements.reconcile(
        announcements.parse_announcements(raw_announcements), dividend_yields
    )


def notices_to_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield of every cash dividend in the crawled history or the exchange announcements."""
    warehouse = scratch_warehouse(spark).inherit(data_dir, DIVIDEND_ANNOUNCEMENTS)
    dividend_yields, pages = _read_yields_and_tables(spark, data_dir, DIVIDEND_PAGES)
    return announcements.store_combined_yields(warehouse, pages, dividend_yields).read()


def dividend_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawled dividends of all listed shares to CSV and read them back."""
    pages = scan_tables(spark, data_dir, DIVIDEND_PAGES, DIRECTORY_PAGES)
    return (
        history.export_history(scratch_warehouse(spark), *pages)
        .read()
        .select(*DIVIDEND_HISTORY.columns)
    )


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cash dividend in the history and compute its yield."""
    return yields.store_dividend_yield(
        scratch_warehouse(spark).inherit(data_dir, DIVIDEND_HISTORY)
    ).read()


def consistent_yield(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute annual mean yields for stocks that paid a dividend in each of the last five years."""
    (dividend_yields,) = _read_yields_and_tables(spark, data_dir)
    return yields.store_consistent_yield(
        scratch_warehouse(spark), dividend_yields, run_date.year
    ).read()


def dividend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's streaks of consecutive dividend-paying years."""
    return yields.compute_dividend_streaks(*_read_yields_and_tables(spark, data_dir))


def fill_dividend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the daily high recovered to each pre-dividend close, and in how many trading days."""
    warehouse = scratch_warehouse(spark).inherit(data_dir, STOCK_PRICES)
    return recovery.store_fill_dividend(
        warehouse, *_read_yields_and_tables(spark, data_dir)
    ).read()


def dividend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dividend's recovery window and the prices observed within it."""
    return recovery.dividend_windows(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES)
    )


def open_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks whose current ex-dividend price gap is unfilled, with the remaining gap."""
    return recovery.open_dividends(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES)
    )


def dividend_close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawled pre-dividend closing prices that do not match the exchange's quotes."""
    return yields.find_close_mismatches(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES)
    )


def dividend_payout_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual payout ratios and flag whether earnings covered the dividend."""
    return yields.payout_ratios(
        *_read_yields_and_tables(spark, data_dir, INCOME_STATEMENT)
    )


def fill_rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's dividend gap fill rate and time to fill, by year and overall."""
    return studies.fill_rates(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES, COMPANY_INFO)
    )


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of dividend gaps still unfilled by number of trading days elapsed."""
    return studies.recovery_curve(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES)
    )


def fill_dividend_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of recovery metrics to the price basis (high or close) and the tolerance."""
    return studies.compute_fill_sensitivity(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES)
    )


def ex_date_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average returns from five trading days before the ex-date to twenty after it."""
    return studies.event_study(*_read_yields_and_tables(spark, data_dir, STOCK_PRICES))


def dividend_screen(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report yield, fill rate, debt, cash coverage and margin for stocks that paid in each of the last five years."""
    inputs = _read_yields_and_tables(
        spark,
        data_dir,
        STOCK_PRICES,
        BALANCE_SHEET,
        CASHFLOW_STATEMENT,
        INCOME_STATEMENT,
    )
    return studies.screen_consistent_payers(*inputs, last_year=run_date.year)


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month dividend yield for each closing price."""
    return returns.trailing_yield(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES)
    )


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each closing price for subsequent cash dividends."""
    return returns.adjusted_prices(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES)
    )


def dividend_reinvestment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the growth of one board lot of each stock with all dividends reinvested."""
    return returns.simulate_reinvestment(*_read_yields_and_tables(spark, data_dir))


def holding_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualized buy-and-hold return (IRR) over its full price history, including dividends."""
    return returns.holding_irr(*_read_yields_and_tables(spark, data_dir, STOCK_PRICES))


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's daily total return index (including cash dividends) and price index."""
    return portfolios.total_return_index(
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES, COMPANY_INFO)
    )


def yield_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yield-quintile portfolios of five-year dividend payers over the year after formation."""
    holdings_table = portfolios.store_holdings(
        scratch_warehouse(spark),
        *_read_yields_and_tables(spark, data_dir, STOCK_PRICES),
    )
    return portfolios.backtest(holdings_table.read())


def _read_yields_and_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Return the yields computed from the stored dividend history, followed by one DataFrame per spec."""
    dividend_yields = yields.dividend_yield(
        scan_table(spark, data_dir, DIVIDEND_HISTORY)
    )
    return [dividend_yields, *scan_tables(spark, data_dir, *specs)]
