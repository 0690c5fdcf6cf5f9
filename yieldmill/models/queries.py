"""Query entry points for the models. Each takes a Spark session and a data directory, which it never modifies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmill.dividends.yields import dividend_yield
from yieldmill.models import (
    anomalies,
    comovement,
    factors,
    fill_probability,
    peers,
    revenue,
    signals,
)
from yieldmill.periods import DEFAULT_RUN_DATE, Period, backfill_cutoff
from yieldmill.schemas import (
    BALANCE_SHEET,
    CASHFLOW_STATEMENT,
    COMPANY_INFO,
    DIVIDEND_HISTORY,
    INCOME_STATEMENT,
    STOCK_PRICES,
)
from yieldmill.sources.tables import scan_table, scan_tables
from yieldmill.warehouse import scratch_warehouse


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stocks within each industry that move together and so offer no diversification."""
    return comovement.comovement_groups(
        *scan_tables(spark, data_dir, STOCK_PRICES, COMPANY_INFO)
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of return variation explained by the top three common factors."""
    return factors.extract_factors(
        scratch_warehouse(spark), scan_table(spark, data_dir, STOCK_PRICES)
    )


def ratio_return_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rank correlations of debt, liquidity, cash coverage and dividend yield with next-month returns."""
    history, *tables = scan_tables(
        spark,
        data_dir,
        DIVIDEND_HISTORY,
        STOCK_PRICES,
        BALANCE_SHEET,
        CASHFLOW_STATEMENT,
    )
    return signals.compute_signal_correlations(
        signals.compute_monthly_signals(dividend_yield(history), *tables)
    )


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five nearest peers by balance sheet structure."""
    return peers.similar_companies(scan_table(spark, data_dir, BALANCE_SHEET))


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's balance sheet profile, assigned to one of five clusters."""
    return peers.cluster_companies(
        scratch_warehouse(spark), scan_table(spark, data_dir, BALANCE_SHEET)
    )


def fill_probability_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the fast-fill probability and actual outcome for ex-dates since the start of the last finished quarter."""
    history, prices = scan_tables(spark, data_dir, DIVIDEND_HISTORY, STOCK_PRICES)
    cutoff = Period.last_finished(run_date).first_day
    return fill_probability.score_later_dividends(
        scratch_warehouse(spark), dividend_yield(history), prices, cutoff
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return forecast and actual revenue for a held-out quarter, the latest that companies have had time to file."""
    income = scan_table(spark, data_dir, INCOME_STATEMENT)
    return revenue.forecast_quarter(
        scratch_warehouse(spark), income, backfill_cutoff(run_date)
    )


def statement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement anomaly score, its main driver and a review flag for each company and period."""
    tables = scan_tables(
        spark,
        data_dir,
        BALANCE_SHEET,
        CASHFLOW_STATEMENT,
        INCOME_STATEMENT,
        COMPANY_INFO,
    )
    return anomalies.score_statements(scratch_warehouse(spark), *tables)
