"""Predefined cross-domain pipelines. Each takes a Spark session and a data directory, which it never modifies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from yieldmill.operators.merge import stack
from yieldmill.periods import DEFAULT_RUN_DATE, FIRST_PERIOD, Period
from yieldmill.plans.catch_up import catch_up
from yieldmill.plans.evening import evening_run
from yieldmill.plans.refresh import (
    CUMULATIVE_TABLES,
    REFRESHED_TABLES,
    resolve_dependencies,
    refresh,
)
from yieldmill.schemas import (
    BALANCE_SHEET,
    CASHFLOW_RATIO,
    CASHFLOW_STATEMENT,
    COMPANY_INDUSTRY,
    COMPANY_PERIOD,
    CONSISTENT_YIELD,
    DEBT_RATIOS,
    DIVIDEND_ANNOUNCEMENTS,
    DIVIDEND_HISTORY,
    DIVIDEND_PAGES,
    ERROR_LOG,
    FILL_DIVIDEND,
    INCOME_RATIOS,
    QUOTE_FILES,
    STATEMENT_PAGES,
    STOCK_PRICES,
    TableSpec,
)
from yieldmill.session import cached
from yieldmill.sinks.error_log import build_error_entries, log_errors
from yieldmill.sources.dividends import parse_announcement_tables
from yieldmill.sources.statements import CASHFLOW_SPEC, parse_and_validate_tables
from yieldmill.sources.tables import scan_table, scan_tables
from yieldmill.warehouse import scratch_warehouse


def full_refresh_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the complete daily refresh and return each table's row count."""
    warehouse = scratch_warehouse(spark).inherit(data_dir, *CUMULATIVE_TABLES)
    refresh(warehouse, data_dir, run_date)
    return warehouse.row_counts(REFRESHED_TABLES)


def second_day_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Refresh for the previous day and the run date, and return each table's row count and control total per run.

    The second run is incremental: it reuses the first run's tables and loads only the documents fetched since.
    """
    warehouse = scratch_warehouse(spark).inherit(data_dir, *CUMULATIVE_TABLES)
    return catch_up(
        warehouse, data_dir, [run_date - timedelta(days=1), run_date]
    ).read()


def dimension_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reload both dimensions from the landed documents and return companies with their industry names."""
    warehouse = scratch_warehouse(spark)
    refresh(
        warehouse, data_dir, run_date, only=resolve_dependencies("company_industry")
    )
    return warehouse[COMPANY_INDUSTRY].read()


def statements_to_ratios(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load balance sheet and cash-flow pages, and return debt, current and cash-flow ratios per company and period."""
    warehouse = scratch_warehouse(spark).inherit(
        data_dir, BALANCE_SHEET, CASHFLOW_STATEMENT
    )
    jobs = resolve_dependencies(
        "debt_ratios_backfill", "debt_ratios_latest", "cashflow_ratio"
    )
    refresh(warehouse, data_dir, run_date, only=jobs)
    period_range = FIRST_PERIOD, Period.last_finished(run_date)
    cashflow_ratios = (
        warehouse[CASHFLOW_RATIO]
        .read_periods(*period_range)
        .select(*COMPANY_PERIOD, "cashflow_ratio")
    )
    return (
        warehouse[DEBT_RATIOS]
        .read_periods(*period_range)
        .join(cashflow_ratios, list(COMPANY_PERIOD), "full")
    )


def income_pages_to_ratios(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rebuild income statements from their pages and return profit margins, or no rows if the load was rejected."""
    warehouse = scratch_warehouse(spark)
    refresh(warehouse, data_dir, run_date, only=resolve_dependencies("income_ratios"))
    return warehouse[INCOME_RATIOS].read()


def dividend_pages_to_payers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the CSV export, history and yields from landed crawls only, and return the five-year dividend payers."""
    warehouse = scratch_warehouse(spark)
    refresh(
        warehouse, data_dir, run_date, only=resolve_dependencies("consistent_yield")
    )
    return warehouse[CONSISTENT_YIELD].read()


def evening_recovery_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the day's quotes and return dividend recovery, flagging the ex-dividend gaps those quotes filled."""
    warehouse = scratch_warehouse(spark).inherit(
        data_dir, STOCK_PRICES, DIVIDEND_HISTORY
    )
    return evening_run(
        warehouse, scan_table(spark, data_dir, QUOTE_FILES), run_date.isoformat()
    )
