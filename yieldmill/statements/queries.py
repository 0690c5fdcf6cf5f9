"""Predefined financial statement queries. Each takes a Spark session and a data folder, which it never modifies."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.faults import LoadRejectedError
from yieldmill.periods import DEFAULT_RUN_DATE, FIRST_PERIOD, Period, backfill_cutoff
from yieldmill.schemas import (
    BALANCE_SHEET,
    BALANCE_SHEET_RAW,
    CASHFLOW_RAW,
    CASHFLOW_STATEMENT,
    COMPANY_INFO,
    DEBT_RATIOS,
    INCOME_STATEMENT,
    INDUSTRY,
    STATEMENT_PAGES,
    TableSpec,
)
from yieldmill.sources.statements import (
    BALANCE_SPEC,
    CASHFLOW_SPEC,
    KINDS,
    StatementSpec,
)
from yieldmill.sources.tables import scan_table, scan_tables
from yieldmill.statements import (
    audits,
    fundamentals,
    ratios,
    repair,
    stacked,
    status,
    typed,
)
from yieldmill.warehouse import scratch_warehouse

log = logging.getLogger(__name__)

_STATEMENTS = (BALANCE_SHEET, CASHFLOW_STATEMENT, INCOME_STATEMENT)


def balance_sheet_latest_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Merge in the pages of the last completed quarter and return all balance sheets."""
    period = Period.last_finished(run_date)
    return _run_typed_load(spark, data_dir, BALANCE_SPEC, period, period)


def balance_sheet_backfill(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Merge in the pages of every quarter up to the backfill cutoff and return all balance sheets."""
    return _run_typed_load(
        spark, data_dir, BALANCE_SPEC, FIRST_PERIOD, backfill_cutoff(run_date)
    )


def cashflow_statement_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Merge in the valid pages of every completed quarter and return all cash-flow statements."""
    return _run_typed_load(
        spark, data_dir, CASHFLOW_SPEC, FIRST_PERIOD, Period.last_finished(run_date)
    )


def income_statement_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rebuild the income statements from their pages; return no rows if the pages don't have the expected columns."""
    warehouse = scratch_warehouse(spark)
    pages = scan_table(spark, data_dir, STATEMENT_PAGES)
    try:
        stacked.load_income(warehouse, pages, FIRST_PERIOD, Period.in_season(run_date))
    except LoadRejectedError as error:
        log.error("The income statements were not loaded: %s", error)
    return warehouse[INCOME_STATEMENT].read()


def balance_sheet_raw_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Snapshot all balance-sheet pages and return the cells with their source headers."""
    return _run_snapshot_load(
        spark, data_dir, BALANCE_SPEC.kind, BALANCE_SHEET_RAW, run_date
    )


def cashflow_raw_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Snapshot all cash-flow pages, including those the typed load rejects, and return the cells."""
    return _run_snapshot_load(
        spark, data_dir, CASHFLOW_SPEC.kind, CASHFLOW_RAW, run_date
    )


def income_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, operating and net margin and earnings per share for every valid income statement."""
    return ratios.store_income_ratios(
        scratch_warehouse(spark).inherit(data_dir, INCOME_STATEMENT)
    ).read()


def debt_ratios_latest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recompute the debt and current ratios for the last completed quarter and return the stored rows."""
    period = Period.last_finished(run_date)
    warehouse = scratch_warehouse(spark).inherit(data_dir, BALANCE_SHEET)
    return ratios.store_debt_ratios(warehouse, period, period).read_periods(
        period, period
    )


def debt_ratios_backfill(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recompute the debt and current ratios up to the backfill cutoff and return the stored rows."""
    cutoff = backfill_cutoff(run_date)
    warehouse = scratch_warehouse(spark).inherit(data_dir, BALANCE_SHEET)
    return ratios.store_debt_ratios(warehouse, None, cutoff).read_periods(None, cutoff)


def cashflow_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operating cash flow as a percentage of current liabilities for every company and period."""
    warehouse = scratch_warehouse(spark).inherit(
        data_dir, CASHFLOW_STATEMENT, BALANCE_SHEET
    )
    return ratios.store_cashflow_ratio(warehouse).read()


def statement_period_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report whether a valid page has landed for each market, statement kind and completed quarter."""
    pages = scan_table(spark, data_dir, STATEMENT_PAGES)
    return status.compute_fetch_status(
        pages, FIRST_PERIOD, Period.last_finished(run_date)
    )


def statement_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods and column positions in which each statement page header has appeared."""
    return audits.detect_header_drift(scan_table(spark, data_dir, STATEMENT_PAGES))


def statement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in each statement table, latest first."""
    return audits.summarize_periods(
        {spec.name: scan_table(spark, data_dir, spec) for spec in _STATEMENTS}
    )


def filing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter due on each load date and the number of balance sheets loaded for earlier quarters."""
    return audits.build_filing_calendar(scan_table(spark, data_dir, BALANCE_SHEET))


def statement_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored statements whose totals don't reconcile with their components."""
    return audits.find_identity_violations(
        *scan_tables(spark, data_dir, BALANCE_SHEET, CASHFLOW_STATEMENT)
    )


def balance_sheet_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every balance sheet and its debt ratios, with missing amounts derived where possible."""
    return repair.store_repairs(
        scratch_warehouse(spark).inherit(data_dir, BALANCE_SHEET)
    ).read()


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters in which a company is missing any of its three statements."""
    return audits.find_coverage_gaps(
        dict(zip(KINDS, scan_tables(spark, data_dir, *_STATEMENTS), strict=True))
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that later fetches made to total assets, liabilities and equity."""
    return audits.find_restatements(
        *scan_tables(spark, data_dir, STATEMENT_PAGES, BALANCE_SHEET)
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and period with its industry, margins, and debt, liquidity and cash-flow ratios."""
    return fundamentals.build_scorecard(
        *scan_tables(spark, data_dir, *_STATEMENTS, COMPANY_INFO, INDUSTRY)
    )


def industry_ratio_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debt ratio benchmarks for each industry and period."""
    return fundamentals.compute_debt_benchmarks(
        *scan_tables(spark, data_dir, BALANCE_SHEET, COMPANY_INFO)
    )


def industry_margin_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by net margin within each industry and quarter."""
    return fundamentals.rank_by_net_margin(
        *scan_tables(spark, data_dir, INCOME_STATEMENT, COMPANY_INFO)
    )


def quarterly_income_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly and trailing twelve-month income, with year-over-year revenue growth."""
    return fundamentals.compute_income_growth(
        scan_table(spark, data_dir, INCOME_STATEMENT)
    )


def return_on_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual return on equity and its three DuPont factors."""
    return fundamentals.return_on_equity(
        *scan_tables(spark, data_dir, INCOME_STATEMENT, BALANCE_SHEET)
    )


def _run_typed_load(
    spark: SparkSession, data_dir: str, form: StatementSpec, first: Period, last: Period
) -> DataFrame:
    warehouse = scratch_warehouse(spark).inherit(data_dir, form.table)
    return typed.load_statements(
        warehouse, scan_table(spark, data_dir, STATEMENT_PAGES), form, first, last
    ).read()


def _run_snapshot_load(
    spark: SparkSession, data_dir: str, kind: str, target: TableSpec, run_date: date
) -> DataFrame:
    pages = scan_table(spark, data_dir, STATEMENT_PAGES)
    last = Period.in_season(run_date)
    snapshot = stacked.load_snapshot(
        scratch_warehouse(spark), pages, kind, target, FIRST_PERIOD, last
    )
    return stacked.unpivot_snapshot(snapshot.read())
