"""Upsert balance sheets and cash-flow statements to pick up late filings and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, get, lit

from yieldmill.functions.numbers import number_or_zero
from yieldmill.operators.filters import filter_periods
from yieldmill.operators.headers import (
    find_header_positions,
    map_headers,
    rename_positional,
)
from yieldmill.periods import Period
from yieldmill.schemas import FETCH_ORDER, PERIOD, page_ledger, status_table
from yieldmill.session import cached, run_concurrently
from yieldmill.sinks.error_log import build_error_entries, log_errors
from yieldmill.sources.pending import note, unseen
from yieldmill.sources.statements import (
    COMPANY_HEADERS,
    StatementSpec,
    parse_and_validate_tables,
)
from yieldmill.statements.status import build_requests_for_known_markets, update_status
from yieldmill.warehouse import Table, Warehouse

# Placeholder for the stock code or company name when a page lacks that column.
MISSING_VALUE = "N/A"

# Keep the latest row by fetch order, regardless of load order. `created_at` is the key's earliest fetch time.
# Legacy rows have a null `created_by_fetch`, which sorts first, so they retain their original `created_at`.
MERGE_OPTIONS = {
    "order_by": (*FETCH_ORDER, "row_no"),
    "preserve": ("created_by_fetch", "created_at"),
    "preserve_by": ("created_by_fetch", "created_at"),
}


def to_typed_rows(tables: DataFrame, form: StatementSpec) -> DataFrame:
    """Convert the data rows of valid pages to the target table's columns, dropping rows without a stock code."""
    rows = rename_positional(
        map_headers(tables, [*PERIOD, *FETCH_ORDER], form.headers, MISSING_VALUE),
        form.headers,
    )
    amount_columns = {
        name: number_or_zero(col(name), form.table.columns[name])
        for name in form.headers
        if name not in COMPANY_HEADERS
    }
    audit_columns = {"created_at": col("fetched_at"), "created_by_fetch": lit(True)}
    return rows.where("stock_code IS NOT NULL").withColumns(
        amount_columns | audit_columns
    )


def merge_tables(warehouse: Warehouse, tables: DataFrame, form: StatementSpec) -> Table:
    """Upsert parsed pages and log those that were rejected or had rows without a stock code."""
    _log_page_errors(warehouse, tables, form)
    return _upsert(warehouse, tables, form)


def load_statements(
    warehouse: Warehouse,
    pages: DataFrame,
    form: StatementSpec,
    first: Period,
    last: Period,
) -> Table:
    """Incrementally load a range of periods and record the status of each.

    `pages` may be the full history or just the latest batch. Only unprocessed pages are read, however old their
    period, and only their periods are rewritten in the target and status tables. If there are no new pages, markets
    or periods, no page body is read and nothing is written.
    """
    ledger = warehouse[page_ledger(form.table)]
    status = warehouse[status_table(form.table)]
    processed = ledger.read()
    selected_pages = filter_periods(pages, first, last).where(col("kind") == form.kind)
    requested = build_requests_for_known_markets(status, pages, form.kind, first, last)
    if (
        new_pages := (
            unseen(selected_pages, processed, "page_id")
            if ledger.has_data()
            else selected_pages
        )
    ) is None:
        update_status(status, requested, processed, processed.limit(0))
        return warehouse[form.table]
    with cached(parse_and_validate_tables(new_pages, form)) as tables:
        # Materialize the cache first so the writers don't each parse the same pages.
        tables.count()
        run_concurrently(
            warehouse.spark,
            lambda: _upsert(warehouse, tables, form),
            lambda: _log_page_errors(warehouse, tables, form),
            lambda: update_status(status, requested, processed, tables),
        )
        # Update the ledger last so the pages are reprocessed if the load is interrupted.
        note(ledger, tables)
    return warehouse[form.table]


def _upsert(warehouse: Warehouse, tables: DataFrame, form: StatementSpec) -> Table:
    warehouse[form.table].upsert(to_typed_rows(tables, form), **MERGE_OPTIONS)
    return warehouse[form.table]


def _log_page_errors(
    warehouse: Warehouse, tables: DataFrame, form: StatementSpec
) -> None:
    has_null_stock_code = exists(
        find_header_positions([form.headers["stock_code"]]),
        lambda position: position.isNotNull()
        & exists("rows", lambda cells: get(cells, position).isNull()),
    )
    log_errors(
        warehouse,
        build_error_entries(tables, form.table.name, skipped_rows=has_null_stock_code),
    )
