"""Streaming document ingestion. Each micro-batch runs the same code as the batch job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldmill.dividends.announcements import load_new_announcements
from yieldmill.dividends.history import replace_histories
from yieldmill.prices.loads import load_quotes
from yieldmill.schemas import DIVIDEND_PAGES, QUOTE_FILES, STATEMENT_PAGES
from yieldmill.session import cached
from yieldmill.sources.statements import (
    BALANCE_SPEC,
    CASHFLOW_SPEC,
    StatementSpec,
    parse_and_validate_tables,
)
from yieldmill.statements.typed import merge_tables
from yieldmill.streaming.landing import Feed


def daily_prices(feed: Feed) -> StreamingQuery:
    """Append new quotes from incoming files, keeping the first quote received for each stock and date."""
    return feed.start(
        "daily_prices", feed.read(QUOTE_FILES), partial(load_quotes, feed.warehouse)
    )


def announcements(feed: Feed) -> StreamingQuery:
    """Append ex-dividend announcements, deduplicating across repeated fetches."""
    pages = feed.read(DIVIDEND_PAGES).where("kind = 'announcements'")
    return feed.start(
        "announcements", pages, partial(load_new_announcements, feed.warehouse)
    )


def dividend_history(feed: Feed) -> StreamingQuery:
    """Replace a stock's dividend history when a newer crawl arrives. Pages may arrive out of order."""
    pages = feed.read(DIVIDEND_PAGES).where("kind = 'history'")
    return feed.start(
        "dividend_history", pages, partial(replace_histories, feed.warehouse)
    )


def balance_sheets(feed: Feed) -> StreamingQuery:
    """Upsert balance sheets for any period. Pages may arrive out of order."""
    return _start_statement_stream(feed, BALANCE_SPEC)


def cashflow_statements(feed: Feed) -> StreamingQuery:
    """Upsert cash-flow statements from complete pages for any period. Pages may arrive out of order."""
    return _start_statement_stream(feed, CASHFLOW_SPEC)


def _start_statement_stream(feed: Feed, form: StatementSpec) -> StreamingQuery:
    def process_batch(pages: DataFrame) -> None:
        with cached(parse_and_validate_tables(pages, form)) as tables:
            merge_tables(feed.warehouse, tables, form)

    return feed.start(
        form.table.name,
        feed.read(STATEMENT_PAGES).where(f"kind = '{form.kind}'"),
        process_batch,
    )
