"""Derived tables that are updated incrementally per micro-batch and tolerate out-of-order input.

Each job merges new rows into stored state, so no quote needs to be reread.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from yieldmill.dividends import recovery
from yieldmill.operators.calendar import build_market_days
from yieldmill.operators.filters import filter_periods
from yieldmill.operators.merge import stack
from yieldmill.periods import FIRST_PERIOD
from yieldmill.prices import market
from yieldmill.schemas import (
    BALANCE_SHEET,
    CASHFLOW_STATEMENT,
    COMPANY_PERIOD,
    DIVIDEND_RECOVERY,
    DIVIDEND_YIELD,
    MARKET_BREADTH,
    MARKET_DATES,
    STOCK_DAY,
    STOCK_MOVES,
    STOCK_PRICES,
    TableSpec,
)
from yieldmill.session import cached
from yieldmill.statements import ratios
from yieldmill.streaming.landing import Feed
from yieldmill.warehouse import Warehouse

# Column projections read by the two quote streams.
QUOTED_HIGHS = STOCK_PRICES.only(*STOCK_DAY, "highest_price")
QUOTED_MOVES = STOCK_PRICES.only(
    *STOCK_DAY, "price_change_symbol", "transaction_amount"
)

_DIVIDEND_KEY = DIVIDEND_RECOVERY.key


def cashflow_ratio(feed: Feed) -> StreamingQuery:
    """Start the `cashflow_ratio` stream. A ratio is 0 until its balance sheet arrives, and is then updated.

    A stream-stream outer join requires a watermark, which would drop late filings. Instead, both streams are unioned
    into one aggregation, whose state holds the latest version of each statement per company and period.
    """

    def read_versions(spec: TableSpec, *columns: str) -> DataFrame:
        version = struct("_metadata.file_modification_time", *columns).alias(spec.name)
        return filter_periods(feed.read(spec), FIRST_PERIOD).select(
            *COMPANY_PERIOD, version
        )

    cashflows = read_versions(CASHFLOW_STATEMENT, "company_name", "operating_cashflow")
    updates = (
        stack(cashflows, read_versions(BALANCE_SHEET, "current_liabilities"))
        .groupBy(*COMPANY_PERIOD)
        .agg(
            F.max(CASHFLOW_STATEMENT.name).alias("flows"),
            F.max(BALANCE_SHEET.name).alias("balance"),
        )
        .where("flows IS NOT NULL")
        .select(
            *COMPANY_PERIOD,
            "flows.company_name",
            "flows.operating_cashflow",
            "balance.current_liabilities",
        )
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(ratios.with_cashflow_ratio(batch)) as ratios_df:
            ratios.upsert_cashflow_ratios(feed.warehouse, ratios_df)

    return feed.start_with_state("cashflow_ratio", updates, process_batch)


def dividend_recovery(feed: Feed) -> StreamingQuery:
    """Start the `dividend_recovery` stream. It tracks only the dividends in `dividend_yield` when it first starts."""
    target = feed.warehouse[DIVIDEND_RECOVERY]
    if not target.has_data():
        target.reload(
            stack(
                target.read(),
                feed.warehouse[DIVIDEND_YIELD].read().select(*_DIVIDEND_KEY).distinct(),
            )
        )
    return feed.start(
        "dividend_recovery",
        feed.read(QUOTED_HIGHS),
        partial(fold_into_recovery, feed.warehouse),
    )


def market_breadth(feed: Feed) -> StreamingQuery:
    """Start the stream that updates the daily counts of advancing and declining stocks in `market_breadth`."""
    return feed.start(
        "market_breadth",
        feed.read(QUOTED_MOVES),
        partial(fold_into_breadth, feed.warehouse),
    )


def fold_into_recovery(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Merge a batch of quotes, keeping each dividend's earliest hit and quote dates, and recompute its recovery.

    Recomputation is limited to the stocks in the batch and those whose hit a new market date could shift or confirm.
    Only the years containing changed dividends are rewritten.
    """
    target = warehouse[DIVIDEND_RECOVERY]
    dates_table = warehouse[MARKET_DATES]
    existing = target.read(lineage=True)
    batch_dates = quotes.select("record_date").distinct()
    min_new_date = (
        batch_dates.join(dates_table.read(), "record_date", "left_anti")
        .agg(F.min("record_date"))
        .first()[0]
    )
    first_hit = col("first_hit")
    new_date = lit(min_new_date).cast("date")
    affected_dividends = existing.where(
        (first_hit >= new_date) | (first_hit < new_date) & ~col("fill_result")
    )
    affected_stocks = (
        quotes.select("stock_code")
        .union(affected_dividends.select("stock_code"))
        .distinct()
    )

    state = struct(*(name for name in existing.columns if name not in _DIVIDEND_KEY))
    events = existing.join(affected_stocks, "stock_code", "left_semi").select(
        *_DIVIDEND_KEY, state.alias("before")
    )
    hits = recovery.with_first_hit(events, quotes).withColumns(
        {name: least(name, f"before.{name}") for name in DIVIDEND_RECOVERY.lineage}
    )
    calendar = dates_table.read().union(batch_dates).distinct()
    with cached(
        recovery.with_fill_results(hits, build_market_days(calendar)).where(
            state != col("before")
        )
    ) as updates:
        target.upsert(updates)
    # Write the market dates last so a retried batch still detects them as new.
    if min_new_date:
        dates_table.reload(calendar)


def fold_into_breadth(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Append the batch's price moves per stock and day and recompute breadth for those days. Duplicates count once."""
    moves_table = warehouse[STOCK_MOVES]
    batch_dates = [day for (day,) in quotes.select("record_date").distinct().collect()]
    moves_table.append(market.stock_moves(quotes))
    moves_table.consolidate()
    warehouse[MARKET_BREADTH].upsert(
        market.market_breadth(moves_table.read_days(batch_dates))
    )
