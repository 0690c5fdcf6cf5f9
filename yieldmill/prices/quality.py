"""Deduplicate the loaded price history and audit it for duplicates, conflicts and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    struct,
)

from yieldmill.operators.calendar import last_market_date, build_market_days
from yieldmill.operators.timeline import stock_date_window
from yieldmill.schemas import COMPACT_PRICES, STOCK_DAY, STOCK_PRICES
from yieldmill.warehouse import Table, Warehouse

# Volume is cumulative within a day, so the row with the highest volume is the latest poll. Other columns break ties.
QUOTE_PRECEDENCE = [
    "transaction_volume",
    *(c for c in STOCK_PRICES.columns if c not in (*STOCK_DAY, "transaction_volume")),
]

ROW_CHECKS = {
    "n_no_close": "closing_price IS NULL",
    "n_not_positive": "least(opening_price, highest_price, lowest_price, closing_price) <= 0",
    "n_bad_range": """highest_price < greatest(lowest_price, opening_price, closing_price)
        OR lowest_price > least(opening_price, closing_price)""",
}


def deduplicate_quotes(prices: DataFrame) -> DataFrame:
    """Keep one intact quote per stock and date, with the number of source rows in `n_rows`."""
    daily = prices.groupBy(*STOCK_DAY).agg(
        F.max(struct(*QUOTE_PRECEDENCE)).alias("best"), count("*").alias("n_rows")
    )
    return daily.select(*STOCK_DAY, "best.*", "n_rows").select(*COMPACT_PRICES.columns)


def store_compact_prices(warehouse: Warehouse) -> Table:
    """Write deduplicated prices to `compact_prices`, partitioned by month and sorted by date; see `Table.read_dates`."""
    warehouse[COMPACT_PRICES].reload(deduplicate_quotes(warehouse[STOCK_PRICES].read()))
    return warehouse[COMPACT_PRICES]


def audit_price_quality(prices: DataFrame) -> DataFrame:
    """Count each stock's rows, days, days with conflicting rows, and rows that fail each of `ROW_CHECKS`."""
    distinct_quotes = prices.groupBy(*STOCK_PRICES.columns).agg(
        count("*").alias("copies")
    )
    daily_counts = distinct_quotes.groupBy(*STOCK_DAY).agg(
        count("*").alias("n_versions"),
        F.sum("copies").alias("n_rows"),
        *(
            expr(f"sum(if({predicate}, copies, 0))").alias(name)
            for name, predicate in ROW_CHECKS.items()
        ),
    )
    return daily_counts.groupBy("stock_code").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_days"),
        count_if(col("n_versions") > 1).alias("n_conflict_days"),
        *(F.sum(name).alias(name) for name in ROW_CHECKS),
    )


def trading_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of market dates with no close after a stock's first close, and flag whether trading resumed.

    Gaps are derived from consecutive closes, so the missing dates never have to be enumerated.
    """
    days = build_market_days(prices)
    traded_days = (
        prices.where("closing_price > 0")
        .select(*STOCK_DAY)
        .distinct()
        .join(broadcast(days), "record_date")
    )
    next_close_index = lead("day_index").over(stock_date_window())
    gaps = traded_days.select(
        "stock_code",
        col("next_market_date").alias("gap_start"),
        lead("previous_market_date").over(stock_date_window()).alias("gap_end"),
        (coalesce(next_close_index - 1, "n_market_days") - col("day_index")).alias(
            "n_days"
        ),
        next_close_index.isNotNull().alias("resumed"),
    )
    return gaps.where("n_days > 0").withColumn(
        "gap_end", coalesce("gap_end", last_market_date(prices))
    )
