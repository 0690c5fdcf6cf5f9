"""Load the exchange's ex-dividend announcements as text, parse them on demand and reconcile with crawled history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
)

from yieldmill.functions.dates import roc_text_date
from yieldmill.functions.numbers import percent, round_even, to_decimal
from yieldmill.operators.merge import earliest, newest, stack
from yieldmill.schemas import (
    COMBINED_YIELD,
    DIVIDEND,
    DIVIDEND_ANNOUNCEMENTS,
    FETCH_ORDER,
    PRICE,
    QUARANTINED_ANNOUNCEMENTS,
    STOCK_EX_DATE,
)
from yieldmill.session import cached
from yieldmill.sinks.error_log import build_error_entries, log_errors
from yieldmill.sources.dividends import (
    parse_announcement_tables,
    explode_ex_dividend_rows,
)
from yieldmill.warehouse import Table, Warehouse

# Maps the announcement labels for cash, stock and combined dividends to event types.
EVENT_TYPES = {"息": "cash", "權": "shares", "權息": "both"}

_AMOUNT_TYPES = {
    "pre_ex_dividend_close_price": PRICE,
    "ex_dividend_reference_price": PRICE,
    "rights_dividend_value": DIVIDEND,
}


def load_announcements(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Append all announcements from the pages without deduplicating across fetches.

    The load is idempotent per page. The duplicate check reads only stored rows in the same fetch time and ID range.
    """
    with cached(parse_announcement_tables(pages)) as tables:
        log_errors(warehouse, build_error_entries(tables, DIVIDEND_ANNOUNCEMENTS.name))
        warehouse[DIVIDEND_ANNOUNCEMENTS].append_new(
            explode_ex_dividend_rows(tables), FETCH_ORDER
        )
    warehouse[DIVIDEND_ANNOUNCEMENTS].consolidate()
    return warehouse[DIVIDEND_ANNOUNCEMENTS]


def load_new_announcements(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Append the earliest row for each new (stock, ex-date) key. Rows with a null key column are logged and skipped."""
    key_indices = [
        list(DIVIDEND_ANNOUNCEMENTS.columns).index(name) for name in STOCK_EX_DATE
    ]
    has_null_key = exists(
        "rows",
        lambda cells: concat(*(get(cells, index) for index in key_indices)).isNull(),
    )
    with cached(parse_announcement_tables(pages)) as tables:
        log_errors(
            warehouse,
            build_error_entries(
                tables, DIVIDEND_ANNOUNCEMENTS.name, skipped_rows=has_null_key
            ),
        )
        announcements = explode_ex_dividend_rows(tables).dropna(
            subset=list(STOCK_EX_DATE)
        )
        deduplicated = earliest(announcements, STOCK_EX_DATE, [*FETCH_ORDER, "row_no"])
        warehouse[DIVIDEND_ANNOUNCEMENTS].append_new(deduplicated, STOCK_EX_DATE)
    warehouse[DIVIDEND_ANNOUNCEMENTS].consolidate()
    return warehouse[DIVIDEND_ANNOUNCEMENTS]


def parse_announcements(announcements: DataFrame) -> DataFrame:
    """Parse announcements with a stock code and a valid date into distinct typed events, keeping conflicting ones."""
    event_type = coalesce(
        *(
            when(col("rights_or_dividend") == label, name)
            for label, name in EVENT_TYPES.items()
        )
    )
    events = announcements.select(
        "stock_code",
        roc_text_date(col("ex_dividend_date")).alias("ex_dividend_date"),
        event_type.alias("event_type"),
        *(
            to_decimal(col(name), sql_type).alias(name)
            for name, sql_type in _AMOUNT_TYPES.items()
        ),
    )
    return events.dropna(subset=list(STOCK_EX_DATE)).distinct()


def quarantine_announcements(warehouse: Warehouse) -> Table:
    """Quarantine the stored announcements that `parse_announcements` drops, with the rejection reason."""
    has_invalid_date = roc_text_date(col("ex_dividend_date")).isNull()
    reason = when(isnull("stock_code"), "no_stock_code").when(
        has_invalid_date, "bad_date"
    )
    announcements = (
        warehouse[DIVIDEND_ANNOUNCEMENTS].read().withColumn("reason", reason)
    )
    warehouse[QUARANTINED_ANNOUNCEMENTS].reload(
        announcements.where("reason IS NOT NULL")
    )
    return warehouse[QUARANTINED_ANNOUNCEMENTS]


def reconcile(events: DataFrame, yields: DataFrame) -> DataFrame:
    """Reconcile announced cash dividends with the crawled history over the announcements' date range."""

    def aggregate_source(df: DataFrame, source_name: str) -> DataFrame:
        return df.groupBy(*STOCK_EX_DATE).agg(
            F.max("rights_dividend_value").alias(f"{source_name}_dividend"),
            F.max("pre_ex_dividend_close_price").alias(f"{source_name}_price"),
            lit(True).alias(f"in_{source_name}"),
        )

    cash_events = events.where("event_type IN ('cash', 'both')")
    ex_date = col("ex_dividend_date")
    date_range = cash_events.select(array(F.min(ex_date), F.max(ex_date))).scalar()
    history = yields.where(ex_date.between(date_range[0], date_range[1]))
    status = (
        when(isnull("in_history"), "announced_only")
        .when(isnull("in_announced"), "history_only")
        .when(
            expr(
                "announced_dividend = history_dividend AND announced_price = history_price"
            ),
            "match",
        )
        .otherwise("differs")
    )
    joined = aggregate_source(cash_events, "announced").join(
        aggregate_source(history, "history"), list(STOCK_EX_DATE), "full"
    )
    value_cols = (
        "announced_dividend",
        "history_dividend",
        "announced_price",
        "history_price",
    )
    return joined.select(*STOCK_EX_DATE, *value_cols, status.alias("status"))


def combine_yields(events: DataFrame, yields: DataFrame) -> DataFrame:
    """Merge the crawled history and cash announcements into one yield per stock and ex-date, with its `source`.

    Price and dividend come from a single row, ranked by positive price, then crawled source, then highest dividend,
    then highest price. Only cash-only announcements are used, since other amounts may include stock dividends.
    """
    amount = col("rights_dividend_value")
    price = col("pre_ex_dividend_close_price")
    cash_events = events.where("event_type = 'cash'").withColumn(
        "source", lit("notice")
    )
    candidates = stack(yields.withColumn("source", lit("history")), cash_events).where(
        amount > 0
    )
    priority = struct(
        (price > 0).eqNullSafe(True), col("source") == "history", amount, price
    )
    deduplicated = newest(
        candidates.withColumn("merit", priority), STOCK_EX_DATE, ["merit"]
    )
    return deduplicated.withColumn(
        "dividend_yield", round_even(percent(amount, price), 3)
    ).select(*COMBINED_YIELD.columns)


def store_combined_yields(
    warehouse: Warehouse, pages: DataFrame, yields: DataFrame
) -> Table:
    """Load announcements from the pages and quarantine invalid ones before reloading `combined_yield`."""
    announcements = load_announcements(warehouse, pages).read()
    quarantine_announcements(warehouse)
    warehouse[COMBINED_YIELD].reload(
        combine_yields(parse_announcements(announcements), yields)
    )
    return warehouse[COMBINED_YIELD]
