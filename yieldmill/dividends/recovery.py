"""Dividend recovery: whether and how fast a stock *fills* a dividend by regaining the last close before its ex-date.

A dividend's *window* consists of its ex-date and the following days, up to but excluding the stock's next ex-date
or, for its latest dividend, the last market date. A stock's windows don't overlap, so no range join is needed:
quotes and ex-dates are merged into one timeline, and the ex-date is forward-filled. Each window is then reduced to
the days that set a new high, since only those can be the first to reach a given price. The cost is linear in the
number of quotes plus dividends, regardless of duplicates in either input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lead,
    max_by,
    struct,
    when,
    zeroifnull,
)

from yieldmill.functions.numbers import percent
from yieldmill.operators.calendar import (
    last_market_date,
    build_market_days,
    with_calendar_day,
)
from yieldmill.operators.merge import newest, stack
from yieldmill.operators.timeline import cumulative_window, build_timeline
from yieldmill.schemas import FILL_DIVIDEND, STOCK_DAY, STOCK_EX_DATE, STOCK_PRICES
from yieldmill.warehouse import Table, Warehouse

# A price at most this far below the pre-dividend close still counts as a fill.
TOLERANCE = 0.01


def _ex_date_window() -> WindowSpec:
    return Window.partitionBy("stock_code").orderBy("ex_dividend_date")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _build_dividend_timeline(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Merge quotes and ex-dates into one timeline and forward-fill `ex_dividend_date` (null before the first one).

    `quote_date` is null on an ex-date for which the stock has no quote.
    """
    timeline = build_timeline(
        quotes.withColumn("quote_date", col("record_date")),
        events.select(*STOCK_EX_DATE, col("ex_dividend_date").alias("record_date")),
    )
    return timeline.withColumn(
        "ex_dividend_date", F.max("ex_dividend_date").over(cumulative_window())
    )


def with_new_highs(
    events: DataFrame, prices: DataFrame, price_columns: Sequence[str]
) -> DataFrame:
    """Add the stock's `first_quote_date`, its `next_ex_date` and one array per price column to each dividend.

    Each array holds the `record_date` and `price` of every new high from the ex-date until the next ex-date.
    """
    preceding_window = (
        Window.partitionBy(*STOCK_EX_DATE)
        .orderBy("record_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def new_high_or_null(name: str) -> Column:
        price = col(name)
        is_new_high = coalesce(
            price > F.max(price).over(preceding_window), price.isNotNull()
        )
        return when(is_new_high, struct("record_date", price.alias("price")))

    timeline = _build_dividend_timeline(
        events, prices.select(*STOCK_DAY, *price_columns)
    )
    new_high_aggs = (collect_list(name).alias(name) for name in price_columns)
    windows = (
        timeline.withColumns({name: new_high_or_null(name) for name in price_columns})
        .groupBy(*STOCK_EX_DATE)
        .agg(F.min("quote_date").alias("first_quote_date"), *new_high_aggs)
        .withColumns(
            {
                "first_quote_date": F.min("first_quote_date").over(
                    _with_unbounded_frame(_ex_date_window())
                ),
                "next_ex_date": lead("ex_dividend_date").over(_ex_date_window()),
            }
        )
    )
    return events.join(windows, list(STOCK_EX_DATE))


def first_crossing(new_highs: Column, tolerance: float | Column) -> Column:
    """The first date on which the price was back at the pre-dividend close, compared in doubles."""
    target_price = col("pre_ex_dividend_close_price").cast("double") - tolerance
    return array_min(
        F.filter(new_highs, lambda high: high["price"] >= target_price)["record_date"]
    )


def with_first_hit(
    events: DataFrame,
    prices: DataFrame,
    price_column: str = "highest_price",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Apply `with_new_highs` and reduce the array to the `first_hit` date, without using the market calendar."""
    events_with_highs = with_new_highs(events, prices, [price_column])
    return events_with_highs.withColumn(
        "first_hit", first_crossing(col(price_column), tolerance)
    ).drop(price_column)


def _is_hit_in_window(hit_date: Column, is_before_last_date: Column) -> Column:
    """Check for a hit within the window, which for a stock's latest dividend ends before the last market date."""
    return hit_date.isNotNull() & (
        (hit_date == col("ex_dividend_date"))
        | isnotnull("next_ex_date")
        | is_before_last_date
    )


def with_fill_results(hits: DataFrame, market_days: DataFrame) -> DataFrame:
    """Add `fill_result`, `trading_days` and `fill_date` by looking up each `first_hit` in the market calendar.

    The ex-date is day 1 and the next market date is day 2, even if the market was closed on the ex-date or the
    price history starts later. `fill_result` is null for a stock without quotes, and false for both "never filled"
    and "not yet filled". The calendar row for the ex-date is kept as `ex_day`.
    """
    hits_with_calendar = with_calendar_day(
        hits, market_days, "ex_dividend_date", "ex_day"
    )
    hits_with_calendar = with_calendar_day(
        hits_with_calendar, market_days, "first_hit", "hit_day"
    )
    is_filled = _is_hit_in_window(
        col("first_hit"), expr("hit_day.day_index < hit_day.n_market_days")
    )
    return hits_with_calendar.withColumns(
        {
            "fill_result": when(isnotnull("first_quote_date"), is_filled),
            "trading_days": when(
                is_filled, expr("1 + hit_day.day_index - coalesce(ex_day.day_index, 0)")
            ),
            "fill_date": when(is_filled, col("first_hit")),
        }
    ).drop("hit_day")


def compute_recoveries(
    events: DataFrame,
    prices: DataFrame,
    price_column: str = "highest_price",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each row of `events` with the columns added by `with_first_hit` and `with_fill_results`."""
    return with_fill_results(
        with_first_hit(events, prices, price_column, tolerance),
        build_market_days(prices),
    )


def fill_dividend(
    events: DataFrame,
    prices: DataFrame,
    price_column: str = "highest_price",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return whether and on which trading day each dividend in `events` was filled. Duplicates are preserved."""
    return compute_recoveries(events, prices, price_column, tolerance).select(
        *FILL_DIVIDEND.columns
    )


def filter_within_price_history(recoveries: DataFrame) -> DataFrame:
    """Keep recoveries whose ex-date is within the stock's price history; the others would distort statistics."""
    return recoveries.where(
        "ex_dividend_date >= first_quote_date AND ex_day IS NOT NULL"
    )


def dividend_windows(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the window's end date, number of quoted days and price range for each stock and ex-date."""
    # Negate the lows, because `build_timeline` keeps the maximum value per day.
    quotes = prices.select(
        *STOCK_DAY, "highest_price", (-col("lowest_price")).alias("negated_low")
    )
    record_date = col("record_date")
    ex_date = col("ex_dividend_date")
    last_date = col("last_market_date")
    timeline = _build_dividend_timeline(events, quotes).withColumns(
        {
            "is_latest": ex_date
            == F.max(ex_date).over(_with_unbounded_frame(cumulative_window())),
            "last_market_date": last_market_date(prices),
        }
    )
    is_in_window = (
        ~col("is_latest") | (record_date == ex_date) | (record_date < last_date)
    )
    windows = timeline.groupBy(*STOCK_EX_DATE, last_date).agg(
        count("quote_date").alias("n_quoted"),
        count(when(is_in_window, col("quote_date"))).cast("int").alias("n_days"),
        F.max(when(is_in_window, col("highest_price"))).alias("window_high"),
        (-F.max(when(is_in_window, col("negated_low")))).alias("window_low"),
    )
    return windows.select(
        *STOCK_EX_DATE,
        coalesce(lead(ex_date).over(_ex_date_window()), last_date).alias("bound_date"),
        (F.sum("n_quoted").over(_with_unbounded_frame(_ex_date_window())) > 0).alias(
            "is_priced"
        ),
        "n_days",
        "window_high",
        "window_low",
    ).where(ex_date.isNotNull())


def open_dividends(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each stock's current dividend if unfilled, with the percentage gain its last close needs to fill it.

    `fill_dividend` returns false for both "never filled" and "not yet filled"; this function lists the latter. Here
    a high on the last market date counts as a fill, and if an ex-date has several pre-dividend closes, the lowest
    is the target. A stock that has not traded since the ex-date has a null `best_high` and an earlier last close.
    Stocks without any quotes are excluded, because their status is unknown.
    """
    effective_events = events.where(col("ex_dividend_date") <= last_market_date(prices))
    dividends = effective_events.groupBy(*STOCK_EX_DATE).agg(
        F.min("pre_ex_dividend_close_price").alias("target_price")
    )
    latest_dividends = newest(dividends, ["stock_code"], ["ex_dividend_date"])
    high_since_ex_date = when(
        col("record_date") >= col("ex_dividend_date"), col("highest_price")
    )
    close_date = when(col("closing_price") > 0, col("record_date"))
    is_filled = col("best_high") >= col("target_price").cast("double") - TOLERANCE
    unfilled = (
        build_timeline(prices.select(*STOCK_DAY, "highest_price", "closing_price"))
        .join(latest_dividends, "stock_code")
        .groupBy(*STOCK_EX_DATE, "target_price")
        .agg(
            F.max(high_since_ex_date).alias("best_high"),
            max_by("closing_price", close_date).alias("last_close"),
        )
        .where(~is_filled.eqNullSafe(True))
    )
    market_days = build_market_days(prices)
    n_market_days = market_days.select(F.max("n_market_days")).scalar()
    return with_calendar_day(
        unfilled, market_days, "ex_dividend_date", "ex_day"
    ).select(
        *STOCK_EX_DATE,
        (1 + n_market_days - zeroifnull("ex_day.day_index")).alias("days_open"),
        "target_price",
        "best_high",
        "last_close",
        (percent(col("target_price"), col("last_close")) - 100).alias("rise_needed"),
    )


def newly_filled(
    events: DataFrame, previous_prices: DataFrame, new_prices: DataFrame
) -> DataFrame:
    """Compute `fill_dividend` over both price sets, flagging fills that `previous_prices` alone did not produce.

    The previous highs are carried as a second price column, so both results are computed in a single pass.
    """
    prices = stack(
        previous_prices.withColumn("earlier_high", col("highest_price")), new_prices
    )
    events_with_highs = with_new_highs(
        events, prices, ["highest_price", "earlier_high"]
    )
    first_hit, earlier_hit = (
        first_crossing(col(name), TOLERANCE)
        for name in ("highest_price", "earlier_high")
    )
    recoveries = with_fill_results(
        events_with_highs.withColumns(
            {"first_hit": first_hit, "earlier_hit": earlier_hit}
        ),
        build_market_days(prices),
    )
    was_filled = _is_hit_in_window(
        col("earlier_hit"), col("earlier_hit") < last_market_date(previous_prices)
    )
    return recoveries.select(
        *FILL_DIVIDEND.columns,
        (isnotnull("fill_date") & ~was_filled).alias("newly_filled"),
    )


def store_fill_dividend(warehouse: Warehouse, events: DataFrame) -> Table:
    """Reload the `fill_dividend` table from the stored prices, ordered by stock and ex-date."""
    warehouse[FILL_DIVIDEND].reload(
        fill_dividend(events, warehouse[STOCK_PRICES].read())
    )
    return warehouse[FILL_DIVIDEND]
