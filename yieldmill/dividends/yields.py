"""Dividend yields and consistent dividend payers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    row_number,
    year,
)

from yieldmill.functions.dates import slashed_date, year_start
from yieldmill.functions.numbers import (
    percent,
    positive_or_null,
    round_even,
    to_decimal,
)
from yieldmill.operators.calendar import build_market_days, with_calendar_day
from yieldmill.operators.filters import drop_incomplete, filter_years
from yieldmill.periods import ROC_OFFSET
from yieldmill.prices.series import daily_closes
from yieldmill.schemas import (
    AMOUNT,
    CONSISTENT_YIELD,
    DIVIDEND,
    DIVIDEND_HISTORY,
    DIVIDEND_SUM,
    DIVIDEND_YIELD,
    PRICE,
    STOCK_EX_DATE,
)
from yieldmill.warehouse import Table, Warehouse

# Number of consecutive calendar years, ending with the run year, in which a consistent payer must have paid.
PAYER_YEARS = 5


def dividend_yield(history: DataFrame) -> DataFrame:
    """Parse the crawled cash dividends and compute each yield as a percentage of the last close before the ex-date.

    Rows without a payment, a price or a valid date are dropped. Rows whose price is present but unparseable or 0
    are kept with a null yield. Duplicates are preserved.
    """
    amount = col("rights_dividend_value")
    price = col("pre_ex_dividend_close_price")
    payments = history.where(
        isnotnull("dropa") & isnotnull("dropb") & (price != "-") & amount.rlike("[1-9]")
    )
    parsed_payments = drop_incomplete(
        payments,
        kept=[
            "stock_code",
            to_decimal(price, PRICE).alias("pre_ex_dividend_close_price"),
        ],
        parsed={
            "ex_dividend_date": slashed_date(col("ex_dividend_date")),
            "rights_dividend_value": to_decimal(amount, DIVIDEND),
        },
    )
    return parsed_payments.withColumn(
        "dividend_yield", round_even(percent(amount, price), 3)
    ).select(*DIVIDEND_YIELD.columns)


def yearly_mean_yield(yields: DataFrame) -> DataFrame:
    """Compute the mean yield per payment (not the sum) for each stock and year; null if no payment has a yield."""
    by_stock_year = yields.groupBy(
        year_start(col("ex_dividend_date")).alias("format_year"), "stock_code"
    )
    return by_stock_year.agg(avg("dividend_yield").alias("avg_dividend_yield"))


def consistent_yield(
    yields: DataFrame, last_year: int, n_years: int = PAYER_YEARS
) -> DataFrame:
    """Return `yearly_mean_yield` over the `n_years` ending with `last_year`, for stocks that paid in all of them."""
    yearly_yields = yearly_mean_yield(
        filter_years(yields, "ex_dividend_date", last_year - n_years + 1, last_year)
    )
    paying_years = count("*").over(Window.partitionBy("stock_code"))
    return (
        yearly_yields.withColumn("paying_years", paying_years)
        .where(col("paying_years") == n_years)
        .drop("paying_years")
    )


def yearly_dividends(yields: DataFrame) -> DataFrame:
    """Sum dividends per share by stock and Gregorian `year`, deduplicating each ex-date to its highest amount."""
    payments = yields.groupBy(*STOCK_EX_DATE).agg(
        F.max("rights_dividend_value").alias("dividend")
    )
    return payments.groupBy("stock_code", year("ex_dividend_date").alias("year")).agg(
        F.sum("dividend").alias("paid")
    )


def compute_dividend_streaks(yields: DataFrame) -> DataFrame:
    """Return each stock's streaks of consecutive paying years, with the total paid and number of annual increases."""
    year_window = Window.partitionBy("stock_code").orderBy("year")
    is_increase = (lag("year").over(year_window) == col("year") - 1) & (
        col("paid") > lag("paid").over(year_window)
    )
    streak_years = yearly_dividends(yields).withColumns(
        {"run": col("year") - row_number().over(year_window), "raised": is_increase}
    )
    return (
        streak_years.groupBy("stock_code", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.sum("paid").cast(DIVIDEND_SUM).alias("total_dividend"),
            count_if("raised").cast("int").alias("n_raises"),
        )
        .drop("run")
    )


def find_close_mismatches(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Find dividends whose crawled close is missing or differs from the stored close of the previous market date.

    That close is both the yield's denominator and the recovery target, so an incorrect value affects both results.
    """
    market_days = build_market_days(prices)
    crawled_closes = yields.select(
        *STOCK_EX_DATE, col("pre_ex_dividend_close_price").alias("crawled_close")
    ).distinct()
    previous_day_index = expr("ex_day.day_index - int(ex_day.is_market_date)")
    dividends = with_calendar_day(
        crawled_closes, market_days, "ex_dividend_date", "ex_day"
    ).withColumn("day_index", previous_day_index)
    stored_closes = daily_closes(prices).join(
        broadcast(market_days.select("record_date", "day_index")), "record_date"
    )
    is_mismatch = ~col("crawled_close").eqNullSafe(col("close_price").try_cast(PRICE))
    return (
        dividends.join(stored_closes, ["stock_code", "day_index"])
        .where(is_mismatch)
        .select(
            *STOCK_EX_DATE,
            "crawled_close",
            "record_date",
            col("close_price").alias("stored_close"),
        )
    )


def payout_ratios(yields: DataFrame, income: DataFrame) -> DataFrame:
    """Compute annual dividends per share as a percentage of the prior year's earnings per share, which fund them.

    The ratio is null after a loss. `is_covered` indicates whether the earnings were enough to pay the dividends.
    """
    earnings = (
        income.where("quarter = 4")
        .groupBy("stock_code", (col("year") + ROC_OFFSET + 1).alias("year"))
        .agg(F.max(to_decimal(col("basic_eps"), AMOUNT)).alias("eps"))
    )
    dividend, eps = col("paid"), col("eps")
    dividends_with_eps = yearly_dividends(yields).join(earnings, ["stock_code", "year"])
    return dividends_with_eps.select(
        "stock_code",
        col("year").alias("ex_year"),
        dividend.cast(DIVIDEND_SUM).alias("dividend"),
        eps,
        percent(dividend, positive_or_null(eps)).alias("payout_ratio"),
        (dividend <= eps).alias("is_covered"),
    )


def store_dividend_yield(warehouse: Warehouse) -> Table:
    """Reload the `dividend_yield` table from the stored dividend history."""
    warehouse[DIVIDEND_YIELD].reload(dividend_yield(warehouse[DIVIDEND_HISTORY].read()))
    return warehouse[DIVIDEND_YIELD]


def store_consistent_yield(
    warehouse: Warehouse, yields: DataFrame, last_year: int
) -> Table:
    """Upsert the current payers into `consistent_yield`; stocks that qualified on an earlier run keep their rows."""
    warehouse[CONSISTENT_YIELD].upsert(consistent_yield(yields, last_year))
    return warehouse[CONSISTENT_YIELD]
