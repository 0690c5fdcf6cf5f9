"""Aggregate statistics on dividend recovery."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    median,
    struct,
    when,
    year,
)

from yieldmill.companies.register import ALL_INDUSTRIES, with_industry
from yieldmill.dividends import recovery
from yieldmill.dividends.yields import consistent_yield
from yieldmill.functions.numbers import percent
from yieldmill.operators.calendar import build_market_days, with_calendar_day
from yieldmill.operators.merge import stack
from yieldmill.prices.market import daily_returns, with_market_return
from yieldmill.schemas import PERIOD, STOCK_EX_DATE
from yieldmill.statements import ratios

ALL_YEARS = 0


def compute_fill_outcomes(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the minimum `trading_days` per stock and ex-date within the price history; null if unfilled."""
    recoveries = recovery.filter_within_price_history(
        recovery.compute_recoveries(yields, prices)
    )
    return recoveries.groupBy(*STOCK_EX_DATE, "ex_day", "next_ex_date").agg(
        F.min("trading_days").alias("trading_days")
    )


def fill_rates(yields: DataFrame, prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the fill rate and median days to fill by industry and year, by industry, and overall.

    The exact median is cheap here, because Spark keeps one counter per distinct number of days.
    """
    events = with_industry(compute_fill_outcomes(yields, prices), companies).withColumn(
        "ex_year", year("ex_dividend_date")
    )
    rates = events.rollup("industry", "ex_year").agg(
        count("*").alias("n_events"),
        count("trading_days").alias("n_filled"),
        percent(count("trading_days"), count("*")).alias("fill_rate"),
        median("trading_days").alias("median_days"),
    )
    return rates.fillna({"industry": ALL_INDUSTRIES, "ex_year": ALL_YEARS})


def recovery_curve(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of dividends still unfilled after each trading day.

    A dividend that is unfilled when its window ends is right-censored at its last observed day.
    """
    events = with_calendar_day(
        compute_fill_outcomes(yields, prices),
        build_market_days(prices),
        "next_ex_date",
        "next_day",
    )
    last_observed_index = expr(
        """CASE WHEN next_ex_date IS NULL THEN ex_day.n_market_days - 1
                WHEN next_day IS NULL THEN ex_day.n_market_days
                ELSE next_day.day_index - int(next_day.is_market_date) END"""
    )
    days_observed = 1 + greatest(last_observed_index - col("ex_day.day_index"), lit(0))
    daily_counts = events.groupBy(
        coalesce("trading_days", days_observed).alias("trading_day")
    ).agg(count("*").alias("n_ended"), count("trading_days").alias("n_filled"))
    # At most one row per market date remains, so an unpartitioned window is safe.
    n_at_risk = F.sum("n_ended").over(Window.orderBy(desc("trading_day")))
    return daily_counts.withColumn("n_at_risk", n_at_risk).select(
        "trading_day",
        "n_at_risk",
        "n_filled",
        expr("n_ended - n_filled").alias("n_censored"),
        F.product(expr("1 - n_filled / n_at_risk"))
        .over(Window.orderBy("trading_day"))
        .alias("share_unfilled"),
    )


def compute_fill_sensitivity(
    yields: DataFrame,
    prices: DataFrame,
    price_columns: Sequence[str] = ("highest_price", "closing_price"),
    tolerances: Sequence[float] = (0.0, 0.01, 0.05),
) -> DataFrame:
    """Count filled, unfilled and unpriced dividends per price column and tolerance, in one pass over the prices."""
    param_grid = array(
        *(
            struct(lit(name).alias("price_column"), lit(tolerance).alias("tolerance"))
            for name, tolerance in product(price_columns, tolerances)
        )
    )
    new_highs = coalesce(
        *(when(col("price_column") == name, col(name)) for name in price_columns)
    )
    hits = (
        recovery.with_new_highs(yields, prices, price_columns)
        .select("*", inline(param_grid))
        .withColumn("first_hit", recovery.first_crossing(new_highs, col("tolerance")))
    )
    # Add a placeholder row per parameter combination so that each one appears even if there are no dividends.
    results = stack(
        recovery.with_fill_results(hits, build_market_days(prices)),
        yields.sparkSession.range(1).select(inline(param_grid)),
    )
    return results.groupBy(
        "price_column", col("tolerance").cast("decimal(4,2)").alias("epsilon")
    ).agg(
        count_if("fill_result").alias("n_filled"),
        count_if(~col("fill_result")).alias("n_unfilled"),
        (count("stock_code") - count("fill_result")).alias("n_unpriced"),
        avg("trading_days").alias("mean_days"),
    )


def event_study(
    yields: DataFrame, prices: DataFrame, days_before: int = 5, days_after: int = 20
) -> DataFrame:
    """Compute the mean return and mean excess return over the market for each trading day around an ex-date.

    Day 0 is the first market date on or after the ex-date. Events are sort-merge joined to the returns, which are
    already sorted by stock. Each side has at most one row per stock and calendar day.
    """
    events = yields.select(*STOCK_EX_DATE).distinct()
    indexed_events = (
        with_calendar_day(
            events, build_market_days(prices), "ex_dividend_date", "ex_day"
        )
        .where("ex_day IS NOT NULL")
        .selectExpr(
            "stock_code",
            "ex_day.day_index + int(NOT ex_day.is_market_date) AS day_zero",
        )
    )
    # Force a sort-merge join: the events compress so well that Spark would broadcast them even when they far
    # exceed a task's memory.
    event_returns = (
        with_market_return(daily_returns(prices))
        .join(indexed_events.hint("merge"), "stock_code")
        .withColumn("day_offset", col("day_index") - col("day_zero"))
        .where(col("day_offset").between(*sorted((-days_before, days_after))))
    )
    return event_returns.groupBy("day_offset").agg(
        count("*").alias("n_events"),
        avg("stock_return").alias("mean_return"),
        avg(col("stock_return") - col("market_return")).alias("mean_excess_return"),
    )


def screen_consistent_payers(
    yields: DataFrame,
    prices: DataFrame,
    balance: DataFrame,
    cashflow: DataFrame,
    income: DataFrame,
    last_year: int,
) -> DataFrame:
    """Return each consistent payer's mean yield, fill rate, and latest debt ratio, cash flow ratio and net margin."""

    def get_latest_metric(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("stock_code").agg(
            F.max(struct(*PERIOD, column))[column].alias(column)
        )

    mean_yield = avg("avg_dividend_yield").alias("mean_yield")
    fill_rate = percent(count_if("fill_result"), count("*")).alias("fill_rate")
    payers = consistent_yield(yields, last_year).groupBy("stock_code").agg(mean_yield)
    for metric in (
        recovery.filter_within_price_history(
            recovery.compute_recoveries(yields, prices)
        )
        .groupBy("stock_code")
        .agg(fill_rate),
        get_latest_metric(ratios.debt_ratios(balance), "debt_to_assets_ratio"),
        get_latest_metric(ratios.cashflow_ratio(cashflow, balance), "cashflow_ratio"),
        get_latest_metric(ratios.income_ratios(income), "net_profit_margin"),
    ):
        payers = payers.join(metric, "stock_code", "left")
    return payers
