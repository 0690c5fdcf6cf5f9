"""Total returns for industry indexes and annual portfolios ranked by dividend yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lit,
    product,
    struct,
    year,
    zeroifnull,
)

from yieldmill.companies.register import get_stock_industries
from yieldmill.dividends.yields import PAYER_YEARS, yearly_mean_yield
from yieldmill.operators.calendar import build_market_days
from yieldmill.operators.ordered import OrderedGroups
from yieldmill.operators.timeline import (
    stock_date_window,
    cumulative_window,
    build_timeline,
)
from yieldmill.prices.series import filter_valid_closes
from yieldmill.schemas import STOCK_DAY, YIELD_PORTFOLIOS
from yieldmill.warehouse import Table, Warehouse


def join_cumulative_dividends(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each closing price with cumulative dividends per share (`paid`) and their running count (`n_paid`).

    Subtract these totals to get the dividends between two closes. If several share an ex-date, the highest is used.
    """
    payments = yields.where("rights_dividend_value > 0").selectExpr(
        "stock_code",
        "ex_dividend_date AS record_date",
        "rights_dividend_value AS dividend",
    )
    cumulative_amount = zeroifnull(F.sum("dividend").over(cumulative_window())).alias(
        "paid"
    )
    cumulative_count = count("dividend").over(cumulative_window()).alias("n_paid")
    return (
        build_timeline(filter_valid_closes(prices), payments)
        .select(*STOCK_DAY, "close_price", cumulative_amount, cumulative_count)
        .dropna()
    )


def total_return_index(
    yields: DataFrame, prices: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute daily equal-weighted total return (`index_level`) and price (`price_level`) indexes per industry.

    Both use base 100. A stock is included on a trading day only if it has a close on that and the previous trading day.
    """
    market_days = build_market_days(prices).select("record_date", "day_index")
    closes = join_cumulative_dividends(yields, prices).join(
        broadcast(market_days), "record_date"
    )
    with_previous_close = closes.withColumn(
        "before",
        lag(struct("day_index", "close_price", "paid", "n_paid")).over(
            stock_date_window()
        ),
    )
    industry_returns = (
        with_previous_close.where("before.day_index = day_index - 1")
        .join(get_stock_industries(companies), "stock_code")
        .groupBy("industry", "record_date")
        .agg(
            count("*").alias("n_stocks"),
            expr("sum(n_paid - before.n_paid)").alias("n_dividends"),
            expr("1 + avg(close_price / before.close_price - 1)").alias("price_factor"),
            expr("avg(double(paid - before.paid) / before.close_price)").alias(
                "income"
            ),
        )
    )
    industry_window = Window.partitionBy("industry").orderBy("record_date")
    daily_factor = col("price_factor") + col("income")
    return industry_returns.select(
        *("industry", "record_date", "n_stocks", "n_dividends"),
        daily_factor.alias("daily_factor"),
        (100 * product(daily_factor).over(industry_window)).alias("index_level"),
        (100 * product("price_factor").over(industry_window)).alias("price_level"),
    )


def build_holdings(
    yields: DataFrame, prices: DataFrame, n_portfolios: int = 5
) -> DataFrame:
    """Assign each year's eligible stocks to a `portfolio` (1 = highest yields) and compute their return `factor`.

    Eligible stocks paid a dividend in each of the previous five years and have a close on the year's first trading day.
    Each is bought at that close and sold at its last close of the year, even if delisted or the year is incomplete.
    """
    lookback_window = (
        Window.partitionBy("stock_code")
        .orderBy("hold_year")
        .rangeBetween(1 - PAYER_YEARS, 0)
    )
    annual_yields = yearly_mean_yield(yields).withColumn(
        "hold_year", year("format_year") + 1
    )
    payers = annual_yields.withColumns(
        {
            "n_years": count("*").over(lookback_window),
            "mean_yield": avg("avg_dividend_yield").over(lookback_window),
        }
    )
    payers = payers.where((col("n_years") == PAYER_YEARS) & isnotnull("mean_yield"))

    hold_year = year("record_date").alias("hold_year")
    close_struct = struct("record_date", "close_price", "paid")
    first_trading_days = prices.groupBy(hold_year).agg(
        F.min("record_date").alias("opening")
    )
    candidates = (
        join_cumulative_dividends(yields, prices)
        .groupBy("stock_code", hold_year)
        .agg(F.min(close_struct).alias("bought"), F.max(close_struct).alias("sold"))
        .join(broadcast(first_trading_days), "hold_year")
        .where("bought.record_date = opening")
        .join(payers, ["stock_code", "hold_year"])
        .selectExpr(
            *(
                "hold_year",
                "stock_code",
                "mean_yield",
                "-round(mean_yield, 9) AS standing",
            ),
            "(sold.close_price + double(sold.paid - bought.paid)) / bought.close_price AS factor",
        )
    )
    ordered = OrderedGroups(candidates, ["hold_year"], ["standing", "stock_code"])
    ranked = ordered.with_running_total(lit(1), "place", "n")
    portfolio = expr(f"int(1 + {n_portfolios:d} * place div n)")
    return ranked.rows.withColumn("portfolio", portfolio).select(
        *YIELD_PORTFOLIOS.columns
    )


def backtest(holdings: DataFrame) -> DataFrame:
    """Compute the mean return factor, all-holdings benchmark and cumulative growth per year and portfolio."""
    portfolio_returns = holdings.groupBy("hold_year", "portfolio").agg(
        count("*").alias("n_stocks"),
        avg("mean_yield").alias("mean_yield"),
        avg("factor").alias("total_factor"),
    )
    year_window = Window.partitionBy("hold_year")
    return portfolio_returns.withColumns(
        {
            "benchmark_factor": expr("sum(n_stocks * total_factor)").over(year_window)
            / F.sum("n_stocks").over(year_window),
            "growth": product("total_factor").over(
                Window.partitionBy("portfolio").orderBy("hold_year")
            ),
        }
    )


def store_holdings(warehouse: Warehouse, yields: DataFrame, prices: DataFrame) -> Table:
    """Reload `yield_portfolios`."""
    warehouse[YIELD_PORTFOLIOS].reload(build_holdings(yields, prices))
    return warehouse[YIELD_PORTFOLIOS]
