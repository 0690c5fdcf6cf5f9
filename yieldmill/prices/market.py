"""Market-wide metrics: the trading calendar, turnover, indexes and beta."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    product,
    row_number,
    sort_array,
    sqrt,
    struct,
    substring,
    trunc,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from yieldmill.companies.register import get_stock_industries
from yieldmill.functions.numbers import percent
from yieldmill.operators.calendar import build_calendar_days, build_market_days
from yieldmill.operators.timeline import stock_date_window, build_timeline
from yieldmill.prices.series import daily_closes
from yieldmill.schemas import STOCK_DAY, TRADED_STOCK_SKETCHES
from yieldmill.warehouse import Table, Warehouse

TURNOVER_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketches of 2^14 registers have a standard error of 0.8 percent and take at most 16 kB.
SKETCH_PRECISION = 14


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Return every date from the first quote to the last, with its trading-day index and count of quoted stocks."""
    counts = prices.groupBy("record_date").agg(
        count_distinct("stock_code").alias("n_stocks")
    )
    days = build_calendar_days(build_market_days(prices)).join(
        counts, col("calendar_date") == col("record_date"), "left"
    )
    return days.select(
        "calendar_date",
        "is_market_date",
        "day_index",
        zeroifnull("n_stocks").alias("n_stocks"),
        "next_market_date",
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute `stock_return` per stock and market date, where the stock also has a close on the previous market date."""
    days = build_market_days(prices).select("record_date", "day_index")
    closes = daily_closes(prices).join(broadcast(days), "record_date")
    is_consecutive = lag("day_index").over(stock_date_window()) == col("day_index") - 1
    stock_return = when(
        is_consecutive,
        col("close_price") / lag("close_price").over(stock_date_window()) - 1,
    )
    return closes.select(
        *STOCK_DAY, "day_index", stock_return.alias("stock_return")
    ).where("stock_return IS NOT NULL")


def return_series(prices: DataFrame) -> DataFrame:
    """Build a sparse return vector per stock: `days` holds zero-based market date indices and `returns` the values."""
    entry = struct(
        (col("day_index") - 1).alias("days"), col("stock_return").alias("returns")
    )
    stocks = (
        daily_returns(prices)
        .groupBy("stock_code")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return stocks.select("stock_code", "entries.days", "entries.returns")


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the daily mean return of all stocks. The aggregate has one row per day, so it is broadcast."""
    market = returns.groupBy("day_index").agg(
        avg("stock_return").alias("market_return")
    )
    return returns.join(broadcast(market), "day_index")


def stock_beta(prices: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute each stock's beta and correlation with the market; each is null where zero variance makes it undefined."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    stock, market = "stock_return", "market_return"
    beta = try_divide(covar_pop(stock, market), var_pop(market))
    correlation = try_divide(
        covar_pop(stock, market), sqrt(var_pop(market) * var_pop(stock))
    )
    regression_stats = (
        with_market_return(daily_returns(prices))
        .groupBy("stock_code")
        .agg(
            count("*").cast("int").alias("n_days"),
            when(has_variance(market), beta).alias("beta"),
            when(has_variance(market) & has_variance(stock), correlation).alias(
                "correlation"
            ),
        )
    )
    return regression_stats.where(col("n_days") >= min_days)


def industry_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per industry, compounding its stocks' mean daily return from a base of 100."""
    factors = (
        daily_returns(prices)
        .join(get_stock_industries(companies), "stock_code")
        .groupBy("industry", "record_date")
        .agg(
            count("*").alias("n_stocks"),
            (1 + avg("stock_return")).alias("daily_factor"),
        )
    )
    window = Window.partitionBy("industry").orderBy("record_date")
    return factors.withColumn("index_level", 100 * product("daily_factor").over(window))


def daily_turnover(prices: DataFrame) -> DataFrame:
    """Return each stock's `amount` on each day with trades, taking the maximum so repeated polls count once."""
    return build_timeline(
        prices.where("transaction_amount > 0").selectExpr(
            *STOCK_DAY, "transaction_amount AS amount"
        )
    )


def turnover_leaders(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` stocks by turnover, with their percentage of that day's total.

    Spark also applies the rank limit on the map side, so a day's task receives only each input partition's top rows.
    """
    amounts = daily_turnover(prices)
    totals = amounts.groupBy("record_date").agg(F.sum("amount").alias("total"))
    rank = row_number().over(
        Window.partitionBy("record_date").orderBy(desc("amount"), "stock_code")
    )
    top_stocks = amounts.withColumn("place", rank).where(col("place") <= top_n)
    return top_stocks.join(totals, "record_date").select(
        "record_date",
        "place",
        "stock_code",
        "amount",
        percent(col("amount"), col("total")).alias("market_share"),
    )


def turnover_quantiles(prices: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate monthly quantiles of daily stock turnover, with a relative rank error of at most `rank_error`."""
    estimates = percentile_approx(
        "amount", list(TURNOVER_QUANTILES.values()), round(1 / rank_error)
    )
    by_month = daily_turnover(prices).groupBy(
        trunc("record_date", "month").alias("month_start")
    )
    return by_month.agg(
        count("*").alias("n_values"),
        *(estimates[i].alias(name) for i, name in enumerate(TURNOVER_QUANTILES)),
    )


def traded_stock_sketches(prices: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the stocks that traded in each month."""
    by_month = prices.where("transaction_volume > 0").groupBy(
        trunc("record_date", "month").alias("month_start")
    )
    return by_month.agg(
        hll_sketch_agg(xxhash64("stock_code"), SKETCH_PRECISION).alias("sketch")
    )


def store_traded_stock_sketches(warehouse: Warehouse, prices: DataFrame) -> Table:
    """Merge quotes into the stored monthly sketches. The merge is idempotent, and `prices` may hold only new quotes."""
    table = warehouse[TRADED_STOCK_SKETCHES]
    sketches = table.read().unionByName(traded_stock_sketches(prices))
    table.reload(
        sketches.groupBy("month_start").agg(hll_union_agg("sketch").alias("sketch"))
    )
    return table


def traded_stock_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct stocks traded per month, per year and overall (`all`), using only the sketches."""
    month = col("month_start").cast("string")
    spans = explode(array(substring(month, 1, 7), substring(month, 1, 4), lit("all")))
    by_span = sketches.withColumn("span", spans).groupBy("span")
    return by_span.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_stocks"))


def stock_moves(prices: DataFrame) -> DataFrame:
    """Return, per stock and day, whether any quote `rose` or `fell`, and the maximum `amount`."""
    sign = col("price_change_symbol")
    moves = (
        (sign == "plus").alias("rose"),
        (sign == "minus").alias("fell"),
        col("transaction_amount").alias("amount"),
    )
    return build_timeline(prices.select(*STOCK_DAY, *moves))


def market_breadth(moves: DataFrame) -> DataFrame:
    """Return daily counts of quoted, advancing and declining stocks, and their total turnover.

    `moves` may contain multiple rows per stock and day.
    """
    return (
        build_timeline(moves)
        .groupBy("record_date")
        .agg(
            count("*").alias("n_stocks"),
            count_if("rose").alias("n_up"),
            count_if("fell").alias("n_down"),
            zeroifnull(F.sum("amount")).alias("turnover"),
        )
    )
