"""Shareholder return metrics: trailing yield, adjusted prices, dividend reinvestment and internal rate of return.

Inputs are deduplicated first, so a stock has at most one close and one dividend per day, and the size of its price
series or dividend array is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    element_at,
    exp,
    expr,
    inline,
    isnotnull,
    lit,
    ln,
    max_by,
    min_by,
    product,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from yieldmill.functions.numbers import percent, ratio
from yieldmill.operators.calendar import last_market_date
from yieldmill.operators.timeline import cumulative_window, build_timeline
from yieldmill.prices.series import filter_valid_closes
from yieldmill.schemas import DIVIDEND_SUM, STOCK_DAY, STOCK_EX_DATE

BOARD_LOT = 1000
DAYS_PER_YEAR = 365

# The log of the present value is convex and nearly linear, so Newton's method converges in about six iterations.
_NEWTON_STEPS = 24
_RATE_TOLERANCE = 1e-10


def _filter_valid_dividends(yields: DataFrame) -> DataFrame:
    """Keep dividends that are positive and less than the pre-dividend close."""
    return yields.where(
        "0 < rights_dividend_value AND rights_dividend_value < pre_ex_dividend_close_price"
    )


def _key_by_ex_date(yields: DataFrame, value: Column) -> DataFrame:
    return yields.select(
        "stock_code", col("ex_dividend_date").alias("record_date"), value
    )


def trailing_yield(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the trailing 365-day dividend total and percentage yield for each close.

    Each dividend is added on its ex-date and subtracted a year later, so cumulative sums give the rolling totals.
    """
    deltas = yields.selectExpr(
        "stock_code",
        f"""stack(2,
            ex_dividend_date, rights_dividend_value, NULL,
            date_add(ex_dividend_date, {DAYS_PER_YEAR}), NULL, rights_dividend_value
        ) AS (record_date, entering, leaving)""",
    )
    amount_delta = expr("coalesce(entering - leaving, entering, -leaving)")
    count_delta = expr("int(entering IS NOT NULL) - int(leaving IS NOT NULL)")
    rolling_totals = build_timeline(filter_valid_closes(prices), deltas).select(
        *STOCK_DAY,
        "close_price",
        zeroifnull(F.sum(amount_delta).over(cumulative_window()))
        .cast(DIVIDEND_SUM)
        .alias("trailing_dividend"),
        F.sum(count_delta).over(cumulative_window()).cast("int").alias("n_payments"),
    )
    return rolling_totals.where("close_price IS NOT NULL").withColumn(
        "trailing_yield", percent(col("trailing_dividend"), col("close_price"))
    )


def adjusted_prices(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Back-adjust each close for all later dividends, so that ex-date price drops don't appear as losses.

    Announced dividends with an ex-date after the last market date are ignored.
    """
    dividend_ratio = ratio(
        col("rights_dividend_value"), col("pre_ex_dividend_close_price")
    ).alias("paid_out")
    dividends = _key_by_ex_date(
        _filter_valid_dividends(yields).where(
            col("ex_dividend_date") <= last_market_date(prices)
        ),
        dividend_ratio,
    )
    later_days_window = (
        Window.partitionBy("stock_code")
        .orderBy(desc("record_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = coalesce(
        product(1 - col("paid_out")).over(later_days_window), lit(1.0)
    ).alias("adjustment")
    return (
        build_timeline(filter_valid_closes(prices), dividends)
        .select(*STOCK_DAY, "close_price", adjustment)
        .where("close_price IS NOT NULL")
        .withColumn("adjusted_close", col("close_price") * col("adjustment"))
    )


def simulate_reinvestment(
    yields: DataFrame, initial_shares: int = BOARD_LOT
) -> DataFrame:
    """Return the position after reinvesting each dividend in whole shares at the ex-dividend price.

    Leftover cash is carried forward. The arithmetic is exact, and a share count that overflows its column is null.
    """
    shares_type = "decimal(25,0)"
    cash_type = "decimal(37,4)"
    dividends_by_stock = (
        _filter_valid_dividends(yields)
        .groupBy(*STOCK_EX_DATE)
        .agg(
            expr(
                "max(struct(rights_dividend_value AS dividend, pre_ex_dividend_close_price AS price)) AS terms"
            )
        )
        .groupBy("stock_code")
        .agg(
            sort_array(collect_list(struct("ex_dividend_date", "terms.*"))).alias(
                "dividends"
            )
        )
    )

    def build_state(
        ex_date: Column, shares_bought: Column, shares_held: Column, cash_left: Column
    ) -> Column:
        return struct(
            ex_date.cast("date").alias("ex_dividend_date"),
            shares_bought.try_cast(shares_type).alias("shares_bought"),
            shares_held.try_cast(shares_type).alias("shares_held"),
            cash_left.cast(DIVIDEND_SUM).alias("cash_left"),
        )

    def reinvest(states: Column, payment: Column) -> Column:
        shares_held, cash_left = (
            element_at(states, -1)[name] for name in ("shares_held", "cash_left")
        )
        cash = (cash_left + shares_held * payment["dividend"]).cast(cash_type)
        share_price = payment["price"] - payment["dividend"]
        shares_bought = try_divide(cash - cash % share_price, share_price).try_cast(
            shares_type
        )
        return array_append(
            states,
            build_state(
                payment["ex_dividend_date"],
                shares_bought,
                shares_held + shares_bought,
                cash % share_price,
            ),
        )

    initial_states = array(build_state(lit(None), lit(0), lit(initial_shares), lit(0)))
    positions = dividends_by_stock.select(
        "stock_code", inline(aggregate("dividends", initial_states, reinvest))
    )
    return positions.where("ex_dividend_date IS NOT NULL").withColumns(
        {
            name: col(name).try_cast("bigint")
            for name in ("shares_bought", "shares_held")
        }
    )


def holding_irr(yields: DataFrame, prices: DataFrame, min_days: int = 90) -> DataFrame:
    """Compute one plus the annual internal rate of return (IRR) of holding a stock from its first close to its last."""
    record_date = col("record_date")
    close_price = col("close_price")
    close_date = when(close_price.isNotNull(), record_date)
    amount = col("rights_dividend_value").cast("double").alias("amount")
    holdings = (
        build_timeline(
            filter_valid_closes(prices),
            _key_by_ex_date(yields.where("rights_dividend_value > 0"), amount),
        )
        .groupBy("stock_code")
        .agg(
            F.min(close_date).alias("first_date"),
            F.max(close_date).alias("last_date"),
            min_by(close_price, close_date).alias("cost"),
            max_by(close_price, close_date).alias("proceeds"),
            collect_list(
                when(isnotnull("amount"), struct(record_date, "amount"))
            ).alias("dividends"),
        )
        .where(datediff("last_date", "first_date") >= min_days)
    )
    cash_flows = expr(
        f"""transform(
            array_append(
                sort_array(filter(dividends, d -> first_date < d.record_date AND d.record_date <= last_date)),
                struct(last_date AS record_date, proceeds AS amount)),
            r -> struct(datediff(r.record_date, first_date) / {DAYS_PER_YEAR} AS years, r.amount / cost AS share))"""
    )
    return holdings.withColumn("receipts", cash_flows).select(
        "stock_code",
        "first_date",
        "last_date",
        (size("receipts") - 1).alias("n_dividends"),
        exp(_solve_continuous_irr(col("receipts"))).alias("annual_factor"),
    )


def _solve_continuous_irr(cash_flows: Column) -> Column:
    """Solve for the continuously compounded rate at which the present value of `cash_flows` is 1.

    Each cash flow is a fraction (`share`) of the cost, received after `years`. Newton's method starts from the
    highest IRR of any single cash flow. That is a lower bound, so convergence is monotonic and no term can
    overflow. The job fails if the rate has not converged after the last iteration.
    """

    def newton_step(rate: Column, _: Column) -> Column:
        def accumulate(acc: Column, cash_flow: Column) -> Column:
            present_value = cash_flow["share"] * exp(-rate * cash_flow["years"])
            return array(
                acc[0] + present_value, acc[1] + present_value * cash_flow["years"]
            )

        return aggregate(
            cash_flows,
            lit([0.0, 0.0]),
            accumulate,
            lambda acc: rate + ln(acc[0]) * acc[0] / acc[1],
        )

    def check_convergence(rate: Column) -> Column:
        has_converged = F.abs(newton_step(rate, lit(0)) - rate) <= _RATE_TOLERANCE * (
            1 + F.abs(rate)
        )
        return when(has_converged, rate).otherwise(
            raise_error(lit("A rate of return did not converge"))
        )

    initial_rate = array_max(
        transform(
            cash_flows, lambda cash_flow: ln(cash_flow["share"]) / cash_flow["years"]
        )
    )
    return aggregate(
        sequence(lit(1), lit(_NEWTON_STEPS)),
        initial_rate,
        newton_step,
        check_convergence,
    )
