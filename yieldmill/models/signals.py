"""Test whether debt, liquidity, cash coverage and dividend yield predict returns, using point-in-time data.

Only month-end quotes are shuffled, and each stock's window partition holds one row per month end or filing date.
Exact ranks are computed without moving all of a month's stocks into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_add,
    expr,
    greatest,
    lead,
    struct,
    trunc,
    try_divide,
    when,
)

from yieldmill.dividends.returns import adjusted_prices, trailing_yield
from yieldmill.functions.dates import market_date
from yieldmill.operators.filters import filter_periods
from yieldmill.operators.joins import join_summary
from yieldmill.operators.ordered import compute_value_ranks
from yieldmill.operators.timeline import (
    stock_date_window,
    cumulative_window,
    build_timeline,
)
from yieldmill.periods import FIRST_PERIOD
from yieldmill.schemas import COMPANY_PERIOD, PERIOD, STOCK_DAY
from yieldmill.session import materialize_as_table
from yieldmill.statements.ratios import with_cashflow_ratio, with_debt_ratios

SIGNALS = ["debt_to_assets_ratio", "current_ratio", "cashflow_ratio", "trailing_yield"]

# Doubles are rounded before ranking so that floating-point error doesn't break ties between equal returns.
DECIMAL_PLACES = 9


def compute_monthly_signals(
    yields: DataFrame, prices: DataFrame, balance: DataFrame, cashflow: DataFrame
) -> DataFrame:
    """Compute the point-in-time `SIGNALS` and next-month `growth` for each stock and `month_end`.

    A month ends on its last market date. Growth is the ratio of consecutive month-end dividend-adjusted closes; rows
    missing either are dropped. A statement is available from the day after it was stored, in exchange time. Each
    ratio comes from the latest available period, however old. Cash coverage requires both statements for its period.
    """
    quotes = _get_month_end_quotes(prices)
    timeline = build_timeline(
        adjusted_prices(yields, quotes).select(*STOCK_DAY, "adjusted_close"),
        trailing_yield(yields, quotes).select(*STOCK_DAY, "trailing_yield"),
        _build_filing_events(
            with_debt_ratios(balance), "sheet", "debt_to_assets_ratio", "current_ratio"
        ),
        _build_filing_events(
            _compute_cash_coverage(cashflow, balance), "cover", "cashflow_ratio"
        ),
    )
    as_of_df = timeline.withColumns(
        {name: F.max(name).over(cumulative_window()) for name in ("sheet", "cover")}
    )
    month = trunc("record_date", "month")
    next_close = when(
        lead(month).over(stock_date_window()) == add_months(month, 1),
        lead("adjusted_close").over(stock_date_window()),
    )
    monthly_df = as_of_df.where("adjusted_close IS NOT NULL").select(
        "stock_code",
        col("record_date").alias("month_end"),
        "sheet.debt_to_assets_ratio",
        "sheet.current_ratio",
        "cover.cashflow_ratio",
        F.round("trailing_yield", DECIMAL_PLACES).alias("trailing_yield"),
        F.round(try_divide(next_close, "adjusted_close"), DECIMAL_PLACES).alias(
            "growth"
        ),
    )
    return monthly_df.where("growth IS NOT NULL")


def compute_signal_correlations(signals: DataFrame, min_stocks: int = 3) -> DataFrame:
    """Return the `rank_correlation` with growth and the sample size `n_stocks` per `month_end` and `ratio_name`.

    A ratio of 0 means it could not be calculated, so those stocks are excluded.
    """
    cast_df = signals.withColumns({name: col(name).cast("double") for name in SIGNALS})
    unpivoted_df = cast_df.unpivot(
        ["month_end", "growth"], SIGNALS, "ratio_name", "ratio"
    ).where("ratio != 0")
    correlations = rank_correlation(
        materialize_as_table(unpivoted_df),
        ["month_end", "ratio_name"],
        "ratio",
        "growth",
    )
    rounded_df = correlations.withColumn(
        "rank_correlation", F.round("rank_correlation", DECIMAL_PLACES)
    )
    return rounded_df.withColumnRenamed("n_rows", "n_stocks").where(
        col("n_stocks") >= min_stocks
    )


def rank_correlation(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute `n_rows` and the Spearman `rank_correlation` of two non-null columns for each group.

    Ties get their average rank, and the correlation is null if either column is constant. The input is read several
    times, so materialize it first if it is expensive to compute.
    """
    ranked_df = df.select(*group_cols, x_col, y_col)
    for value_col, rank_col in ((x_col, "_x"), (y_col, "_y")):
        # Centre the average rank on the middle rank and double it to get a whole number.
        centred_rank = expr("double(2 * n_below + n_equal - n_all)").alias(rank_col)
        ranked_df = join_summary(
            ranked_df,
            compute_value_ranks(df, group_cols, value_col).select(
                *group_cols, value_col, centred_rank
            ),
            [*group_cols, value_col],
        )
    correlation = expr("try_divide(sum(_x * _y), sqrt(sum(_x * _x) * sum(_y * _y)))")
    return ranked_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), correlation.alias("rank_correlation")
    )


def _get_month_end_quotes(prices: DataFrame) -> DataFrame:
    """Return each stock's highest close on the last market date of each month."""
    month_ends = prices.groupBy(trunc("record_date", "month")).agg(
        F.max("record_date").alias("record_date")
    )
    closes = prices.select(*STOCK_DAY, "closing_price").join(
        broadcast(month_ends), "record_date", "left_semi"
    )
    return materialize_as_table(build_timeline(closes))


def _compute_cash_coverage(cashflow: DataFrame, balance: DataFrame) -> DataFrame:
    """Compute the cash flow ratio for periods that have both statements, keeping the later `created_at`."""
    liabilities = balance.select(
        *COMPANY_PERIOD,
        "current_liabilities",
        col("created_at").alias("sheet_created_at"),
    )
    joined_df = filter_periods(cashflow, FIRST_PERIOD).join(
        liabilities, list(COMPANY_PERIOD)
    )
    return with_cashflow_ratio(joined_df).withColumn(
        "created_at", greatest("created_at", "sheet_created_at")
    )


def _build_filing_events(
    statements: DataFrame, output_col: str, *value_cols: str
) -> DataFrame:
    """Return each statement's first available date, with `value_cols` in a struct that sorts by period."""
    available_date = date_add(market_date(col("created_at")), 1)
    return statements.select(
        "stock_code",
        available_date.alias("record_date"),
        struct(*PERIOD, *value_cols).alias(output_col),
    )
