"""Profit margins, debt and liquidity ratios, and cash-flow coverage.

Handling of undefined ratios varies by table: the margins table drops the row, while the others store 0.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from yieldmill.functions.numbers import (
    decimal_or_zero,
    number_or_null,
    percent,
    round_even,
)
from yieldmill.operators.filters import drop_incomplete, filter_periods
from yieldmill.periods import FIRST_PERIOD, Period
from yieldmill.schemas import (
    AMOUNT,
    BALANCE_SHEET,
    CASHFLOW_RATIO,
    CASHFLOW_STATEMENT,
    COMPANY_PERIOD,
    DEBT_RATIOS,
    INCOME_RATIOS,
    INCOME_STATEMENT,
)
from yieldmill.warehouse import Table, Warehouse

_MARGIN_INPUTS = (
    "operating_revenue",
    "operating_cost",
    "operating_profit",
    "net_profit",
    "basic_eps",
)


def income_ratios(income: DataFrame) -> DataFrame:
    """Compute margins as a percentage of revenue for each statement with all five inputs and non-zero revenue.

    Gross profit is revenue minus cost; the reported value is ignored because it includes adjustments.
    """
    amounts = drop_incomplete(
        income,
        COMPANY_PERIOD,
        {name: number_or_null(col(name)) for name in _MARGIN_INPUTS},
    )
    revenue = col("operating_revenue")
    gross_profit = revenue - col("operating_cost")
    return amounts.where(revenue != 0).select(
        *COMPANY_PERIOD,
        gross_profit.alias("gross_profit"),
        percent(gross_profit, revenue).alias("gross_profit_margin"),
        percent(col("operating_profit"), revenue).alias("operating_profit_margin"),
        percent(col("net_profit"), revenue).alias("net_profit_margin"),
        col("basic_eps").alias("earnings_per_share"),
    )


def debt_ratios(balance: DataFrame) -> DataFrame:
    """Return the two ratios from `with_debt_ratios` for each company and period."""
    return with_debt_ratios(balance).select(*DEBT_RATIOS.columns)


def with_debt_ratios(balance: DataFrame) -> DataFrame:
    """Add the debt-to-assets ratio and the current ratio as percentages, rounded to two decimal places."""

    def percent_or_zero(numerator: str, denominator: str) -> Column:
        return decimal_or_zero(
            round_even(percent(col(numerator), col(denominator)), 2), AMOUNT
        )

    return balance.withColumns(
        {
            "debt_to_assets_ratio": percent_or_zero(
                "total_liabilities", "total_assets"
            ),
            "current_ratio": percent_or_zero("current_assets", "current_liabilities"),
        }
    )


def with_cashflow_ratio(df: DataFrame) -> DataFrame:
    """Add operating cash flow as a percentage of current liabilities, rounded to four decimal places."""
    coverage = percent(col("operating_cashflow"), col("current_liabilities"))
    return df.withColumn(
        "cashflow_ratio",
        decimal_or_zero(coverage, CASHFLOW_RATIO.columns["cashflow_ratio"]),
    )


def cashflow_ratio(
    cashflow: DataFrame, balance: DataFrame, first: Period = FIRST_PERIOD
) -> DataFrame:
    """Compute each statement's operating cash-flow ratio, joining current liabilities on company and period."""
    operating_cashflows = filter_periods(cashflow, first).select(
        *COMPANY_PERIOD, "company_name", "operating_cashflow"
    )
    liabilities = filter_periods(balance, first).select(
        *COMPANY_PERIOD, "current_liabilities"
    )
    return with_cashflow_ratio(
        operating_cashflows.join(liabilities, list(COMPANY_PERIOD), "left")
    )


def store_income_ratios(warehouse: Warehouse) -> Table:
    """Overwrite `income_ratios` with the margins of the stored income statements."""
    warehouse[INCOME_RATIOS].replace(income_ratios(warehouse[INCOME_STATEMENT].read()))
    return warehouse[INCOME_RATIOS]


def store_debt_ratios(
    warehouse: Warehouse, first: Period | None, last: Period
) -> Table:
    """Recompute `debt_ratios` for a period range; reruns process only periods whose balance sheets have changed."""
    ratios_table = warehouse[DEBT_RATIOS]
    balance_table = warehouse[BALANCE_SHEET]
    with ratios_table.catching_up(
        f"{first and first.code}-{last.code}", balance_table
    ) as changed_periods:
        if changed_periods is None:
            ratios_table.replace_periods(
                debt_ratios(balance_table.read_periods(first, last)), first, last
            )
        elif periods := {
            code
            for code in changed_periods
            if code <= last.code and (not first or first.code <= code)
        }:
            ratios_table.replace_partitions(
                debt_ratios(balance_table.read(periods)), periods
            )
    return ratios_table


def upsert_cashflow_ratios(
    warehouse: Warehouse,
    ratios: DataFrame,
    loaded_at: datetime | None = None,
    periods: Collection[int] | None = None,
) -> Table:
    """Upsert rows into `cashflow_ratio`. New keys get `loaded_at` (default: the current time) as their `created_at`."""
    created_at = lit(loaded_at) if loaded_at else current_timestamp()
    warehouse[CASHFLOW_RATIO].upsert(
        ratios.withColumn("created_at", created_at),
        within=periods,
        preserve=["created_at"],
    )
    return warehouse[CASHFLOW_RATIO]


def store_cashflow_ratio(
    warehouse: Warehouse, loaded_at: datetime | None = None
) -> Table:
    """Incrementally refresh `cashflow_ratio` for the periods in which either source table has changed."""
    cashflow_table = warehouse[CASHFLOW_STATEMENT]
    balance_table = warehouse[BALANCE_SHEET]
    with warehouse[CASHFLOW_RATIO].catching_up(
        "all", cashflow_table, balance_table
    ) as changed_periods:
        if changed_periods is None or changed_periods:
            upsert_cashflow_ratios(
                warehouse,
                cashflow_ratio(
                    cashflow_table.read(changed_periods),
                    balance_table.read(changed_periods),
                ),
                loaded_at,
                changed_periods,
            )
    return warehouse[CASHFLOW_RATIO]
