"""Metrics that combine several statements, periods or companies.

Windows here are partitioned by company and applied after deduplication, so each partition has at most one row
per quarter. Cross-company comparisons use `operators.ordered`, since an industry can be arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    when,
)

from yieldmill.companies.register import (
    ALL_INDUSTRIES,
    get_stock_industries,
    with_industry,
)
from yieldmill.functions.dates import period_index
from yieldmill.functions.numbers import (
    number_or_null,
    percent,
    positive_or_null,
    ratio,
    to_decimal,
)
from yieldmill.operators.merge import stack
from yieldmill.operators.ordered import exact_quantiles, compute_value_ranks
from yieldmill.schemas import AMOUNT, COMPANY_PERIOD, PERIOD
from yieldmill.session import checkpoint
from yieldmill.statements import ratios

SCORECARD_FIGURES = (
    "debt_to_assets_ratio",
    "current_ratio",
    "cashflow_ratio",
    "gross_profit_margin",
    "operating_profit_margin",
    "net_profit_margin",
    "earnings_per_share",
)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def quarter_window(start: int, end: int) -> WindowSpec:
    """Return a per-company range window between calendar-quarter offsets `start` and `end`; gaps are not filled."""
    return (
        Window.partitionBy("stock_code")
        .orderBy("period_index")
        .rangeBetween(start, end)
    )


def lag_quarters(column: str, n: int) -> Column:
    """Return the company's value exactly `n` quarters earlier. Requires a `period_index` column."""
    return first(column).over(quarter_window(-n, -n))


def build_scorecard(
    balance: DataFrame,
    cashflow: DataFrame,
    income: DataFrame,
    companies: DataFrame,
    industries: DataFrame,
) -> DataFrame:
    """Combine all ratios into one row per company and period; a metric is null if its statement is missing.

    A union of the three sources and a single aggregation replace two full outer joins, and also deduplicate income
    statements by taking the maximum of each metric.
    """
    metrics = stack(
        ratios.debt_ratios(balance),
        ratios.cashflow_ratio(cashflow, balance),
        ratios.income_ratios(income),
    )
    merged = (
        metrics.where("stock_code IS NOT NULL")
        .groupBy(*COMPANY_PERIOD)
        .agg(*(F.max(name).alias(name) for name in SCORECARD_FIGURES))
    )
    industry_names = get_stock_industries(companies).join(
        industries, col("industry") == col("industry_code")
    )
    return merged.join(industry_names, "stock_code", "left").select(
        *COMPANY_PERIOD, "industry_name", *SCORECARD_FIGURES
    )


def compute_debt_benchmarks(balance: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute exact quartiles and the asset-weighted mean of the debt ratio per period, by industry and for `all`."""
    valid_sheets = with_industry(
        balance.where("total_assets > 0 AND total_liabilities IS NOT NULL"), companies
    )
    company_ratios = valid_sheets.select(
        *PERIOD,
        explode(array_distinct(array("industry", lit(ALL_INDUSTRIES)))).alias(
            "industry"
        ),
        "total_liabilities",
        "total_assets",
        percent(col("total_liabilities"), col("total_assets")).alias("ratio"),
    )
    group_cols = [*PERIOD, "industry"]
    totals = company_ratios.groupBy(*group_cols).agg(
        count("*").alias("n_companies"),
        percent(F.sum("total_liabilities"), F.sum("total_assets")).alias(
            "weighted_ratio"
        ),
    )
    quartiles = exact_quantiles(company_ratios, group_cols, "ratio", QUARTILES)
    return totals.join(quartiles, group_cols).select(
        *group_cols, "n_companies", *QUARTILES, "weighted_ratio"
    )


def rank_by_net_margin(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank companies by net margin within each industry and period, with the rank gain since the previous quarter."""
    margin_col = "net_profit_margin"
    group_cols = [*PERIOD, "industry"]
    max_margins = (
        ratios.income_ratios(income)
        .groupBy(*COMPANY_PERIOD)
        .agg(F.max(margin_col).alias(margin_col))
    )
    margins = checkpoint(
        max_margins.join(get_stock_industries(companies), "stock_code")
    )
    ranked = margins.join(
        compute_value_ranks(margins, group_cols, margin_col), [*group_cols, margin_col]
    ).select(
        *COMPANY_PERIOD,
        "industry",
        margin_col,
        col("n_all").cast("int").alias("n_peers"),
        expr("n_all - n_below - n_equal + 1").cast("int").alias("margin_rank"),
        period_index().alias("period_index"),
    )
    return ranked.withColumn(
        "rank_change", lag_quarters("margin_rank", 1) - col("margin_rank")
    ).drop("period_index")


def ytd_to_quarterly(income: DataFrame) -> DataFrame:
    """Convert the reported year-to-date amounts to single-quarter `revenue`, `net_profit` and `eps`."""
    source_cols = {
        "revenue": "operating_revenue",
        "net_profit": "net_profit",
        "eps": "basic_eps",
    }
    ytd = (
        income.where("stock_code IS NOT NULL")
        .groupBy(*COMPANY_PERIOD)
        .agg(
            *(
                F.max(to_decimal(col(source), AMOUNT)).alias(name)
                for name, source in source_cols.items()
            )
        )
        .withColumn("period_index", period_index())
    )

    def to_quarterly(name: str) -> Column:
        previous_ytd = when(col("quarter") == 1, 0).otherwise(lag_quarters(name, 1))
        return (col(name) - previous_ytd).try_cast(AMOUNT)

    return ytd.withColumns({name: to_quarterly(name) for name in source_cols})


def compute_income_growth(income: DataFrame) -> DataFrame:
    """Extend `ytd_to_quarterly` with trailing twelve-month (TTM) sums and year-over-year revenue growth."""
    ttm_window = quarter_window(-3, 0)

    def ttm_sum(name: str) -> Column:
        return when(
            count(name).over(ttm_window) == 4, F.sum(name).over(ttm_window)
        ).try_cast(AMOUNT)

    yoy_growth = (
        ratio(col("revenue"), positive_or_null(lag_quarters("revenue", 4))) - 1
    ) * 100
    metrics = {
        "ttm_revenue": ttm_sum("revenue"),
        "ttm_eps": ttm_sum("eps"),
        "revenue_growth": yoy_growth,
    }
    return ytd_to_quarterly(income).withColumns(metrics).drop("period_index")


def return_on_equity(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Compute annual return on equity and its DuPont factors: net margin, asset turnover and equity multiplier.

    Assets and equity are averaged over the year's opening and closing balance sheets, and must be positive in both.
    """
    annual_income = (
        income.where("quarter = 4")
        .groupBy("stock_code", "year")
        .agg(
            F.max(number_or_null(col("net_profit"))).alias("profit"),
            F.max(number_or_null(col("operating_revenue"))).alias("revenue"),
        )
        .where("profit IS NOT NULL AND revenue > 0")
    )
    # A Q4 balance sheet is both the closing balance of its year and the opening balance of the next.
    average_balances = (
        balance.where("quarter = 4 AND total_assets > 0 AND total_equity > 0")
        .withColumn("year", explode(array("year", col("year") + 1)))
        .groupBy("stock_code", "year")
        .agg(
            avg("total_assets").alias("assets"),
            avg("total_equity").alias("equity"),
            count("*").alias("n"),
        )
        .where("n = 2")
    )
    profit, revenue, assets, equity = map(
        col, ("profit", "revenue", "assets", "equity")
    )
    return annual_income.join(average_balances, ["stock_code", "year"]).select(
        "stock_code",
        "year",
        percent(profit, revenue).alias("net_margin"),
        ratio(revenue, assets).alias("asset_turnover"),
        ratio(assets, equity).alias("equity_multiplier"),
        percent(profit, equity).alias("return_on_equity"),
    )
