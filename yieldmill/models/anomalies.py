"""Detect anomalies in quarterly statements by scoring their deviation from company and industry baselines.

A few *measures* describe a company's size and structure. A measure's baseline is its median over the company's
preceding quarters, and its expected spread is a weighted average of the company and industry spreads. Companies with
too little history use industry statistics alone. Medians prevent one outlier from masking the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    isnull,
    lit,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from yieldmill.companies.register import with_industry
from yieldmill.functions.dates import period_index
from yieldmill.functions.numbers import number_or_null
from yieldmill.operators.merge import stack
from yieldmill.schemas import (
    AMOUNT,
    BALANCE_SHEET,
    CASHFLOW_STATEMENT,
    COMPANY_PERIOD,
    INDUSTRY_NORMS,
    TableSpec,
)
from yieldmill.session import checkpoint
from yieldmill.statements.audits import BALANCE_IDENTITIES, CASHFLOW_IDENTITIES
from yieldmill.warehouse import Warehouse

# Flows are year-to-date, so they are divided by the number of quarters they cover. `asinh` acts as a log transform
# that also handles the zeros and negative amounts left by faulty loads.
MEASURES = {
    "assets": "asinh(total_assets)",
    "debt_share": "try_divide(total_liabilities, total_assets)",
    "equity_share": "try_divide(total_equity, total_assets)",
    "liquid_share": "try_divide(current_assets, total_assets)",
    "short_debt_share": "try_divide(current_liabilities, total_assets)",
    "cash_generation": "try_divide(operating_cashflow / quarter, total_assets)",
    "revenue": "asinh(operating_revenue / quarter)",
    "cost_share": "try_divide(operating_cost, operating_revenue)",
    "net_margin": "try_divide(net_profit, operating_revenue)",
}


def _relative_residual_sql(identity: str) -> str:
    """Build SQL for an identity's residual relative to its largest term; NULL if a 0 may be a missing amount."""
    terms = identity.split(" - ")
    all_present = " AND ".join(
        f"{term} != 0" for term in terms if term != "exchange_rate_effect"
    )
    return f"if({all_present}, ({identity}) / greatest({', '.join(f'abs({term})' for term in terms)}), NULL)"


# Residuals are near 0 for all companies, so they expose an error in any term, even in a company's first statement.
MEASURES |= {
    f"unexplained_{name}": _relative_residual_sql(identity)
    for name, identity in (BALANCE_IDENTITIES | CASHFLOW_IDENTITIES).items()
}

# Placeholder measure for statements where no other measure can be computed. It scores 0 but always needs review.
NO_FIGURES = "no_figures"

# The lookback window in quarters, and the minimum history before a company's baseline replaces its industry's.
HISTORY, MIN_HISTORY = 8, 3

# Weight of the industry spread, expressed in quarters of company history.
INDUSTRY_WEIGHT = 4

# The scale factor from median absolute deviation (MAD) to standard deviation, and the lower bound on any spread.
_TO_DEVIATION, _SPREAD_FLOOR = 1.4826, 0.01

_INCOME_AMOUNTS = ("operating_revenue", "operating_cost", "net_profit")


def compute_measurements(
    balance: DataFrame, cashflow: DataFrame, income: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the `value` per company, period and measure, with the company's trailing median, MAD and history length."""
    amounts = stack(
        _as_doubles(balance, BALANCE_SHEET),
        _as_doubles(cashflow, CASHFLOW_STATEMENT),
        income.select(
            *COMPANY_PERIOD,
            *(number_or_null(col(name)).alias(name) for name in _INCOME_AMOUNTS),
        ),
    )
    statements = (
        amounts.where("stock_code IS NOT NULL")
        .groupBy(*COMPANY_PERIOD)
        .agg(
            *(
                F.max(name).alias(name)
                for name in amounts.columns
                if name not in COMPANY_PERIOD
            )
        )
    )
    measure_cols = [expr(formula).alias(name) for name, formula in MEASURES.items()]
    measure_cols.append(when(coalesce(*measure_cols).isNull(), 0.0).alias(NO_FIGURES))
    measurements = with_industry(
        statements.repartition("stock_code"), companies
    ).unpivot([*COMPANY_PERIOD, "industry"], measure_cols, "measure", "value")
    history_window = (
        Window.partitionBy("stock_code", "measure")
        .orderBy(period_index())
        .rowsBetween(-HISTORY, -1)
    )
    history = col("history")
    baseline = col("own_level")
    return (
        measurements.where("value IS NOT NULL")
        .withColumn("history", collect_list("value").over(history_window))
        .withColumn("own_level", when(size(history) >= MIN_HISTORY, _median(history)))
        .withColumn("gaps", transform(history, lambda value: F.abs(value - baseline)))
        .withColumns({"own_spread": _median(col("gaps")), "n_quarters": size(history)})
        .drop("history", "gaps")
    )


def industry_norms(measurements: DataFrame) -> DataFrame:
    """Compute the median, between-company spread and within-company spread for each industry and measure."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    return measurements.groupBy("industry", "measure").agg(
        quartiles[1].alias("level"),
        ((quartiles[2] - quartiles[0]) / 2).alias("spread_between"),
        percentile_approx(F.abs(col("value") - col("own_level")), 0.5, 1000).alias(
            "spread_within"
        ),
    )


def scores(measurements: DataFrame, norms: DataFrame, threshold: float) -> DataFrame:
    """Return the most anomalous `measure` per company and period, with its `value`, `expected` value and `score`.

    The score is an absolute robust z-score. Scores at or above `threshold` are flagged as `needs_review`.
    """
    company_weight = col("n_quarters") / (col("n_quarters") + INDUSTRY_WEIGHT)
    blended_spread = company_weight * col("own_spread") + (1 - company_weight) * col(
        "spread_within"
    )
    stddev = _TO_DEVIATION * greatest(
        coalesce(blended_spread, "spread_between"), lit(_SPREAD_FLOOR)
    )
    expected = coalesce("own_level", "level")
    finding = struct(
        (F.abs(col("value") - expected) / stddev).alias("score"),
        "measure",
        "value",
        expected.alias("expected"),
        when(isnull("own_level"), "industry")
        .otherwise("company")
        .alias("compared_with"),
    )
    by_company_period = measurements.join(norms, ["industry", "measure"]).groupBy(
        *COMPANY_PERIOD, "industry"
    )
    return (
        by_company_period.agg(F.max(finding).alias("finding"))
        .select(*COMPANY_PERIOD, "industry", "finding.*")
        .withColumn(
            "needs_review", (col("score") >= threshold) | (col("measure") == NO_FIGURES)
        )
    )


def score_statements(
    warehouse: Warehouse,
    balance: DataFrame,
    cashflow: DataFrame,
    income: DataFrame,
    companies: DataFrame,
    threshold: float = 8.0,
) -> DataFrame:
    """Compute industry baselines, write them to `industry_norms`, and score every company and period."""
    measurements = checkpoint(
        compute_measurements(balance, cashflow, income, companies)
    )
    warehouse[INDUSTRY_NORMS].reload(industry_norms(measurements))
    return scores(measurements, warehouse[INDUSTRY_NORMS].read(), threshold)


def _as_doubles(statements: DataFrame, spec: TableSpec) -> DataFrame:
    amount_cols = (
        col(name).cast("double")
        for name, sql_type in spec.columns.items()
        if sql_type == AMOUNT
    )
    return statements.select(*COMPANY_PERIOD, *amount_cols)


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    n = size(values)
    return (
        get(sorted_values, shiftright(n - 1, 1)) + get(sorted_values, shiftright(n, 1))
    ) / 2
