"""Data quality checks for missing, late, restated or inconsistent statements and their source pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_position,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from yieldmill.functions.dates import (
    filing_season,
    market_date,
    period_code,
    period_columns,
    period_index,
    previous_quarter,
)
from yieldmill.functions.numbers import is_numeric, to_decimal
from yieldmill.operators.filters import filter_periods
from yieldmill.operators.headers import map_headers, rename_positional
from yieldmill.operators.merge import stack
from yieldmill.operators.ordered import OrderedGroups
from yieldmill.periods import FIRST_PERIOD, Period
from yieldmill.schemas import AMOUNT, COMPANY_PERIOD, FETCH_ORDER, PERIOD
from yieldmill.session import cached
from yieldmill.sources.statements import BALANCE_SPEC, statement_tables

# Accounting identities, each expressed as its left-hand side minus its right-hand side.
BALANCE_IDENTITIES = {
    "assets": "total_assets - current_assets - non_current_assets",
    "liabilities": "total_liabilities - current_liabilities - non_current_liabilities",
    "balance": "total_assets - total_liabilities - total_equity",
}
CASHFLOW_IDENTITIES = {
    "flows": "net_cash_increase - operating_cashflow - investing_cashflow - financing_cashflow - exchange_rate_effect",
    "cash": "cash_end_of_period - cash_beginning_of_period - net_cash_increase",
}
CARRY_IDENTITY = {"carry": "cash_beginning_of_period - cash_brought_forward"}

RESTATED_ITEMS = ("total_assets", "total_liabilities", "total_equity")


def summarize_periods(
    tables: Mapping[str, DataFrame], first: Period = FIRST_PERIOD
) -> DataFrame:
    """Count rows and companies per table and period, with each table's periods ranked latest first in `recency`."""
    keys = stack(
        *(
            filter_periods(df, first).select(
                lit(name).alias("table_name"), *COMPANY_PERIOD
            )
            for name, df in tables.items()
        )
    )
    counts = keys.groupBy("table_name", *PERIOD).agg(
        count("*").alias("n_rows"), count_distinct("stock_code").alias("n_companies")
    )
    recency = row_number().over(
        Window.partitionBy("table_name").orderBy(desc("year"), desc("quarter"))
    )
    return counts.withColumn("recency", recency).orderBy("table_name", "recency")


def build_filing_calendar(balance: DataFrame) -> DataFrame:
    """Return the period due, the filing season and the number of late balance sheets for each initial load date."""
    load_date = col("load_date")
    due_period = previous_quarter(load_date)
    season = filing_season(load_date)
    is_late = period_code() < due_period["year"] * 10 + due_period["quarter"]
    counts = (
        balance.withColumn("load_date", market_date(col("created_at")))
        .groupBy(load_date)
        .agg(count("*").alias("n_rows"), count_if(is_late).alias("n_late"))
    )
    return counts.select(
        load_date,
        due_period["year"].alias("due_year"),
        due_period["quarter"].alias("due_quarter"),
        season["year"].alias("season_year"),
        season["quarter"].alias("season"),
        "n_rows",
        "n_late",
    )


def find_identity_violations(
    balance: DataFrame, cashflow: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Return one row per statement and identity whose difference exceeds the rounding `tolerance` or is null.

    The cash carry-forward is checked only for companies that have a Q4 statement for the prior year.
    """

    def find_violations(df: DataFrame, identities: Mapping[str, str]) -> DataFrame:
        differences = [
            expr(rule).try_cast("decimal(22,2)").alias(name)
            for name, rule in identities.items()
        ]
        unpivoted = df.unpivot(
            list(COMPANY_PERIOD), differences, "rule_name", "difference"
        )
        return unpivoted.where(isnull("difference") | (F.abs("difference") > tolerance))

    prior_year_cash = cashflow.where("quarter = 4").selectExpr(
        "stock_code", "year + 1 AS year", "cash_end_of_period AS cash_brought_forward"
    )
    return stack(
        find_violations(balance, BALANCE_IDENTITIES),
        find_violations(cashflow, CASHFLOW_IDENTITIES),
        find_violations(
            cashflow.join(prior_year_cash, ["stock_code", "year"]), CARRY_IDENTITY
        ),
    )


def find_coverage_gaps(statements: Mapping[str, DataFrame]) -> DataFrame:
    """Return the quarters, from each company's first statement to its last, that are missing from any of the tables."""
    filed_periods = stack(
        *(
            df.select("stock_code", period_index().alias(name))
            for name, df in statements.items()
        )
    )
    periods_by_company = (
        filed_periods.where("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(*(collect_set(name).alias(name) for name in statements))
    )
    expected_periods = sequence(
        array_min(concat(*statements)), array_max(concat(*statements))
    )
    missing_periods = array_distinct(
        concat(*(array_except(expected_periods, name) for name in statements))
    )
    index = col("index")
    flags = (array_contains(name, index).alias(f"has_{name}") for name in statements)
    return periods_by_company.withColumn("index", explode(missing_periods)).select(
        "stock_code", *period_columns(index), *flags
    )


def detect_header_drift(pages: DataFrame) -> DataFrame:
    """Profile each header per statement kind: its period range, position range and count of numeric cells.

    A renamed header appears here as two rows, exposing the drift before the typed load defaults its amounts to zero.
    """

    def profile_header(header: Column, index: Column) -> Column:
        return struct(
            header.alias("header"),
            (index + 1).alias("position"),
            (array_position("headers", header) == index + 1).alias("is_first"),
            size(F.filter("rows", lambda cells: is_numeric(get(cells, index)))).alias(
                "n_numeric"
            ),
        )

    header_profiles = statement_tables(pages).select(
        "kind",
        period_code().alias("period"),
        "n_rows",
        inline(transform("headers", profile_header)),
    )
    return (
        header_profiles.where("is_first AND header != ''")
        .groupBy("kind", "header")
        .agg(
            count("*").alias("n_pages"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position"),
            F.sum("n_numeric").alias("n_numeric"),
            (F.sum("n_rows") - F.sum("n_numeric")).alias("n_other"),
        )
    )


def find_restatements(pages: DataFrame, balance: DataFrame) -> DataFrame:
    """Return changes to balance-sheet totals between consecutive fetches, treating the stored row as the oldest version.

    Versions in which a total is missing or unparseable are skipped for that total.
    """
    headers = {
        name: BALANCE_SPEC.headers[name] for name in ("stock_code", *RESTATED_ITEMS)
    }
    order_cols = [*FETCH_ORDER, "row_no"]
    cells = map_headers(
        statement_tables(pages, BALANCE_SPEC.kind), [*PERIOD, *FETCH_ORDER], headers
    )
    fetched = rename_positional(cells, headers).withColumns(
        {item: to_decimal(col(item), AMOUNT) for item in RESTATED_ITEMS}
    )
    versions = (
        stack(fetched, balance.select(*COMPANY_PERIOD, *RESTATED_ITEMS))
        .unpivot(
            [*COMPANY_PERIOD, *order_cols], list(RESTATED_ITEMS), "item", "new_value"
        )
        .where("stock_code IS NOT NULL AND new_value IS NOT NULL")
    )
    with cached(versions):
        history = OrderedGroups(versions, [*COMPANY_PERIOD, "item"], order_cols)
    changes = history.with_previous("new_value", "old_value").rows.where(
        "new_value != old_value"
    )
    return changes.select(
        *COMPANY_PERIOD,
        "item",
        "page_id",
        "row_no",
        "fetched_at",
        "old_value",
        "new_value",
    )
