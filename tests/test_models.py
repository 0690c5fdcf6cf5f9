"""Validate approximate queries and models on the sample tables against exact results or held-out data."""

import math
import os
from collections import defaultdict
from datetime import date, timedelta
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql.functions import col, expr, when

from tests.support import run_sql, table, collect_tuples
from yieldmill import catalog, schemas
from yieldmill.dividends.yields import dividend_yield
from yieldmill.models import (
    anomalies,
    comovement,
    factors,
    fill_probability,
    peers,
    revenue,
)
from yieldmill.models.store import get_latest_model
from yieldmill.periods import Period
from yieldmill.plain_sql import load_plain_sql
from yieldmill.sources.tables import scan_table, scan_tables

QUERIES = catalog.queries()

PROFILES_SQL = """
    SELECT stock_code, [least(amount::DOUBLE / total_assets::DOUBLE, 1) FOR amount IN amounts] AS profile
    FROM (SELECT *, [total_liabilities, current_assets, current_liabilities] AS amounts FROM balance_sheet)
    WHERE total_assets > 0 AND total_liabilities > 0 AND current_assets > 0 AND current_liabilities > 0
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY year DESC, quarter DESC) = 1"""


@pytest.fixture(scope="module")
def large_dir():
    """Return the path to a sample dataset large enough for model evaluation."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def test_turnover_quantile_rank_error_is_within_half_a_percent(spark, large_dir):
    sql = "SELECT record_date, max(transaction_amount) AS amount FROM stock_prices GROUP BY stock_code, record_date"
    amounts_by_month = defaultdict(list)
    for row in run_sql(large_dir, f"{sql} HAVING amount > 0 ORDER BY amount"):
        amounts_by_month[row["record_date"].replace(day=1)].append(row["amount"])
    results = collect_tuples(QUERIES["approx_turnover_quantiles"](spark, large_dir))
    assert [row[:2] for row in results] == sorted(
        (month, len(values)) for month, values in amounts_by_month.items()
    )
    for month, n, *estimates in results:
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert (
                amounts_by_month[month][min_rank - 1]
                <= estimate
                <= amounts_by_month[month][max_rank - 1]
            )


def test_approx_traded_stock_counts_are_within_five_percent(spark, large_dir):
    sql = """
        SELECT span, count(DISTINCT stock_code) AS n FROM (
            SELECT stock_code, unnest([strftime(record_date, '%Y-%m'), strftime(record_date, '%Y'), 'all']) AS span
            FROM stock_prices WHERE transaction_volume > 0)
        GROUP BY span"""
    exact = {row["span"]: row["n"] for row in run_sql(large_dir, sql)}
    assert dict(
        collect_tuples(QUERIES["approx_traded_stocks"](spark, large_dir))
    ) == pytest.approx(exact, rel=0.05, abs=1)


def test_irr_discounts_cash_flows_to_purchase_price(spark, data_dir):
    closes = defaultdict(dict)
    dividends = defaultdict(list)
    for row in run_sql(data_dir, load_plain_sql("daily_closes")):
        closes[row["stock_code"]][row["record_date"]] = row["close_price"]
    for row in run_sql(data_dir, load_plain_sql("dividend_payments")):
        dividends[row["stock_code"]].append(
            (row["ex_dividend_date"], float(row["dividend"]))
        )
    holdings = sorted(
        (code, min(days), max(days))
        for code, days in closes.items()
        if (max(days) - min(days)).days >= 90
    )
    results = collect_tuples(QUERIES["holding_irr"](spark, data_dir))
    assert [row[:3] for row in results] == holdings
    for code, start, end, n_dividends, factor in results:
        payments = [
            (day, amount)
            for day, amount in dividends[code]
            if start < day <= end and amount > 0
        ]
        present_value = sum(
            x / factor ** ((day - start).days / 365)
            for day, x in [*payments, (end, closes[code][end])]
        )
        assert (n_dividends, present_value) == (
            len(payments),
            pytest.approx(closes[code][start], rel=1e-12),
        )


def test_factors_match_dense_svd(spark, data_dir, warehouse):
    returns = run_sql(data_dir, load_plain_sql("daily_returns"))
    codes = sorted({record["stock_code"] for record in returns})
    matrix = np.zeros(
        (len(codes), len(run_sql(data_dir, load_plain_sql("market_dates"))))
    )
    for record in returns:
        matrix[codes.index(record["stock_code"]), record["day_index"] - 1] = record[
            "stock_return"
        ]
    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    actual = collect_tuples(
        factors.extract_factors(
            warehouse, scan_table(spark, data_dir, schemas.STOCK_PRICES)
        )
    )
    np.testing.assert_allclose(
        actual,
        [
            (n + 1, s, s**2 / (matrix**2).sum())
            for n, s in enumerate(singular_values[:3])
        ],
    )
    loadings, factor_series = (
        np.reshape([row[2] for row in collect_tuples(warehouse[spec].read())], (3, -1))
        for spec in (schemas.FACTOR_LOADINGS, schemas.FACTOR_SERIES)
    )
    np.testing.assert_allclose(
        loadings.T @ factor_series, u[:, :3] * singular_values[:3] @ vt[:3], atol=1e-9
    )
    assert (loadings.sum(axis=1) >= 0).all()


def test_similar_companies_match_exact_nearest_neighbours(spark, data_dir):
    profiles = {
        row["stock_code"]: row["profile"] for row in run_sql(data_dir, PROFILES_SQL)
    }
    expected = []
    for code in sorted(profiles):
        neighbours = sorted(
            (math.dist(profiles[code], profiles[other]), other)
            for other in profiles.keys() - {code}
        )
        expected += [
            (code, n, other, pytest.approx(distance))
            for n, (distance, other) in enumerate(neighbours[:5], 1)
        ]
    assert collect_tuples(QUERIES["similar_companies"](spark, data_dir)) == expected


def test_clusters_have_low_variance_and_centroids_are_stored(
    spark, data_dir, warehouse
):
    rows = collect_tuples(
        peers.cluster_companies(
            warehouse, scan_table(spark, data_dir, schemas.BALANCE_SHEET)
        )
    )
    profiles = sorted(
        (row["stock_code"], *row["profile"]) for row in run_sql(data_dir, PROFILES_SQL)
    )
    assert [row[:4] for row in rows] == profiles
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(rows)), labels].sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    np.testing.assert_allclose(
        [row[2:] for row in collect_tuples(warehouse[schemas.CLUSTER_CENTRES].read())],
        centroids,
    )


@pytest.mark.parametrize("block_size", [2, 100])
def test_comovement_groups_are_transitive_across_blocks(spark, block_size):
    days = np.arange(120)

    def make_cosine_returns(phase):
        return 0.01 * np.cos(days * np.pi / 6 + phase)

    returns = {f"chain{n}": make_cosine_returns(0.5 * n) for n in range(6)}
    returns |= {
        "flat": days * 0.0,
        "flat too": days * 0.0,
        "elsewhere": make_cosine_returns(0),
        "early": make_cosine_returns(4.4),
        "late": make_cosine_returns(4.4),
    }
    listed_days = {"early": range(80), "late": range(40, 120)}
    quotes = [
        {
            "stock_code": code,
            "record_date": date(2024, 1, 1) + timedelta(day),
            "closing_price": close,
        }
        for code, daily_returns in returns.items()
        for day, close in enumerate(np.cumprod(1 + daily_returns))
        if day in listed_days.get(code, days)
    ]
    companies = [
        {"stock_code": code, "industry": "02" if code == "elsewhere" else "01"}
        for code in returns
    ] * 2
    inputs = table(spark, schemas.STOCK_PRICES, quotes), table(
        spark, schemas.COMPANY_INFO, companies
    )
    groups = comovement.comovement_groups(*inputs, block_size=block_size)
    expected = [
        (code, "chain0", 6) if code.startswith("chain") else (code, code, 1)
        for code in sorted(returns)
    ]
    assert collect_tuples(groups, "stock_code", "group_code", "group_size") == expected


@pytest.mark.parametrize("gap_share", [0, 0.01, 0.2])
def test_correlation_prefilter_has_no_false_negatives_and_few_false_positives(
    gap_share,
):
    rng = np.random.default_rng(1)
    stocks = np.arange(300)
    returns = rng.normal(size=(30, 400))[stocks % 30] + rng.normal(0, 0.5, (300, 400))
    observed = (rng.random(returns.shape) >= gap_share) & (
        np.arange(400) >= 2 * (stocks[:, None] % 7 == 0)
    )
    # An outlier on a date missing from the other series masks the pair's correlation in a plain inner product.
    returns[stocks % 11 == 0, 0] = 100
    series = pd.DataFrame(np.where(observed, returns, np.nan).T)
    first_day = observed.argmax(axis=1)
    last_day = 399 - observed[:, ::-1].argmax(axis=1)
    prefilter = comovement.CorrelationPrefilter(
        (series - series.mean()).fillna(0).to_numpy().T, observed, first_day, last_day
    )
    candidates = prefilter.may_reach(stocks, stocks, 0.8, 60)
    correlated = series.corr(min_periods=60).to_numpy() >= 0.8
    assert correlated.sum() > 1000 and candidates[correlated].all()
    assert gap_share > 0.1 or candidates.mean() < 0.2


def test_pruned_comovement_matches_brute_force_with_fewer_comparisons(spark):
    rng, n_stocks = np.random.default_rng(0), 600
    returns = rng.normal(0, 0.01, (40, 500))[
        rng.integers(40, size=n_stocks)
    ] + rng.normal(0, 0.005, (n_stocks, 500))
    starts = rng.integers(400, size=(n_stocks, 1))
    is_listed = (starts <= np.arange(500)) & (np.arange(500) < starts + 100)
    closes = pd.DataFrame(
        np.where(is_listed, np.cumprod(1 + returns, axis=1), np.nan).T,
        columns=[f"{n:03d}" for n in range(n_stocks)],
    )

    correlated = (closes / closes.shift() - 1).corr(min_periods=60).to_numpy() >= 0.8
    roots = np.arange(n_stocks)
    while (
        roots != (next_roots := np.where(correlated, roots, n_stocks).min(axis=1))
    ).any():
        roots = next_roots

    quotes = (
        closes.set_index(pd.date_range("2020-01-01", periods=500).date)
        .stack()
        .reset_index()
        .dropna()
    )
    prices = spark.createDataFrame(
        quotes, "record_date date, stock_code string, closing_price double"
    )
    companies = prices.selectExpr("stock_code", "'01' AS industry")
    comparisons = spark.sparkContext.accumulator(0)
    groups = comovement.comovement_groups(
        prices, companies, block_size=50, comparisons=comparisons
    )
    assert [
        int(code) for _, code in collect_tuples(groups, "stock_code", "group_code")
    ] == roots.tolist()
    assert 0 < comparisons.value < 0.3 * math.comb(n_stocks, 2)


def test_fill_model_ranks_held_out_events_without_lookahead_bias(
    spark, large_dir, warehouse
):
    def score(prices_df):
        yields_df = dividend_yield(history)
        return collect_tuples(
            fill_probability.score_later_dividends(
                warehouse, yields_df, prices_df, date(2024, 7, 1)
            )
        )

    history, prices = scan_tables(
        spark, large_dir, schemas.DIVIDEND_HISTORY, schemas.STOCK_PRICES
    )
    scored = score(prices)
    events_sql = f"""
        SELECT stock_code, ex_dividend_date, count(*) FILTER (trading_days <= 20) > 0
        FROM ({load_plain_sql("observed_fills")})
        WHERE ex_dividend_date >= '2024-07-01'
          AND (SELECT count(DISTINCT record_date) FROM stock_prices WHERE record_date > ex_dividend_date) >= 20
        GROUP BY ALL"""
    assert [row[:3] for row in scored] == sorted(
        tuple(row.values()) for row in run_sql(large_dir, events_sql)
    )
    pos_scores, neg_scores = (
        np.array([row[3] for row in scored if row[2] is label])
        for label in (True, False)
    )
    auc = (pos_scores[:, None] > neg_scores).mean()
    assert auc > 0.7 and all(0 < row[3] < 1 for row in scored)
    path, metrics = get_latest_model(warehouse, fill_probability.MODEL_NAME)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert GeneralizedLinearRegressionModel.load(path).numFeatures == len(
        fill_probability.FEATURES
    )

    cutoff = date(2024, 8, 5)
    multiplier = when(col("record_date") >= cutoff, 2).otherwise(1)
    scaled_columns = {
        name: col(name) * multiplier for name in ("closing_price", "highest_price")
    }
    rescored = score(prices.withColumns(scaled_columns))
    assert [row[3] for row in rescored if row[1] <= cutoff] == pytest.approx(
        [row[3] for row in scored if row[1] <= cutoff]
    )


def test_revenue_forecast_beats_baseline_without_target_leakage(
    spark, large_dir, warehouse
):
    income_df = scan_table(spark, large_dir, schemas.INCOME_STATEMENT)
    rows = collect_tuples(
        revenue.forecast_quarter(warehouse, income_df, Period(113, 2))
    )
    eligible_sql = f"""
        SELECT stock_code, max(revenue) FILTER (year = 112 AND quarter = 2) AS baseline,
               max(revenue) FILTER (year = 113 AND quarter = 2)
        FROM ({load_plain_sql("quarterly_income_growth")})
        GROUP BY ALL HAVING baseline > 0 AND max(revenue) FILTER (year = 113 AND quarter = 1) > 0"""
    assert [(row[0], *row[2:]) for row in rows] == sorted(
        tuple(row.values()) for row in run_sql(large_dir, eligible_sql)
    )
    errors = [
        median(
            abs(float(row[n]) / float(row[3]) - 1) for row in rows if (row[3] or 0) > 0
        )
        for n in (1, 2)
    ]
    assert errors[0] < 0.8 * errors[1] and all(0 < row[1] < math.inf for row in rows)
    _, metrics = get_latest_model(warehouse, revenue.MODEL_NAME)
    assert [metrics["forecast_error"], metrics["baseline_error"]] == pytest.approx(
        errors, rel=0.02
    )
    past_only_forecast = revenue.forecast_quarter(
        warehouse, income_df.where("year * 10 + quarter <= 1131"), Period(113, 2)
    )
    assert [row[1] for row in collect_tuples(past_only_forecast)] == pytest.approx(
        [row[1] for row in rows]
    )


def test_injected_anomalies_are_flagged_with_low_overall_flag_rate(
    spark, data_dir, warehouse
):
    specs = (
        schemas.BALANCE_SHEET,
        schemas.CASHFLOW_STATEMENT,
        schemas.INCOME_STATEMENT,
        schemas.COMPANY_INFO,
    )
    balance_df, *other_dfs = scan_tables(spark, data_dir, *specs)
    predicate = "year = 112 AND quarter = 2 AND hash(stock_code) % 3 = 0 AND total_liabilities > 0 AND total_assets > 0"
    corrupted_df = balance_df.withColumn(
        "total_liabilities", expr(f"total_liabilities * if({predicate}, 10, 1)")
    )
    flags = {
        row[:3]: row[-1]
        for row in collect_tuples(
            anomalies.score_statements(warehouse, corrupted_df, *other_dfs)
        )
    }
    corrupted_keys = collect_tuples(
        balance_df.where(predicate), *schemas.COMPANY_PERIOD
    )
    assert corrupted_keys and all(flags[key] for key in corrupted_keys)
    assert sum(flags.values()) < 0.08 * len(flags)


@pytest.mark.parametrize(
    "column",
    [
        "non_current_assets",
        "cash_end_of_period",
        "operating_cashflow",
        "financing_cashflow",
    ],
)
def test_anomalies_in_other_columns_are_flagged_and_output_covers_all_statements(
    spark, large_dir, warehouse, column
):
    specs = (
        schemas.BALANCE_SHEET,
        schemas.CASHFLOW_STATEMENT,
        schemas.INCOME_STATEMENT,
        schemas.COMPANY_INFO,
    )
    tables = scan_tables(spark, large_dir, *specs)
    table_index = int(column in schemas.CASHFLOW_STATEMENT.columns)
    predicate = (
        f"year = 111 AND quarter = 3 AND hash(stock_code) % 5 = 0 AND {column} != 0"
    )
    corrupted_keys = collect_tuples(
        tables[table_index].where(predicate), *schemas.COMPANY_PERIOD
    )
    tables[table_index] = tables[table_index].withColumn(
        column, expr(f"{column} * if({predicate}, 10, 1)")
    )
    flags = {
        row[:3]: row[-1]
        for row in collect_tuples(anomalies.score_statements(warehouse, *tables))
    }
    assert sum(flags[key] for key in corrupted_keys) > 0.9 * len(corrupted_keys)
    assert flags.keys() == {
        key
        for df in tables[:3]
        for key in collect_tuples(df, *schemas.COMPANY_PERIOD)
        if key[0]
    }
