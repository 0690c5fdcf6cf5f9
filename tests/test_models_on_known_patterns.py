"""Test approximate queries and models on small synthetic tables with known results, including nulls, zeros and duplicates."""

import random
from datetime import date, timedelta
from itertools import accumulate

import pytest

from tests.support import collect_dicts, table, collect_tuples
from yieldmill import schemas
from yieldmill.models import anomalies, factors, fill_probability, peers, revenue
from yieldmill.periods import Period
from yieldmill.prices import market

NEW_YEAR = date(2024, 1, 1)


def test_turnover_quantiles_deduplicate_quotes_per_stock_and_day(spark):
    quotes = [{"stock_code": str(n), "transaction_amount": n} for n in range(101)]
    quotes += [
        {"stock_code": "100", "transaction_amount": amount} for amount in (None, 1, 99)
    ] * 100
    prices = table(spark, schemas.STOCK_PRICES, quotes, record_date=date(2024, 1, 31))
    assert collect_tuples(market.turnover_quantiles(prices)) == [
        (NEW_YEAR, 100, 10, 50, 90, 99)
    ]


def test_traded_stock_sketches_update_incrementally(spark, warehouse):
    def update_sketches(day, volumes):
        quotes = [
            {"stock_code": code, "transaction_volume": volume}
            for code, volume in volumes.items()
        ] * 2
        prices = table(spark, schemas.STOCK_PRICES, quotes, record_date=day)
        return market.store_traded_stock_sketches(warehouse, prices)

    update_sketches(date(2023, 12, 29), {"50": 1, "": 1, "idle": 0, "unknown": None})
    update_sketches(date(2024, 1, 2), {"50": 1})
    sketches = update_sketches(date(2024, 1, 3), {"50": 1, "0050": 1})
    expected = {"2023-12": 2, "2023": 2, "2024-01": 2, "2024": 2, "all": 3}
    assert dict(collect_tuples(market.traded_stock_counts(sketches.read()))) == expected


def test_stocks_with_identical_returns_have_a_single_factor(spark, warehouse):
    quotes = [
        {
            "stock_code": code,
            "record_date": NEW_YEAR + timedelta(day),
            "closing_price": close,
        }
        for code in "aabcd"
        for day, close in enumerate([100, 130, 78, None, 500, 0])
    ]
    actual = collect_tuples(
        factors.extract_factors(warehouse, table(spark, schemas.STOCK_PRICES, quotes))
    )
    assert actual == [(1, pytest.approx(1), pytest.approx(1)), (2, 0, 0), (3, 0, 0)]
    factor_series = collect_tuples(
        warehouse[schemas.FACTOR_SERIES].read().where("factor = 1")
    )
    assert [row[2] for row in factor_series] == pytest.approx([0, 0.6, -0.8, 0, 0, 0])


@pytest.mark.parametrize("n_groups", [1, 2, 5])
def test_clustering_recovers_distinct_groups_from_latest_complete_statements(
    spark, warehouse, n_groups
):
    def make_statement(code, quarter, assets, amount):
        amounts = dict.fromkeys(peers.PROFILE.values(), amount)
        return {
            "stock_code": code,
            "year": 113,
            "quarter": quarter,
            "total_assets": assets,
            **amounts,
        }

    rows = [make_statement("never complete", 1, 100, None)]
    for group in range(n_groups):
        for member in range(6):
            code = f"{group}-{member}"
            rows += [
                make_statement(code, 1, 100, 50),
                make_statement(code, 2, 100, 110 - 25 * group),
                make_statement(code, 3, 0, 1),
            ]
    assignments = collect_dicts(
        peers.cluster_companies(warehouse, table(spark, schemas.BALANCE_SHEET, rows))
    )
    group_cluster_pairs = {
        (row["stock_code"][0], row["cluster_id"]) for row in assignments
    }
    assert (
        len(assignments) == 6 * n_groups
        and max(row["debt_share"] for row in assignments) == 1
    )
    assert (
        len(group_cluster_pairs)
        == len({cluster for _, cluster in group_cluster_pairs})
        == n_groups
    )


def test_fill_model_predicts_fast_fills_for_small_dividends(spark, warehouse):
    quotes, dividends = [], []
    for stock_index in range(12):
        code, amount, price = f"{stock_index:04d}", 1 if stock_index % 2 else 12, 100.0
        for day in range(170):
            trade_date = NEW_YEAR + timedelta(day)
            if day % 30 == 10:
                terms = {
                    "pre_ex_dividend_close_price": round(price, 2),
                    "rights_dividend_value": amount,
                }
                dividends += [
                    {"stock_code": code, "ex_dividend_date": trade_date, **fields}
                    for fields in (terms, terms, {})
                ]
                price -= amount
            price += 0.2
            quotes.append(
                {
                    "stock_code": code,
                    "record_date": trade_date,
                    "highest_price": price,
                    "closing_price": price,
                }
            )
        quotes.append({"stock_code": code, "record_date": NEW_YEAR, "closing_price": 0})
    inputs = table(spark, schemas.DIVIDEND_YIELD, dividends), table(
        spark, schemas.STOCK_PRICES, quotes
    )
    scored = collect_dicts(
        fill_probability.score_later_dividends(
            warehouse, *inputs, NEW_YEAR + timedelta(95)
        )
    )
    assert len(scored) == 24
    assert all(
        row["filled_fast"]
        == (int(row["stock_code"]) % 2 == 1)
        == (row["probability"] > 0.5)
        for row in scored
    )


def test_forecast_captures_trend_and_seasonality_despite_data_errors(spark, warehouse):
    rng, rows = random.Random(5), []
    for stock_index in range(30):
        growth, seasonality = rng.uniform(1.02, 1.08), [
            rng.uniform(0.8, 1.2) for _ in range(4)
        ]
        for year in range(108, 114):
            quarterly_revenue = [
                1e6 * growth ** ((year - 108) * 4 + n) * seasonality[n]
                for n in range(4)
            ]
            for quarter, ytd_revenue in enumerate(accumulate(quarterly_revenue), 1):
                corrupted_value = rng.choice(["--", "0", f"{ytd_revenue * 10:.0f}"])
                text = (
                    corrupted_value
                    if (year, quarter) == (109, 3)
                    else f"{ytd_revenue:,.0f}"
                )
                rows.append(
                    {
                        "stock_code": str(stock_index),
                        "year": year,
                        "quarter": quarter,
                        "operating_revenue": text,
                    }
                )
    income_df = table(
        spark,
        schemas.INCOME_STATEMENT,
        [*rows, *rows[:50], {"year": 113, "quarter": 1}],
    )
    forecasts = collect_dicts(
        revenue.forecast_quarter(warehouse, income_df, Period(113, 2))
    )
    assert len(forecasts) == 30
    assert all(
        row["forecast"] == pytest.approx(float(row["actual"]), rel=0.03)
        for row in forecasts
    )


def test_anomalous_statement_is_flagged_without_flagging_next_quarter(spark, warehouse):
    def get_liabilities(code, year, quarter):
        return {("steady", 112, 2): 0, ("steady", 112, 4): None}.get(
            (code, year, quarter), baseline[code] + quarter
        )

    baseline = {
        "steady": 400,
        "also steady": 420,
        "third": 380,
        "fourth": 410,
        "always indebted": 900,
    }
    keys = [
        (code, year, quarter)
        for code in baseline
        for year in range(110, 114)
        for quarter in range(1, 5)
    ]
    rows = [
        dict(
            zip(schemas.COMPANY_PERIOD, key, strict=True),
            total_liabilities=get_liabilities(*key),
        )
        for key in keys
    ]
    balance_df = table(spark, schemas.BALANCE_SHEET, rows, total_assets=1000)
    other_specs = (
        schemas.CASHFLOW_STATEMENT,
        schemas.INCOME_STATEMENT,
        schemas.COMPANY_INFO,
    )
    scores = anomalies.score_statements(
        warehouse, balance_df, *(table(spark, spec, []) for spec in other_specs)
    )
    assert scores.count() == len(keys)
    assert collect_tuples(
        scores.where("needs_review"),
        *schemas.COMPANY_PERIOD,
        "measure",
        "compared_with",
    ) == [
        *(
            ("always indebted", 110, quarter, "debt_share", "industry")
            for quarter in (1, 2, 3)
        ),
        ("steady", 112, 2, "debt_share", "company"),
    ]
