"""Test financial ratio signals and their correlation with returns on synthetic stocks."""

import random
import statistics
from datetime import UTC, date, datetime

import pytest

from tests.support import table, collect_tuples
from yieldmill import schemas
from yieldmill.models.signals import (
    SIGNALS,
    compute_monthly_signals,
    rank_correlation,
    compute_signal_correlations,
)


def test_signals_are_point_in_time_as_of_last_trading_date_of_month(spark):
    def utc_timestamp(month, day, hour):
        return datetime(2024, month, day, hour, tzinfo=UTC)

    closes = {
        (1, 15): 99,
        (1, 31): 10,
        (2, 29): 9,
        (3, 29): 18,
        (4, 29): 20,
        (5, 31): 20,
        (6, 3): 30,
    }
    quotes = [
        {"record_date": date(2024, *day), "closing_price": close}
        for day, close in closes.items()
    ]
    # Another stock's quote makes 30 April the month's last trading date, on which stock "a" has no close.
    quotes.append({"stock_code": "other", "record_date": date(2024, 4, 30)})
    dividend = {
        "ex_dividend_date": date(2024, 2, 1),
        "rights_dividend_value": 1,
        "pre_ex_dividend_close_price": 10,
    }
    # 16:00 UTC starts the next day in the exchange's time zone. Q1 is filed last and must not override later quarters.
    balance_rows = [
        {"quarter": 2, "total_liabilities": 2, "created_at": utc_timestamp(1, 30, 15)},
        {"quarter": 3, "total_liabilities": 0, "created_at": utc_timestamp(1, 30, 16)},
        {"quarter": 1, "total_liabilities": 1, "created_at": utc_timestamp(3, 1, 0)},
    ]
    cashflow_rows = [
        {"quarter": 2, "operating_cashflow": 1, "created_at": utc_timestamp(2, 1, 0)},
        {"quarter": 4, "operating_cashflow": 4, "created_at": utc_timestamp(1, 1, 0)},
    ]
    amounts = {"total_assets": 10, "current_assets": 8, "current_liabilities": 4}
    signals = compute_monthly_signals(
        table(spark, schemas.DIVIDEND_YIELD, [dividend], stock_code="a"),
        table(spark, schemas.STOCK_PRICES, quotes * 2, stock_code="a"),
        table(
            spark,
            schemas.BALANCE_SHEET,
            balance_rows,
            stock_code="a",
            year=112,
            **amounts,
        ),
        table(
            spark, schemas.CASHFLOW_STATEMENT, cashflow_rows, stock_code="a", year=112
        ),
    )
    assert collect_tuples(signals, "month_end", *SIGNALS, "growth") == [
        (date(2024, 1, 31), 20, 200, None, 0, 1),
        (date(2024, 2, 29), 0, 200, 25, 11.111111111, 2),
        (date(2024, 5, 31), 0, 200, 25, 5, 1.5),
    ]


def test_rank_correlation_with_many_ties_across_partitions(spark, many_partitions):
    rng = random.Random(0)
    pairs = [
        (x := rng.choice([0, 0, rng.randint(1, 300)]), rng.randint(0, 9) + x // 50)
        for _ in range(3000)
    ]
    rows = [*(("large", x, y) for x, y in pairs), ("flat", 1, 1), ("flat", 1, 2)]
    result_df = rank_correlation(
        spark.createDataFrame(rows, "name string, x int, y int"), ["name"], "x", "y"
    )
    expected = statistics.correlation(*zip(*pairs), method="ranked")
    assert collect_tuples(result_df) == [
        ("flat", 2, None),
        ("large", 3000, pytest.approx(expected)),
    ]


def test_signal_correlations_exclude_null_ratios_and_require_three_stocks(spark):
    day = date(2024, 1, 31)
    rows = [
        (day, 1, 9, 5, 0, 1.1),
        (day, 2, 8, 5, 1, 1.2),
        (day, 3, 7, 5, 2, 1.3),
        (day, 0, None, 5, None, 0.5),
    ]
    assert collect_tuples(
        compute_signal_correlations(
            spark.createDataFrame(rows, ["month_end", *SIGNALS, "growth"])
        )
    ) == [
        (day, "cashflow_ratio", 4, None),
        (day, "current_ratio", 3, -1),
        (day, "debt_to_assets_ratio", 3, 1),
    ]
