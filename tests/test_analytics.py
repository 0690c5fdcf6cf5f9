"""Test the dividend, price and financial ratio calculations against worked examples."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import at, collect_dicts, sort_rows, table, collect_tuples
from yieldmill import schemas
from yieldmill.dividends import recovery, returns, studies, yields
from yieldmill.prices import market, series
from yieldmill.statements import ratios


def july(day):
    return date(2024, 7, day)


def create_table_df(spark, spec, names, *rows, **defaults):
    return table(
        spark,
        spec,
        [dict(zip(names.split(), row, strict=True)) for row in rows],
        **defaults,
    )


def dividends(spark, *rows):
    columns = (
        "stock_code ex_dividend_date pre_ex_dividend_close_price rights_dividend_value"
    )
    return create_table_df(spark, schemas.DIVIDEND_YIELD, columns, *rows)


def closes(spark, *rows):
    return create_table_df(
        spark, schemas.STOCK_PRICES, "stock_code record_date closing_price", *rows
    )


# (stock code, ex-dividend date, previous close, highs by day of July, expected recovery flag, expected days to recover)
RECOVERY_CASES = [
    ("same day", july(1), 100, {1: 100}, True, 1),
    ("untraded days count", july(1), 100, {1: 98, 4: 99.99}, True, 4),
    ("closed ex-date", july(6), 100, {8: 101}, True, 2),
    ("last date excluded", july(1), 100, {9: 101}, False, None),
    ("unless it is the ex-date", july(9), 100, {9: 101}, True, 1),
    ("next dividend", july(1), 100, {3: 101}, False, None),
    ("next dividend", july(3), 100, {}, True, 1),
    ("next is in the future", july(1), 100, {9: 101}, True, 7),
    ("next is in the future", july(20), 100, {}, False, None),
    ("no quotes", july(1), 100, {}, None, None),
    ("compared in doubles", july(1), 10.05, {2: 10.04}, False, None),
    ("repeated", july(1), 100, {2: 101, 3: 50, 5: 120}, True, 2),
    ("repeated", july(1), 100, {2: 99}, True, 2),
    ("repeated", july(1), 110, {}, True, 5),
    ("before all prices", date(2020, 1, 2), 100, {1: 101}, True, 2),
    ("null high", july(1), 100, {2: None}, False, None),
    ("null close", july(1), None, {2: 101}, False, None),
    ("only earlier quotes", july(4), 100, {1: 200}, False, None),
]


def test_recovery_rules(spark):
    highs = [
        (code, july(day), high)
        for code, _, _, highs_by_day, *_ in RECOVERY_CASES
        for day, high in highs_by_day.items()
    ]
    calendar_rows = [("other", july(day), 1) for day in (1, 2, 3, 4, 5, 8, 9)]
    prices_df = create_table_df(
        spark,
        schemas.STOCK_PRICES,
        "stock_code record_date highest_price",
        *highs,
        *calendar_rows,
    )
    result_df = recovery.fill_dividend(
        dividends(spark, *((*case[:3], 1) for case in RECOVERY_CASES)), prices_df
    )
    assert collect_tuples(result_df) == sort_rows(
        (*case[:2], *case[4:]) for case in RECOVERY_CASES
    )


def test_fill_sensitivity_reports_all_settings_for_empty_input(spark):
    counts = collect_tuples(
        studies.compute_fill_sensitivity(dividends(spark), closes(spark)),
        "n_filled",
        "n_unpriced",
        "mean_days",
    )
    assert counts == [(0, 0, None)] * 6


def test_margins_require_numeric_inputs_and_nonzero_revenue(spark):
    income_df = create_table_df(
        spark,
        schemas.INCOME_STATEMENT,
        "operating_revenue operating_cost operating_profit net_profit basic_eps",
        (" 1,000 ", "600", "250", "125", "1.5"),
        ("-100", "0", "10", "10", "0"),
        ("0", "1", "1", "1", "1"),
        ("1", "--", "1", "1", "1"),
        ("1", "1", "1", "1", None),
        gross_profit="999",
    )
    margins = [row[3:] for row in collect_tuples(ratios.income_ratios(income_df))]
    assert margins == [(-100, 100, -10, -10, 0), (400, 40, 25, 12.5, 1.5)]


def test_undefined_debt_ratios_are_zero(spark):
    columns = "total_liabilities total_assets current_assets current_liabilities"
    balance_df = create_table_df(
        spark,
        schemas.BALANCE_SHEET,
        columns,
        (1, 3, 5, 2),
        (1, 32, 5, 0),
        (None, 1, 10**17, "0.01"),
    )
    actual = [
        tuple(map(str, row[3:]))
        for row in collect_tuples(ratios.debt_ratios(balance_df))
    ]
    assert actual == [("0.00", "0.00"), ("3.12", "0.00"), ("33.33", "250.00")]


def test_cashflow_ratio_upsert_preserves_created_at(spark, warehouse):
    def append_rows(spec, amount_column, *rows):
        warehouse[spec].append(
            create_table_df(
                spark, spec, f"stock_code year {amount_column}", *rows, quarter=1
            )
        )

    def upsert_and_collect(hour):
        stored_df = ratios.store_cashflow_ratio(warehouse, loaded_at=at(hour)).read(
            lineage=True
        )
        return collect_tuples(
            stored_df, "current_liabilities", "cashflow_ratio", "created_at"
        )

    append_rows(
        schemas.CASHFLOW_STATEMENT, "operating_cashflow", ("a", 103, -1), ("a", 102, 5)
    )
    assert upsert_and_collect(2) == [(None, 0, at(2))]
    append_rows(schemas.BALANCE_SHEET, "current_liabilities", ("a", 103, 3))
    assert upsert_and_collect(1) == [(3, Decimal("-33.3333"), at(2))]


def test_dividend_yield_filters_invalid_history_rows(spark):
    retained_rows = [
        ("2.5", "75"),
        ("2.5", "0"),
        ("2.5", "halted"),
        ("10.5", "1,050.004"),
        ("0.00001", "1"),
    ]
    dropped_rows = [
        ("-", "75"),
        ("0.00", "75"),
        ("1000000", "75"),
        ("2.5", "-"),
        ("2.5", None),
        (None, "75"),
    ]
    columns = "rights_dividend_value pre_ex_dividend_close_price"
    defaults = {"dropa": "", "dropb": "-", "ex_dividend_date": "2024/7/1"}
    history_df = create_table_df(
        spark,
        schemas.DIVIDEND_HISTORY,
        columns,
        *retained_rows,
        *dropped_rows,
        **defaults,
    )
    assert collect_tuples(yields.dividend_yield(history_df), "dividend_yield") == [
        (None,),
        (None,),
        (0,),
        (1,),
        (3.333,),
    ]


def test_consistent_yield_averages_by_year_and_retains_stored_payers(spark, warehouse):
    steady = [
        ("steady", date(year, 1, 1), value)
        for year, value in enumerate((2, 1, 1, None, 1), 2020)
    ]
    lapsed = [("lapsed", date(year, 12, 31), 1) for year in range(2019, 2024)]
    columns = "stock_code ex_dividend_date dividend_yield"
    dividends_df = create_table_df(
        spark,
        schemas.DIVIDEND_YIELD,
        columns,
        *steady,
        *lapsed,
        ("steady", date(2020, 12, 31), 4),
    )
    payers = collect_tuples(yields.consistent_yield(dividends_df, 2024))
    assert [row[1:] for row in payers] == [
        ("steady", mean) for mean in (3, 1, 1, None, 1)
    ]
    for year in (2023, 2024):
        stored_df = yields.store_consistent_yield(warehouse, dividends_df, year).read()
    assert collect_tuples(stored_df.groupBy("stock_code").count()) == [
        ("lapsed", 5),
        ("steady", 5),
    ]


def test_trailing_yield_window_is_exactly_365_days(spark):
    days = [july(1) + timedelta(n) for n in (-1, 0, 364, 365)]
    dividends_df = dividends(spark, ("a", july(1), 50, 2), ("a", july(1), 50, 1))
    trailing_df = returns.trailing_yield(
        dividends_df, closes(spark, *(("a", day, 50) for day in days))
    )
    assert [row[3:] for row in collect_tuples(trailing_df)] == [
        (0, 0, 0),
        (2, 1, 4),
        (2, 1, 4),
        (0, 0, 0),
    ]


def test_rolling_high_window_is_exactly_365_days(spark):
    offsets = [0, 1, 200, 364, 365, 366, 564, 565, 729, 730, 1500]
    history = [(july(1) + timedelta(n), 2000 - n + 300 * (n == 200)) for n in offsets]
    expected = [
        (
            day,
            max(
                close
                for other_day, close in history
                if 0 <= (day - other_day).days < 365
            ),
        )
        for day, _ in history
    ]
    stats_df = series.rolling_stats(closes(spark, *(("a", *row) for row in history)))
    assert collect_tuples(stats_df, "record_date", "high_365") == expected


def test_reinvestment_is_exact_until_share_count_overflows(spark):
    shares_held, cash, expected = 1000, 0, []
    for day in range(1, 7):
        shares_bought, cash = divmod(cash + shares_held * 999_993, 7)
        shares_held += shares_bought
        expected.append((july(day), shares_held if shares_held < 2**63 else None))
    result_df = returns.simulate_reinvestment(
        dividends(spark, *(("a", july(day), 100, "99.9993") for day in range(1, 7)))
    )
    assert collect_tuples(result_df, "ex_dividend_date", "shares_held") == expected
    assert expected[2][1] > 2**53 and expected[-1][1] is None


@pytest.mark.parametrize(
    ("dividend", "last_close"), [(1, 110), (90, 0.001), (0.0001, 1e9), (150, 100)]
)
def test_irr_gives_zero_npv_for_extreme_cash_flows(spark, dividend, last_close):
    prices_df = closes(
        spark,
        ("a", july(1), 100),
        ("a", july(1) + timedelta(1500), last_close),
        ("brief", july(1), 1),
    )
    dividends_df = dividends(
        spark, ("a", july(1), 100, 5), ("a", july(2), 100, dividend)
    )
    (row,) = collect_dicts(returns.holding_irr(dividends_df, prices_df))
    factor = row["annual_factor"]
    assert row["n_dividends"] == 1
    assert dividend / factor ** (1 / 365) + last_close / factor ** (
        1500 / 365
    ) == pytest.approx(100, rel=1e-12)


def test_drawdown_uses_latest_peak_and_earliest_trough(spark):
    price_paths = {
        "fell": [10, 8, 10, 5, 0, 5, 10, 5],
        "rose": [1, 1, 2],
        "sank": [4, 3],
    }
    prices_df = closes(
        spark,
        *(
            (code, july(n), close)
            for code, path in price_paths.items()
            for n, close in enumerate(path, 1)
        ),
    )
    assert collect_tuples(series.max_drawdown(prices_df)) == [
        ("fell", 50, july(3), july(4), july(7)),
        ("rose", 0, None, None, None),
        ("sank", 25, july(1), july(2), None),
    ]


def test_beta_and_correlation_are_null_for_zero_variance(spark):
    flat = [("flat", july(n), 5) for n in range(1, 9)]
    moving = [("moving", july(n), 5 + n % 3) for n in range(1, 9)]
    assert collect_tuples(market.stock_beta(closes(spark, *flat), min_days=7)) == [
        ("flat", 7, None, None)
    ]
    expected = [("flat", 7, 0, None), ("moving", 7, pytest.approx(2), pytest.approx(1))]
    assert (
        collect_tuples(market.stock_beta(closes(spark, *flat, *moving), min_days=7))
        == expected
    )


def test_pivot_prices_includes_every_trading_date(spark):
    prices_df = closes(
        spark, ("0050", july(1), 1), ("0050", july(1), 2), ("other", july(2), 3)
    )
    pivoted_df = series.pivot_prices(prices_df, ["0050", "9999"], "closing_price")
    assert pivoted_df.columns == ["record_date", "0050", "9999"]
    assert collect_tuples(pivoted_df) == [(july(1), 2, None), (july(2), None, None)]
