"""Test reports on small inputs with hand-calculated expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from tests.support import collect_tuples
from tests.test_analytics import closes, dividends, july, create_table_df
from yieldmill import schemas
from yieldmill.companies import register
from yieldmill.dividends import (
    announcements,
    portfolios,
    recovery,
    returns,
    studies,
    yields,
)
from yieldmill.prices import quality, series
from yieldmill.statements import fundamentals


def highs(spark, *rows):
    return create_table_df(
        spark, schemas.STOCK_PRICES, "stock_code record_date highest_price", *rows
    )


def create_companies(spark, *rows):
    return create_table_df(spark, schemas.COMPANY_INFO, "stock_code industry", *rows)


def industries(spark):
    return create_table_df(
        spark, schemas.INDUSTRY, "industry_code industry_name", ("01", "cement")
    )


def test_scorecard_includes_periods_from_any_statement(spark):
    key = {"stock_code": "a", "year": 113}
    balance_data = (
        "quarter total_assets total_liabilities current_assets current_liabilities",
        (1, 200, 50, 60, 40),
    )
    income_data = (
        "quarter operating_revenue operating_cost operating_profit net_profit basic_eps",
        (2, "200", "150", "20", "10", "1.5"),
    )
    result_df = fundamentals.build_scorecard(
        create_table_df(spark, schemas.BALANCE_SHEET, *balance_data, **key),
        create_table_df(
            spark,
            schemas.CASHFLOW_STATEMENT,
            "quarter operating_cashflow",
            (1, 10),
            **key,
        ),
        create_table_df(spark, schemas.INCOME_STATEMENT, *income_data, **key),
        create_companies(spark, ("a", "01"), ("a", "01")),
        industries(spark),
    )
    assert collect_tuples(result_df) == [
        ("a", 113, 1, "cement", 25, 150, 25, None, None, None, None),
        ("a", 113, 2, "cement", None, None, None, 25, 10, 5, 1.5),
    ]


def test_income_growth_converts_ytd_revenue_to_quarterly(spark):
    ytd_revenue = [
        (112, 1, "100"),
        (112, 2, "220"),
        (112, 3, "360"),
        (112, 4, "520"),
        (113, 1, "150"),
        (113, 3, "500"),
    ]
    income_df = create_table_df(
        spark,
        schemas.INCOME_STATEMENT,
        "year quarter operating_revenue",
        *ytd_revenue,
        stock_code="a",
    )
    actual = collect_tuples(
        fundamentals.compute_income_growth(income_df),
        "year",
        "quarter",
        "revenue",
        "ttm_revenue",
        "revenue_growth",
    )
    assert [row[2:] for row in actual] == [
        *[(100, None, None), (120, None, None), (140, None, None), (160, 520, None)],
        *[(150, 570, 50), (None, None, None)],
    ]


def test_return_on_equity_averages_two_year_end_balances(spark):
    key = {"stock_code": "a", "quarter": 4}
    income_data = (
        "year operating_revenue net_profit",
        (111, "1", "1"),
        (112, "600", "30"),
    )
    balance_df = create_table_df(
        spark,
        schemas.BALANCE_SHEET,
        "year total_assets total_equity",
        (111, 200, 80),
        (112, 400, 120),
        **key,
    )
    result_df = fundamentals.return_on_equity(
        create_table_df(spark, schemas.INCOME_STATEMENT, *income_data, **key),
        balance_df,
    )
    assert collect_tuples(result_df) == [approx(("a", 112, 5, 2, 3, 30))]


def test_recovery_curve_handles_right_censored_windows(spark):
    dividends_df = dividends(
        spark, *((code, july(1), 10, 1) for code in "abc"), ("late", july(3), 10, 1)
    )
    prices_df = highs(
        spark,
        ("a", july(1), 10),
        ("b", july(1), 9),
        ("b", july(3), 10),
        ("late", july(2), 9),
        *(("c", july(n), 9) for n in (1, 4, 5)),
    )
    expected = [
        (1, 4, 1, 0, 0.75),
        (2, 3, 0, 1, 0.75),
        (3, 2, 1, 0, 0.375),
        (4, 1, 0, 1, 0.375),
    ]
    assert collect_tuples(studies.recovery_curve(dividends_df, prices_df)) == expected


def test_event_study_starts_on_first_trading_date_on_or_after_ex_date(spark):
    days = july(5), july(8), july(9)
    prices_df = closes(
        spark, *zip("aaa", days, (100, 90, 99)), *zip("bbb", days, (50, 50, 50))
    )
    actual = collect_tuples(
        studies.event_study(dividends(spark, ("a", july(6), 100, 10)), prices_df)
    )
    assert actual == [approx((0, 1, -0.1, -0.05)), approx((1, 1, 0.1, 0.05))]


def test_event_study_includes_overlapping_events_and_both_window_bounds(spark):
    prices_df = closes(
        spark, *zip("aaaaaa", map(july, (3, 4, 5, 8, 9, 10)), (1, 2, 6, 24, 120, 720))
    )
    dividends_df = dividends(
        spark,
        *(("a", july(day), 100, 10) for day in (2, 6, 7, 7, 9, 11)),
        (None, july(8), 100, 10),
    )
    actual = collect_tuples(
        studies.event_study(dividends_df, prices_df, days_before=1, days_after=1)
    )
    assert actual == [
        approx((-1, 3, 7 / 3, 0)),
        approx((0, 3, 10 / 3, 0)),
        approx((1, 3, 13 / 3, 0)),
    ]


def test_price_adjustment_compounds_later_dividends_and_ignores_future_ex_dates(spark):
    dividends_df = dividends(
        spark,
        ("a", july(2), 100, 10),
        ("a", july(2), 100, 10),
        ("a", july(3), 90, 45),
        ("a", july(9), 45, 9),
    )
    prices_df = closes(
        spark, ("a", july(1), 100), ("a", july(2), 90), ("a", july(3), 45)
    )
    actual = collect_tuples(
        returns.adjusted_prices(dividends_df, prices_df), "adjustment", "adjusted_close"
    )
    assert actual == [approx((0.45, 45)), approx((0.5, 45)), (1, 45)]


def test_book_value_takes_effect_the_day_after_it_is_stored(spark):
    def utc_timestamp(day):
        """Return the UTC timestamp for 01:00 Taipei time on the given day of July 2024."""
        return datetime(2024, 7, day - 1, 17, tzinfo=UTC)

    balance_data = (
        "quarter created_at reference_net_value",
        (2, utc_timestamp(2), 20),
        (1, utc_timestamp(3), 10),
    )
    balance_df = create_table_df(
        spark, schemas.BALANCE_SHEET, *balance_data, stock_code="a", year=113
    )
    result_df = series.price_to_book(
        closes(spark, *(("a", july(day), 30) for day in (2, 3, 4))), balance_df
    )
    assert collect_tuples(result_df, "record_date", "price_to_book") == [
        (july(2), None),
        (july(3), 1.5),
        (july(4), 1.5),
    ]


def test_dividend_windows_end_at_next_ex_date_or_last_trading_date(spark):
    quotes = (("a", july(day), 10 + day, day) for day in range(1, 6))
    prices_df = create_table_df(
        spark,
        schemas.STOCK_PRICES,
        "stock_code record_date highest_price lowest_price",
        *quotes,
    )
    dividends_df = dividends(
        spark, ("a", july(1), 1, 1), ("a", july(4), 1, 1), ("b", july(2), 1, 1)
    )
    assert collect_tuples(recovery.dividend_windows(dividends_df, prices_df)) == [
        ("a", july(1), july(4), True, 3, 13, 1),
        ("a", july(4), july(5), True, 1, 14, 4),
        ("b", july(2), july(5), False, 0, None, None),
    ]


def test_gaps_are_measured_in_trading_days(spark):
    prices_df = closes(
        spark,
        *(("always", july(n), 1) for n in (1, 2, 5, 8, 9)),
        ("a", july(1), 1),
        ("a", july(2), 0),
        ("a", july(8), 1),
    )
    assert collect_tuples(quality.trading_gaps(prices_df)) == [
        ("a", july(2), july(5), 2, True),
        ("a", july(9), july(9), 1, False),
    ]


def test_crawled_close_is_compared_with_previous_trading_day_close(spark):
    prices_df = closes(
        spark,
        *((code, july(5), 10) for code in ("right", "wrong", "none")),
        ("right", july(8), 9),
    )
    dividends_df = dividends(
        spark,
        ("right", july(8), 10, 1),
        ("wrong", july(6), 11, 1),
        ("none", july(8), None, 1),
    )
    expected = [
        ("none", july(8), None, july(5), 10),
        ("wrong", july(6), 11, july(5), 10),
    ]
    assert (
        collect_tuples(yields.find_close_mismatches(dividends_df, prices_df))
        == expected
    )


def test_payout_ratio_uses_prior_year_eps(spark):
    dividends_df = dividends(
        spark,
        ("a", july(1), 10, 1),
        ("a", july(1), 10, 1),
        ("a", july(9), 10, 2),
        ("loss", july(1), 10, 1),
    )
    income_data = (
        "stock_code year basic_eps",
        ("a", 112, "4"),
        ("a", 113, "1"),
        ("loss", 112, "-2"),
    )
    result_df = yields.payout_ratios(
        dividends_df,
        create_table_df(spark, schemas.INCOME_STATEMENT, *income_data, quarter=4),
    )
    assert collect_tuples(result_df) == [
        ("a", 2024, 3, 4, 75, True),
        ("loss", 2024, 1, -2, None, False),
    ]


def test_unclassified_stocks_report_each_reason(spark):
    companies_df = create_companies(
        spark, ("a", "01"), ("b", None), ("c", "1"), ("c", "1")
    )
    prices_df = closes(spark, *((code, july(1), 1) for code in "abcdd"))
    actual = collect_tuples(
        register.unclassified_stocks(
            {"prices": prices_df}, companies_df, industries(spark)
        )
    )
    assert [row[1:] for row in actual] == [
        ("b", 1, "no_industry"),
        ("c", 1, "unknown_industry"),
        ("d", 2, "unregistered"),
    ]


def test_open_dividends_include_suspended_stocks(spark):
    quotes = (
        ("suspended", july(1), 11, 8),
        ("low", july(2), 9, 5),
        ("filled", july(3), 10, 10),
    )
    prices_df = create_table_df(
        spark,
        schemas.STOCK_PRICES,
        "stock_code record_date highest_price closing_price",
        *quotes,
    )
    dividends_df = dividends(
        spark,
        *(
            (code, july(2), 10, 1)
            for code in ("suspended", "low", "filled", "never quoted")
        ),
    )
    expected = [
        ("low", july(2), 2, 10, 9, 5, 100),
        ("suspended", july(2), 2, 10, None, 8, 25),
    ]
    assert collect_tuples(recovery.open_dividends(dividends_df, prices_df)) == expected


def test_holding_irr_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(returns, "_NEWTON_STEPS", 1)
    prices_df = closes(spark, ("a", date(2020, 1, 2), 10), ("a", july(1), 10))
    with pytest.raises(PySparkException, match="did not converge"):
        returns.holding_irr(
            dividends(spark, ("a", date(2020, 2, 3), 10, 8)), prices_df
        ).collect()


def test_total_return_includes_dividends_on_non_trading_days(spark):
    prices_df = closes(
        spark,
        ("a", july(5), 100),
        ("a", july(8), 90),
        ("b", july(5), 10),
        ("b", july(8), 12),
    )
    dividends_df = dividends(
        spark,
        ("a", july(5), 1, 50),
        ("a", july(6), 1, 3),
        ("a", july(6), 1, 4),
        ("a", july(8), 1, 6),
    )
    ((_, day, *metrics),) = collect_tuples(
        portfolios.total_return_index(
            dividends_df, prices_df, create_companies(spark, ("a", "01"), ("b", "01"))
        )
    )
    assert (day, metrics) == (july(8), approx([2, 2, 1.1, 110, 105]))


def test_portfolios_group_five_year_dividend_payers_by_yield(spark):
    payers = [
        ("high", 2019, 8),
        ("low", 2019, 2),
        ("young", 2020, 9),
        ("late", 2019, 9),
    ]
    payouts = (
        (code, date(year, 7, 2), 1, yield_pct)
        for code, first_year, yield_pct in payers
        for year in range(first_year, 2025)
    )
    payouts = create_table_df(
        spark,
        schemas.DIVIDEND_YIELD,
        "stock_code ex_dividend_date rights_dividend_value dividend_yield",
        *payouts,
    )
    initial_closes = ((code, july(1), 10) for code in ("high", "low", "young"))
    result_df = portfolios.backtest(
        portfolios.build_holdings(
            payouts,
            closes(spark, *initial_closes, ("high", july(3), 14), ("late", july(3), 1)),
        )
    )
    assert collect_tuples(result_df) == [
        (2024, 1, 1, 8, 1.5, 1.25, 1.5),
        (2024, 3, 1, 2, 1, 1.25, 1),
    ]


def test_combined_yield_falls_back_to_announcement_when_history_has_no_price(spark):
    history_df = dividends(spark, ("both", july(1), 50, 1), ("no price", july(1), 0, 9))
    cash_dividends_df = dividends(
        spark, *((code, july(1), 40, 2) for code in ("both", "no price", "notice only"))
    )
    events_df = cash_dividends_df.selectExpr(
        "* EXCEPT (dividend_yield)", "'cash' AS event_type"
    )
    actual = collect_tuples(
        announcements.combine_yields(events_df, history_df),
        "stock_code",
        "rights_dividend_value",
        "dividend_yield",
        "source",
    )
    assert actual == [
        ("both", Decimal(1), 2, "history"),
        ("no price", 2, 5, "notice"),
        ("notice only", 2, 5, "notice"),
    ]
