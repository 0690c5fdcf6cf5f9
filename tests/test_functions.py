from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import collect_dicts
from yieldmill.functions import dates, numbers, text
from yieldmill.periods import Period, backfill_cutoff


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input in `cases` to its expected value."""

    def assert_cases(column_fn, cases, sql_type="string"):
        input_df = spark.createDataFrame(
            [[value] for value in cases], f"given {sql_type}"
        )
        results = collect_dicts(
            input_df.select(column_fn(col("given")).alias("result"))
        )
        assert (
            dict(zip(cases, (row["result"] for row in results), strict=True)) == cases
        )

    return assert_cases


NON_NUMERIC_VALUES = [
    None,
    "",
    "--",
    "-",
    "N/A",
    "(1,250)",
    "NaN",
    "inf",
    "1e3",
    "1d",
    ".5",
    "5.",
    "1 2",
    "１２",
    ",",
    "1\n2",
]


def test_number_or_null_parses_only_numeric_text(check):
    cases = {
        "1,234.5": 1234.5,
        "　-7\xa0": -7.0,
        "+007\n": 7.0,
        "9" * 400: None,
        "0" * 400 + "1": 1.0,
    }
    check(numbers.number_or_null, cases | dict.fromkeys(NON_NUMERIC_VALUES))


def test_to_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(check):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99999999.995": None,
        "1" * 50: None,
    }
    check(
        lambda value: numbers.to_decimal(value, "decimal(10,2)"),
        cases | {"0." + "4" * 60: Decimal("0.44")},
    )


def test_invalid_amounts_default_to_zero(check):
    cases = {"1,000": 1000, "100000000": 0} | dict.fromkeys(NON_NUMERIC_VALUES, 0)
    check(lambda value: numbers.number_or_zero(value, "decimal(10,2)"), cases)


def test_strips_thousands_separators_only_from_numbers(check):
    check(
        numbers.ungroup_digits,
        {"-1,234.50": "-1234.50", "a,b": "a,b", "(1,250)": "(1,250)", None: None},
    )


def test_rounding_is_half_to_even_on_the_scaled_double(check):
    check(
        lambda value: numbers.round_even(value, 2),
        {3.125: 3.12, 3.375: 3.38, 1.015: 1.01, None: None},
        "double",
    )


def test_replaces_non_finite_and_null_values(check):
    cases = {
        1.5: 1.5,
        float("inf"): 0.0,
        float("-inf"): 0.0,
        float("nan"): 0.0,
        None: 0.0,
    }
    check(lambda value: numbers.finite_or(value, 0.0), cases, "double")


def test_text_functions_handle_dashes_signs_blanks_and_stock_codes(check):
    check(text.dash_to_null, {"　－ ": None, "-": "-", " KY ": " KY ", None: None})
    check(text.sign_label, {"+": "plus", "-": "minus", "X": "X", None: None})
    check(text.is_blank, {None: True, " \r\n　\xa0": True, "": True, " x": False})
    check(
        text.listed_code,
        {"0050　a": "0050", "0050 a": None, "00501　a": None, "００５０　a": None},
    )


def test_roc_years_convert_to_gregorian_before_leap_day_validation(check):
    leap_day = date(2024, 2, 29)
    check(
        dates.roc_compact_date,
        {"1130229": leap_day}
        | dict.fromkeys(["1120229", "113022", "1130229\n", "x", None]),
    )
    cases = {" 113年2月29日　": leap_day, "99年01月05日": date(2010, 1, 5)}
    check(
        dates.roc_text_date,
        cases
        | dict.fromkeys(["112年2月29日", "2024年2月29日", "113年13月1日", "", None]),
    )


def test_history_dates_require_slash_separators(check):
    cases = dict.fromkeys(["2024/7/1", " 2024/07/01　"], date(2024, 7, 1))
    check(
        dates.slashed_date,
        cases
        | dict.fromkeys(["2024-07-01", "2023/02/29", "24/7/1", "0000/01/01", "2024/7"]),
    )


def test_market_time_ignores_session_time_zone(check):
    # The first two instants have the same wall-clock time in the session time zone because DST ends between them.
    instants = [datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (8, 9, 15, 16)]
    check(
        dates.market_time,
        {t: t.replace(tzinfo=None) + timedelta(hours=8) for t in instants},
        "timestamp",
    )


@pytest.mark.parametrize(
    ("day", "finished", "season"),
    [
        (date(2024, 2, 1), Period(112, 4), 2),
        (date(2024, 3, 31), Period(112, 4), 2),
        (date(2024, 4, 1), Period(113, 1), 1),
        (date(2024, 5, 15), Period(113, 1), 1),
        (date(2024, 5, 16), Period(113, 1), 2),
        (date(2024, 8, 14), Period(113, 2), 2),
        (date(2024, 8, 15), Period(113, 2), 3),
        (date(2024, 11, 14), Period(113, 3), 3),
        (date(2024, 11, 15), Period(113, 3), 4),
    ],
)
def test_derives_reporting_periods_from_run_date(day, finished, season):
    assert Period.last_finished(day) == finished
    assert Period.in_season(day) == Period(113, season)
    assert backfill_cutoff(day).index == finished.index - 1


def test_period_columns_match_python_implementation(check):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(366)]
    check(
        dates.previous_quarter,
        {day: vars(Period.last_finished(day)) for day in days},
        "date",
    )
    check(
        dates.filing_season, {day: vars(Period.in_season(day)) for day in days}, "date"
    )
