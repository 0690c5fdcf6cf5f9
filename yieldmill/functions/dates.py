"""Column expressions for ROC and Gregorian dates, exchange local time and reporting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    convert_timezone,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    pmod,
    regexp_replace,
    replace,
    struct,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

from yieldmill.functions.text import first_match, strip
from yieldmill.periods import FILING_SEASONS, ROC_OFFSET

EXCHANGE_TIME_ZONE = "Asia/Taipei"

_ROC_COMPACT = r"\A([0-9]{3})([0-9]{2})([0-9]{2})\z"
_ROC_TEXT = r"\A([0-9]{1,3})年([0-9]{1,2})月([0-9]{1,2})日\z"
_SLASHED = r"(?U)\A\s*+((?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})\s*+\z"


def _parse_roc_date(text: Column, pattern: str) -> Column:
    """Parse an ROC date, converting the year before validation because leap years follow the Gregorian year number."""
    year = first_match(text, pattern, 1).cast("int") + ROC_OFFSET
    return concat(
        year.cast("string"), regexp_replace(text, pattern, "-$2-$3")
    ).try_cast("date")


def roc_compact_date(text: Column) -> Column:
    """Parse `1131024` as 2024-10-24; return null for any other format or an invalid date."""
    return _parse_roc_date(text, _ROC_COMPACT)


def roc_text_date(text: Column) -> Column:
    """Parse `113年2月29日`, padded or not, as 2024-02-29; return null for any other format or an invalid date."""
    return _parse_roc_date(strip(text), _ROC_TEXT)


def slashed_date(text: Column) -> Column:
    """Parse `2024/7/1` or `2024/07/01`, padded or not; return null for any other format or an invalid date."""
    return replace(first_match(text, _SLASHED, 1), lit("/"), lit("-")).try_cast("date")


def year_start(day: Column) -> Column:
    """Truncate a date to midnight on 1 January of its year, as a timestamp without a time zone."""
    return trunc(day, "year").cast("timestamp_ntz")


def market_time(instant: Column) -> Column:
    """Convert a timestamp to exchange local time. Uses epoch time, so the session time zone has no effect."""
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return convert_timezone(lit("UTC"), lit(EXCHANGE_TIME_ZONE), utc_timestamp)


def market_date(instant: Column) -> Column:
    """Return the date of a timestamp in the exchange's time zone."""
    return market_time(instant).cast("date")


def period_index() -> Column:
    """Return a sequential index for a row's `year` and `quarter`; consecutive quarters differ by one."""
    return expr("year * 4 + quarter - 1")


def period_code() -> Column:
    """Encode a row's `year` and `quarter` as one readable number, e.g. 1133 for 113 Q3."""
    return expr("year * 10 + quarter")


def period_columns(index: Column) -> tuple[Column, Column]:
    """Convert a `period_index` back to `year` and `quarter` columns."""
    return floor(index / 4).cast("int").alias("year"), (pmod(index, 4) + 1).cast(
        "int"
    ).alias("quarter")


def previous_quarter(day: Column) -> Column:
    """Return the last completed calendar quarter as a struct of ROC `year` and `quarter`."""
    three_months_ago = add_months(day, -3)
    return struct(
        (F.year(three_months_ago) - ROC_OFFSET).alias("year"),
        F.quarter(three_months_ago).alias("quarter"),
    )


def filing_season(day: Column) -> Column:
    """Return the reporting period whose statements are expected on `day`, as a struct of ROC `year` and `quarter`."""
    month_day = month(day) * 100 + dayofmonth(day)
    filing_quarter = coalesce(
        *(when(month_day >= m * 100 + d, quarter) for (m, d), quarter in FILING_SEASONS)
    )
    return struct(
        (F.year(day) - ROC_OFFSET).alias("year"), filing_quarter.alias("quarter")
    )
