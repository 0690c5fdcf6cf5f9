"""Row filters designed for predicate pushdown to the Parquet scan."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from yieldmill.periods import Period


def in_periods(first: Period | None, last: Period | None) -> Column:
    """Build a predicate for `year` and `quarter` being in an inclusive range. None leaves that end unbounded."""
    conditions = ["true"]
    if first:
        conditions.append(
            f"(year > {first.year} OR year = {first.year} AND quarter >= {first.quarter})"
        )
    if last:
        conditions.append(
            f"(year < {last.year} OR year = {last.year} AND quarter <= {last.quarter})"
        )
    return F.expr(" AND ".join(conditions))


def filter_periods(
    df: DataFrame, first: Period | None = None, last: Period | None = None
) -> DataFrame:
    """Keep rows within an inclusive range of periods."""
    return df.where(in_periods(first, last))


def filter_years(df: DataFrame, date_col: str, first: int, last: int) -> DataFrame:
    """Keep rows whose `date_col` falls within an inclusive range of Gregorian years."""
    return df.where(col(date_col).between(date(first, 1, 1), date(last, 12, 31)))


def build_range_predicate(df: DataFrame, columns: Sequence[str]) -> Column | None:
    """Build a predicate bounding each column by its min and max in `df`. Return None if `df` is empty."""
    min_max_exprs = (array(F.min(name), F.max(name)) for name in columns)
    n_rows, *ranges = (
        column[0].as_py()
        for column in df.agg(count("*"), *min_max_exprs).toArrow().columns
    )
    if not n_rows:
        return None
    dtypes, predicate = dict(df.dtypes), lit(True)
    for name, bounds in zip(columns, ranges, strict=True):
        # Pass bounds as strings so timestamps keep their UTC offset, or stay naive, in any local time zone.
        predicate &= col(name).between(
            *(
                lit(None if bound is None else str(bound)).cast(dtypes[name])
                for bound in bounds
            )
        )
    return predicate


def exclude_codes(df: DataFrame, code_col: str, codes: Collection[str]) -> DataFrame:
    """Drop rows whose `code_col` is in `codes`. Unlike NOT IN, this keeps rows with a null code."""
    return df.where(col(code_col).isNull() | ~col(code_col).isin(list(codes)))


def drop_incomplete(
    df: DataFrame, kept: Sequence[str | Column], parsed: Mapping[str, Column]
) -> DataFrame:
    """Select the `kept` and `parsed` columns, dropping rows where any `parsed` column is null.

    Catalyst inlines a column's expression into any filter on it, which would parse every string twice. It doesn't
    push filters on a generator's output below it, so a single-row generator serves as an optimization barrier.
    """
    parsed_struct = struct(*(expr.alias(name) for name, expr in parsed.items()))
    return df.select(*kept, inline(array(parsed_struct))).dropna(subset=list(parsed))
