"""Column functions for parsing numeric strings and computing ratios.

A string is *numeric* if, after trimming and removing commas, it consists of an optional sign, ASCII digits and an
optional fractional part. Spark's built-in cast is both too strict (`1,234`) and too lenient (`NaN`, `1e3`, `1d`).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, replace, rint, try_divide, when

from yieldmill.functions.text import first_match

# Commas are allowed anywhere in a number.
_NUMERIC = r"(?U)\A\s*+(,*+[+-]?+,*+[0-9][0-9,]*+(?:\.,*+[0-9][0-9,]*+)?+)\s*+\z"

# Fast path for the common case: no padding, and too short to overflow a double.
_PLAIN_NUMBER = r"\A-?[0-9][0-9,]{0,99}(?:\.[0-9]+)?\z"


def is_numeric(text: Column) -> Column:
    """Return whether the string is numeric, or null for null input."""
    return text.rlike(_NUMERIC)


def remove_commas(text: Column) -> Column:
    return replace(text, lit(","))


def ungroup_digits(cell: Column) -> Column:
    """Remove thousands separators from numeric strings, leaving other strings unchanged."""
    return when(cell.contains(",") & is_numeric(cell), remove_commas(cell)).otherwise(
        cell
    )


def _cast_numeric(
    text: Column,
    sql_type: str,
    validate: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Cast a numeric string to `sql_type`, or return null. `validate` is applied only on the slow path."""
    slow_path = validate(
        remove_commas(first_match(text, _NUMERIC, 1)).try_cast(sql_type)
    )
    return when(
        text.rlike(_PLAIN_NUMBER), remove_commas(text).try_cast(sql_type)
    ).otherwise(slow_path)


def finite_or(value: Column, default: float | None = None) -> Column:
    """Replace null, NaN and infinite values with `default`."""
    return when(F.abs(value) < math.inf, value).otherwise(default)


def number_or_null(text: Column) -> Column:
    """Parse a numeric string as a double, returning null for any other input."""
    return _cast_numeric(text, "double", finite_or)


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string as a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return _cast_numeric(text, decimal_type)


def decimal_or_zero(value: Column, decimal_type: str) -> Column:
    """Cast the value to a decimal, returning 0 if it is null or overflows."""
    return coalesce(value.try_cast(decimal_type), lit(0).cast(decimal_type))


def number_or_zero(text: Column, decimal_type: str) -> Column:
    """Parse a financial statement amount, defaulting to 0 if it is missing or invalid."""
    return coalesce(to_decimal(text, decimal_type), expr(f"CAST(0 AS {decimal_type})"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if either operand is null or the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage. Division comes first because the order affects the last digit."""
    return ratio(numerator, denominator) * 100


def round_even(value: Column, digits: int) -> Column:
    """Round half to even at `digits` decimal places by scaling in double precision.

    This differs from `bround`, which uses a double's decimal representation: the binary value of 1.015 is
    slightly below 1.015, so it rounds to 1.01 here.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)
