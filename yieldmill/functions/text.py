"""Column functions for whitespace, missing-value markers and stock exchange code formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    nullif,
    regexp_extract_all,
    substr,
    substring,
    when,
)

# Characters with the Unicode White_Space property. Spark's `trim` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Listing format for an ordinary share: a four-digit code, an ideographic space, then the name.
_LISTED_SHARE = "(?s)\\A([0-9]{4})\u3000(.*)"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return a capture group from the first match, or null if there is none. Evaluates `text` only once."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def dash_to_null(text: Column) -> Column:
    """Replace the register's "not applicable" marker (a full-width dash) with null. Other values are not trimmed."""
    return when(strip(text) != "－", text)


def sign_label(sign: Column) -> Column:
    """Map + to `plus` and - to `minus`. Other markers, such as X for "not comparable", are unchanged."""
    return when(sign == "+", "plus").when(sign == "-", "minus").otherwise(sign)


def split_industry_label(label: Column) -> tuple[Column, Column]:
    """Split a label like `01.水泥工業` into its code and name."""
    return substring(label, 1, 2), substr(label, lit(4))


def listed_code(cell: Column) -> Column:
    """Extract the stock code from a listing's first cell. Return null unless the security is an ordinary share."""
    return first_match(cell, _LISTED_SHARE, 1)


def listed_name(cell: Column) -> Column:
    """Extract the security name corresponding to `listed_code`."""
    return first_match(cell, _LISTED_SHARE, 2)
