"""Small helpers for array columns."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, lit, transform


def typed_lit(value: list | dict, sql_type: str) -> Column:
    """Create a nested literal of the given type. Unlike `lit`, it isn't built element by element and may be empty."""
    return from_json(lit(json.dumps(value)), sql_type)


def drop_first(items: Column) -> Column:
    return F.filter(items, lambda _, index: index > 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), body)[0]
