"""Per-stock timelines that combine prices and events into one row per day.

Reducing to one row per stock and day uses partial aggregation, so repeated intraday polls are combined before the
shuffle, and downstream window partitions hold at most one row per calendar day. A shared timeline turns as-of and
range joins into such windows, which keeps their cost linear however many events a stock has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldmill.operators.merge import stack
from yieldmill.schemas import STOCK_DAY


def build_timeline(*dfs: DataFrame) -> DataFrame:
    """Union the inputs into one row per stock and `record_date`, taking the maximum of every other column."""
    df = stack(*dfs)
    return df.groupBy(*STOCK_DAY).agg(
        *(F.max(name).alias(name) for name in df.columns if name not in STOCK_DAY)
    )


def stock_date_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy("stock_code").orderBy("record_date")


def cumulative_window() -> WindowSpec:
    """Return a window over a stock's rows up to and including the current row."""
    return stock_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
