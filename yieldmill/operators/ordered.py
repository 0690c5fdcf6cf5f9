"""Exact window calculations over groups that are too large for one task.

A standard window sends each group to a single task, which fails under skew, such as when one industry or one
frequently refetched company holds a third of the rows. Here the rows are range-partitioned into evenly sized
*slices*, regardless of group boundaries. A window runs within each slice of a group, and a summary with one row per
group and slice propagates the results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from yieldmill.session import checkpoint

SLICE_COLUMN = "_slice"


class OrderedGroups:
    """Grouped rows, range-partitioned into slices. `group` columns must be non-null and `order` unique per group."""

    def __init__(self, rows: DataFrame, group: Sequence[str], order: Sequence[str]):
        self.rows = (
            rows
            if SLICE_COLUMN in rows.columns
            else assign_slices(rows, *group, *order)
        )
        self.group, self.order = list(group), list(order)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, preserving their slice assignments."""
        return self._with(self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        return self._with(self.rows.withColumn(name, value))

    def pinned(self) -> OrderedGroups:
        """Checkpoint to truncate the lineage. Each step below reads its input twice, so use this in long chains."""
        return self._with(checkpoint(self.rows))

    def with_previous(self, column: str, name: str) -> OrderedGroups:
        """Add the lag of `column` within each group, null for the first row. Input values must be non-null."""
        return self._with_neighbour(column, name, max_by, lag)

    def with_next(self, column: str, name: str) -> OrderedGroups:
        """Add the lead of `column` within each group, null for the last row. Input values must be non-null."""
        return self._with_neighbour(column, name, min_by, lead)

    def with_running_total(
        self, weight: Column, running_column: str, total_column: str
    ) -> OrderedGroups:
        """Add the group's running sum of `weight`, excluding the current row, and the group total."""
        slice_sums = self.rows.groupBy(*self.group, SLICE_COLUMN).agg(
            F.sum(weight).alias("_sum")
        )
        offsets = slice_sums.select(
            *self.group,
            SLICE_COLUMN,
            (F.sum("_sum").over(self._across) - col("_sum")).alias(running_column),
            F.sum("_sum").over(Window.partitionBy(*self.group)).alias(total_column),
        )
        slice_running_sum = F.sum(weight).over(
            self._inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        joined = self.rows.join(offsets, [*self.group, SLICE_COLUMN])
        return self._with(
            joined.withColumn(
                running_column, col(running_column) + slice_running_sum - weight
            )
        )

    def _with_neighbour(
        self, column: str, name: str, agg_fn, offset_fn
    ) -> OrderedGroups:
        boundaries = self.rows.groupBy(*self.group, SLICE_COLUMN).agg(
            agg_fn(column, struct(*self.order)).alias(name)
        )
        adjacent_boundaries = boundaries.withColumn(
            name, offset_fn(name).over(self._across)
        )
        joined = self.rows.join(adjacent_boundaries, [*self.group, SLICE_COLUMN])
        return self._with(
            joined.withColumn(
                name, coalesce(offset_fn(column).over(self._inside), name)
            )
        )

    def _with(self, rows: DataFrame) -> OrderedGroups:
        return OrderedGroups(rows, self.group, self.order)

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)


def assign_slices(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition rows into even, numbered slices. The bounds are sampled, so checkpoint to keep them stable."""
    return checkpoint(
        rows.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def compute_value_ranks(
    rows: DataFrame, group: Sequence[str], value_column: str
) -> DataFrame:
    """For each group and distinct value, count the rows equal to it (`n_equal`), below it (`n_below`) and in total.

    The group total is returned as `n_all`.
    """
    counts = rows.groupBy(*group, value_column).agg(count("*").alias("n_equal"))
    ranks = OrderedGroups(counts, group, [value_column]).with_running_total(
        col("n_equal"), "n_below", "n_all"
    )
    return ranks.rows.drop(SLICE_COLUMN)


def exact_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one column per named quantile q for each group, interpolated at sorted position q * (n - 1)."""

    def get_value_at(position: Column) -> Column:
        contains_position = (col("n_below") <= position) & (
            position < col("n_below") + col("n_equal")
        )
        return F.max(when(contains_position, col(value_column)))

    def interpolate_quantile(q: float) -> Column:
        position = (col("n_all") - 1) * q
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    ranks = compute_value_ranks(rows, group, value_column)
    return ranks.groupBy(*group).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
