"""Group stocks within an industry whose returns are strongly correlated, directly or through other stocks.

Each pair's correlation is computed over its shared dates, so hashing or indexing cannot safely prune stocks that
traded over the same period, and the work is quadratic in their number. Other pairs can be pruned: stocks are sorted
by date range and split into blocks, a stock is compared only with blocks whose dates overlap enough, and stocks that
are already connected are skipped. Each task processes a *tile*, or pair of blocks. It bounds the correlations with
one matrix product and computes only those that may reach the threshold. It emits at most one edge per stock, from
that stock to the smallest stock code in its connected component within the tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    zeroifnull,
)

from yieldmill.companies.register import get_stock_industries
from yieldmill.operators.components import connected_components
from yieldmill.operators.joins import join_summary
from yieldmill.operators.matrices import densify_rows
from yieldmill.operators.ordered import OrderedGroups
from yieldmill.prices.market import return_series
from yieldmill.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Row and column chunk sizes. Comparisons cover only the row chunk's date range, so smaller row chunks prune more.
_NARROW, _WIDE = 32, 512


def comovement_groups(
    prices: DataFrame,
    companies: DataFrame,
    threshold: float = 0.8,
    min_days: int = 60,
    block_size: int = 2048,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return each stock that has an industry and at least `min_days` returns, with its group's smallest code and size.

    Two stocks are linked if they share at least `min_days` dates and their correlation over those reaches `threshold`.
    `comparisons` counts the pairs whose inner product was computed.
    """
    series = return_series(prices).where(F.size("days") >= min_days)
    stocks = checkpoint(series.join(get_stock_industries(companies), "stock_code"))
    tiles = _assign_tiles(stocks, block_size, min_days).groupBy(
        "industry", "low_block", "high_block"
    )
    edges = tiles.applyInArrow(
        lambda tile: _find_correlated_links(tile, threshold, min_days, comparisons),
        "a string, b string",
    )
    roots = connected_components(edges).selectExpr(
        "node AS stock_code", "root AS group_code"
    )
    members = stocks.join(roots, "stock_code", "left").withColumn(
        "group_code", coalesce("group_code", "stock_code")
    )
    non_root_counts = roots.groupBy("group_code").agg(count("*").alias("n_others"))
    return join_summary(members, non_root_counts, ["group_code"], "left").select(
        "stock_code",
        "industry",
        "group_code",
        (zeroifnull("n_others") + 1).alias("group_size"),
    )


class CorrelationPrefilter:
    """Prunes pairs of mean-centred series by their inner product, with no false negatives.

    For two series with the same dates, the inner product determines the correlation. Where dates differ, the bound
    assumes the worst case: each series has its largest returns on exactly the dates missing from the other.
    """

    def __init__(
        self, values: np.ndarray, mask: np.ndarray, first: np.ndarray, last: np.ndarray
    ):
        self._values = values
        self._first = first
        self._last = last
        self._n_days = np.count_nonzero(mask, axis=1)
        self._n_gaps = last - first + 1 - self._n_days
        self._least_squares = np.sort(
            np.where(mask, values * values, np.inf), axis=1
        ).cumsum(axis=1)
        self._squares = self._least_squares[np.arange(len(values)), self._n_days - 1]

    def may_reach(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float, min_days: int
    ) -> np.ndarray:
        span = slice(self._first[rows].min(), self._last[rows].max() + 1)
        products = self._values[rows, span] @ self._values[columns, span].T
        rows = rows[:, None]
        overlap_ends = np.minimum(self._last[rows], self._last[columns])
        overlap = overlap_ends - np.maximum(self._first[rows], self._first[columns]) + 1
        n_shared = np.maximum(
            overlap - self._n_gaps[rows] - self._n_gaps[columns], max(min_days, 1)
        )
        (min_ss_x, correction_x), (min_ss_y, correction_y) = self._worst_case(
            rows, n_shared
        ), self._worst_case(columns, n_shared)
        tolerance = (
            1e-6 * np.sqrt(self._squares[rows]) * np.sqrt(self._squares[columns])
        )
        covariance_bound = products + np.sqrt(correction_x * correction_y) + tolerance
        return (covariance_bound >= threshold * np.sqrt(min_ss_x * min_ss_y)) | (
            threshold < 0
        )

    def _worst_case(
        self, stocks: np.ndarray, n_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bound the centred sum of squares from below and the mean correction from above, over `n_shared` or more dates."""
        min_sum_sq = self._least_squares[stocks, n_shared - 1]
        correction = (
            (self._n_days[stocks] - n_shared)
            * (self._squares[stocks] - min_sum_sq)
            / n_shared
        )
        return np.maximum(min_sum_sq - correction, 0), correction


def _assign_tiles(stocks: DataFrame, block_size: int, min_days: int) -> DataFrame:
    """Pair each stock with its own `block` and every other block in its industry whose dates overlap enough."""
    date_ranges = stocks.select(
        "stock_code",
        "industry",
        array_min("days").alias("first"),
        array_max("days").alias("last"),
    )
    ordered = OrderedGroups(date_ranges, ["industry"], ["first", "last", "stock_code"])
    numbered = ordered.with_running_total(lit(1), "n", "total").rows
    assignments = checkpoint(
        numbered.select(
            *date_ranges.columns, floor(col("n") / block_size).alias("block")
        )
    )
    block_ranges = assignments.groupBy("industry", col("block").alias("partner")).agg(
        F.min("first").alias("opens"), F.max("last").alias("closes")
    )
    overlap = least("last", "closes") - greatest("first", "opens") + 1
    stock_block_pairs = join_summary(assignments, block_ranges, ["industry"]).where(
        overlap >= min_days
    )
    return stock_block_pairs.join(stocks.drop("industry"), "stock_code").withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )


def _find_correlated_links(
    tile: pa.Table, threshold: float, min_days: int, comparisons: Accumulator | None
) -> pa.Table:
    """Return edges that produce the same connected components as all of the tile's correlated pairs."""
    tile = tile.sort_by("stock_code")
    values, mask = densify_rows(tile["days"], tile["returns"])
    # Correlation is shift-invariant. Centring first avoids catastrophic cancellation in the sums of squares.
    values -= mask * (values.sum(axis=1) / mask.sum(axis=1))[:, None]
    first, last, blocks = (tile[name].to_numpy() for name in ("first", "last", "block"))
    by_start = np.lexsort((last, first))
    low_rows, high_rows = (
        by_start[blocks[by_start] == tile[side][0].as_py()]
        for side in ("low_block", "high_block")
    )
    labels = np.arange(tile.num_rows)
    prefilter = CorrelationPrefilter(values, mask, first, last)
    for row_chunk in _chunk_rows(low_rows, _NARROW):
        span = slice(first[row_chunk].min(), last[row_chunk].max() + 1)
        overlap = np.minimum(last[high_rows] + 1, span.stop) - np.maximum(
            first[high_rows], span.start
        )
        for column_chunk in _chunk_rows(high_rows[overlap >= min_days], _WIDE):
            if np.ptp(labels[np.append(row_chunk, column_chunk)]) == 0:
                continue
            is_candidate = prefilter.may_reach(
                row_chunk, column_chunk, threshold, min_days
            )
            if comparisons:
                comparisons.add(is_candidate.size)
            left = row_chunk[is_candidate.any(axis=1)]
            right = column_chunk[is_candidate.any(axis=0)]
            x, y = values[left, span], values[right, span]
            is_correlated = _correlation_mask(
                x, mask[left, span], y, mask[right, span], y * y, threshold, min_days
            )
            rows, columns = np.nonzero(is_correlated)
            labels = _merge_groups(labels, left[rows], right[columns])
        # When a block is paired with itself, later chunks have already been compared with this one.
        high_rows = high_rows[~np.isin(high_rows, row_chunk)]
    non_roots = np.flatnonzero(labels != np.arange(tile.num_rows))
    return pa.table(
        {
            "a": tile["stock_code"].take(non_roots),
            "b": tile["stock_code"].take(labels[non_roots]),
        }
    )


def _chunk_rows(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _correlation_mask(
    x: np.ndarray,
    mask_x: np.ndarray,
    y: np.ndarray,
    mask_y: np.ndarray,
    y_sq: np.ndarray,
    threshold: float,
    min_days: int,
) -> np.ndarray:
    """Return whether each pair of `x` and `y` rows reaches the Pearson correlation threshold over its shared dates."""
    n = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    squares_x = n * ((x * x) @ mask_y.T)
    squares_y = n * (mask_x @ y_sq.T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    # Use a relative tolerance, since rounding error can give a constant series a nonzero variance.
    is_defined = (
        (n >= min_days)
        & (scaled_var_x > 1e-12 * squares_x)
        & (scaled_var_y > 1e-12 * squares_y)
    )
    return is_defined & (
        n * (x @ y.T) - sum_x * sum_y
        >= threshold * np.sqrt(np.abs(scaled_var_x * scaled_var_y))
    )


def _merge_groups(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of each `left` and `right` pair by union-find, labelling each with its smallest row index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
