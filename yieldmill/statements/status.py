"""Track which requested periods were fetched successfully and which need a retry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from yieldmill.functions.dates import period_columns
from yieldmill.operators.filters import build_range_predicate
from yieldmill.operators.headers import require_headers
from yieldmill.operators.merge import filter_new_rows, stack
from yieldmill.periods import Period
from yieldmill.schemas import FETCH_ORDER, PERIOD
from yieldmill.session import cached
from yieldmill.sources.statements import CASHFLOW_SPEC, KINDS, statement_tables
from yieldmill.warehouse import Table

REQUEST_KEY = ["market", "kind", *PERIOD]


def explode_period_range(df: DataFrame, first: Period, last: Period) -> DataFrame:
    """Explode each row into one row per period from `first` to `last` inclusive. Return no rows if `first > last`."""
    indexes = sequence(lit(first.index), lit(last.index))
    exploded = df.where(lit(first <= last)).withColumn("_index", explode(indexes))
    return exploded.select(*df.columns, *period_columns(col("_index")))


def build_expected_requests(
    pages: DataFrame, kinds: Sequence[str], first: Period, last: Period
) -> DataFrame:
    """Build one expected request per kind and period for every market present in `pages`."""
    markets = pages.select("market").distinct()
    return explode_period_range(
        markets.withColumn("kind", explode(lit(list(kinds)))), first, last
    )


def build_requests_for_known_markets(
    status: Table, pages: DataFrame, kind: str, first: Period, last: Period
) -> DataFrame:
    """Build the expected requests of one kind for every market in `pages` or the status table."""
    return build_expected_requests(
        pages.select("market").union(status.read().select("market")),
        [kind],
        first,
        last,
    )


def compute_period_status(
    requested: DataFrame, tables: DataFrame, fetched: DataFrame | None = None
) -> DataFrame:
    """Return each request's page count, status and the row count of its latest valid page.

    The status is `success` if any page is valid. If `tables` covers only a subset of the fetched pages, pass
    `fetched` to take the page count from the full set.
    """
    counted = (tables if fetched is None else fetched.select(*REQUEST_KEY)).withColumn(
        "counted", lit(True)
    )
    grouped_pages = (counted if fetched is None else stack(counted, tables)).groupBy(
        *REQUEST_KEY
    )
    version = when(isnull("fault") & isnotnull("n_rows"), struct(*FETCH_ORDER))
    request_stats = grouped_pages.agg(
        count("counted").alias("n_pages"), max_by("n_rows", version).alias("n_rows")
    )
    return requested.join(request_stats, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        zeroifnull("n_pages").alias("n_pages"),
        when(isnull("n_rows"), "failed").otherwise("success").alias("status"),
        zeroifnull("n_rows").cast("bigint").alias("n_rows"),
    )


def update_status(
    status: Table, requested: DataFrame, processed: DataFrame, parsed: DataFrame
) -> None:
    """Update the status table from newly `parsed` pages and the results of previously `processed` pages.

    Only requests that are new or have a new page are recomputed, and only their periods are rewritten.
    """
    if not status.has_data():
        status.append(compute_period_status(requested, stack(processed, parsed)))
        return
    with cached(
        stack(
            filter_new_rows(requested, status.read(), REQUEST_KEY),
            parsed.select(*REQUEST_KEY),
        ).distinct()
    ) as changed_keys:
        if (period_filter := build_range_predicate(changed_keys, PERIOD)) is not None:
            updates = compute_period_status(
                changed_keys, stack(processed.where(period_filter), parsed)
            )
            status.upsert(
                updates,
                within=(
                    status.partitions_of(changed_keys)
                    if status.spec.partitioning
                    else None
                ),
            )


def compute_fetch_status(pages: DataFrame, first: Period, last: Period) -> DataFrame:
    """Compute the period status for all three statement kinds."""
    tables = require_headers(
        statement_tables(pages, first=first, last=last),
        CASHFLOW_SPEC.required_headers,
        only=col("kind") == CASHFLOW_SPEC.kind,
    )
    return compute_period_status(
        build_expected_requests(pages, KINDS, first, last), tables
    )
