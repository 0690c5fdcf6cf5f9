"""Change history of company names, industries and listings, which full dimension reloads do not preserve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    size,
    split,
    struct,
)

from yieldmill.operators.joins import join_summary
from yieldmill.operators.ordered import OrderedGroups
from yieldmill.schemas import COMPANY_VERSIONS, FETCH_ORDER, SECURITIES
from yieldmill.session import cached
from yieldmill.sinks.error_log import build_error_entries, log_errors
from yieldmill.sources.directory import (
    explode_company_rows,
    parse_company_snapshots,
    parse_listings,
)
from yieldmill.warehouse import Table, Warehouse

TRACKED_COLUMNS = ("company_name", "company_abbreviation", "industry")


def company_versions(snapshots: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) of each company's name, abbreviation and industry.

    `valid_from` and `last_seen` are the version's first and last fetch timestamps, and `valid_to` is the start
    of the next version. A company's absence from a snapshot does not close its current version.
    """
    order_cols = [*FETCH_ORDER, "position"]
    observation = struct(struct(*TRACKED_COLUMNS).alias("facts"), "fetched_at").alias(
        "this"
    )
    with cached(
        explode_company_rows(snapshots)
        .where("stock_code IS NOT NULL")
        .select("stock_code", *order_cols, observation)
    ) as observations:
        history = OrderedGroups(observations, ["stock_code"], order_cols)
    version_starts = (
        history.with_previous("this", "before")
        .where(~col("this.facts").eqNullSafe(col("before.facts")))
        .with_column(
            "change",
            struct("fetched_at", col("before.fetched_at").alias("seen_before")),
        )
        .pinned()
    )
    versions = (
        version_starts.with_next("change", "end")
        .with_running_total(lit(1), "n_earlier", "n_versions")
        .rows
    )
    latest_fetches = history.rows.groupBy("stock_code").agg(
        F.max("fetched_at").alias("last_fetch")
    )
    return join_summary(versions, latest_fetches, ["stock_code"]).select(
        "stock_code",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        "this.facts.*",
        col("fetched_at").alias("valid_from"),
        coalesce("end.seen_before", "last_fetch").alias("last_seen"),
        col("end.fetched_at").alias("valid_to"),
    )


def store_company_versions(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Rebuild `company_versions` from all company snapshots in the directory pages."""
    warehouse[COMPANY_VERSIONS].reload(company_versions(parse_company_snapshots(pages)))
    return warehouse[COMPANY_VERSIONS]


def securities(snapshots: DataFrame) -> DataFrame:
    """Return every code ever listed per market, with its latest name, first and last seen times and listing status."""
    valid_snapshots = snapshots.where("fault IS NULL").withColumn(
        "fetch", struct(*FETCH_ORDER)
    )
    cells = valid_snapshots.select(
        "market", "fetch", posexplode("securities").alias("position", "cell")
    )
    code_and_name = split("cell", "\u3000", 2)
    by_security = cells.where(size(code_and_name) == 2).groupBy(
        "market", code_and_name[0].alias("stock_code")
    )
    listing_periods = by_security.agg(
        max_by(code_and_name[1], struct("fetch", -col("position"))).alias("stock_name"),
        F.min("fetch.fetched_at").alias("first_seen"),
        F.max("fetch").alias("last"),
    )
    with_latest_fetch = join_summary(
        listing_periods,
        valid_snapshots.groupBy("market").agg(F.max("fetch").alias("newest")),
        ["market"],
    )
    status_cols = {
        "last_seen": col("last.fetched_at"),
        "is_listed": col("last") == col("newest"),
    }
    return with_latest_fetch.withColumns(status_cols).select(*SECURITIES.columns)


def store_securities(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Reload `securities` from all listings, tolerating rare or malformed characters, and log invalid listings."""
    with cached(parse_listings(pages, tolerant=True)) as snapshots:
        log_errors(warehouse, build_error_entries(snapshots, SECURITIES.name))
        warehouse[SECURITIES].reload(securities(snapshots))
    return warehouse[SECURITIES]
