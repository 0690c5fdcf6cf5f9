"""Company and industry dimensions, fully reloaded from the latest valid documents."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    posexplode,
    transform,
    when,
)

from yieldmill.functions.dates import roc_compact_date
from yieldmill.functions.text import (
    dash_to_null,
    listed_code,
    listed_name,
    split_industry_label,
)
from yieldmill.operators.filters import exclude_codes
from yieldmill.operators.merge import newest, stack
from yieldmill.schemas import (
    COMPANY_INDUSTRY,
    COMPANY_INFO,
    FETCH_ORDER,
    INDUSTRY,
    INDUSTRY_MENUS,
    MARKET_LISTINGS,
    MARKET_REGISTERS,
    TableSpec,
)
from yieldmill.session import cached
from yieldmill.sinks.error_log import build_error_entries, log_errors
from yieldmill.sources.directory import (
    explode_company_rows,
    parse_company_snapshots,
    parse_industry_options,
    parse_listings,
)
from yieldmill.warehouse import Table, Warehouse

# Companies and the industry (finance) excluded from the analyses.
EXCLUDED_COMPANIES = ("1409", "1718", "2207", "2905")
EXCLUDED_INDUSTRIES = ("17",)

UNKNOWN_INDUSTRY = "unknown"
ALL_INDUSTRIES = "all"


def current_companies(
    snapshots: DataFrame, excluded_codes: Collection[str] = EXCLUDED_COMPANIES
) -> DataFrame:
    """Build the company register from each market's latest valid snapshot."""
    companies = explode_company_rows(
        newest(snapshots.where("fault IS NULL"), ["market"], FETCH_ORDER)
    ).withColumns(
        {
            "report_date": roc_compact_date(col("report_date")),
            "foreign_country": dash_to_null(col("foreign_country")),
        }
    )
    return exclude_codes(companies, "stock_code", excluded_codes).select(
        *COMPANY_INFO.columns
    )


def current_industries(
    options: DataFrame, excluded_codes: Collection[str] = EXCLUDED_INDUSTRIES
) -> DataFrame:
    """Return the codes and names from the latest valid industry menu. All markets share one list."""
    labels = newest(options.where("fault IS NULL"), [], FETCH_ORDER).select(
        explode("labels").alias("label")
    )
    industries = labels.select(*split_industry_label(col("label"))).toDF(
        *INDUSTRY.columns
    )
    return exclude_codes(industries, "industry_code", excluded_codes)


def listed_shares(listings: DataFrame) -> DataFrame:
    """Return the four-digit codes in each market's latest valid listing, using the name from each code's first row."""
    latest_listings = newest(listings.where("fault IS NULL"), ["market"], FETCH_ORDER)
    cells = latest_listings.select(
        "market", posexplode("securities").alias("position", "cell")
    )
    shares = cells.withColumn("stock_code", listed_code(col("cell"))).where(
        "stock_code IS NOT NULL"
    )
    return shares.groupBy("market", "stock_code").agg(
        listed_name(min_by("cell", "position")).alias("stock_name")
    )


def join_industry(companies: DataFrame, industries: DataFrame) -> DataFrame:
    """Inner join companies to their industry names, dropping companies with no matching industry."""
    return companies.join(industries, col("industry") == col("industry_code")).select(
        *COMPANY_INDUSTRY.columns
    )


def get_stock_industries(companies: DataFrame) -> DataFrame:
    """Return the distinct (`stock_code`, `industry`) pairs, excluding null industries."""
    return (
        companies.where("industry IS NOT NULL")
        .select("stock_code", "industry")
        .distinct()
    )


def with_industry(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add an `industry` column, defaulting to `unknown` for stocks that are unregistered or have no industry."""
    return df.join(get_stock_industries(companies), "stock_code", "left").fillna(
        UNKNOWN_INDUSTRY, "industry"
    )


def unclassified_stocks(
    tables: Mapping[str, DataFrame], companies: DataFrame, industries: DataFrame
) -> DataFrame:
    """Find each table's stocks that have no match in `join_industry`, with their row counts and the `reason`."""
    codes = stack(
        *(
            df.select(lit(name).alias("table_name"), "stock_code")
            for name, df in tables.items()
        )
    )
    row_counts = (
        codes.where("stock_code IS NOT NULL")
        .groupBy("table_name", "stock_code")
        .agg(count("*").alias("n_rows"))
    )
    registered = companies.select(
        "stock_code", "industry", lit(True).alias("is_registered")
    ).distinct()
    classified = registered.join(
        industries, col("industry") == col("industry_code"), "left"
    )
    reason = (
        when(isnull("is_registered"), "unregistered")
        .when(isnull("industry"), "no_industry")
        .otherwise("unknown_industry")
    )
    unmatched = row_counts.join(classified, "stock_code", "left").where(
        "industry_code IS NULL"
    )
    return unmatched.select(
        "table_name", "stock_code", "n_rows", reason.alias("reason")
    )


def load_companies(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Reload `company_info` from the directory pages and log invalid snapshots."""
    with cached(parse_company_snapshots(pages)) as snapshots:
        log_errors(warehouse, build_error_entries(snapshots, COMPANY_INFO.name))
        warehouse[COMPANY_INFO].reload(current_companies(snapshots))
    return warehouse[COMPANY_INFO]


def load_industries(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Reload `industry` from the directory pages and log documents that are missing the industry list."""
    with cached(parse_industry_options(pages)) as options:
        log_errors(warehouse, build_error_entries(options, INDUSTRY.name))
        warehouse[INDUSTRY].reload(current_industries(options))
    return warehouse[INDUSTRY]


def update_companies(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Update `company_info` incrementally from new pages, persisting each market's latest snapshot between calls."""
    snapshots = _store_and_get_latest_snapshots(
        warehouse, parse_company_snapshots(pages), MARKET_REGISTERS, COMPANY_INFO
    )
    warehouse[COMPANY_INFO].reload(current_companies(snapshots))
    return warehouse[COMPANY_INFO]


def update_industries(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Update `industry` incrementally from new pages, persisting each market's latest menu between calls."""
    menus = _store_and_get_latest_snapshots(
        warehouse, parse_industry_options(pages), INDUSTRY_MENUS, INDUSTRY
    )
    warehouse[INDUSTRY].reload(current_industries(menus))
    return warehouse[INDUSTRY]


def update_listings(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Load new pages into `market_listings`, which exposes the four-digit codes in each market's latest listing."""
    codes = array_distinct(array_compact(transform("securities", listed_code)))
    _store_and_get_latest_snapshots(
        warehouse,
        parse_listings(pages).withColumn("stock_codes", codes),
        MARKET_LISTINGS,
        MARKET_LISTINGS,
    )
    return warehouse[MARKET_LISTINGS]


def store_company_industry(warehouse: Warehouse) -> Table:
    """Rebuild `company_industry` from the stored company and industry dimensions."""
    warehouse[COMPANY_INDUSTRY].reload(
        join_industry(warehouse[COMPANY_INFO].read(), warehouse[INDUSTRY].read())
    )
    return warehouse[COMPANY_INDUSTRY]


def _store_and_get_latest_snapshots(
    warehouse: Warehouse,
    documents: DataFrame,
    snapshot_spec: TableSpec,
    target_spec: TableSpec,
) -> DataFrame:
    """Store valid parsed documents, log invalid ones under `target_spec`, and return each market's latest snapshot."""
    with cached(documents) as parsed:
        log_errors(warehouse, build_error_entries(parsed, target_spec.name))
        warehouse[snapshot_spec].append_new(parsed.where("fault IS NULL"), FETCH_ORDER)
    warehouse[snapshot_spec].consolidate()
    return warehouse[snapshot_spec].read(lineage=True).withColumn("fault", lit(None))
