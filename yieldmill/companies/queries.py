"""Built-in company queries. Each takes a SparkSession and a data directory, which it treats as read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, length

from yieldmill.companies import history, register
from yieldmill.schemas import (
    BALANCE_SHEET,
    CASHFLOW_STATEMENT,
    COMPANY_INFO,
    DIRECTORY_PAGES,
    DIVIDEND_HISTORY,
    INCOME_STATEMENT,
    INDUSTRY,
    STOCK_PRICES,
)
from yieldmill.session import checkpoint
from yieldmill.sinks.error_log import build_error_entries, log_errors
from yieldmill.sources.directory import parse_listings
from yieldmill.sources.documents import decode_documents, land_documents, read_documents
from yieldmill.sources.tables import scan_table, scan_tables
from yieldmill.warehouse import scratch_warehouse


def company_info_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company register from each market's latest valid snapshot."""
    return register.load_companies(
        scratch_warehouse(spark), scan_table(spark, data_dir, DIRECTORY_PAGES)
    ).read()


def industry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the industry codes from the latest form that contains the industry menu."""
    return register.load_industries(
        scratch_warehouse(spark), scan_table(spark, data_dir, DIRECTORY_PAGES)
    ).read()


def company_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored companies to their industry names."""
    return register.store_company_industry(
        scratch_warehouse(spark).inherit(data_dir, COMPANY_INFO, INDUSTRY)
    ).read()


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinary shares currently listed on each market."""
    return register.listed_shares(
        parse_listings(scan_table(spark, data_dir, DIRECTORY_PAGES))
    )


def company_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name and industry history, with validity intervals based on fetch time."""
    return history.store_company_versions(
        scratch_warehouse(spark), scan_table(spark, data_dir, DIRECTORY_PAGES)
    ).read()


def unclassified_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks that have statements, quotes or dividends but no matching industry, with the reason."""
    specs = (
        BALANCE_SHEET,
        CASHFLOW_STATEMENT,
        INCOME_STATEMENT,
        STOCK_PRICES,
        DIVIDEND_HISTORY,
    )
    tables = {spec.name: scan_table(spark, data_dir, spec) for spec in specs}
    return register.unclassified_stocks(
        tables, *scan_tables(spark, data_dir, COMPANY_INFO, INDUSTRY)
    )


def landed_documents_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the directory pages to landing files and read them back as text, logging blank or undecodable ones."""
    warehouse = scratch_warehouse(spark)
    landing_dir = f"{warehouse.path}/landing"
    land_documents(scan_table(spark, data_dir, DIRECTORY_PAGES), landing_dir)
    raw_documents = read_documents(spark, landing_dir).withColumn(
        "n_bytes", length("body").cast("bigint")
    )
    documents = checkpoint(decode_documents(raw_documents))
    log_errors(warehouse, build_error_entries(documents, DIRECTORY_PAGES.name))
    return documents.select(
        "page_id",
        "kind",
        "market",
        "n_bytes",
        "content",
        isnotnull("fault").alias("is_blank"),
    )
