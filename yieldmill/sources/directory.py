"""Parsers for directory documents: the company register, the industry list and the securities listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    from_json,
    isnull,
    posexplode,
    size,
    when,
)

from yieldmill.faults import ErrorReason
from yieldmill.functions.markup import parse, map_pages, table_rows
from yieldmill.schemas import ddl
from yieldmill.sources.documents import decode_documents

# Maps each company register column to its source JSON key.
COMPANY_KEYS = {
    "report_date": "出表日期",
    "stock_code": "公司代號",
    "company_name": "公司名稱",
    "company_abbreviation": "公司簡稱",
    "foreign_country": "外國企業註冊地國",
    "industry": "產業別",
    "tax_id": "營利事業統一編號",
    "founded_date": "成立日期",
    "listed_date": "上市日期",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_directory_pages(
    pages_df: DataFrame,
    kind: str,
    output_column: str,
    parsed: Column,
    error_reason: Column,
    tolerant: bool = False,
) -> DataFrame:
    documents_df = decode_documents(
        pages_df.where(col("kind") == kind), tolerant
    ).withColumn(output_column, parsed)
    return documents_df.withColumn("fault", coalesce("fault", error_reason)).drop(
        "content"
    )


def parse_company_snapshots(pages_df: DataFrame) -> DataFrame:
    """Parse each snapshot of a market's company register into `companies`, an array of structs with string fields."""
    content = col("content")
    companies = col("companies")
    source_schema, target_schema = (
        ddl(dict.fromkeys(names, "string"))
        for names in (COMPANY_KEYS.values(), COMPANY_KEYS)
    )
    # Without this check, from_json would also accept a single object or an array with trailing text.
    json_array = when(content.rlike(r"(?s)\A\s*\[.*\]\s*\z"), content)
    parsed = from_json(
        json_array, f"array<struct<{source_schema}>>", _STRICT_JSON
    ).cast(f"array<struct<{target_schema}>>")
    error_reason = when(
        companies.isNull() | exists(companies, isnull), ErrorReason.BAD_JSON
    ).when(size(companies) == 0, ErrorReason.NO_ENTRIES)
    return _parse_directory_pages(
        pages_df, "companies", "companies", parsed, error_reason
    )


def explode_company_rows(snapshots_df: DataFrame) -> DataFrame:
    """Explode valid snapshots into one row per company, with the snapshot's keys and the array `position`."""
    exploded_df = snapshots_df.where("fault IS NULL").select(
        "fetched_at", "page_id", posexplode("companies").alias("position", "company")
    )
    return exploded_df.select("fetched_at", "page_id", "position", "company.*")


def parse_industry_options(pages_df: DataFrame) -> DataFrame:
    """Parse the industry dropdown `labels` from each fetched query form, skipping the placeholder option."""

    def extract_labels(html: str) -> list[str] | None:
        dropdown = parse(html, "select", "optgroup", "option").first(
            "select", having=("name", "industry_code")
        )
        return dropdown and [option.text() for option in dropdown.find("option")][1:]

    labels = map_pages(col("content"), extract_labels, "array<string>")
    return _parse_directory_pages(
        pages_df,
        "industries",
        "labels",
        labels,
        when(isnull("labels"), ErrorReason.NO_TABLE),
    )


def parse_listings(pages_df: DataFrame, tolerant: bool = False) -> DataFrame:
    """Parse each fetched market listing into `securities`, an array holding the first cell of each security row.

    The header row and single-cell section rows are skipped. For `tolerant`, see
    `decode_documents`.
    """

    def extract_securities(html: str) -> list[str | None] | None:
        rows = table_rows(html, having=("class", "h4"))
        return rows and [
            cells[0].cell()
            for row in rows[1:]
            if len(cells := [c for c in row if c.name == "td"]) > 1
        ]

    securities = map_pages(col("content"), extract_securities, "array<string>")
    return _parse_directory_pages(
        pages_df,
        "listing",
        "securities",
        securities,
        when(isnull("securities"), ErrorReason.NO_TABLE),
        tolerant,
    )
