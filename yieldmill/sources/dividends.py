"""Parse dividend pages: the exchange's daily announcements and per-stock dividend history crawls."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    isnull,
    size,
    when,
)

from yieldmill.faults import ErrorReason
from yieldmill.functions.markup import parse, map_pages
from yieldmill.functions.text import is_blank
from yieldmill.operators.headers import (
    explode_data_rows,
    rename_positional,
    strip_thousands_separators,
)
from yieldmill.schemas import DIVIDEND_ANNOUNCEMENTS, FETCH_ORDER
from yieldmill.sources.html_tables import parse_tables

# Index of each history column among an entry's `div` elements; indexes 0 and 3 are wrappers.
HISTORY_CELL_INDEXES = {
    "dropa": 1,
    "dropb": 2,
    "rights_dividend_value": 4,
    "field_5": 5,
    "yield_text": 6,
    "pre_ex_dividend_close_price": 7,
    "ex_dividend_date": 8,
    "field_9": 9,
    "end_date": 10,
    "field_11": 11,
    "days_text": 12,
}


def parse_announcement_tables(pages: DataFrame) -> DataFrame:
    """Parse the first table of each announcement page. Empty tables are valid; others need the expected column count."""
    tables = parse_tables(
        pages.where("kind = 'announcements'").select(*FETCH_ORDER, "body"),
        table_index=0,
    )
    has_wrong_width = (col("n_rows") > 0) & (
        size("headers") != len(DIVIDEND_ANNOUNCEMENTS.columns)
    )
    return tables.withColumn(
        "fault", coalesce("fault", when(has_wrong_width, ErrorReason.BAD_WIDTH))
    )


def explode_ex_dividend_rows(tables: DataFrame) -> DataFrame:
    """Explode valid pages into one row of strings per announcement. Columns are named by position, as headers vary."""
    return rename_positional(
        strip_thousands_separators(explode_data_rows(tables, *FETCH_ORDER)),
        DIVIDEND_ANNOUNCEMENTS.columns,
    )


def parse_history_crawls(pages: DataFrame) -> DataFrame:
    """Parse each dividend history crawl into its complete entries (`rows`) and a count of incomplete ones (`n_short`)."""
    n_required_divs = max(HISTORY_CELL_INDEXES.values()) + 1

    def parse_entries(page: str) -> list[list[str | None] | None] | None:
        if not (
            container := parse(page, "div", "ul", "ol", "li").first(
                "div", having=("class", "table-body")
            )
        ):
            return None
        entry_divs = (
            list(islice(item.find("div"), n_required_divs))
            for item in container.find("li", having=("class", "List(n)"))
        )
        return [
            (
                [divs[i].cell() for i in HISTORY_CELL_INDEXES.values()]
                if len(divs) == n_required_divs
                else None
            )
            for divs in entry_divs
        ]

    body, entries = col("body"), col("entries")
    parsed = pages.where("kind = 'history'").select(
        *FETCH_ORDER,
        "stock_code",
        is_blank(body).alias("is_blank"),
        map_pages(body, parse_entries, "array<array<string>>").alias("entries"),
    )
    complete_entries = array_compact(entries)
    error_reason = (
        when(col("is_blank"), ErrorReason.EMPTY)
        .when(entries.isNull(), ErrorReason.NO_TABLE)
        .when(isnull("stock_code"), ErrorReason.NO_STOCK_CODE)
        .when(size(complete_entries) == 0, ErrorReason.NO_ENTRIES)
    )
    return parsed.select(
        *FETCH_ORDER,
        "stock_code",
        complete_entries.alias("rows"),
        (array_size(entries) - array_size(complete_entries)).alias("n_short"),
        error_reason.alias("fault"),
    )


def explode_dividend_history_rows(crawls: DataFrame) -> DataFrame:
    """Explode valid crawls into one row of strings per complete entry, keeping the page keys."""
    return rename_positional(
        explode_data_rows(crawls, *FETCH_ORDER, "stock_code"), HISTORY_CELL_INDEXES
    ).drop("row_no")
