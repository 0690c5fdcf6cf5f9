"""Load crawled dividend histories, either through CSV exports or by replacing each stock's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit

from yieldmill.companies.register import listed_shares
from yieldmill.operators.merge import get_latest_ids, stack
from yieldmill.schemas import (
    DIVIDEND_HISTORY,
    EXPORTED_PAGES,
    FETCH_ORDER,
    MARKET_LISTINGS,
)
from yieldmill.session import cached
from yieldmill.sinks.csv_folder import CsvFolder, new_export_name
from yieldmill.sinks.error_log import build_error_entries, log_errors
from yieldmill.sources.directory import parse_listings
from yieldmill.sources.dividends import (
    explode_dividend_history_rows,
    parse_history_crawls,
)
from yieldmill.sources.pending import note, unseen
from yieldmill.warehouse import Table, Warehouse


def history_folder(warehouse: Warehouse) -> CsvFolder:
    """Return the warehouse's CSV folder for dividend history exports."""
    return CsvFolder(
        warehouse.spark,
        f"{warehouse.path}/dividend_history_csv",
        DIVIDEND_HISTORY.columns,
    )


def export_history(
    warehouse: Warehouse, pages: DataFrame, directory_pages: DataFrame | None = None
) -> CsvFolder:
    """Append the dividend records from listed stocks' pages to the CSV folder.

    Each page is evaluated once, against the listings current when it is first seen: those in `directory_pages` if
    given, otherwise the stored `market_listings`. Pages with records are added to the ledger with their export name
    before the export is written. An entry is valid only if its export exists, so the next run retries a failed export.
    """
    folder = history_folder(warehouse)
    ledger = warehouse[EXPORTED_PAGES]
    pending_pages = pages.where("kind = 'history'")
    if ledger.has_data():
        ledger_entries = ledger.read()
        processed_pages = stack(
            ledger_entries.where("export IS NULL"),
            ledger_entries.join(folder.exports(), "export", "left_semi"),
        )
        if (pending_pages := unseen(pending_pages, processed_pages, "page_id")) is None:
            return folder
    # Broadcast the listed codes to avoid shuffling the pages. Codes have four digits, so there are at most 10,000.
    listed_pages = pending_pages.join(
        broadcast(_listed_codes(warehouse, directory_pages)), "stock_code", "left_semi"
    )
    with cached(parse_history_crawls(listed_pages)) as crawls:
        _log_crawl_errors(warehouse, crawls)
        valid_crawls = crawls.where("fault IS NULL")
        export_name = new_export_name()
        page_exports = valid_crawls.select("page_id", lit(export_name).alias("export"))
        note(
            ledger,
            pending_pages.select(*FETCH_ORDER).join(page_exports, "page_id", "left"),
        )
        if not valid_crawls.isEmpty():
            folder.export(explode_dividend_history_rows(valid_crawls), export_name)
    return folder


def load_exports(warehouse: Warehouse) -> Table:
    """Append exports that have not been loaded yet to `dividend_history`. Each run produces at most one export."""
    folder = history_folder(warehouse)
    history_table = warehouse[DIVIDEND_HISTORY]
    loaded_exports = (
        history_table.read(lineage=True)
        .select("export")
        .where("export IS NOT NULL")
        .distinct()
    )
    if (
        pending_exports := folder.exports()
        .join(loaded_exports, "export", "left_anti")
        .collect()
    ):
        history_table.append(folder.read([name for (name,) in pending_exports]))
        history_table.consolidate()
    return history_table


def replace_histories(warehouse: Warehouse, pages: DataFrame) -> Table:
    """Replace each stock's history with its latest valid crawl, unless the stored crawl is newer.

    Writes are append-only, so batch cost is independent of the number of stored stocks. Reads return each stock's
    latest crawl (merge-on-read), and superseded rows are removed during compaction.
    """
    history_table = warehouse[DIVIDEND_HISTORY]
    with cached(parse_history_crawls(pages)) as crawls:
        _log_crawl_errors(warehouse, crawls)
        latest_page_ids = get_latest_ids(
            crawls.where("fault IS NULL"), ["stock_code"], FETCH_ORDER
        )
        history_table.append_new(
            explode_dividend_history_rows(crawls).join(
                latest_page_ids, "page_id", "left_semi"
            ),
            FETCH_ORDER,
        )
    history_table.consolidate()
    return history_table


def _listed_codes(warehouse: Warehouse, directory_pages: DataFrame | None) -> DataFrame:
    if directory_pages is None:
        return (
            warehouse[MARKET_LISTINGS]
            .read()
            .select(explode("stock_codes").alias("stock_code"))
            .distinct()
        )
    return (
        listed_shares(parse_listings(directory_pages)).select("stock_code").distinct()
    )


def _log_crawl_errors(warehouse: Warehouse, crawls: DataFrame) -> None:
    log_errors(
        warehouse,
        build_error_entries(
            crawls, DIVIDEND_HISTORY.name, skipped_rows=col("n_short") > 0
        ),
    )
