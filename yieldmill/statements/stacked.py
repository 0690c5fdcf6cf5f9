"""Fully refreshed tables built from the union of the latest page for each market and period.

Headers drift over the years, so the union has a column for every header found in any page, in order of first
appearance. Raw snapshots keep the source headers; the income statement renames them by position.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from yieldmill.faults import LoadRejectedError
from yieldmill.functions.arrays import typed_lit
from yieldmill.functions.markup import has_table
from yieldmill.operators.filters import filter_periods
from yieldmill.operators.headers import (
    map_headers,
    rename_positional,
    strip_thousands_separators,
)
from yieldmill.operators.merge import get_latest_ids
from yieldmill.periods import Period
from yieldmill.schemas import (
    FETCH_ORDER,
    INCOME_STATEMENT,
    PERIOD,
    TableSpec,
    page_ledger,
    parsed_tables,
    status_table,
)
from yieldmill.session import cached, run_concurrently, materialize_as_table
from yieldmill.sources.pending import note, unseen
from yieldmill.sources.statements import DATA_TABLE_INDEX, statement_tables
from yieldmill.statements.status import (
    compute_period_status,
    build_expected_requests,
    build_requests_for_known_markets,
    update_status,
)
from yieldmill.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

PAGE_KEY = ["market", *PERIOD]
INCOME_COLUMNS = [name for name in INCOME_STATEMENT.columns if name not in PERIOD]


def collect_distinct_headers(tables: DataFrame) -> list[str]:
    """Return the distinct headers, ordered by the period, market and position of their first occurrence."""
    header_positions = tables.select(
        *PAGE_KEY, posexplode("headers").alias("position", "header")
    )
    first_seen = header_positions.groupBy("header").agg(
        F.min(struct(*PERIOD, "market", "position")).alias("first")
    )
    # Only the headers are collected to the driver, where they are needed to build the schema.
    return first_seen.select(
        sort_array(collect_list(struct("first", "header")))["header"]
    ).first()[0]


def stack_tables(
    tables: DataFrame, headers: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Union all data rows with one string column per header, aliased to `names`. Missing headers yield nulls."""
    mapping = {name: (header,) for name, header in zip(names, headers, strict=True)}
    return rename_positional(
        strip_thousands_separators(map_headers(tables, PAGE_KEY, mapping)), names
    )


def stack_raw_statements(tables: DataFrame) -> DataFrame:
    """Union the tables with column names like `3_流動資產`. The prefix avoids case-insensitive name collisions."""
    headers = collect_distinct_headers(tables)
    return stack_tables(
        tables,
        headers,
        [f"{position}_{header}" for position, header in enumerate(headers, 1)],
    )


def stack_income_statements(
    tables: DataFrame, headers: Sequence[str] | None = None
) -> DataFrame:
    """Union the tables and map their headers to the `income_statement` columns by position.

    A column count mismatch would mislabel amounts, so it raises `LoadRejectedError`. To handle such schema drift,
    pass `headers` with the source header for each column.
    """
    headers = headers or collect_distinct_headers(tables)
    if len(headers) != len(INCOME_COLUMNS):
        raise LoadRejectedError(
            f"The income pages have {len(headers)} different headers, not {len(INCOME_COLUMNS)}"
        )
    return stack_tables(tables, headers, INCOME_COLUMNS).select(
        *INCOME_STATEMENT.columns
    )


def unpivot_snapshot(snapshot: DataFrame) -> DataFrame:
    """Unpivot a raw snapshot to one row per cell, so the schema stays stable when headers drift."""
    key_columns = [*PAGE_KEY, "row_no"]
    value_columns = snapshot.columns[len(key_columns) :]
    headers = typed_lit(
        [name.partition("_")[2] for name in value_columns], "array<string>"
    )
    values = expr(f"array(* EXCEPT ({', '.join(key_columns)}))").cast("array<string>")
    cells = snapshot.select(*key_columns, posexplode(values).alias("at", "cell"))
    return cells.select(
        *key_columns,
        (col("at") + 1).alias("column_no"),
        get(headers, "at").alias("header"),
        "cell",
    )


def load_income(
    warehouse: Warehouse, pages: DataFrame, first: Period, last: Period
) -> Table:
    """Rebuild `income_statement`. A rejected load leaves the existing table unchanged."""
    return _rebuild_table(warehouse, pages, "income", INCOME_STATEMENT, first, last)


def load_snapshot(
    warehouse: Warehouse,
    pages: DataFrame,
    kind: str,
    target: TableSpec,
    first: Period,
    last: Period,
) -> Table:
    """Rebuild the raw snapshot for one statement kind, deriving the schema from its pages."""
    return _rebuild_table(warehouse, pages, kind, target, first, last)


def restack(
    warehouse: Warehouse,
    pages: DataFrame,
    kind: str,
    target: TableSpec,
    first: Period,
    last: Period,
) -> Table:
    """Rebuild the target like `load_income` or `load_snapshot`, but read only unprocessed pages.

    The parsed cells of the latest page per market and period are persisted between calls, so `pages` may hold just
    the latest batch. The target is rebuilt from those cells when they or the period range change.
    """
    ledger, staging, status = (
        warehouse[make_spec(target)]
        for make_spec in (page_ledger, parsed_tables, status_table)
    )
    processed = ledger.read()
    requested = build_requests_for_known_markets(status, pages, kind, first, last)
    if (
        new_pages := unseen(pages.where(col("kind") == kind), processed, "page_id")
    ) is None:
        update_status(status, requested, processed, processed.limit(0))
    else:
        with cached(_parse_latest_tables(new_pages)) as tables:
            staging.append_new(tables.where("fault IS NULL"), FETCH_ORDER)
            parse_results = new_pages.drop("body").join(
                tables.select("page_id", "fault", "n_rows"), "page_id", "left"
            )
            update_status(
                status, requested, processed, filter_periods(parse_results, first, last)
            )
            note(ledger, parse_results)
        staging.consolidate()
    with warehouse[target].catching_up(f"{first.code}-{last.code}", staging) as changed:
        if changed is None or changed:
            _replace(
                warehouse[target],
                filter_periods(staging.read(), first, last).withColumn(
                    "fault", lit(None)
                ),
            )
    return warehouse[target]


def _rebuild_table(
    warehouse: Warehouse,
    pages: DataFrame,
    kind: str,
    target: TableSpec,
    first: Period,
    last: Period,
) -> Table:
    """Overwrite the target from the given pages and record which periods have no valid page."""
    table = warehouse[target]
    selected_pages = filter_periods(pages, first, last).where(col("kind") == kind)
    with cached(_parse_latest_tables(selected_pages)) as tables:
        # This action materializes the cache so the two writers don't each parse the same pages.
        n_rows = tables.agg(F.sum("n_rows")).first()[0]
        status = compute_period_status(
            build_expected_requests(pages, [kind], first, last),
            tables,
            fetched=selected_pages,
        )
        writers = partial(_replace, table, tables), partial(
            warehouse[status_table(target)].reload, status
        )
        run_concurrently(warehouse.spark, *writers)
    log.info("%s now holds %d rows", target.name, n_rows or 0)
    return table


def _parse_latest_tables(pages: DataFrame) -> DataFrame:
    """Parse the latest valid page per market and period, selecting by ID first to avoid parsing the rest."""
    latest_ids = materialize_as_table(
        get_latest_ids(
            pages.where(has_table(col("body"), DATA_TABLE_INDEX)), PAGE_KEY, FETCH_ORDER
        )
    )
    return statement_tables(pages.join(latest_ids, "page_id", "left_semi"))


def _replace(table: Table, tables: DataFrame) -> None:
    table.replace(
        stack_income_statements(tables)
        if table.spec == INCOME_STATEMENT
        else stack_raw_statements(tables)
    )
