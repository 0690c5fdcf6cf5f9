"""Parse the HTML data tables of statement and announcement pages."""

from __future__ import annotations

from collections.abc import Collection
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when

from yieldmill.faults import ErrorReason
from yieldmill.functions.markup import map_pages, table_rows
from yieldmill.functions.text import WHITE_SPACE, is_blank

_NO_WHITE_SPACE = str.maketrans("", "", WHITE_SPACE)


def parse_tables(
    pages: DataFrame, table_index: int, selected_headers: Collection[str] | None = None
) -> DataFrame:
    """Replace each page's `body` with the `headers`, `rows` and `n_rows` of the table at the zero-based `table_index`.

    The first row holds the headers. All whitespace is removed from them, as the same header can contain a space, a
    line break or neither. Later rows count as data if they have a `td` cell, which excludes repeated header rows.
    If `selected_headers` is given, the other columns are pruned before their cells are cleaned.
    """

    def parse_table(page: str) -> list[list[str | None]] | None:
        if (rows := table_rows(page, table_index)) is None:
            return None
        headers = [
            cell.text().translate(_NO_WHITE_SPACE) for row in rows[:1] for cell in row
        ]
        data_rows = [row for row in rows[1:] if any(cell.name == "td" for cell in row)]
        if selected_headers is not None:
            column_mask = [header in selected_headers for header in headers]
            headers, *data_rows = (
                list(compress(row, column_mask)) for row in (headers, *data_rows)
            )
        return [headers, *([cell.cell() for cell in row] for row in data_rows)]

    passthrough_cols = [name for name in pages.columns if name != "body"]
    body, grid = col("body"), col("grid")
    parsed = pages.select(
        *passthrough_cols,
        is_blank(body).alias("is_blank"),
        map_pages(body, parse_table, "array<array<string>>").alias("grid"),
    )
    n_rows = array_size(grid) - 1
    return parsed.select(
        *passthrough_cols,
        when(col("is_blank"), ErrorReason.EMPTY)
        .when(grid.isNull(), ErrorReason.NO_TABLE)
        .alias("fault"),
        grid[0].alias("headers"),
        F.slice(grid, 2, n_rows).alias("rows"),
        n_rows.alias("n_rows"),
    )
