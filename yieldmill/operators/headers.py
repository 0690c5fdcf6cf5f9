"""Map the cells of parsed tables to named columns, by header or by position.

A *parsed table* is a row with `headers` (an array), `rows` (an array of arrays of cells), `fault` and the key
columns of its page. Headers are looked up once per page, not once per row.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from yieldmill.faults import ErrorReason
from yieldmill.functions.arrays import typed_lit
from yieldmill.functions.numbers import ungroup_digits


def find_header_positions(header_aliases: Iterable[Sequence[str]]) -> Column:
    """For each list of aliases, return the 0-based header position of the first matching alias, or null if none match."""

    def find_position(aliases: Column) -> Column:
        positions = transform(aliases, lambda header: array_position("headers", header))
        return get(array_remove(positions, 0), 0).cast("int") - 1

    return transform(
        typed_lit(list(header_aliases), "array<array<string>>"), find_position
    )


def require_headers(
    tables: DataFrame, required: Collection[str], only: Column | None = None
) -> DataFrame:
    """Set `fault` on tables that lack any required header, and list those headers in `missing_headers`."""
    missing_headers = array_except(
        typed_lit(sorted(required), "array<string>"), "headers"
    )
    is_rejected = (
        col("fault").isNull()
        & (size(missing_headers) > 0)
        & (lit(True) if only is None else only)
    )
    return tables.withColumns(
        {
            "missing_headers": when(is_rejected, array_join(missing_headers, ",")),
            "fault": when(is_rejected, ErrorReason.MISSING_HEADERS).otherwise(
                col("fault")
            ),
        }
    )


def explode_data_rows(tables: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Explode tables with no `fault` into data rows with `passthrough_cols`, a 1-based `row_no` and `cells`."""
    exploded_df = tables.where("fault IS NULL").select(
        *passthrough_cols, posexplode("rows").alias("row_no", "cells")
    )
    return exploded_df.withColumn("row_no", col("row_no") + 1)


def map_headers(
    tables: DataFrame,
    passthrough_cols: Sequence[str],
    header_aliases: Mapping[str, Sequence[str]],
    default: str | None = None,
) -> DataFrame:
    """Return the data rows with `cells` reordered to match `header_aliases`, which lists each header's aliases.

    A later alias is used only if the page lacks the earlier ones, not if their cell is empty. If no alias matches,
    the cell is set to `default`.
    """
    exploded_df = explode_data_rows(
        tables.withColumn("positions", find_header_positions(header_aliases.values())),
        *passthrough_cols,
        "positions",
    )
    mapped_cells = transform(
        "positions",
        lambda index: when(index.isNotNull(), get("cells", index)).otherwise(default),
    )
    return exploded_df.select(*passthrough_cols, "row_no", mapped_cells.alias("cells"))


def strip_thousands_separators(df: DataFrame) -> DataFrame:
    """Remove thousands separators from the numeric values in `cells`."""
    return df.withColumn("cells", transform("cells", ungroup_digits))


def rename_positional(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Replace `cells` with one column per name, in order. Short rows are padded with nulls."""
    passthrough_cols = [name for name in df.columns if name != "cells"]
    # Names may come from pages, so keep them out of SQL strings, where Spark would apply variable substitution.
    return df.selectExpr(
        "* EXCEPT (cells)", *(f"get(cells, {index})" for index in range(len(names)))
    ).toDF(*passthrough_cols, *names)
