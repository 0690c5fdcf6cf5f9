"""Helpers for building small test inputs and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq

from yieldmill import schemas

INPUT_TABLES = (
    schemas.INDUSTRY,
    schemas.COMPANY_INFO,
    schemas.BALANCE_SHEET,
    schemas.CASHFLOW_STATEMENT,
    schemas.INCOME_STATEMENT,
    schemas.STOCK_PRICES,
    schemas.DIVIDEND_HISTORY,
    schemas.DIVIDEND_ANNOUNCEMENTS,
    schemas.STATEMENT_PAGES,
    schemas.QUOTE_FILES,
    schemas.DIVIDEND_PAGES,
    schemas.DIRECTORY_PAGES,
)


def at(hours):
    """Return the timestamp the given number of hours after 2024-11-01 00:00 UTC."""
    return datetime(2024, 11, 1, tzinfo=UTC) + timedelta(hours=hours)


def table(spark, spec, rows, **defaults):
    """Create a DataFrame with the table's schema from dicts, filling omitted columns with `defaults` or null."""

    def get_typed_value(row, name, sql_type):
        value = {**defaults, **row}.get(name)
        if value is not None and sql_type.startswith("decimal"):
            return Decimal(str(value))
        return float(value) if value is not None and sql_type == "double" else value

    return spark.createDataFrame(
        [
            [get_typed_value(row, *column) for column in spec.columns.items()]
            for row in rows
        ],
        spec.ddl,
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def sort_rows(rows):
    def sort_key(value):
        if isinstance(value, list):
            return True, [sort_key(item) for item in value]
        return value is not None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    def tiebreak_key(row):
        """Return the unrounded floats to order rows that match to seven significant digits."""
        return [value for value in row if isinstance(value, float)]

    return sorted(
        rows, key=lambda row: ([sort_key(value) for value in row], tiebreak_key(row))
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(rows, expected):
    """Assert that two lists of dicts are non-empty and equal, ignoring row order and floating-point rounding error."""
    assert rows and expected and list(rows[0]) == list(expected[0])
    actual_rows, expected_rows = (
        sort_rows(tuple(row.values()) for row in records)
        for records in (rows, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
