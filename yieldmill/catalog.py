"""Look up built-in queries and table specs by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from yieldmill import schemas

QUERY_PACKAGES = (
    "companies",
    "statements",
    "prices",
    "dividends",
    "models",
    "streaming",
    "plans",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"yieldmill.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def tables() -> dict[str, schemas.TableSpec]:
    """Return all warehouse table specs, keyed by name, excluding landing tables (those with a `body` column)."""
    specs = [
        spec for spec in vars(schemas).values() if isinstance(spec, schemas.TableSpec)
    ]
    specs += map(schemas.status_table, schemas.TABLES_LOADED_BY_PERIOD)
    specs += map(schemas.page_ledger, schemas.TABLES_LOADED_BY_PERIOD)
    specs += map(
        schemas.parsed_tables,
        (schemas.INCOME_STATEMENT, schemas.BALANCE_SHEET_RAW, schemas.CASHFLOW_RAW),
    )
    return {spec.name: spec for spec in specs if "body" not in spec.columns}
