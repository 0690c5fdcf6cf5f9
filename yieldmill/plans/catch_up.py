"""Replay the daily refresh over an archive for past dates, recording control totals to reconcile each run.

Use this to bootstrap a warehouse from archived documents as if it had run every day, or to verify that incremental
loads still match a full rebuild after a code change.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from yieldmill.files import Folder
from yieldmill.operators.merge import stack
from yieldmill.plans.refresh import REFRESHED_TABLES, refresh
from yieldmill.schemas import (
    DIRECTORY_PAGES,
    DIVIDEND_PAGES,
    QUOTE_FILES,
    RUN_TOTALS,
    STATEMENT_PAGES,
    TableSpec,
)
from yieldmill.session import run_concurrently
from yieldmill.sources.tables import scan_table
from yieldmill.warehouse import Table, Warehouse

LANDED_TABLES = (DIRECTORY_PAGES, STATEMENT_PAGES, QUOTE_FILES, DIVIDEND_PAGES)

# A table's control total is the sum of the first of these columns present in its schema.
CONTROL_COLUMNS = (
    "cashflow_ratio",
    "current_ratio",
    "total_liabilities",
    "operating_cashflow",
    "transaction_count",
    "gross_profit_margin",
    "dividend_yield",
    "avg_dividend_yield",
    "trading_days",
)


def compute_control_totals(
    warehouse: Warehouse, specs: Sequence[TableSpec] = REFRESHED_TABLES
) -> DataFrame:
    """Return `table_name`, `row_count` and `control_total` per table. The total is null if there is nothing to sum."""

    def compute_table_totals(spec: TableSpec) -> DataFrame:
        df = warehouse[spec].read()
        control_total = next(
            (F.sum(name) for name in CONTROL_COLUMNS if name in df.columns), lit(None)
        )
        return df.select(lit(spec.name), count("*"), control_total.cast("double")).toDF(
            *list(RUN_TOTALS.columns)[1:]
        )

    return stack(*map(compute_table_totals, specs))


def catch_up(
    warehouse: Warehouse, archive_dir: str, run_dates: Collection[date]
) -> Table:
    """Refresh the warehouse for each date in order, and record each run's control totals in `run_totals`.

    A run sees the documents fetched before 00:00 UTC on its date, and the last run sees all remaining documents. They
    are copied to the warehouse's own `landing` directory, which each run loads incrementally. After an interruption,
    the same call skips the recorded runs and resumes from the next one.
    """
    spark = warehouse.spark
    totals = warehouse[RUN_TOTALS]
    landing_dir = f"{warehouse.path}/landing"
    dates = sorted(run_dates)
    cutoff_filters = (
        expr(f"fetched_at < TIMESTAMP '{day} 00:00:00Z'") for day in dates[:-1]
    )
    landed_filters = [lit(False), *cutoff_filters, lit(True)]

    def land_batch(spec: TableSpec, condition: Column, partition: str) -> None:
        landing = Folder(spark, spec.path_in(landing_dir))
        if not landing.has(partition):
            scan_table(spark, archive_dir, spec).where(condition).write.parquet(
                staging_path := landing.draft_path()
            )
            landing.publish(staging_path, partition)

    for run_date, prev, curr in zip(dates, landed_filters, landed_filters[1:]):
        if totals.read().where(col("run_date") == run_date).isEmpty():
            run_concurrently(
                spark,
                *(
                    partial(land_batch, spec, curr & ~prev, f"run={run_date}")
                    for spec in LANDED_TABLES
                ),
            )
            refresh(warehouse, landing_dir, run_date)
            totals.append(
                compute_control_totals(warehouse)
                .withColumn("run_date", lit(run_date))
                .coalesce(1)
            )
    return totals
