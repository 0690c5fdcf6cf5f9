"""Log which documents failed to load and why. An invalid document never fails a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from yieldmill.faults import ERROR_MESSAGES, ErrorReason
from yieldmill.functions.arrays import typed_lit
from yieldmill.functions.dates import market_time
from yieldmill.schemas import ERROR_LOG
from yieldmill.warehouse import Warehouse


def build_error_entries(
    documents_df: DataFrame,
    table_name: str,
    id_column: str = "page_id",
    skipped_rows: Column | None = None,
) -> DataFrame:
    """Build a log entry for each parsed document with a `fault`, stamped with its exchange-local fetch time.

    `skipped_rows` is a predicate matching accepted documents that should be logged because some rows were skipped.
    """
    reason = col("fault")
    if skipped_rows is not None:
        reason = coalesce(reason, when(skipped_rows, ErrorReason.SKIPPED_ROWS))
    missing_headers = (
        col("missing_headers")
        if "missing_headers" in documents_df.columns
        else lit(None).cast("string")
    )
    entries_df = documents_df.select(
        lit(table_name).alias("table_name"),
        col(id_column).alias("document_id"),
        reason.alias("reason"),
        missing_headers.alias("missing_headers"),
        market_time(col("fetched_at")).alias("logged_at"),
    ).where("reason IS NOT NULL")
    messages = typed_lit(ERROR_MESSAGES, "map<string,string>")
    return entries_df.withColumn(
        "error_message", concat_ws(": ", messages[col("reason")], "missing_headers")
    )


def log_errors(warehouse: Warehouse, entries_df: DataFrame) -> None:
    """Append entries not already in the error log. If the input is empty, the log is neither read nor modified.

    `logged_at` is always the document's fetch time, so deduplication only scans that time range of the log.
    """
    warehouse[ERROR_LOG].append_new(entries_df, [*ERROR_LOG.key, "logged_at"])
    warehouse[ERROR_LOG].consolidate()
