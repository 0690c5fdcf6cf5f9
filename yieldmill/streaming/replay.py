"""Replay archived tables through a stream to backfill a new warehouse or test a change."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, unix_seconds, xxhash64
from pyspark.sql.streaming import StreamingQuery

from yieldmill.files import Folder
from yieldmill.schemas import TableSpec
from yieldmill.sources.tables import scan_table
from yieldmill.streaming.landing import Feed

# Assigns each row the zero-based index of its replay batch.
SplitFn = Callable[[DataFrame, int], Column]


def in_fetch_order(rows: DataFrame, deliveries: int) -> Column:
    """Assign rows to roughly equal batches ordered by fetch time, for loads that keep the earliest fetch."""
    fetch_time = unix_seconds("fetched_at")
    boundaries = rows.select(fetch_time.alias("at")).approxQuantile(
        "at", [n / deliveries for n in range(1, deliveries)], 0.01
    )
    return sum(((fetch_time > boundary).cast("int") for boundary in boundaries), lit(0))


def in_any_order(rows: DataFrame, deliveries: int) -> Column:
    """Hash-partition rows into roughly equal batches. This is the cheaper option when order doesn't matter."""
    return pmod(
        xxhash64(*(name for name in rows.columns if name != "body")), deliveries
    )


def replay(
    feed: Feed,
    job: Callable[[Feed], StreamingQuery],
    archive_dir: str,
    tables: Sequence[TableSpec],
    split_fn: SplitFn,
    deliveries: int = 3,
) -> None:
    """Publish archived tables to the landing directory in `deliveries` batches.

    After each batch, the job resumes from its checkpoint and runs to completion.
    """
    if feed.interval:
        raise ValueError(
            "A replay needs a feed without an interval, so that the job stops after each delivery."
        )
    staged_folders = []
    for spec in tables:
        rows = scan_table(feed.warehouse.spark, archive_dir, spec)
        landing = Folder(rows.sparkSession, spec.path_in(feed.landing_dir))
        staging = Folder(rows.sparkSession, landing.draft_path())
        rows.withColumn("delivery", split_fn(rows, deliveries)).write.partitionBy(
            "delivery"
        ).parquet(staging.path)
        staged_folders.append((landing, staging))
    for batch_index in range(deliveries):
        for landing, staging in staged_folders:
            if f"delivery={batch_index}" in staging.names():
                landing.publish(
                    staging / f"delivery={batch_index}",
                    f"replayed-{len(landing.names()):06d}",
                )
        job(feed).awaitTermination()
