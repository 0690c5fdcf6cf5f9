"""Read landing directories as streams and pass each micro-batch to a load function.

A stream may reprocess its last batch after a restart. Every load function used here is idempotent, which together
with checkpointing gives exactly-once results. No stream uses a watermark, because statements can arrive over a year
late and must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldmill.files import Folder
from yieldmill.schemas import TableSpec
from yieldmill.session import overridden
from yieldmill.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """Source, sink and trigger configuration for streaming queries.

    `landing_dir` has one subdirectory per table, to which Parquet files are added. With an `interval` such as
    "5 minutes" a stream keeps running; without one it processes the available data and stops. A backlog is split
    into batches of `max_batch_bytes`, ordered by file modification time. `state_partitions` is fixed when a
    stateful stream first starts, and defaults to the session's number of shuffle partitions.
    """

    warehouse: Warehouse
    landing_dir: str
    interval: str | None = None
    max_batch_bytes: int | None = None
    state_partitions: int | None = None

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's landing directory as a stream, using its declared schema."""
        folder = Folder(self.warehouse.spark, spec.path_in(self.landing_dir))
        folder.create()
        reader = self.warehouse.spark.readStream.schema(spec.ddl).option(
            "recursiveFileLookup", True
        )
        # By default the file source ignores a file that is a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(folder.path)

    def start(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch of new or updated rows, resuming from the checkpoint for `name`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: process_batch(batch))
            .option(
                "checkpointLocation", f"{self.warehouse.path}/stream_checkpoints/{name}"
            )
            .trigger(**trigger)
            .start()
        )

    def start_with_state(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a stateful query. A stream copies the session config, so it is overridden only during startup."""
        overrides = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with overridden(df.sparkSession, overrides):
            return self.start(name, df, process_batch)
