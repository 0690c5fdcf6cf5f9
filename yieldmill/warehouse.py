"""Versioned Parquet tables that can't be corrupted by a failed or retried job.

Plain Parquet has no transactions, so every change is *written, then committed*: Spark writes the new rows to a new
folder, and only then does a numbered JSON manifest list the folders that make up the table. Readers see either the
old version or the new one, never a mix, and a job can read the table it is overwriting. Unaffected partitions are
neither read nor rewritten.

    <warehouse>/<table>/versions/00000007.json
    <warehouse>/<table>/data/<write>/period=1133/part-....parquet

Committed data is never deleted, and an empty change creates no commit. Multiple processes can append to and compact
a table concurrently if only one of them can create a given file name. This holds locally, on HDFS and on stores
with atomic renames, but not on S3. All other changes require exclusive access to the table.
"""

from __future__ import annotations

import sys
import threading
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from yieldmill.files import Folder
from yieldmill.operators import merge
from yieldmill.operators.filters import filter_periods, build_range_predicate
from yieldmill.periods import Period
from yieldmill.schemas import (
    BY_MONTH,
    BY_PERIOD,
    FETCH_ORDER,
    Partitioning,
    TableSpec,
    ddl,
    quote_identifier,
)
from yieldmill.session import cached, new_scratch_path
from yieldmill.versions import Version, VersionLog


def get_source_version(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> Version | None:
    """Return the table's latest version in a warehouse or data folder, or None if the table isn't there."""
    if version := VersionLog(spark, f"{data_dir}/{spec.name}").newest():
        return version
    parquet_dir = Folder(spark, spec.path_in(data_dir))
    return (
        Version(0, spec.stored_columns, inherited=parquet_dir.absolute_path())
        if parquet_dir.exists()
        else None
    )


class Table:
    """A versioned Parquet table. If it doesn't exist, it is created empty or initialized from `start`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        start: Version | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._lock = threading.RLock()
        self._log = VersionLog(spark, path)
        self._log.create(start or Version(0, spec.stored_columns))

    def read(
        self, partitions: Collection[int] | None = None, lineage: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits don't affect the result."""
        df = self._read(partitions, lineage)
        return df if partitions is None else df.where(self._in_partitions(partitions))

    def read_periods(self, first: Period | None, last: Period) -> DataFrame:
        """Read an inclusive range of periods. The table must be partitioned by period."""
        return filter_periods(self._read(self._periods(first, last)), first, last)

    def read_dates(self, first: date, last: date) -> DataFrame:
        """Read an inclusive range of dates. The table must be partitioned by month."""
        months = range(self._month(first), self._month(last) + 1)
        return self._read(months).where(col("record_date").between(first, last))

    def read_days(self, days: Collection[date], lineage: bool = False) -> DataFrame:
        """Read the rows for the given dates. The table must be partitioned by month."""
        date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
        return self._read(set(map(self._month, days)), lineage).where(
            f"record_date IN ({date_literals})"
        )

    def read_around(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return an earlier version's rows and the rows written since. Compaction can make the two overlap."""
        old = self.version(version_number)
        new = self.version()
        added = {
            folder: partition
            for folder, partition in new.folders.items()
            if folder not in old.folders
        }
        return self._read(None, version=old), self._read(
            None, version=Version(new.number, new.columns, added)
        )

    def changed_since(self, version_number: int) -> set[int] | None:
        """Return the partitions changed since the given version, or None if any partition may have changed."""
        old = self.version(version_number)
        new = self.version()
        changed = {p for _, p in old.folders.items() ^ new.folders.items()} | {
            *old.superseded
        } ^ {*new.superseded}
        return changed if old.inherited == new.inherited else None

    @contextmanager
    def catching_up(self, scope: str, *sources: Table) -> Iterator[set[int] | None]:
        """Yield the source partitions changed since the last successful refresh for this `scope`.

        Yields None (all partitions) on the first run. The `with` block must refresh this table from those partitions.
        """
        latest = {
            f"{scope} {source.path}": source.version().number for source in sources
        }
        synced = self.version().sources
        changes = [
            source.changed_since(synced[key]) if key in synced else None
            for key, source in zip(latest, sources)
        ]
        yield None if None in changes else set().union(*changes)
        self._log.commit(lambda old: replace(old, sources={**old.sources, **latest}))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        new_folders = self._write(rows, keep_empty=True)
        self._log.commit(
            lambda old: Version(old.number, dict(rows.dtypes), new_folders)
        )

    def reload(self, rows: DataFrame) -> None:
        """Overwrite the table's data, casting the rows to the existing schema."""
        self.replace(self._conform(rows))

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplicating. If another process commits first, append on top of its version."""
        self.replace_partitions(rows, ())

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key isn't in the table. Only existing keys within the incoming key range are read."""
        version = self.version()
        if (
            version.folders
            or version.inherited
            and self.spec.lineage.keys().isdisjoint(keys)
        ):
            if (range_predicate := build_range_predicate(rows, keys)) is None:
                return
            rows = merge.filter_new_rows(
                rows, self._stored(None, version).where(range_predicate), keys
            )
        self.append(rows)

    def upsert(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        within: Collection[int] | None = None,
        **merge_rules: Sequence[str],
    ) -> None:
        """Upsert rows by key using `merge.upsert`, rewriting only the affected partitions.

        Duplicate keys are allowed only if `order_by` determines which row to keep. If the affected partitions are
        already known, pass them as `within` to avoid computing `rows` twice.
        """
        rows = self._conform(rows)
        with self._lock:
            if not self.has_data() and not order_by:
                self.append(rows)
            elif not self.spec.partitioning:
                self.reload(
                    merge.upsert(
                        self.read(lineage=True),
                        rows,
                        self.spec.key,
                        order_by,
                        **merge_rules,
                    )
                )
            elif affected := self.partitions_of(rows) if within is None else within:
                merged = merge.upsert(
                    self.read(affected, lineage=True),
                    rows,
                    self.spec.key,
                    order_by,
                    **merge_rules,
                )
                self.replace_partitions(merged, affected)

    def replace_partitions(self, rows: DataFrame, partitions: Collection[int]) -> None:
        """Atomically truncate the given partitions and append the rows."""
        new_folders = self._write(self._conform(rows))
        self._log.commit(lambda old: old.swapping(partitions, new_folders))

    def replace_periods(
        self, rows: DataFrame, first: Period | None, last: Period
    ) -> None:
        """Overwrite a range of periods. Periods in the range with no incoming rows are truncated."""
        periods = self._periods(first, last)
        with self._lock:
            version = self.version()
            existing = (
                self.partitions_of(self.read())
                if version.inherited
                else version.folders.values()
            )
            self.replace_partitions(
                rows, {partition for partition in existing if partition in periods}
            )

    def consolidate(self, max_folders: int = 16) -> None:
        """Compact the small folders of each partition that has more than `max_folders` folders.

        Load jobs call this after every append. No data files are opened until a partition exceeds the limit.
        """
        version, to_compact = self.version(), {}
        for partition in (
            p
            for p, count in Counter(version.folders.values()).items()
            if count > max_folders
        ):
            sizes = {
                path: Folder(self.spark, path).size()
                for path, p in version.folders.items()
                if p == partition
            }
            to_compact |= dict.fromkeys(
                select_folders_to_compact(sizes, max_folders), partition
            )
        if to_compact:
            df = self._read(
                None,
                lineage=True,
                version=Version(version.number, version.columns, to_compact),
            )
            new_folders = self._write(
                df if self.spec.partitioning else df.hint("rebalance")
            )
            self._log.commit(lambda old: old.merging(to_compact, new_folders))

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values (periods, months or buckets) of the rows."""
        return {
            value
            for (value,) in rows.selectExpr(self.spec.partitioning.expression)
            .distinct()
            .collect()
        }

    def has_data(self) -> bool:
        """Return whether the table has written or inherited data files. They aren't opened and may be empty."""
        version = self.version()
        return bool(version.folders or version.inherited)

    def version(self, version_number: int | None = None) -> Version:
        return (
            self._log.newest()
            if version_number is None
            else self._log.read(version_number)
        )

    def unused_folders(self) -> list[str]:
        """List the data folders that the current version doesn't reference, for retention cleanup."""
        root = Folder(self.spark, f"{self.path}/data")
        active = self.version().folders
        return [
            root / name
            for name in root.names()
            if not any(folder.startswith(root / name) for folder in active)
        ]

    def _read(
        self,
        partitions: Collection[int] | None,
        lineage: bool = False,
        version: Version | None = None,
    ) -> DataFrame:
        df = self._stored(partitions, version or self.version())
        if self.spec.snapshot_of:
            df = merge.get_latest_snapshots(df, self.spec.snapshot_of, FETCH_ORDER)
        return df if lineage else df.drop(*self.spec.lineage)

    def _stored(
        self, partitions: Collection[int] | None, version: Version
    ) -> DataFrame:
        """Read the partitions' folders plus any inherited rows not yet superseded. Inherited rows have no lineage."""
        folders = [
            folder
            for folder, p in version.folders.items()
            if partitions is None or p in partitions
        ]
        df = (
            self.spark.read.schema(ddl(version.columns)).parquet(*folders)
            if folders
            else self._no_rows(version)
        )
        if (
            not version.inherited
            or partitions is not None
            and all(p in version.superseded for p in partitions)
        ):
            return df
        columns = {
            name: sql_type
            for name, sql_type in version.columns.items()
            if name not in self.spec.lineage
        }
        inherited_df = self.spark.read.schema(ddl(columns)).parquet(version.inherited)
        return merge.stack(
            df, inherited_df.where(f"NOT {self._in_partitions(version.superseded)}")
        )

    def _no_rows(self, version: Version) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {sql_type}) AS {quote_identifier(name)}"
            for name, sql_type in version.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

    def _periods(self, first: Period | None, last: Period) -> range:
        self._require(BY_PERIOD)
        return range(first.code if first else -sys.maxsize, last.code + 1)

    def _month(self, day: date) -> int:
        self._require(BY_MONTH)
        return day.year * 100 + day.month

    def _require(self, partitioning: Partitioning) -> None:
        if self.spec.partitioning != partitioning:
            raise ValueError(
                f"{self.spec.name} is not partitioned by {partitioning.name}"
            )

    def _in_partitions(self, partitions: Collection[int]) -> str:
        partition_literals = ", ".join(map(str, sorted(partitions)))
        return (
            f"({self.spec.partitioning.expression} IN ({partition_literals}))"
            if partitions
            else "false"
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast and reorder columns to match the table's schema. Only lineage columns may be missing."""
        target_schema = self.version().columns
        input_schema = dict(rows.dtypes)
        if list(input_schema.items()) == list(target_schema.items()):
            return rows
        missing = self.spec.lineage.keys() - input_schema.keys()
        return rows.selectExpr(
            *(
                f"CAST({'NULL' if name in missing else quote_identifier(name)} AS {sql_type}) AS {quote_identifier(name)}"
                for name, sql_type in target_schema.items()
            )
        )

    def _write(
        self, rows: DataFrame, keep_empty: bool = False
    ) -> Mapping[str, int | None]:
        """Write rows to a new folder and return a folder-to-partition mapping, as in `Version.folders`."""

        def write_flat(path: str) -> dict[str, None]:
            _write_sorted(rows, self.spec.order, path)
            return (
                {path: None}
                if keep_empty
                or not self.spark.read.schema(rows.schema).parquet(path).isEmpty()
                else {}
            )

        def write_partitioned(path: str) -> dict[str, int]:
            column, expression = self.spec.partitioning
            # Rebalancing splits a large partition across tasks and writes a small one as a single file.
            rebalanced_df = rows.withColumn(column, expr(expression)).hint(
                "rebalance", column
            )
            rebalanced_df.sortWithinPartitions(
                column, *self.spec.order
            ).write.partitionBy(column).parquet(path)
            return {
                f"{path}/{name}": int(name.removeprefix(f"{column}="))
                for name in Folder(self.spark, path).names()
            }

        return Folder(self.spark, f"{self.path}/data").fill_new(
            write_partitioned if self.spec.partitioning else write_flat
        )


def select_folders_to_compact(sizes: Mapping[str, int], max_folders: int) -> list[str]:
    """Select the folders to compact so that at most `max_folders` remain.

    Where the limit allows, a folder larger than all smaller ones combined is skipped. A row is then rewritten only
    when its folder can double in size, so write amplification is logarithmic in the number of appends.
    """
    folders = sorted(sizes, key=sizes.get)
    while len(sizes) - len(folders) < max_folders - 1 and 2 * sizes[folders[-1]] > sum(
        map(sizes.get, folders)
    ):
        folders.pop()
    return folders


def _write_sorted(rows: DataFrame, sort_columns: Sequence[str], path: str) -> None:
    """Write the rows, globally sorted by `sort_columns` if given. Rows with a hot key may span several files."""
    if not sort_columns:
        rows.write.parquet(path)
        return
    # A global sort samples its input first, so cache the input to avoid computing it twice.
    with cached(rows.withColumn("_origin", spark_partition_id())) as salted_df:
        salted_df.orderBy(*sort_columns, "_origin").drop("_origin").write.parquet(path)


class Warehouse:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, str(path)).absolute_path()
        self._tables: dict[str, Table] = {}
        self._lock = threading.Lock()

    def __getitem__(self, spec: TableSpec) -> Table:
        return self.ensure_table(spec)

    def ensure_table(self, spec: TableSpec, start: Version | None = None) -> Table:
        """Return the table, creating it if it doesn't exist."""
        with self._lock:
            if spec.name not in self._tables:
                self._tables[spec.name] = Table(
                    self.spark, f"{self.path}/{spec.name}", spec, start
                )
            return self._tables[spec.name]

    def inherit(self, data_dir: str, *specs: TableSpec) -> Warehouse:
        """Shallow-clone the given tables from a data folder or another warehouse, skipping any that already exist.

        The source data is neither copied nor modified, and must remain in place.
        """
        for spec in specs:
            if not (source_version := get_source_version(self.spark, data_dir, spec)):
                raise FileNotFoundError(f"There is no table {spec.name} in {data_dir}")
            self.ensure_table(spec, source_version)
        return self

    def row_counts(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return `table_name` and `row_count` for each table, computed from the stored data."""
        count_dfs = (
            self[spec]
            .read()
            .select(lit(spec.name).alias("table_name"), F.count("*").alias("row_count"))
            for spec in specs
        )
        return merge.stack(*count_dfs)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder, for runs that must not modify their inputs."""
    return Warehouse(spark, new_scratch_path(spark))
