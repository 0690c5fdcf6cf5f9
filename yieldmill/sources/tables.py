"""Read a *data folder*, which holds each table as a Parquet file or folder named `<table>.parquet`.

A warehouse can also be used as a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldmill.schemas import TableSpec
from yieldmill.versions import VersionLog
from yieldmill.warehouse import Warehouse


def warehouse_table_exists(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether `data_dir` is a warehouse that contains this table."""
    return VersionLog(spark, f"{data_dir}/{spec.name}").newest() is not None


def scan_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the table with its declared schema, so that no data file is opened until a job runs."""
    if warehouse_table_exists(spark, data_dir, spec):
        return Warehouse(spark, data_dir)[spec].read()
    return (
        spark.read.schema(spec.ddl)
        .parquet(spec.path_in(data_dir))
        .selectExpr(*spec.columns)
    )


def scan_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [scan_table(spark, data_dir, spec) for spec in specs]
