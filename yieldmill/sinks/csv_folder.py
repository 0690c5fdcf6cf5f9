"""An append-only directory of headerless UTF-8 CSV files, with each named export published atomically."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from yieldmill.files import Folder
from yieldmill.functions.text import empty_to_null, first_match
from yieldmill.schemas import ddl

_EXPORT_PREFIX = "export-"

# Fields may contain newlines, so files are not splittable and must stay small enough for one task to read.
_READ_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "recursiveFileLookup": True,
}
_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
}


class CsvFolder:
    """A CSV dataset with a fixed list of string `columns`. Empty strings and nulls are equivalent."""

    def __init__(self, spark: SparkSession, path: str, columns: Collection[str]):
        self.spark, self.columns = spark, list(columns)
        self._folder = Folder(spark, path)
        self._folder.create()

    def exports(self) -> DataFrame:
        """Return the name of each completed, non-empty `export` without opening any files."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._folder.path)
        )
        return (
            files_df.select(_export_name_from_path().alias("export"))
            .where("export IS NOT NULL")
            .distinct()
        )

    def export(self, df: DataFrame, name: str) -> None:
        """Write `df` as a new export. `name` must come from `new_export_name`."""
        staging_path = self._folder.draft_path()
        df.select(*self.columns).write.options(**_WRITE_OPTIONS).csv(staging_path)
        self._folder.publish(staging_path, name)

    def read(self, exports: Collection[str] | None = None) -> DataFrame:
        """Read all files or the given exports, adding an `export` column. Preserve leading zeros and skip any BOM."""
        paths = (
            [self._folder.path]
            if exports is None
            else [self._folder / name for name in exports]
        )
        df = (
            self.spark.read.schema(ddl(dict.fromkeys(self.columns, "string")))
            .options(**_READ_OPTIONS)
            .csv(paths)
        )
        # Auto-detecting line endings would rewrite those inside fields, so strip the CR of external CRLF files here.
        last_field = empty_to_null(regexp_replace(self.columns[-1], r"\r\z", ""))
        return df.withColumns(
            {self.columns[-1]: last_field, "export": _export_name_from_path()}
        )


def new_export_name() -> str:
    return _EXPORT_PREFIX + uuid.uuid4().hex


def _export_name_from_path() -> Column:
    return first_match(
        col("_metadata.file_path"), f"/({_EXPORT_PREFIX}[^/]*)/[^/]*$", 1
    )
