"""Decode binary documents, and read and write landing folders with one file per document."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    make_valid_utf8,
    regexp_extract,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    url_decode,
    when,
)

from yieldmill.faults import ErrorReason
from yieldmill.files import Folder
from yieldmill.functions.text import is_blank
from yieldmill.sinks.task_files import TaskFileWriter, to_arrow_location

# File path layout within a landing folder. Partition values are percent-encoded; the timestamp is in microseconds.
_PATH_KEYS = ("kind", "market")
_PATH_PATTERN = r"/kind=([^/]*)/market=([^/]*)/(-?[0-9]+)_(-?[0-9]+)\.([^/]*)\z"


def _decode_big5(body: Column, codec: str, errors: str) -> Column:
    """Decode Big5 in a UDF. Spark's decoder needs a session-wide legacy setting and can't return null for bad bytes."""

    def decode_or_none(data: bytes | None) -> str | None:
        try:
            return None if data is None else data.decode(codec, errors)
        except UnicodeDecodeError:
            return None

    @arrow_udf("string")
    def from_big5(bodies: pa.Array) -> pa.Array:
        return pa.array(map(decode_or_none, bodies.to_pylist()), pa.string())

    return from_big5(body)


def decode_documents(documents: DataFrame, lenient: bool = False) -> DataFrame:
    """Replace `body` and `charset` with decoded `content`, null unless the bytes are valid UTF-8 or Big5 as declared.

    `lenient` decoding never fails. It decodes Big5 as Windows code page 950, which adds characters such as the
    one in 宏碁, decodes any other charset as UTF-8, and replaces invalid bytes with U+FFFD.
    """
    body = col("body")
    charset = col("charset")
    content = col("content")
    if lenient:
        big5_args = ("cp950", "replace")
        utf8_text = make_valid_utf8(body.cast("string"))
    else:
        big5_args = ("big5", "strict")
        utf8_text = when(charset == "utf-8", try_validate_utf8(body.cast("string")))
    is_big5 = charset == "big5"
    decoded = documents.withColumn(
        "content",
        when(is_big5, _decode_big5(when(is_big5, body), *big5_args)).otherwise(
            utf8_text
        ),
    )
    error_reason = when(
        content.isNull() & (length(body) > 0), ErrorReason.UNDECODABLE
    ).when(is_blank(content), ErrorReason.EMPTY)
    return decoded.withColumn("fault", error_reason).drop("body", "charset")


def land_documents(documents: DataFrame, folder: str) -> None:
    """Write each non-empty document to its own file, partitioned by kind and market.

    The executors write the files. Each is committed atomically under its final name, so task retries are safe.
    """
    landing = Folder(documents.sparkSession, folder)
    landing.create()
    location = to_arrow_location(landing.uri(), landing.settings)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = TaskFileWriter(location, TaskContext.get().taskAttemptId())
        for batch in batches:
            for row in batch.to_pylist():
                partition_dir = "/".join(
                    f"{key}={quote(row[key], safe='')}" for key in _PATH_KEYS
                )
                writer.put(
                    partition_dir,
                    f"{row['page_id']}_{row['micros']}.{quote(row['charset'], safe='')}",
                    row["body"],
                )
            yield batch.select(["page_id"])

    non_empty_documents = documents.where(length("body") > 0).select(
        "page_id",
        *_PATH_KEYS,
        unix_micros("fetched_at").alias("micros"),
        "charset",
        "body",
    )
    non_empty_documents.mapInArrow(write_partition, "page_id bigint").write.format(
        "noop"
    ).mode("append").save()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder into the `directory_pages` schema, parsing the key columns from the file paths."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    kind, market, page_id, micros, charset = (
        regexp_extract("path", _PATH_PATTERN, group) for group in range(1, 6)
    )
    return files.select(
        page_id.try_cast("bigint").alias("page_id"),
        url_decode(kind).alias("kind"),
        url_decode(market).alias("market"),
        timestamp_micros(micros.try_cast("bigint")).alias("fetched_at"),
        url_decode(charset).alias("charset"),
        col("content").alias("body"),
    )
