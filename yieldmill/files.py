"""Small-file operations on any file system that Spark is configured for. Published files are never deleted."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._jvm = spark._jvm

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the Hadoop configuration properties that start with `prefix`, with the prefix stripped."""
        return dict(self._fs.getConf().getPropsWithPrefix(prefix))

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(self.path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fill_new(self, write: Callable[[str], Mapping]) -> Mapping:
        """Call `write` with a unique subfolder path and return its result. Delete the subfolder on an empty result."""
        output_path = self / uuid.uuid4().hex
        if not (write_result := write(output_path)):
            self._fs.delete(self._hadoop_path(output_path), True)
        return write_result

    def draft_path(self) -> str:
        """Return a unique hidden staging path in this folder, to be written to and then passed to `publish`."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish(self, staging_path: str, name: str) -> None:
        """Atomically rename a staged file or folder to `name`, which must not already exist."""
        source = self._hadoop_path(staging_path)
        target = self._hadoop_path(self / name)
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise (
                FileExistsError(self / name)
                if self._fs.exists(target)
                else OSError(f"Could not publish {staging_path}")
            )

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file. If concurrent writers use the same name, only one succeeds."""
        staging_path = self.draft_path()
        self._dump(staging_path, value)
        # An HDFS rename fails if the target exists. A local rename would overwrite it, so use a hard link instead.
        if self._fs.getUri().getScheme() == "file":
            self._link(staging_path, name)
            self._fs.delete(self._hadoop_path(staging_path), False)
        else:
            self.publish(staging_path, name)

    def overwrite_json(self, name: str, value: Any) -> None:
        """Overwrite a JSON file in place. Readers may see a partial write, so use this only for hint files."""
        self._dump(self / name, value)

    def _dump(self, path: str, value: Any) -> None:
        stream = self._fs.create(self._hadoop_path(path), True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def _link(self, staging_path: str, name: str) -> None:
        source = self._hadoop_path(staging_path)
        target = self._hadoop_path(self / name)
        try:
            self._jvm.java.nio.file.Files.createLink(
                *(self._fs.pathToFile(path).toPath() for path in (target, source))
            )
        except Py4JJavaError as error:
            if self._fs.exists(target):
                raise FileExistsError(self / name) from error
            raise
