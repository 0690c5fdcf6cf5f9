"""Write whole files to Hadoop URIs through PyArrow, since Python tasks can't access the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyarrow import fs

from yieldmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps Hadoop `fs.s3a.` settings to Arrow S3 client options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class ArrowLocation(NamedTuple):
    """A `pyarrow.fs` class name, its constructor options, and a path on that file system."""

    file_system: str
    options: Mapping[str, object]
    path: str


def to_arrow_location(
    uri: str, get_conf: Callable[[str], Mapping[str, str]]
) -> ArrowLocation:
    """Convert a Hadoop URI. `get_conf` looks up settings by prefix; without access keys, default credentials apply."""
    parsed_uri = urlsplit(uri)
    host = parsed_uri.hostname
    path = unquote(parsed_uri.path)
    if parsed_uri.scheme == "file":
        return ArrowLocation("LocalFileSystem", {}, path)
    if parsed_uri.scheme in ("s3", "s3a", "s3n"):
        conf = {**get_conf("fs.s3a."), **get_conf(f"fs.s3a.bucket.{host}.")}
        return ArrowLocation(
            "S3FileSystem",
            {option: conf[key] for key, option in _S3_OPTIONS.items() if conf.get(key)},
            host + path,
        )
    if parsed_uri.scheme == "gs":
        return ArrowLocation("GcsFileSystem", {}, host + path)
    if parsed_uri.scheme in ("abfs", "abfss", "wasb", "wasbs"):
        credentials = {
            "account_name": host.partition(".")[0],
            "account_key": get_conf("fs.azure.account.key.").get(host),
        }
        return ArrowLocation("AzureFileSystem", credentials, parsed_uri.username + path)
    # Arrow's HDFS client delegates to the Hadoop client, which handles all other schemes.
    conf = {
        prefix + name: value
        for prefix in ("fs.", "dfs.")
        for name, value in get_conf(prefix).items()
    }
    return ArrowLocation(
        "HadoopFileSystem",
        {
            "host": f"{parsed_uri.scheme}://{parsed_uri.netloc}",
            "port": 0,
            "extra_conf": conf,
        },
        path,
    )


class TaskFileWriter:
    """File writer for one task attempt. Each file is published atomically, so task retries are safe."""

    def __init__(self, location: ArrowLocation, attempt: int):
        self._files = getattr(fs, location.file_system)(**location.options)
        self._root = location.path
        self._attempt = attempt
        self._folders = set()
        # Object stores have no directories, and an object only becomes visible once fully written.
        self._is_object_store = location.file_system in (
            "S3FileSystem",
            "GcsFileSystem",
        )

    def put(self, directory: str, name: str, content: bytes) -> None:
        directory = f"{self._root}/{directory}"
        if self._is_object_store:
            return self._write(f"{directory}/{name}", content)
        if directory not in self._folders:
            self._files.create_dir(directory)
            self._folders.add(directory)
        self._write(staging_path := f"{directory}/_{self._attempt}-{name}", content)
        self._files.move(staging_path, f"{directory}/{name}")

    def _write(self, path: str, content: bytes) -> None:
        with self._files.open_output_stream(path, compression=None) as stream:
            stream.write(content)
