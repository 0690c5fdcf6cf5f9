"""Helpers to write Parquet landing files and to corrupt files so tests can verify that a job doesn't read them."""

import os
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq


def write_landing_file(df, landing_dir, spec, name):
    """Write one Parquet file to a landing table and return its path."""
    path = Path(spec.path_in(landing_dir)) / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path)
    return path


def list_data_files(table):
    return [Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()]


def corrupt_file(path, columns=None):
    """Corrupt an entire file, or only the given columns' chunks, preserving its size and modification time."""
    content = bytearray(path.read_bytes())
    original_stat = path.stat()
    byte_ranges = [(0, len(content))]
    if columns is not None:
        metadata = pq.read_metadata(path)
        row_groups = map(metadata.row_group, range(metadata.num_row_groups))
        chunks = (
            group.column(index)
            for group in row_groups
            for index in range(group.num_columns)
        )
        byte_ranges = [
            (
                chunk.dictionary_page_offset or chunk.data_page_offset,
                chunk.total_compressed_size,
            )
            for chunk in chunks
            if chunk.path_in_schema in columns
        ]
    for start, size in byte_ranges:
        content[start : start + size] = b"\xff" * size
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    # Remove the CRC sidecar file, or Hadoop's checksum verification would fail even on footer reads.
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def corrupt_table_data(table):
    """Corrupt a table's column data, preserving the Parquet footers and their statistics for data skipping."""
    for path in list_data_files(table):
        corrupt_file(path, table.spec.stored_columns)


def list_warehouse_paths(warehouse):
    """Return the relative paths of all table files and directories in the warehouse, excluding the run log."""
    root = Path(urlparse(warehouse.path).path)
    return {
        path.relative_to(root)
        for path in root.rglob("*")
        if path.relative_to(root).parts[0] != "runs"
    }
