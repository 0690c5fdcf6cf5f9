"""Release unused memory so that a reused Python worker does not retain its peak allocation across tasks."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return memory freed by Arrow and the C allocator to the OS. Only glibc needs and provides `malloc_trim`."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
