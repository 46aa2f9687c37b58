"""Memory cleanup for reused Python workers, whose allocators retain memory freed by past tasks."""

import ctypes
import sys

import pyarrow as pa


def release_unused() -> None:
    """Release memory freed by Arrow, and on glibc also by NumPy, to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
