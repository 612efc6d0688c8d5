"""Reduce the memory footprint of an executor's Python workers between tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator], Iterator]


def returning_memory(task: Task) -> Task:
    """Decorate a batch iterator function to release freed memory to the OS when it finishes.

    Spark reuses Python workers across tasks, and their allocators retain freed memory. Without
    this, each worker would stay at its peak size through all later stages, even JVM-only ones.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        # NumPy allocates through libc, and only glibc provides malloc_trim.
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))

    return wrapper
