"""Giving memory back between the tasks of a Python worker."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the system, which Arrow and the C library keep otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task's function release its memory at the end.

    Spark runs the tasks of all stages in the same few workers. Without this, each
    holds the most that any earlier stage needed.
    """
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            release_memory()
    return run
