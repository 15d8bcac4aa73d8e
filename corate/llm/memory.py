"""Memory of Python workers, which serve one task after another."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def frees_memory(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """A generator function that gives unused memory back to the system when it ends.

    Arrow and the C library keep freed memory for later; a worker that has held much
    would otherwise keep it through all later stages.
    """

    @wraps(work)
    def then_free(*args, **kwargs) -> Iterator:
        yield from work(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the GNU C library has it
            trim(0)

    return then_free
