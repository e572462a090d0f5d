"""Memory of Spark's Python workers, which stay idle between tasks and stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def returns_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task's generator return freed memory to the system at its end.

    Allocators keep it otherwise, and the idle workers of earlier stages add up.
    """

    @wraps(work)
    def task(batches: Iterator) -> Iterator:
        yield from work(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return task
