"""Memory of the Python processes in which Spark runs tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa

Result = TypeVar("Result")


def releasing(results: Iterator[Result]) -> Iterator[Result]:
    """Pass ``results`` on, then return the memory that making them took: Spark keeps the process for later tasks."""
    yield from results
    pa.default_memory_pool().release_unused()
