"""Overlap independent Spark jobs of one run.

Steps of a pipeline that do not read each other's output (the four table exports, the three
core models, the three marts) are submitted from a few threads, so their jobs share the
cluster instead of waiting for one another.  Each step is an ordinary Spark action.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(steps: list[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run the steps concurrently and return their results in order; the first failure is raised."""
    if len(steps) <= 1:
        return [s() for s in steps]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]
