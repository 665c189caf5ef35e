"""Running independent Spark jobs of one step at the same time.

Spark schedules jobs submitted from several driver threads side by side, so
small independent writes (one table or one partition each) share the
cluster instead of queueing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 6


def run_concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = MAX_CONCURRENT_JOBS) -> list:
    """Run each task in its own thread; return their results in order, re-raising the first failure."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
