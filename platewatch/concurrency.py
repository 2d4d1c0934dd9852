"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the actions concurrently so that small stages do not leave the cluster idle.

    Actions inherit the caller's job group, tags and context variables. Errors are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


class LazyResult(Generic[Result]):
    """A lazily evaluated, cached action. Concurrent callers block until it completes and share the result."""

    def __init__(self, action: Callable[[], Result]) -> None:
        self._action = action
        self._lock = threading.Lock()
        self._result: Result | None = None

    def __call__(self) -> Result:
        with self._lock:
            if self._result is None:
                self._result = self._action()
            return self._result
