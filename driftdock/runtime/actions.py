"""Helpers for running Spark actions concurrently and retrying transient failures."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_log = logging.getLogger(__name__)

# Substrings of Spark error messages that indicate lost executors or shuffle files.
_LOST_EXECUTOR_MARKERS = ("ExecutorLostFailure", "FetchFailed")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 12
) -> list[Result]:
    """Run independent actions concurrently, so that small ones do not leave the cluster idle.

    Actions inherit the caller's job group. A failure is raised only after all have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def is_transient(error: BaseException) -> bool:
    """Return whether an error is a retryable storage, network or lost-executor failure."""
    if not isinstance(error, Py4JJavaError):
        return isinstance(error, OSError)
    cause = error.java_exception
    while cause is not None:
        message = cause.getMessage() or ""
        if _is_io_exception(cause) or any(
            marker in message for marker in _LOST_EXECUTOR_MARKERS
        ):
            return True
        cause = cause.getCause()
    return False


def _is_io_exception(java_exception) -> bool:
    java_class = java_exception.getClass()
    while java_class is not None and java_class.getName() != "java.io.IOException":
        java_class = java_class.getSuperclass()
    return java_class is not None


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff for transient failures. The delay doubles after each failed attempt."""

    attempts: int = 4
    first_pause_seconds: float = 2.0

    def run(self, action: Callable[[], Result]) -> Result:
        """Run an idempotent action with retries. Non-transient errors are raised immediately."""
        for attempt in range(self.attempts - 1):
            try:
                return action()
            except Exception as error:
                if not is_transient(error):
                    raise
                _log.warning(
                    "attempt %d of %d failed: %s", attempt + 1, self.attempts, error
                )
                time.sleep(self.first_pause_seconds * 2**attempt)
        return action()
