"""Concurrent submission of independent Spark jobs, so small jobs do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession):
        super().__init__(CONCURRENT_JOBS)
        self._spark = spark

    def submit(self, job: Callable[..., Any], /, *args: Any, **kwargs: Any) -> Future:
        """Schedule ``job`` to run on the next available thread."""
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        """Wait for running jobs, cancelling queued jobs if the block raised an exception."""
        self.shutdown(cancel_futures=exc_type is not None)
