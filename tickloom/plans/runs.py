"""Shared utilities for restartable jobs: run IDs, timing, timeouts and concurrent execution."""

import datetime as dt
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tickloom.functions.times import NS_PER_US
from tickloom.workspace import unique_name

DEFAULT_CONCURRENCY = 4
_CANCEL_INTERVAL_SECONDS = 0.05


def new_run_id() -> int:
    """Return the current time in epoch microseconds as an increasing run ID."""
    return time.time_ns() // NS_PER_US


class Stopwatch:
    """Track a step's start time and elapsed time."""

    def __init__(self):
        self.started_at = dt.datetime.now(dt.timezone.utc)
        self._origin = time.perf_counter()

    @property
    def seconds(self) -> float:
        """Seconds elapsed since the stopwatch was created."""
        return time.perf_counter() - self._origin


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, concurrency: int
) -> list:
    """Apply ``func`` to each item on up to ``concurrency`` threads and return the results.

    Items start in order. After an error, no new items start, and the error is raised once the
    running ones have finished.
    """
    stop_event = threading.Event()

    def run_item(item):
        try:
            return None if stop_event.is_set() else func(item)
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(concurrency) as pool:
        # Each item gets its own copy of the caller's job properties, as it may add tags to them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_item), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            stop_event.set()


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise ``TimeoutError`` if it runs longer than ``seconds``."""
    sc = spark.sparkContext
    job_tag = unique_name("limit")
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly: an adaptive query runs several jobs, and one call could land between them.
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(job_tag)
    watchdog.start()
    try:
        yield
    except Exception:
        if not timed_out.is_set():
            raise
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(job_tag)
    if timed_out.is_set():
        raise TimeoutError(f"Timed out after {seconds} seconds")
