"""Benchmark how the backfill scales with the number of concurrent loads."""

from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit

from tickloom.operators.load_log import with_speedup
from tickloom.plans.backfill import Backfill, BackfillError
from tickloom.plans.file_loader import DEFAULT_TIMEOUT_SECONDS


def run_concurrency_sweep(
    files: DataFrame,
    lines: DataFrame,
    folder: str,
    levels: Sequence[int] = (1, 2, 4),
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Run the full daily backfill at each concurrency level and return timings and throughput.

    Each level writes its own backfill and receipts under ``folder``. ``speedup`` is a level's
    throughput relative to the lowest level. An untimed warm-up loads the first day beforehand, so
    that the first level's timing excludes compilation overhead.
    """

    def run_backfill(name: str, files: DataFrame, concurrency: int) -> DataFrame:
        job = Backfill(files.sparkSession, f"{folder}/{name}")
        # Failed loads are part of the measurement.
        with suppress(BackfillError):
            job.run(files, lines, concurrency, timeout)
        return (
            job.runs.read()
            .select(lit(concurrency).alias("concurrency"), "*")
            .drop("run_id")
        )

    run_backfill(
        "warm_up", files.withColumn("days", least("days", lit(1))), max(levels)
    )
    summaries = [run_backfill(f"concurrency_{level}", files, level) for level in levels]
    return with_speedup(reduce(DataFrame.union, summaries)).orderBy("concurrency")
