"""Populate a catalog table with synthetic trades."""

import datetime as dt
import functools
import json
import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.times import finish_time, seconds_between, utc_date_of_ns
from tickloom.operators.expand import CHUNK_ROWS
from tickloom.operators.generation import (
    MarketConfig,
    explode_batch_ids,
    sample_trades,
    generation_batch_plan,
)
from tickloom.plans.batch_progress import (
    BATCH_REPORT_SCHEMA,
    PLAN_COLUMNS,
    BatchProgress,
    BatchTimer,
    compute_batch_metrics,
)
from tickloom.plans.commits import CatalogTarget, CommitLog
from tickloom.plans.runs import (
    DEFAULT_CONCURRENCY,
    Stopwatch,
    new_run_id,
    run_concurrently,
)
from tickloom.schemas import FILL_REQUESTS_SCHEMA, LONG, WRITE_LOG_SCHEMA, schema
from tickloom.sources.catalog import read_catalog_table
from tickloom.sources.dataset import records_to_dataframe
from tickloom.sources.folders import Folder
from tickloom.workspace import checkpoint_dataframe

ROWS_PER_TASK = 2_000_000
# Limit the wave size because its batch metrics are collected on the driver.
BATCHES_PER_WAVE = 20_000

_DAY_DETAILS_SCHEMA = schema(batches=LONG, rows_written=LONG)
_COMMIT_KEY = ["run_id", "event_date"]
_MARKET = "market"

logger = logging.getLogger(__name__)


class SettingsMismatchError(ValueError):
    """Raised when a run's settings differ from those recorded in its log folder."""


class FillMetrics(NamedTuple):
    """Row count, duration and throughput of a single fill run."""

    rows: int
    seconds: float
    rows_per_s: float


class FillJob:
    """Resumable job that appends synthetic trades to an existing ``table``, logging to ``log_folder``.

    Each day is written in waves of roughly one task per core. Batches are timed within their wave
    and logged under ``progress`` when the wave finishes, so progress is reported every few seconds
    regardless of the day's size.

    Each day is committed independently, and its batches count as written only after that commit.
    After an interruption, a rerun with the same settings appends only the remaining days. It never
    inspects the table's rows to find them, so identical rows from another fill have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        log_folder: str,
        market: MarketConfig = MarketConfig(),
    ):
        self.spark = spark
        self.table = table
        self.market = market
        self._progress = Folder(spark, f"{log_folder}/progress")
        target = CatalogTarget(spark, table, log_folder)
        self.days = CommitLog(spark, f"{log_folder}/days", target, _DAY_DETAILS_SCHEMA)
        self._notes = Folder(spark, log_folder)

    def progress(self) -> DataFrame:
        """Return all batch reports so far, including those of uncommitted or abandoned days."""
        return self._progress.read_json_notes(BATCH_REPORT_SCHEMA)

    def batches(self) -> DataFrame:
        """Return the reports of committed batches."""
        return self.progress().join(self.days.read(), _COMMIT_KEY, "left_semi")

    def write_log(self) -> DataFrame:
        """Return committed batches as ``WRITE_LOG_SCHEMA`` rows, indexed in order within each run."""
        daily_row_counts = self.days.read().select(
            *_COMMIT_KEY, col("rows_written").alias("planned_rows")
        )
        indexed_batches = self.progress().withColumn(
            "batch_idx", (col("done") - 1).cast("int")
        )
        return (
            indexed_batches.drop("planned_rows")
            .join(daily_row_counts, _COMMIT_KEY)
            .select(*WRITE_LOG_SCHEMA.names)
        )

    def run(
        self, requests: DataFrame, concurrency: int = DEFAULT_CONCURRENCY
    ) -> FillMetrics:
        """Append the uncommitted days in ``requests``, up to ``concurrency`` at a time.

        The run's metrics are returned, logged and saved under ``runs`` in the log folder.
        """
        run_id, stopwatch = new_run_id(), Stopwatch()
        self.days.recover()
        self._check_settings(requests)
        plan = generation_batch_plan(requests, keep=["batch_size"])
        if self._progress.exists():
            plan = plan.join(self.batches(), ["request_id", "event_date"], "left_anti")
        plan = checkpoint_dataframe(plan.hint("rebalance"))
        pending_days = sorted(
            plan.groupBy("event_date").agg(*_batch_aggregates()).collect()
        )
        progress = BatchProgress(
            self._progress, run_id, sum(day.batches for day in pending_days)
        )
        timer = BatchTimer()

        @functools.cache
        def generate_trades(num_tasks: int) -> DataFrame:
            def partition_chunks(chunks: DataFrame) -> DataFrame:
                return (
                    chunks.coalesce(1)
                    if num_tasks == 1
                    else chunks.repartition(num_tasks)
                )

            return sample_trades(
                explode_batch_ids(plan, partition_chunks),
                self.market,
                [*PLAN_COLUMNS, "batches"],
            )

        def generate_waves(day: Row) -> Iterator[DataFrame]:
            for predicate, row_count in self._waves(plan, day):
                trades, observation = timer.observe(
                    generate_trades(self._tasks(row_count)).filter(predicate)
                )
                yield trades
                progress.report(
                    day.event_date, compute_batch_metrics(observation.get["marks"])
                )

        def write_day(day: Row) -> None:
            self.days.commit(
                f"{run_id}-{day.event_date}",
                day.event_date,
                generate_waves(day),
                day.asDict,
            )

        self.days.begin(run_id, len(pending_days))
        run_concurrently(self.spark, write_day, pending_days, concurrency)

        total_rows = sum(day.rows_written for day in pending_days)
        seconds = stopwatch.seconds
        metrics = FillMetrics(total_rows, seconds, total_rows / seconds)
        self._notes.add_note(f"runs/{run_id}.json", json.dumps(metrics._asdict()))
        logger.info("Wrote %d rows in %.2f s, %.0f rows/s", *metrics)
        return metrics

    def _waves(self, plan: DataFrame, day: Row) -> list[tuple[Column, int]]:
        """Split a day into waves and return each wave's batch predicate and row count."""
        date_filter = col("event_date") == day.event_date
        rows_per_wave = self.spark.sparkContext.defaultParallelism * ROWS_PER_TASK
        num_waves = math.ceil(
            max(day.rows_written / rows_per_wave, day.batches / BATCHES_PER_WAVE)
        )
        if num_waves == 1:
            return [(date_filter, day.rows_written)]
        # Large requests span the waves in batch order; small requests are distributed by hash.
        scaled_index = col("batch_idx") * num_waves + pmod(
            xxhash64("request_id"), num_waves
        )
        wave_index = floor(scaled_index / col("batches"))
        wave_sizes = sorted(
            plan.filter(date_filter)
            .groupBy(wave_index)
            .agg(*_batch_aggregates())
            .collect()
        )
        return [
            (date_filter & (wave_index == index), row_count)
            for index, _, row_count in wave_sizes
        ]

    def _tasks(self, rows: int) -> int:
        """Return the task count: one per chunk up to the core count, or more to limit file size."""
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            min(cores, math.ceil(rows / CHUNK_ROWS)), math.ceil(rows / ROWS_PER_TASK)
        )

    def _check_settings(self, requests: DataFrame) -> None:
        if not self._notes.exists(_MARKET):
            self._notes.add_note(_MARKET, repr(self.market))
        elif self._notes.read_note(_MARKET) != repr(self.market):
            raise SettingsMismatchError("The log belongs to another seed or market")
        if not self._progress.exists():
            return
        logged_sizes = struct("planned_rows", "batch_size").alias("was")
        logged_requests = self.batches().select("request_id", logged_sizes)
        requested_sizes = struct(
            col("records_per_day").alias("planned_rows"), "batch_size"
        )
        mismatches = requests.join(logged_requests.distinct(), "request_id").filter(
            col("was") != requested_sizes
        )
        if request := mismatches.first():
            raise SettingsMismatchError(
                f"Request {request.request_id} was begun with {request.was}"
            )

    def throughput(self) -> DataFrame:
        """Return batch count, row count, wall time and rows per second per ``day`` and ``run``."""
        finished_at = finish_time("started_at", col("seconds"))
        is_run_level = grouping("event_date") == 1
        wall_seconds = seconds_between(F.min("started_at"), F.max(finished_at))
        return (
            self.days.read()
            .groupingSets(
                [["run_id", "event_date"], ["run_id"]], "run_id", "event_date"
            )
            .agg(
                when(is_run_level, "run").otherwise("day").alias("level"),
                *(F.sum(name).alias(name) for name in _DAY_DETAILS_SCHEMA.names),
                wall_seconds.alias("seconds"),
            )
            .withColumn("rows_per_s", try_divide("rows_written", "seconds"))
        )

    def day_report(self) -> DataFrame:
        """Return table statistics and the committed batch count for each date."""
        event_date = col("event_date")
        is_on_event_date = (utc_date_of_ns(col("exchange_ts_ns")) == event_date) & (
            utc_date_of_ns(col("local_ts_ns")) == event_date
        )
        table_stats = (
            read_catalog_table(self.spark, self.table)
            .groupBy("event_date")
            .agg(
                count("*").alias("cnt"),
                count_distinct("id").alias("distinct_ids"),
                F.max("id").alias("max_id"),
                F.max("etl_time").alias("etl_time"),
                count_if(is_on_event_date).alias("in_day_rows"),
            )
        )
        batch_counts = (
            self.batches().groupBy("event_date").agg(count("*").alias("batches"))
        )
        return table_stats.join(batch_counts, "event_date", "left").fillna(
            0, ["batches"]
        )


def _batch_aggregates() -> tuple[Column, Column]:
    return count("*").alias("batches"), F.sum("row_count").alias("rows_written")


def fill_days(
    spark: SparkSession,
    table: str,
    log_folder: str,
    start_date: dt.date,
    days: int,
    records_per_day: int,
    batch_size: int,
    seed: int = 0,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> FillJob:
    """Append ``records_per_day`` trades to ``table`` for ``days`` dates from ``start_date``."""
    request = {
        "request_id": 0,
        "start_date": start_date,
        "days": days,
        "records_per_day": records_per_day,
        "batch_size": batch_size,
    }
    job = FillJob(spark, table, log_folder, MarketConfig(seed=seed))
    job.run(records_to_dataframe(spark, [request], FILL_REQUESTS_SCHEMA), concurrency)
    return job
