"""Run the standard reports against a catalog table and log every execution."""

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tickloom.operators import reports
from tickloom.operators.query_log import ERROR_CHARACTERS
from tickloom.plans.runs import Stopwatch, new_run_id, time_limit
from tickloom.schemas import QUERY_RUNS_SCHEMA
from tickloom.sources.catalog import read_catalog_table
from tickloom.sources.csv_report import write_csv_report
from tickloom.sources.folders import Folder

DEFAULT_TIMEOUT_SECONDS = 1800

logger = logging.getLogger(__name__)


class Report(NamedTuple):
    """A numbered report query and the row limit applied to its result."""

    number: int
    build: Callable[[DataFrame], DataFrame]
    kept_rows: int

    @property
    def name(self) -> str:
        """The report name used in output paths and logs."""
        return self.build.__name__


STANDARD_REPORTS = (
    Report(1, reports.vwap_by_symbol, 100),
    Report(2, reports.daily_vwap_deviation, 100),
    Report(3, reports.day_over_day, 100),
    Report(4, reports.side_imbalance, 100),
    Report(5, reports.top_days_by_volume, 100),
    Report(6, reports.volume_rollup, 100),
    Report(7, reports.quantity_tail, 100),
    Report(8, reports.price_anomalies, 100),
    Report(9, reports.trade_count, 200),
    Report(10, reports.count_by_symbol, 200),
    Report(11, reports.distinct_trades, 200),
    Report(12, reports.count_by_symbol_day, 200),
)


@dataclass(frozen=True)
class SuiteRun:
    """A suite run's output folder and its executions as ``QUERY_RUNS_SCHEMA`` rows."""

    folder: str
    executions: DataFrame


class ExecutionLog:
    """Run and time reports, writing a record to ``folder`` as soon as each execution finishes."""

    def __init__(self, spark: SparkSession, folder: str, run_id: int):
        self.spark, self.run_id = spark, run_id
        self._folder = Folder(spark, folder)

    def read(self) -> DataFrame:
        """Return the executions from this and all previous runs as ``QUERY_RUNS_SCHEMA`` rows."""
        return self._folder.read_json_notes(QUERY_RUNS_SCHEMA)

    def run_missing(
        self,
        table: str,
        suite: Sequence[Report],
        repeats: int,
        warmups: int,
        timeout: float,
        results_folder: str | None = None,
    ) -> Iterator[dict]:
        """Run the executions missing from the log, yielding each record once it is written.

        Reports with pending executions are warmed up first. Results, up to the row limit, are
        written under ``results_folder`` if given and collected otherwise. A report that fails or
        exceeds ``timeout`` seconds is logged with its error.
        """
        prefix = hashlib.md5(table.encode()).hexdigest()
        pending = [
            (report, repeat, file_name)
            for report in suite
            for repeat in range(1, repeats + 1)
            if not self._folder.exists(
                file_name := f"{prefix}-{report.number}-{repeat}.json"
            )
        ]
        for report in dict.fromkeys(report for report, _, _ in pending):
            for _ in range(warmups):
                _execute(self.spark, table, report, None, timeout)
        for report, repeat, file_name in pending:
            path = results_folder and f"{results_folder}/{report.name}/repeat={repeat}"
            record = {"run_id": self.run_id, "table_name": table, "repeat_no": repeat}
            record |= _execute(self.spark, table, report, path, timeout)
            self._folder.add_note(file_name, line := json.dumps(record))
            logger.info("%s", line)
            yield record


def select_reports(numbers: Collection[int], suite: Sequence[Report]) -> list[Report]:
    """Return the reports matching ``numbers``, or all reports if it is empty, in suite order."""
    if unknown := set(numbers) - {report.number for report in suite}:
        raise ValueError(f"Unknown report numbers: {sorted(unknown)}")
    return [report for report in suite if not numbers or report.number in numbers]


def run_report_suite(
    spark: SparkSession,
    table: str,
    folder: str,
    numbers: Collection[int] = (),
    repeats: int = 1,
    warmups: int = 0,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    suite: Sequence[Report] = STANDARD_REPORTS,
) -> SuiteRun:
    """Run the reports with the given ``numbers`` (all by default) sequentially against ``table``.

    Each run gets a new subfolder of ``folder``. Every execution writes its record under ``log`` and
    its row-limited output under ``results`` as it finishes; the CSV report under ``executions`` and
    ``totals`` is written last. Warm-ups run first and are not recorded. A report that fails or
    exceeds ``timeout`` seconds is recorded with its error, and the remaining reports still run.
    """
    selected_reports = select_reports(numbers, suite)
    run_id = new_run_id()
    run_folder = f"{folder}/run_{run_id}"
    log = ExecutionLog(spark, f"{run_folder}/log", run_id)
    list(
        log.run_missing(
            table, selected_reports, repeats, warmups, timeout, f"{run_folder}/results"
        )
    )
    executions = log.read().orderBy("started_at")
    write_csv_report(executions, run_folder)
    return SuiteRun(run_folder, executions)


def _execute(
    spark: SparkSession, table: str, report: Report, path: str | None, timeout: float
) -> dict:
    """Run a report once, writing its row-limited result to ``path`` or collecting it if unset."""
    stopwatch = Stopwatch()
    result_rows = None
    error = None
    try:
        with time_limit(spark, timeout):
            result = report.build(read_catalog_table(spark, table)).limit(
                report.kept_rows
            )
            row_count = _write_result(result, path) if path else len(result.collect())
        result_rows = row_count
    except Exception as exc:
        error = str(exc)[:ERROR_CHARACTERS]
        logger.warning("Report %s failed: %s", report.name, error)
    return {
        "query_no": report.number,
        "query_name": report.name,
        "seconds": stopwatch.seconds,
        "result_rows": result_rows,
        "error": error,
        "started_at": stopwatch.started_at.isoformat(),
    }


def _write_result(result: DataFrame, path: str) -> int:
    observation = Observation()
    result.observe(observation, count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]
