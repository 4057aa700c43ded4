"""Benchmark the standard reports across tables that store the same trades in different layouts."""

from collections.abc import Collection, Sequence
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.query_log import summarize_workload
from tickloom.plans.report_suite import (
    DEFAULT_TIMEOUT_SECONDS,
    STANDARD_REPORTS,
    ExecutionLog,
    Report,
    select_reports,
)
from tickloom.plans.runs import new_run_id
from tickloom.sources import catalog


def write_with_layout(
    trades: DataFrame, table: str, location: str, layout: str
) -> None:
    """Write the trades unchanged to a new catalog table with a ``by_date`` or ``flat`` layout."""
    catalog.create_trades_table(trades.sparkSession, table, location, layout=layout)
    catalog.table_append(trades, table, cluster=layout != "flat")


def benchmark_tables(
    spark: SparkSession,
    tables: Sequence[str],
    folder: str,
    report_numbers: Collection[int] = (),
    repeats: int = 2,
    warmups: int = 1,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    stop_after: int | None = None,
    suite: Sequence[Report] = STANDARD_REPORTS,
) -> DataFrame:
    """Time the reports on each table sequentially and return the executions from all runs.

    Each execution rereads its table, collects results up to the report's row limit and is logged
    under ``folder`` on completion. A run performs only the executions missing from the log, at most
    ``stop_after`` of them, then writes each table's cumulative totals under ``totals``.
    """
    selected_reports = select_reports(report_numbers, suite)
    log = ExecutionLog(spark, f"{folder}/log", new_run_id())
    table_runs = (
        log.run_missing(table, selected_reports, repeats, warmups, timeout)
        for table in tables
    )
    list(islice(chain.from_iterable(table_runs), stop_after))
    executions = log.read()
    totals = summarize_workload(executions, ["table_name"])
    totals.write.parquet(f"{folder}/totals/run_id={log.run_id}")
    return executions
