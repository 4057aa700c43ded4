"""Batch jobs that run on the standard tables in ``data_dir``.

The input dataset is never modified. Each call writes to a new subfolder of the shared folder and
returns results read back from there.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import daily, delimited, sketches
from tickloom.plans import backfill
from tickloom.plans.concurrency_sweep import run_concurrency_sweep
from tickloom.plans.daily_summary import DailySummary
from tickloom.plans.fill import FillJob
from tickloom.plans.labelled_load import LabelledLoader
from tickloom.plans.load_target import (
    loaded_trades_table,
    quarantine_table,
    write_loads,
)
from tickloom.plans.report_suite import run_report_suite
from tickloom.plans.table_build import build_table
from tickloom.sources import csv_report
from tickloom.sources.catalog import create_trades_table
from tickloom.sources.dataset import read_table
from tickloom.sources.parquet_table import ParquetTable, trades_table
from tickloom.workspace import new_folder, unique_name


def trade_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve standard reports, save their results and return the execution log."""
    view = unique_name("trades")
    read_table(spark, data_dir, "trades").createTempView(view)
    try:
        run = run_report_suite(spark, view, new_folder(spark, "reports"))
    finally:
        spark.catalog.dropTempView(view)
    return run.executions.select(
        "query_no", "query_name", "repeat_no", "result_rows", "error", "seconds"
    )


def query_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report execution log as CSV, with totals per run, and read it back."""
    folder = new_folder(spark, "run_report")
    csv_report.write_csv_report(read_table(spark, data_dir, "query_runs"), folder)
    return csv_report.read_executions(spark, folder)


def csv_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each trade file over its date range and return the load records."""
    job = backfill.Backfill(spark, new_folder(spark, "backfill"))
    job.run(*_read_files_and_lines(spark, data_dir))
    return job.loaded()


def backfill_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each trade file over its date range and summarize the loaded trades by symbol."""
    files, lines = _read_files_and_lines(spark, data_dir)
    table = loaded_trades_table(spark, new_folder(spark, "backfill"))
    valid_rows = delimited.select_valid_rows(delimited.parse_lines(lines, files))
    write_loads(table, valid_rows, backfill.plan_loads(files))
    return backfill.loaded_symbol_report(table.read())


def labelled_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the labelled load requests and return the status of each."""
    loader = LabelledLoader(spark, new_folder(spark, "labelled_loads"))
    requests = read_table(spark, data_dir, "load_requests")
    return loader.submit(requests, *_read_files_and_lines(spark, data_dir))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid line in the trade files with its location and rejection reason."""
    files, lines = _read_files_and_lines(spark, data_dir)
    quarantine = quarantine_table(spark, new_folder(spark, "file_check"))
    quarantine.put(delimited.bad_lines(delimited.parse_lines(lines, files)))
    return quarantine.read()


def load_concurrency_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the backfill with one, two and four concurrent loads."""
    return run_concurrency_sweep(
        *_read_files_and_lines(spark, data_dir), new_folder(spark, "sweep")
    )


def daily_trade_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new catalog table from the fill requests and return daily statistics."""
    folder = new_folder(spark, "fill")
    table = unique_name("filled_trades")
    create_trades_table(spark, table, f"{folder}/trades")
    job = FillJob(spark, table, f"{folder}/log")
    job.run(read_table(spark, data_dir, "fill_requests"))
    return job.day_report()


def trade_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new catalog table from synthetic trades and trade files, and reconcile each day."""
    folder = new_folder(spark, "build")
    table = unique_name("built_trades")
    create_trades_table(spark, table, f"{folder}/trades")
    requests = read_table(spark, data_dir, "fill_requests")
    return build_table(table, folder, requests, *_read_files_and_lines(spark, data_dir))


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary per symbol incrementally, merging one week of trades at a time."""
    summary = DailySummary(spark, new_folder(spark, "daily_summary"))
    summary.catch_up(read_table(spark, data_dir, "trades"), before=dt.date.max)
    return summary.read()


def _read_files_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trade_files"), read_table(
        spark, data_dir, "trade_lines"
    )


def _create_working_copy(spark: SparkSession, data_dir: str) -> ParquetTable:
    table = trades_table(spark, new_folder(spark, "trades"))
    table.append(read_table(spark, data_dir, "trades"))
    return table
