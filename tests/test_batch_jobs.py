"""Tests for batch job outputs, failure recovery and idempotent reruns."""

import csv
import datetime as dt
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, xxhash64

from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    get_parquet_mtimes,
    fail_once,
    fetch_sql_rows,
    rows_of,
)
from tickloom.operators import reports
from tickloom.operators.query_log import summarize_latency
from tickloom.plain_sql import load_statement
from tickloom.plans.daily_summary import DailySummary
from tickloom.plans.report_suite import STANDARD_REPORTS, Report, run_report_suite
from tickloom.sources import csv_report
from tickloom.sources.dataset import read_table
from tickloom.sources.parquet_table import ParquetTable, trades_table
from tickloom.workspace import unique_name


@pytest.fixture
def trades(spark, odd_dir):
    return read_table(spark, odd_dir, "trades")


@pytest.fixture
def stored(spark, trades, folder):
    table = trades_table(spark, f"{folder}/trades")
    table.append(trades)
    return table


@pytest.fixture
def view(trades):
    name = unique_name("trades")
    trades.createTempView(name)
    return name


def changed_dates(before: dict, after: dict) -> set[str]:
    changed_files = {file for file, _ in before.items() ^ after.items()}
    return {
        Path(file).parent.name.removeprefix("event_date=") for file in changed_files
    }


def test_suite_writes_limited_results_and_csv_report(spark, view, trades, folder):
    run = run_report_suite(spark, view, folder)
    executions = run.executions.collect()
    assert [(row.query_no, row.query_name, row.error) for row in executions] == [
        (report.number, report.name, None) for report in STANDARD_REPORTS
    ]
    for report, row in zip(STANDARD_REPORTS, executions):
        result_df = spark.read.parquet(f"{run.folder}/results/{report.name}/repeat=1")
        assert rows_of(result_df) == rows_of(report.build(trades))[: report.kept_rows]
        assert row.result_rows == result_df.count() and row.seconds > 0
    assert csv_report.read_executions(spark, run.folder).count() == 12
    (totals,) = csv_report.read_totals(spark, run.folder).collect()
    assert (totals.attempts, totals.succeeded, totals.failed) == (12, 12, 0)
    assert totals.wall_seconds >= totals.sum_seconds - 0.01


def test_suite_records_failures_and_timeouts_and_continues(spark, view, folder):
    def failing_query(trades):
        return trades.select(raise_error(lit("x" * 500)).cast("int").alias("never"))

    def slow_query(trades):
        return spark.range(10**15).agg(F.max(xxhash64("id")).alias("never"))

    suite = [
        Report(1, failing_query, 5),
        Report(2, slow_query, 5),
        Report(3, reports.trade_count, 5),
    ]
    start_time = time.monotonic()
    run = run_report_suite(spark, view, folder, timeout=5, suite=suite)
    failed, timed_out, succeeded = run.executions.collect()
    assert time.monotonic() - start_time < 60
    assert failed.result_rows is None and len(failed.error) == 200
    assert timed_out.result_rows is None and timed_out.error.startswith("Timed out")
    assert (succeeded.result_rows, succeeded.error) == (1, None)
    assert not spark.sparkContext.getJobTags()


def test_suite_runs_selected_reports_with_warmups_and_repeats(spark, view, folder):
    run = run_report_suite(spark, view, folder, numbers=[10, 9], repeats=2, warmups=1)
    assert rows_of(run.executions.select("query_no", "repeat_no")) == [
        (9, 1),
        (9, 2),
        (10, 1),
        (10, 2),
    ]
    with pytest.raises(ValueError):
        run_report_suite(spark, view, folder, numbers=[13])


def test_csv_report_is_standard_csv(spark, odd_dir, folder):
    csv_report.write_csv_report(read_table(spark, odd_dir, "query_runs"), folder)
    csv_rows = []
    for file in Path(folder, "executions").glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == csv_report.EXECUTIONS_SCHEMA.names
        csv_rows += data_rows
    expected = fetch_sql_rows(odd_dir, load_statement("query_run_report"))
    assert sorted(csv_rows) == sorted(
        ["" if v is None else str(v) for v in row] for row in expected
    )
    totals_sql = f"""SELECT run_id, total AS attempts, succeeded, failed, wall_seconds, sum_seconds
                 FROM ({load_statement("query_workload_summary")})"""
    assert_matches_sql(csv_report.read_totals(spark, folder), totals_sql, odd_dir)


def test_latency_summary_can_exclude_failed_runs(spark, odd_dir):
    summary = summarize_latency(
        read_table(spark, odd_dir, "query_runs"), ["query_no"], include_failed=False
    )
    sql = """SELECT query_no, count(*) AS runs, median(seconds) AS p50_seconds
             FROM (SELECT DISTINCT * FROM query_runs WHERE error IS NULL) GROUP BY query_no"""
    assert_matches_sql(summary.select("query_no", "runs", "p50_seconds"), sql, odd_dir)


def test_summary_resumes_without_rereading_merged_weeks(
    spark, stored, odd_dir, folder, monkeypatch
):
    summary = DailySummary(spark, f"{folder}/summary")
    fail_once(monkeypatch, ParquetTable, "put", on_call=3, after=True)
    with pytest.raises(SimulatedCrash):
        summary.catch_up(stored.read())
    assert len(summary.table.applied()) == 2

    for file in get_parquet_mtimes(f"{stored.path}/event_date=2025-03-20"):
        Path(file).write_text("made unreadable for the test")
    for _ in range(2):
        summary.catch_up(stored.read())
        assert_matches_sql(
            summary.read(), load_statement("daily_summary_refresh"), odd_dir
        )


def test_week_merged_in_two_parts_matches_full_refresh(spark, trades, odd_dir, folder):
    summary = DailySummary(spark, folder)
    summary.catch_up(trades.filter("event_date <= '2025-03-20'"))
    summary.catch_up(trades)
    assert_matches_sql(summary.read(), load_statement("daily_summary_refresh"), odd_dir)


def test_summary_merges_arbitrary_increments_idempotently(
    spark, trades, odd_dir, folder
):
    summary = DailySummary(spark, folder)
    is_buy = col("side").eqNullSafe("buy")
    for name, predicate in [
        ("buys", is_buy),
        ("none", lit(False)),
        ("buys", is_buy),
        ("rest", ~is_buy),
    ]:
        summary.merge(name, trades.filter(predicate))
    assert_matches_sql(summary.read(), load_statement("daily_summary_refresh"), odd_dir)
