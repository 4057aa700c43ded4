"""Tests for database migration and resumable report benchmarks across multiple tables."""

from pathlib import Path

import pytest

from tests.support import (
    SimulatedCrash,
    get_parquet_mtimes,
    fail_once,
    rows_of,
    sorted_rows,
)
from tickloom.operators import reports
from tickloom.plans import migration, report_suite
from tickloom.plans.layout_benchmark import benchmark_tables, write_with_layout
from tickloom.plans.migration import MigrationError, compute_checksum, migrate
from tickloom.plans.report_suite import ExecutionLog, Report
from tickloom.sources import catalog
from tickloom.sources.dataset import read_table
from tickloom.workspace import unique_name

COMMENT = "é;\nLOCATION 'elsewhere'\n-- Table: none"


@pytest.fixture
def databases(spark, folder):
    """Create a source database with an external table, an edge-case table, an empty one and a view.

    Return the source database name, the target database name and the schema script path.
    """
    source = unique_name("source")
    target = unique_name("target")
    statements = f"""
        CREATE DATABASE {source}|
        CREATE TABLE {source}.days (n INT, text STRING, day DATE) USING parquet
            PARTITIONED BY (day) LOCATION '{folder}/days'|
        INSERT INTO {source}.days VALUES
            (1, 'é', DATE '2025-01-01'), (1, 'é', DATE '2025-01-01'), (NULL, NULL, NULL)|
        CREATE TABLE {source}.odd (`a.b` BINARY COMMENT :comment, tags MAP<STRING, INT>)
            USING parquet COMMENT :comment|
        INSERT INTO {source}.odd VALUES (X'FF00', map('a', NULL))|
        CREATE TABLE {source}.blank (text STRING) USING orc|
        CREATE VIEW {source}.ones AS SELECT * FROM {source}.days WHERE n = 1
    """
    for statement in statements.split("|"):
        spark.sql(statement, {"comment": COMMENT})
    return source, target, f"{folder}/out/schema.sql"


def test_migration_recreates_copies_and_profiles_tables(spark, databases, folder):
    source, target, script_path = databases
    source_mtimes = get_parquet_mtimes(folder)
    assert sorted_rows(migrate(spark, *databases)) == [
        ("blank", "text", 1, "string", 0, 0, 0),
        ("days", "day", None, "date", 3, 1, None),
        ("days", "n", 1, "int", 3, 1, None),
        ("days", "text", 2, "string", 3, 1, 4),
        ("odd", "a.b", 1, "binary", 1, 0, 2),
        ("odd", "tags", 2, "map<string,int>", 1, 0, None),
    ]
    ddl = Path(script_path).read_text(encoding="utf-8")
    assert ddl.startswith("-- Table: blank\nCREATE TABLE `blank` (") and ddl.endswith(
        ";\n\n"
    )
    assert source not in ddl and folder not in ddl and "ones" not in ddl
    assert spark.catalog.getTable(f"{target}.odd").description == COMMENT
    assert catalog.get_partition_columns(spark, f"{target}.days") == ("day",)

    target_files = spark.table(f"{target}.days").inputFiles()
    migrate(spark, *databases)
    assert spark.table(f"{target}.days").inputFiles() == target_files
    assert get_parquet_mtimes(folder) == source_mtimes and not any(
        folder in file for file in target_files
    )


def test_incomplete_copy_fails_and_rerun_appends_missing_row(
    spark, databases, monkeypatch
):
    original_append = catalog.table_append
    with monkeypatch.context() as patch:
        patch.setattr(
            catalog,
            "table_append",
            lambda df, table, **_: original_append(df.limit(2), table),
        )
        with pytest.raises(MigrationError, match="differs"):
            migrate(spark, *databases)
    migrate(spark, *databases)
    source_df, target_df = (
        spark.table(f"{database}.days") for database in databases[:2]
    )
    assert sorted_rows(target_df) == sorted_rows(source_df)


def test_migration_rejects_unexpected_target_rows_and_modified_scripts(
    spark, databases, tmp_path
):
    source, target, script_path = databases
    migrate(spark, *databases)
    spark.sql(f"INSERT INTO {target}.blank VALUES ('own')")
    with pytest.raises(MigrationError, match="holds rows"):
        migrate(spark, *databases)
    assert rows_of(spark.table(f"{target}.blank")) == [("own",)]

    modified_script = tmp_path / "other.sql"
    modified_script.write_text(
        Path(script_path).read_text(encoding="utf-8") + "SELECT 1;", encoding="utf-8"
    )
    with pytest.raises(FileExistsError):
        migration.export_schema(spark, source, str(modified_script))
    with pytest.raises(ValueError, match="SELECT 1"):
        migration.rebuild_schema(spark, target, str(modified_script))


def test_checksum_depends_on_duplicates_and_null_positions_but_not_row_order(spark):
    def checksum_values(values_sql: str):
        return compute_checksum(spark.sql(f"VALUES (0, 0, array(0)), {values_sql}"))

    row, other = "(1, NULL, array(1))", "(2, 2, NULL)"
    assert checksum_values(f"{row}, {other}") == checksum_values(f"{other}, {row}")
    assert checksum_values(f"{row}, {row}, {other}") != checksum_values(
        f"{row}, {other}, {other}"
    )
    assert (
        len(
            {
                *map(
                    checksum_values,
                    [row, "(NULL, 1, array(1))", "(1, NULL, array(NULL, 1))"],
                )
            }
        )
        == 3
    )


def test_resumed_benchmark_runs_only_pending_executions(spark, odd_dir, folder):
    tables = [unique_name("by_date"), unique_name("flat")]
    build_calls = []
    for table, layout in zip(tables, ("by_date", "flat")):
        write_with_layout(
            read_table(spark, odd_dir, "trades"), table, f"{folder}/{layout}", layout
        )
    assert [catalog.get_partition_columns(spark, table) for table in tables] == [
        ("event_date",),
        (),
    ]

    def build_tracked_report(trades_df):
        build_calls.append(trades_df)
        return reports.count_by_symbol(trades_df)

    def build_failing_report(trades_df):
        return trades_df.select("missing")

    def run_benchmark(stop_after):
        build_calls.clear()
        suite = [Report(1, build_tracked_report, 3), Report(2, build_failing_report, 3)]
        log_df = benchmark_tables(
            spark, tables, folder, stop_after=stop_after, suite=suite
        )
        return log_df.orderBy("started_at").collect(), len(build_calls)

    partial_log, initial_builds = run_benchmark(5)
    full_log, resumed_builds = run_benchmark(None)
    assert (
        len(partial_log),
        initial_builds,
        resumed_builds,
        run_benchmark(None)[1],
    ) == (5, 5, 2, 0)
    assert full_log[:5] == partial_log and len({row.run_id for row in full_log}) == 2
    assert [
        (row.table_name, row.query_no, row.repeat_no, row.result_rows)
        for row in full_log
    ] == [
        (table, query_no, repeat_no, row_count)
        for table in tables
        for query_no, row_count in ((1, 3), (2, None))
        for repeat_no in (1, 2)
    ]
    totals_df = spark.read.parquet(f"{folder}/totals/run_id={full_log[-1].run_id}")
    assert rows_of(totals_df.select("total", "succeeded", "failed")) == [(4, 2, 2)] * 2


def test_crashed_suite_preserves_log_of_completed_executions(
    spark, odd_dir, folder, monkeypatch
):
    fail_once(monkeypatch, report_suite, "_execute", on_call=3)
    with pytest.raises(SimulatedCrash):
        report_suite.run_report_suite(
            spark, f"parquet.`{odd_dir}/trades.parquet`", folder
        )
    (log_path,) = Path(folder).glob("run_*/log")
    executions_df = (
        ExecutionLog(spark, str(log_path), 0)
        .read()
        .filter("seconds > 0 AND result_rows > 0")
    )
    assert sorted_rows(executions_df.select("query_no")) == [(1,), (2,)]
