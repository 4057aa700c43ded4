"""End-to-end tests for every CLI command, from argument parsing to written output."""

import datetime as dt
import itertools

import pytest

from tests import samples
from tests.support import DERBY_JDBC_OPTIONS
from tickloom.cli import main
from tickloom.operators.generation import generate_trades
from tickloom.registry import discover_queries
from tickloom.sources.catalog import create_trades_table, table_append
from tickloom.sources.dataset import read_table
from tickloom.workspace import unique_name


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command, with a job folder if needed, and collects its rows."""
    run_ids = itertools.count()

    def run_command(command: str, *paths) -> list:
        output = str(tmp_path / f"result_{next(run_ids)}")
        omit_folder = command.startswith(
            ("query", "scan", "compact", "dedup", "migrate")
        )
        folder_args = [] if omit_folder else ["--folder", str(tmp_path / "job")]
        main([*command.split(), *map(str, paths), *folder_args, "--output", output])
        return spark.read.parquet(output).collect()

    return run_command


def test_list_and_query(run, odd_dir, capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())
    count = len(samples.edge_case_tables()["trades"])
    assert run("query trade_count --data", odd_dir)[0].cnt == count
    main(["query", "trade_count", "--data", odd_dir])
    assert str(count) in capsys.readouterr().out


def test_fill_then_reports(run, tmp_path):
    table = unique_name("trades")
    fill_args = "--start-date 2025-01-20 --days 2 --records-per-day 50 --batch-size 20"
    write_stats = run(
        f"fill --table {table} {fill_args} --create-at", tmp_path / "table"
    )
    assert [
        (row.batches, row.rows_written) for row in write_stats if row.level == "run"
    ] == [(6, 100)]
    timings = run(f"reports --table {table} --only 1,9 --repeat 2")
    assert sorted((row.query_no, row.runs, row.failed) for row in timings) == [
        (1, 2, 0),
        (9, 2, 0),
    ]
    benchmark_args = f"--tables {table} parquet.`{tmp_path}/table` --only 9"
    assert sorted(
        row.runs for row in run(f"benchmark {benchmark_args} --stop-after 3")
    ) == [1, 2]
    assert sorted(row.runs for row in run(f"benchmark {benchmark_args}")) == [2, 2]


def test_load_into_a_new_table_then_migrate(spark, run, tmp_path):
    source = unique_name("source")
    target = unique_name("target")
    file = tmp_path / "trades.csv"
    file.write_text("header\nnorth,AAA,1,2,3,buy,1.5,2\n")
    spark.sql(f"CREATE DATABASE {source}")
    table_args = (
        f"--table {source}.trades --layout by_load --create-at {tmp_path}/table"
    )
    run(f"load --date 2025-01-01 --label a --timeout 600 {table_args} --file", file)
    columns = run(
        f"migrate --source {source} --target {target} --script", tmp_path / "schema.sql"
    )
    assert len(columns) == 11 and spark.table(f"{target}.trades").first().price == 1.5


def test_maintenance_commands(spark, run, tmp_path):
    table = unique_name("trades")
    path = tmp_path / "table"
    create_trades_table(spark, table, str(path))
    for _ in range(3):
        table_append(generate_trades(spark, dt.date(2025, 1, 20), 10), table)
    assert [
        (row.files_before, row.files_after) for row in run("compact --path", path)
    ] == [(3, 1)]
    assert run("dedup --dates 2025-01-20 --path", path)[0].cnt == 10
    spark.catalog.refreshTable(table)
    assert run(f"summarise --table {table} --before 2025-01-20") == []
    for options, expected_count in [("", 10), ("", 10), ("--increment again", 20)]:
        assert (
            sum(row.cnt for row in run(f"summarise --table {table} {options}"))
            == expected_count
        )


def test_file_commands(run, tmp_path):
    file = tmp_path / "trades.psv"
    file.write_text("north|AAA|1|2|3|buy|1.5|2\n")
    options = "--sep | --skip-header 0 --file"
    assert run(f"scan {options}", file)[0].price == 1.5
    assert (
        run(f"backfill --start-date 2025-01-01 --days 3 {options}", file)[0].succeeded
        == 3
    )
    assert (
        run(f"load --date 2025-01-01 --label a {options}", file)[0].status == "loaded"
    )
    levels = run(f"sweep --start-date 2025-01-01 --days 2 --levels 1,2 {options}", file)
    assert sorted((row.concurrency, row.succeeded) for row in levels) == [
        (1, 2),
        (2, 2),
    ]


def test_copy_sql_with_settings_from_a_file(
    spark, run, odd_dir, tmp_path, database_url
):
    trades = read_table(spark, odd_dir, "trades")
    trades.write.jdbc(database_url, "trades", properties=DERBY_JDBC_OPTIONS)
    settings_file = tmp_path / "settings"
    settings_file.write_text(
        "".join(
            f"--option={key}={value}\n" for key, value in DERBY_JDBC_OPTIONS.items()
        )
    )
    totals = run(
        f'copy-sql --url {database_url} --table trades --partition-by "id"',
        f"@{settings_file}",
    )
    assert sum(row.cnt for row in totals) == trades.count()


@pytest.mark.parametrize(
    "command", ["meter", "meter --lateness 60 --app-id b", "json-meter", "consume"]
)
def test_stream_commands(run, tmp_path, command):
    rows = [samples.make_message(n, {"transaction_ts": n}, 4 * n) for n in range(5)]
    samples.write_table(tmp_path / "topic" / "0.parquet", "messages", rows)
    result = run(f"{command} --format parquet --option", f"path={tmp_path}/topic")
    assert sum(row.messages for row in result) == 5


def test_monitor_then_show(run, tmp_path):
    rows = [samples.make_delivery(offset, 0, 5 * offset) for offset in (0, 2)]
    samples.write_table(tmp_path / "topic" / "0.parquet", "deliveries", rows)
    metrics = sorted(run("monitor --format parquet --option", f"path={tmp_path}/topic"))
    assert [row.open_gaps for row in metrics] == [0, 0, 1] and sorted(
        run("show consumer")
    ) == metrics
