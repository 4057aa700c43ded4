"""Command-line interface. ``@file`` reads extra arguments from a file, useful for passwords."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.metering import INTERVAL_SECONDS
from tickloom.operators.query_log import summarize_latency
from tickloom.plans import (
    backfill,
    file_loader,
    fill,
    maintenance,
    report_suite,
    table_transfer,
)
from tickloom.plans.concurrency_sweep import run_concurrency_sweep
from tickloom.plans.daily_summary import DailySummary
from tickloom.plans.labelled_load import load_with_label
from tickloom.plans.layout_benchmark import benchmark_tables
from tickloom.plans.migration import migrate
from tickloom.plans.runs import DEFAULT_CONCURRENCY
from tickloom.registry import discover_queries
from tickloom.schemas import FILE_FIELDS_SCHEMA
from tickloom.session import build_session
from tickloom.sources.catalog import create_trades_table, read_catalog_table
from tickloom.sources.jdbc import DEFAULT_TIMEOUT_SECONDS
from tickloom.sources.message_streams import read_message_stream
from tickloom.sources.parquet_table import trades_table
from tickloom.sources.text_files import FileFormat, read_valid_csv_rows, read_trade_file
from tickloom.streaming import meters, views
from tickloom.streaming.app import StreamApp
from tickloom.streaming.bounded_meter import LatenessPolicy, meter_with_lateness_limit
from tickloom.streaming.consumer_monitor import monitor_consumer
from tickloom.streaming.consumption import meter_consumption

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print a preview of the result or write it in full to Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _print_queries() -> None:
    report_numbers = {
        report.name: report.number for report in report_suite.STANDARD_REPORTS
    }
    for name, query in discover_queries().items():
        report_suffix = (
            f" Report {report_numbers[name]}." if name in report_numbers else ""
        )
        print(f"{name:30} {query.__doc__}{report_suffix}")


def _cmd_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query against a directory of standard tables."""
    return discover_queries()[args.name](spark, args.data)


def _cmd_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run and time the twelve standard reports on a table, and save the results."""
    run = report_suite.run_report_suite(
        spark,
        args.table,
        args.folder,
        args.only,
        args.repeat,
        args.warmup,
        args.timeout,
    )
    return summarize_latency(run.executions).drop("table_name").orderBy("query_no")


def _cmd_benchmark(spark: SparkSession, args: Arguments) -> DataFrame:
    """Benchmark the standard reports on several tables. Rerun to resume after an interruption."""
    settings = args.only, args.repeat, args.warmup, args.timeout, args.stop_after
    executions = benchmark_tables(spark, args.tables, args.folder, *settings)
    return summarize_latency(executions).orderBy("query_no", "table_name")


def _cmd_migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a database's DDL, recreate its tables in another, then copy and verify the rows."""
    profiles = migrate(spark, args.source, args.target, args.script, args.concurrency)
    return profiles.orderBy("table_name", "column_no")


def _cmd_backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a delimited file once for each day in a date range."""
    _create_table_if_requested(spark, args)
    job = backfill.backfill_file(
        spark,
        args.file,
        args.folder,
        args.start_date,
        args.days,
        _build_file_format(args),
        args.label_prefix,
        args.table,
        args.concurrency,
        args.timeout,
        args.accept_change,
    )
    return job.runs.read().orderBy("run_id")


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Atomically load a delimited file for one day under a load label."""
    _create_table_if_requested(spark, args)
    load_args = args.date, args.label, _build_file_format(args)
    return load_with_label(
        spark, args.file, args.folder, *load_args, args.table, args.timeout
    )


def _cmd_sweep(spark: SparkSession, args: Arguments) -> DataFrame:
    """Benchmark a file's daily backfill at several concurrency levels."""
    files, lines = read_trade_file(
        spark, args.file, _build_file_format(args), args.start_date, args.days
    )
    return run_concurrency_sweep(files, lines, args.folder, args.levels, args.timeout)


def _cmd_fill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Populate a catalog table with synthetic trades."""
    _create_table_if_requested(spark, args)
    job = fill.fill_days(
        spark,
        args.table,
        args.folder,
        args.start_date,
        args.days,
        args.records_per_day,
        args.batch_size,
        args.seed,
        args.concurrency,
    )
    return job.throughput().orderBy("run_id", "event_date")


def _cmd_copy_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a trades table from a SQL database over JDBC."""
    copied_trades = table_transfer.copy_sql_trades(
        spark,
        args.url,
        args.table,
        args.folder,
        args.partition_by,
        args.slices,
        args.timeout,
        **dict(args.option),
    )
    return table_transfer.exchange_control_totals(copied_trades)


def _cmd_meter(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure topic throughput by send time. Reuse the application ID to resume."""
    app, messages = _open_stream(spark, args)
    if args.lateness is None:
        rates = meters.meter_throughput(app, messages, args.interval)
    else:
        rates = meter_with_lateness_limit(
            app, messages, LatenessPolicy(args.interval, args.lateness)
        )
    return rates.orderBy("topic", "interval_start")


def _cmd_monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Monitor topics by arrival time with running totals and offset gaps. Resumes on restart."""
    interval_metrics = monitor_consumer(*_open_stream(spark, args), args.interval)
    return interval_metrics.orderBy("topic", "interval_start")


def _cmd_show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a streaming job's table, even while the job is running in another process."""
    return views.read_live_table(spark, StreamApp(args.folder, args.app_id), args.name)


def _cmd_json_meter(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure topic throughput from the earliest offset while parsing every payload."""
    return meters.meter_json(*_open_stream(spark, args), parse=not args.no_parse)


def _cmd_consume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure consumer throughput by processing time and summarize the run."""
    return meter_consumption(
        *_open_stream(spark, args), args.interval, args.parse
    ).summary


def _cmd_compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the date partitions of a trades table that contain many small files."""
    table = trades_table(spark, args.path)
    return maintenance.compact(table, args.rows_per_file).orderBy("event_date")


def _cmd_dedup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate a trades table in place, keeping the latest version of each trade."""
    table = trades_table(spark, args.path)
    maintenance.deduplicate_in_place(table, args.dates)
    return maintenance.day_contents(table.read(args.dates)).orderBy("event_date")


def _cmd_summarise(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a table's new dates, or one named increment, into the daily summary."""
    summary = DailySummary(spark, args.folder)
    trades = read_catalog_table(spark, args.table)
    if args.increment:
        summary.merge(args.increment, trades)
    else:
        summary.catch_up(trades, args.before)
    return summary.read()


def _scan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse the valid lines of a delimited file as typed rows without loading them into a table."""
    return read_valid_csv_rows(spark, args.file, _build_file_format(args))


def _create_table_if_requested(spark: SparkSession, args: Arguments) -> None:
    if args.create_at:
        if not args.table:
            raise SystemExit("--create-at needs --table")
        create_trades_table(spark, args.table, args.create_at, layout=args.layout)


def _build_file_format(args: Arguments) -> FileFormat:
    sep = "\t" if args.sep == "\\t" else args.sep
    return FileFormat(args.csv_columns.split(","), sep, args.skip_header)


def _open_stream(spark: SparkSession, args: Arguments) -> tuple[StreamApp, DataFrame]:
    app = StreamApp(
        args.folder, args.app_id, args.follow, args.run_seconds, args.trigger_seconds
    )
    return app, read_message_stream(spark, args.format, **dict(args.option))


def _parse_int_list(text: str) -> list[int]:
    return [int(part) for part in text.split(",") if part.strip()]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list", help="List the named queries and report numbers."
    ).set_defaults(command=None)

    def add_command(
        name: str, command: Command, *arg_adders: Callable
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument("--output", help="write the result to this new Parquet folder")
        sub.add_argument(
            "--rows", type=int, default=40, help="rows of the result to print"
        )
        for add_args in arg_adders:
            add_args(sub)
        return sub

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder with the standard tables"
    )

    add_command(
        "reports", _cmd_reports, _add_folder_arg, _add_table_arg, _add_execution_args
    )
    benchmark_parser = add_command(
        "benchmark", _cmd_benchmark, _add_folder_arg, _add_execution_args
    )
    benchmark_parser.add_argument("--tables", nargs="+", required=True)
    benchmark_parser.add_argument(
        "--stop-after", type=int, help="executions of this start"
    )
    benchmark_parser.set_defaults(repeat=2, warmup=1)

    migrate_parser = add_command("migrate", _cmd_migrate)
    for flag in ("--source", "--target"):
        migrate_parser.add_argument(flag, required=True, help="a catalog database")
    migrate_parser.add_argument(
        "--script", required=True, help="the file for the create statements"
    )
    migrate_parser.add_argument("--concurrency", type=int, default=DEFAULT_CONCURRENCY)

    daily_load_args = (
        _add_folder_arg,
        _add_file_args,
        _make_date_args_adder(100),
        _add_load_timeout_arg,
    )
    backfill_parser = add_command(
        "backfill",
        _cmd_backfill,
        *daily_load_args,
        _add_target_args,
        _add_concurrency_arg,
    )
    backfill_parser.add_argument("--label-prefix", default="backfill")
    backfill_parser.add_argument(
        "--accept-change",
        action="store_true",
        help="load a changed file beside its earlier rows",
    )

    load_parser = add_command(
        "load",
        _load,
        _add_folder_arg,
        _add_file_args,
        _add_target_args,
        _add_load_timeout_arg,
    )
    load_parser.add_argument("--date", type=dt.date.fromisoformat, required=True)
    load_parser.add_argument("--label", required=True)

    sweep_parser = add_command("sweep", _cmd_sweep, *daily_load_args)
    sweep_parser.add_argument("--levels", type=_parse_int_list, default=[1, 2, 4])

    fill_parser = add_command(
        "fill",
        _cmd_fill,
        _add_folder_arg,
        _add_table_arg,
        _make_date_args_adder(30),
        _add_concurrency_arg,
    )
    fill_parser.add_argument("--records-per-day", type=int, default=12_300_000)
    fill_parser.add_argument("--batch-size", type=int, default=1_000_000)
    fill_parser.add_argument("--seed", type=int, default=0)
    _add_create_table_args(fill_parser)

    copy_parser = add_command(
        "copy-sql",
        _cmd_copy_sql,
        _add_folder_arg,
        _add_table_arg,
        _add_timeout_arg,
        _add_option_arg,
    )
    copy_parser.add_argument("--url", required=True, help="JDBC URL")
    copy_parser.add_argument(
        "--partition-by", nargs="+", default=table_transfer.SLICING_COLUMNS
    )
    copy_parser.add_argument("--slices", type=int, default=8)

    stream_args = (_add_folder_arg, _add_stream_args, _add_option_arg)
    meter_parser = add_command("meter", _cmd_meter, *stream_args, _add_interval_arg)
    meter_parser.add_argument(
        "--lateness", type=int, help="seconds after which an interval closes"
    )
    add_command("monitor", _cmd_monitor, *stream_args, _add_interval_arg)
    show_parser = add_command("show", _cmd_show, _add_folder_arg)
    show_parser.add_argument("name", choices=views.VIEWS)
    show_parser.add_argument("--app-id", default="main")
    add_command("json-meter", _cmd_json_meter, *stream_args).add_argument(
        "--no-parse", action="store_true"
    )
    consume_parser = add_command(
        "consume", _cmd_consume, *stream_args, _add_interval_arg
    )
    consume_parser.add_argument(
        "--parse", action="store_true", help="parse every payload too"
    )
    consume_parser.set_defaults(run_seconds=60, trigger_seconds=0)

    add_command("scan", _scan, _add_file_args)
    compact_parser = add_command("compact", _cmd_compact, _add_path_arg)
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE
    )
    add_command("dedup", _cmd_dedup, _add_path_arg).add_argument(
        "--dates", nargs="+", help="by default all"
    )
    summarise_parser = add_command(
        "summarise", _cmd_summarise, _add_folder_arg, _add_table_arg
    )
    summarise_parser.add_argument(
        "--increment", help="merge the whole table once, under this name"
    )
    summarise_parser.add_argument(
        "--before", type=dt.date.fromisoformat, help="first date to leave out"
    )
    return parser


def _add_folder_arg(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--folder", required=True, help="where the job keeps its output and progress"
    )


def _add_table_arg(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("--table", required=True)


def _add_timeout_arg(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--timeout", type=int, default=DEFAULT_TIMEOUT_SECONDS, help="in seconds"
    )


def _add_path_arg(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--path", required=True, help="a Parquet trades table by event_date"
    )


def _add_target_args(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--table", help="load into this catalog table, not into the folder"
    )
    _add_create_table_args(sub)


def _add_create_table_args(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--create-at", help="create a missing table as Parquet at this path"
    )
    sub.add_argument("--layout", choices=("by_date", "by_load"), default="by_date")


def _add_execution_args(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--only", type=_parse_int_list, default=[], help="report numbers, as in 1,3,5"
    )
    sub.add_argument("--repeat", type=int, default=1)
    sub.add_argument("--warmup", type=int, default=0)
    _add_timeout_arg(sub)


def _add_concurrency_arg(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--concurrency", type=int, default=DEFAULT_CONCURRENCY, help="days at once"
    )


def _add_load_timeout_arg(sub: argparse.ArgumentParser) -> None:
    default = file_loader.DEFAULT_TIMEOUT_SECONDS
    sub.add_argument(
        "--timeout", type=float, default=default, help="seconds for one load"
    )


def _add_option_arg(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _add_interval_arg(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--interval", type=int, default=INTERVAL_SECONDS, help="in seconds"
    )


def _make_date_args_adder(
    default_days: int,
) -> Callable[[argparse.ArgumentParser], None]:
    def add_date_args(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("--start-date", type=dt.date.fromisoformat, required=True)
        sub.add_argument("--days", type=int, default=default_days)

    return add_date_args


def _add_file_args(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--file", required=True, help="a delimited file, or a folder of them"
    )
    sub.add_argument("--csv-columns", default=",".join(FILE_FIELDS_SCHEMA.names))
    sub.add_argument("--sep", default=",", help="one character, or \\t for a tab")
    sub.add_argument("--skip-header", type=int, choices=(0, 1), default=1)


def _add_stream_args(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--format", default="kafka", help="kafka, or a file format such as parquet"
    )
    sub.add_argument("--app-id", default="main")
    sub.add_argument(
        "--follow", action="store_true", help="keep waiting for new messages"
    )
    sub.add_argument("--run-seconds", type=float, help="stop after this time")
    sub.add_argument("--trigger-seconds", type=float, default=INTERVAL_SECONDS)
