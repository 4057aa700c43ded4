"""Backfill a date range by loading delimited trade files once for each day."""

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit

from tickloom.functions.trades import vwap
from tickloom.operators.expand import date_spine
from tickloom.operators.load_log import summarize_loads
from tickloom.plans.file_loader import (
    DEFAULT_TIMEOUT_SECONDS,
    FileLoader,
    checked_files,
)
from tickloom.plans.load_target import quarantine_table
from tickloom.plans.runs import DEFAULT_CONCURRENCY, new_run_id
from tickloom.schemas import DOUBLE, LONG, schema
from tickloom.sources.folders import Folder
from tickloom.sources.parquet_table import ParquetTable
from tickloom.sources.text_files import FileFormat, read_trade_file
from tickloom.workspace import checkpoint_dataframe

RUN_SUMMARY_SCHEMA = schema(
    succeeded=LONG,
    failed=LONG,
    wall_seconds=DOUBLE,
    total_gb=DOUBLE,
    avg_seconds=DOUBLE,
    p95_seconds=DOUBLE,
    gb_per_s=DOUBLE,
    gb_per_min=DOUBLE,
    run_id=LONG,
)
_LOAD_KEY = ["file_id", "event_date"]


class BackfillError(RuntimeError):
    """Some days failed to load. The rest are committed, and a rerun retries only the failures."""


class FileChangedError(ValueError):
    """The content at a source path has changed since data was loaded from it."""


def plan_loads(files: DataFrame, label_prefix: str = "backfill") -> DataFrame:
    """Return one labelled load for each file and each date in its range."""
    label = concat_ws("_", lit(label_prefix), "file_id", "event_date")
    return date_spine(files).select(*_LOAD_KEY, label.alias("label"))


class Backfill(FileLoader):
    """A loader that also maintains the ``quarantine`` and ``runs`` tables in its folder.

    Lines are parsed once, then each file is loaded and timed separately for each day. Completed
    days survive an interruption, and the next run loads only the remaining ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        label_prefix: str = "backfill",
        table: str | None = None,
    ):
        super().__init__(spark, folder, table)
        self.label_prefix = label_prefix
        self.quarantine = quarantine_table(spark, folder)
        self.runs = ParquetTable(
            spark, f"{folder}/runs", RUN_SUMMARY_SCHEMA, ["run_id"]
        )
        self._paths = f"{folder}/paths"

    def admit(self, path: str, file_id: int, accept_change: bool = False) -> None:
        """Register the fingerprint of ``path``, or raise if another version was loaded from it.

        Loading a changed file appends its rows to the old ones, so it requires ``accept_change``.
        """
        uri = Folder(self.spark, path).uri
        fingerprints = Folder(
            self.spark, f"{self._paths}/{hashlib.md5(uri.encode()).hexdigest()}"
        )
        if fingerprints.exists(str(file_id)):
            return
        previous_ids = [int(name) for name in fingerprints.names() if name.isdigit()]
        if previous_ids and not accept_change:
            self.journal.recover()
            if days := self.loaded().filter(col("file_id").isin(previous_ids)).count():
                raise FileChangedError(
                    f"{uri} has changed since {days} days were loaded from it"
                )
        fingerprints.add_note(str(file_id), uri)

    def receipts(self) -> DataFrame:
        """Return all backfill load attempts, including failures but excluding labelled requests."""
        return (
            self.journal.read()
            .filter(col("submitted_at").isNull())
            .drop("submitted_at")
        )

    def loaded(self) -> DataFrame:
        """Return the successful loads with their row counts and total quantities."""
        detail_columns = (
            "loaded_rows",
            "quantity_sum",
            "rejected_rows",
            "load_bytes",
            "label",
        )
        return self.receipts().filter("ok").select(*_LOAD_KEY, *detail_columns)

    def run(
        self,
        files: DataFrame,
        lines: DataFrame,
        concurrency: int = DEFAULT_CONCURRENCY,
        timeout: float = DEFAULT_TIMEOUT_SECONDS,
    ) -> int:
        """Load the missing days of ``files``, write a summary to ``runs`` and return the run id.

        At most ``concurrency`` loads run at once. A load fails if it exceeds ``timeout`` seconds.
        """
        run_id = new_run_id()
        self.journal.recover()
        planned = plan_loads(files, self.label_prefix)
        missing = checkpoint_dataframe(
            planned.join(self.loaded(), _LOAD_KEY, "left_anti")
        )
        if missing.isEmpty():
            return run_id
        with checked_files(
            checkpoint_dataframe(files.join(missing, "file_id", "left_semi")), lines
        ) as validated:
            if not validated.checks.filter(col("rejected_rows") > 0).isEmpty():
                self.quarantine.put(validated.bad_lines())
            loads = missing.join(validated.checks, "file_id")
            errors = self.load_all(run_id, loads, validated, concurrency, timeout)

        attempts = self.receipts().withColumnRenamed("load_bytes", "file_bytes")
        self.runs.put(
            summarize_loads(attempts.filter(col("run_id") == run_id), ["run_id"])
        )
        if errors:
            raise BackfillError(f"{len(errors)} loads failed") from errors[0]
        return run_id


def backfill_file(
    spark: SparkSession,
    path: str,
    folder: str,
    start_date: dt.date,
    days: int = 100,
    file_format: FileFormat = FileFormat(),
    label_prefix: str = "backfill",
    table: str | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    accept_change: bool = False,
) -> Backfill:
    """Load the file at ``path`` for each of ``days`` dates, into ``table`` or else ``folder``.

    Files are identified by content, so the same file under another path adds only missing days.
    """
    job = Backfill(spark, folder, label_prefix, table)
    files, lines = read_trade_file(spark, path, file_format, start_date, days)
    job.admit(path, files.first().file_id, accept_change)
    job.run(files, lines, concurrency, timeout)
    return job


def loaded_symbol_report(trades: DataFrame) -> DataFrame:
    """Return the row, active day and distinct id counts, total quantity and VWAP per symbol.

    A file's ids repeat on every loaded day, so additional days add rows but no distinct ids.
    """
    return trades.groupBy("symbol").agg(
        count("*").alias("cnt"),
        count_distinct("event_date").alias("active_days"),
        count_distinct("id").alias("distinct_ids"),
        F.sum("quantity").alias("qty"),
        vwap().alias("vwap"),
    )
