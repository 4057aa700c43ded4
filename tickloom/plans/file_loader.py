"""Load a file for a single day. Shared by backfills and labelled loads."""

import hashlib
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tickloom.functions.numbers import sum_or_zero
from tickloom.operators import delimited
from tickloom.operators.query_log import ERROR_CHARACTERS
from tickloom.plans.commits import CatalogTarget, FolderTarget, CommitLog
from tickloom.plans.load_target import loaded_trades_table
from tickloom.plans.runs import Stopwatch, run_concurrently
from tickloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from tickloom.sources.catalog import read_catalog_table
from tickloom.sources.folders import StagingFolder
from tickloom.sources.parquet_table import ParquetTable
from tickloom.sources.text_files import with_line_numbers
from tickloom.workspace import checkpoint_dataframe, get_shared_folder

DEFAULT_TIMEOUT_SECONDS = 1_800
LOAD_DETAILS_SCHEMA = schema(
    file_id=LONG,
    label=STRING,
    loaded_rows=LONG,
    quantity_sum=DOUBLE,
    rejected_rows=LONG,
    load_bytes=LONG,
    submitted_at=TIMESTAMP,
)


class ValidatedFiles:
    """Files whose lines have been parsed, cast and validated once for reuse across loads."""

    def __init__(self, table: ParquetTable, files: DataFrame):
        self._table = table
        self._rows: dict[int, DataFrame] = {}
        self._lock = threading.Lock()
        self.checks = checkpoint_dataframe(
            delimited.compute_file_stats(table.read(), files)
        )

    def bad_lines(self) -> DataFrame:
        """Return the invalid lines to quarantine."""
        parsed = self._table.read()
        return delimited.bad_lines(
            with_line_numbers(parsed) if "position" in parsed.columns else parsed
        )

    def rows_of(self, file_id: int) -> DataFrame:
        """Return the valid rows of one file, with a null ``etl_time``."""
        with self._lock:
            if file_id not in self._rows:
                valid_df = delimited.select_valid_rows(self._table.read([str(file_id)]))
                self._rows[file_id] = valid_df.withColumn(
                    "etl_time", lit(None).cast("timestamp")
                )
            return self._rows[file_id]


@contextmanager
def checked_files(files: DataFrame, lines: DataFrame) -> Iterator[ValidatedFiles]:
    """Parse the lines of ``files`` and stage them in the shared folder until the context exits."""
    spark = files.sparkSession
    stage = StagingFolder(spark, get_shared_folder(spark))
    parsed = delimited.parse_lines(lines, files)
    parsed = parsed.withColumn("line", when(delimited.is_invalid_line(), col("line")))
    table = ParquetTable(spark, stage.path, parsed.schema, ["file_id"])
    try:
        table.append(parsed, cluster=False)
        yield ValidatedFiles(table, files)
    finally:
        stage.discard()


class FileLoader:
    """Loads files into the catalog table ``table`` if given, or into ``trades`` under ``folder``.

    Each load is a separate commit, identified by its label, with a receipt under ``receipts``.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str | None = None):
        self.spark, self.table = spark, table
        self.trades = loaded_trades_table(spark, folder)
        target = (
            CatalogTarget(spark, table, folder) if table else FolderTarget(self.trades)
        )
        self.journal = CommitLog(
            spark, f"{folder}/receipts", target, LOAD_DETAILS_SCHEMA
        )

    def stored(self) -> DataFrame:
        """Read the entire target table."""
        return (
            read_catalog_table(self.spark, self.table)
            if self.table
            else self.trades.read()
        )

    def load_all(
        self,
        run_id: int,
        loads: DataFrame,
        files: ValidatedFiles,
        concurrency: int,
        timeout: float,
    ) -> list[Exception]:
        """Run ``loads``, oldest date first, and return the errors of those that failed.

        Each load has a ``label``, ``file_id``, ``event_date`` and its file's validation stats. It
        runs as one Spark job, so the list of loads is collected to the driver, but not their data.
        """
        ordered_loads = loads.orderBy("event_date", "file_id", "label").collect()
        self.journal.begin(run_id, len(ordered_loads))
        errors = run_concurrently(
            self.spark,
            lambda load: self._load(load, files, timeout),
            ordered_loads,
            concurrency,
        )
        return [error for error in errors if error is not None]

    def _rows(self, load: Row, files: ValidatedFiles) -> DataFrame:
        return files.rows_of(load.file_id).withColumn("label", lit(load.label))

    def _load(
        self, load: Row, files: ValidatedFiles, timeout: float
    ) -> Exception | None:
        clock = Stopwatch()
        commit_name = hashlib.md5((load.label or "").encode()).hexdigest()
        fields = load.asDict() | {"loaded_rows": 0, "quantity_sum": 0.0}
        observation, dfs = Observation(), []
        totals = count("*").alias("loaded_rows"), sum_or_zero("quantity").alias(
            "quantity_sum"
        )

        def get_details() -> dict:
            return fields | observation.get if dfs else fields

        try:
            if fields.pop("good_rows"):
                dfs.append(self._rows(load, files).observe(observation, *totals))
            self.journal.commit(commit_name, load.event_date, dfs, get_details, timeout)
        except Exception as error:
            fields["error"] = str(error)[:ERROR_CHARACTERS]
            self.journal.record_failure(commit_name, fields, clock)
            return None if self.journal.has(commit_name) else error
        return None
