"""Exactly-once commits of one day's rows to a table, each with a receipt recording its duration.

A commit writes its rows to a hidden staging folder, writes a pending marker, moves the rows into
the table and writes a receipt. Before the marker exists, nothing is published; once it exists, the
commit is always completed, by the next run if necessary. Staging writes run concurrently, and only
publishing is serialized.
"""

import datetime as dt
import json
import logging
import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickloom.plans.runs import Stopwatch, time_limit
from tickloom.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from tickloom.sources import catalog
from tickloom.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, StagingFolder
from tickloom.sources.parquet_table import ParquetTable

RECEIPT_SCHEMA = schema(
    event_date=DATE,
    run_id=LONG,
    ok=BOOLEAN,
    error=STRING,
    started_at=TIMESTAMP,
    seconds=DOUBLE,
    done=LONG,
    planned=LONG,
)
_PENDING = "_pending"
_ROWS_BEFORE = "_rows_before"

logger = logging.getLogger(__name__)


class FolderTarget:
    """A Parquet table partitioned by date and commit, where one rename publishes a commit."""

    file_by_file = False

    def __init__(self, table: ParquetTable):
        self.table = table
        self.staging = f"{table.path}/_staging"
        self.columns = [
            name for name in table.schema.names if name not in table.partition_by
        ]

    def publish(self, stage: Folder, date: str, name: str) -> None:
        """Move the staging folder to its partition path, unless it has already been moved."""
        if stage.exists():
            date_column, commit_column = self.table.partition_by
            stage.move(
                "", f"{self.table.path}/{date_column}={date}/{commit_column}={name}"
            )


class CatalogTarget:
    """An existing catalog table with an ``event_date`` column, which may hold other jobs' data.

    For a Parquet table partitioned by load, each commit is a partition that becomes visible once
    registered in the catalog. For one partitioned by date, the staged files are moved individually
    (``file_by_file``). Any other table is appended to through its catalog, and the date's row
    count is used to detect whether the append has already happened.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str):
        self.spark, self.table = spark, table
        location = catalog.get_parquet_location(spark, table)
        partition_columns = (
            catalog.get_partition_columns(spark, table) if location else ()
        )
        self.by_load = partition_columns == catalog.LAYOUTS["by_load"]
        self.file_by_file = partition_columns == catalog.LAYOUTS["by_date"]
        self.location = location if self.by_load or self.file_by_file else folder
        self.staging = f"{self.location}/_staging"
        excluded_columns = partition_columns if self.by_load else ["event_date"]
        fields = catalog.read_catalog_table(spark, table).schema
        self.columns = [
            col(f.name).cast(f.dataType)
            for f in fields
            if f.name not in excluded_columns
        ]
        self._older_dates = (
            catalog.list_partitions(spark, table) if self.file_by_file else set()
        )

    def publish(self, stage: Folder, date: str, name: str) -> None:
        """Publish any remaining staged data to the table."""
        if self.by_load:
            self._add_partition(stage, date, name)
        elif self.file_by_file:
            self._move_files(stage, date)
        else:
            self._append(stage, date)

    def _add_partition(self, stage: Folder, date: str, name: str) -> None:
        # Another job may use the same commit name for this table, but the staging folder is unique.
        load_key = f"{name}_{stage.path.rpartition('_')[2]}"
        if stage.exists():
            stage.move("", f"{self.location}/event_date={date}/load_key={load_key}")
        catalog.add_partition(
            self.spark, self.table, event_date=date, load_key=load_key
        )

    def _move_files(self, stage: Folder, date: str) -> None:
        partition_path = f"{self.location}/event_date={date}"
        if f"event_date={date}" in self._older_dates:
            partition_path = catalog.get_partition_location(
                self.spark, self.table, event_date=date
            )
        for file in stage.names():
            if file.endswith(".parquet"):
                stage.move(file, f"{partition_path}/{file}")
        # This also refreshes the session's cached file listing for the table.
        catalog.add_partition(self.spark, self.table, event_date=date)

    def _append(self, stage: Folder, date: str) -> None:
        event_date = lit(dt.date.fromisoformat(date))
        staged_df = self.spark.read.parquet(stage.path).withColumn(
            "event_date", event_date
        )
        target_df = catalog.read_catalog_table(self.spark, self.table)
        current_count = target_df.filter(col("event_date") == event_date).count()
        if not stage.exists(_ROWS_BEFORE):
            stage.add_note(_ROWS_BEFORE, str(current_count))
        added_count = current_count - int(stage.read_note(_ROWS_BEFORE))
        if not added_count:
            catalog.table_append(staged_df, self.table, cluster=False)
        elif added_count != staged_df.count():
            raise RuntimeError(
                f"{self.table} has gained {added_count} rows on {date}, not {stage.path}"
            )


class CommitLog:
    """A log of the commits to ``target``, stored as JSON receipts in ``folder``.

    A receipt has the fields of ``RECEIPT_SCHEMA`` and ``details_schema``. It is written and logged
    as soon as its commit ends, so the folder shows the progress of a running job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: FolderTarget | CatalogTarget,
        details_schema: StructType,
    ):
        self.spark, self.target = spark, target
        self.schema = schema(*details_schema, *RECEIPT_SCHEMA)
        self._folder = Folder(spark, folder)
        self._turn = threading.Lock()
        self._run = {"run_id": None, "done": 0, "planned": 0}

    def read(self) -> DataFrame:
        """Read the receipts of all runs."""
        return self._folder.read_json_notes(self.schema)

    def has(self, name: str) -> bool:
        """Return whether the named commit has completed."""
        return self._folder.exists(f"{name}.json")

    def begin(self, run_id: int, planned: int) -> None:
        """Start tracking progress for a run of ``planned`` commits."""
        self._run = {"run_id": run_id, "done": 0, "planned": planned}

    def commit(
        self,
        name: str,
        date: dt.date,
        dfs: Iterable[DataFrame],
        get_details: Callable[[], Mapping],
        timeout: float | None = None,
    ) -> None:
        """Stage ``dfs`` sequentially, call ``get_details``, then publish the rows for ``date``.

        ``name`` must be a file name that no earlier commit has used. If the write takes longer
        than ``timeout`` seconds, the commit fails and publishes nothing.
        """
        clock = Stopwatch()
        stage = StagingFolder(self.spark, self.target.staging)
        try:
            with time_limit(self.spark, timeout):
                for df in dfs:
                    writer = df.select(*self.target.columns).write.options(
                        **NO_SUCCESS_MARKER_OPTIONS
                    )
                    writer.parquet(stage.path, "append")
            fields = {**get_details(), "event_date": date, "ok": True}
        except Exception:
            stage.discard()
            raise
        with self._turn:
            self.recover()
            receipt = self._stamped(fields, clock)
            staging_path = stage.path if stage.exists() else None
            pending = json.dumps(
                {"name": name, "stage": staging_path, "receipt": receipt}, default=str
            )
            self._folder.write_note(_PENDING, pending)
            self._finish(**json.loads(pending), clock=clock)
        stage.discard()

    def record_failure(self, name: str, fields: Mapping, clock: Stopwatch) -> None:
        """Write a failure receipt, unless the commit is complete after recovery."""
        with self._turn:
            self.recover()
            if not self.has(name):
                receipt = self._stamped({**fields, "ok": False}, clock)
                self._leave(f"{name}-failed-{receipt['run_id']}", receipt)

    def recover(self) -> None:
        """Complete any commit left pending by an interruption or error."""
        try:
            pending = json.loads(self._folder.read_note(_PENDING))
        except json.JSONDecodeError:
            # The pending marker is missing or partially written, so nothing has been moved.
            return
        if not self.has(pending["name"]):
            self._finish(**pending)

    def _finish(
        self,
        name: str,
        stage: str | None,
        receipt: dict,
        clock: Stopwatch | None = None,
    ):
        if stage:
            self.target.publish(Folder(self.spark, stage), receipt["event_date"], name)
        self._leave(name, receipt | ({"seconds": clock.seconds} if clock else {}))

    def _stamped(self, fields: Mapping, clock: Stopwatch) -> dict:
        self._run["done"] += 1
        timing = {"started_at": clock.started_at.isoformat(), "seconds": clock.seconds}
        return {**fields, **self._run, **timing}

    def _leave(self, name: str, receipt: dict) -> None:
        receipt_json = json.dumps(receipt, default=str)
        self._folder.add_note(f"{name}.json", receipt_json)
        logger.info(
            "%d of %d done: %s", receipt["done"], receipt["planned"], receipt_json
        )
