"""Atomic loads of one file for one date, using a label as the idempotency key."""

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, struct, when

from tickloom.operators.joins import join_lookup
from tickloom.plans.file_loader import (
    DEFAULT_TIMEOUT_SECONDS,
    ValidatedFiles,
    FileLoader,
    checked_files,
)
from tickloom.plans.runs import DEFAULT_CONCURRENCY, new_run_id
from tickloom.schemas import LOAD_REQUESTS_SCHEMA
from tickloom.sources.text_files import FileFormat, read_trade_file
from tickloom.workspace import checkpoint_dataframe

# Maximum size of input text that one task writes as a single output file.
MAX_SINGLE_FILE_BYTES = 2**31

_REQUEST_ORDER = ("submitted_at", "file_id", "event_date")
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
_VALIDATION_COLUMNS = ("good_rows", "rejected_rows", "load_bytes")


class LoadTooLargeError(ValueError):
    """Raised when a load is too large to commit atomically to its table."""


class LabelledLoader(FileLoader):
    """Load each label once, using its earliest request for a listed file with no invalid lines.

    All lines are validated before any row is written. A load interrupted after its rows started
    to become visible is completed before new requests are processed, so its label stays reserved.

    Loads are atomic for readers. This holds at any size in the job's folder and in ``by_load``
    tables. A Parquet ``by_date`` table can only add one file atomically, so each load is written
    as a single file there, and loads larger than ``MAX_SINGLE_FILE_BYTES`` fail.
    """

    def labels(self) -> DataFrame:
        """Return the successful request and loaded row count for each label."""
        return (
            self.journal.read()
            .filter("ok")
            .select(*LOAD_REQUESTS_SCHEMA.names, "loaded_rows")
        )

    def submit(
        self,
        requests: DataFrame,
        files: DataFrame,
        lines: DataFrame,
        concurrency: int = DEFAULT_CONCURRENCY,
        timeout: float = DEFAULT_TIMEOUT_SECONDS,
    ) -> DataFrame:
        """Process ``requests`` and return each with its ``status`` and ``loaded_rows``.

        The request that loaded its label is ``loaded``, even when resubmitted. Requests that
        could not load before then are ``failed``, and all others are ``duplicate``.
        """
        self.journal.recover()
        with checked_files(
            checkpoint_dataframe(files.join(requests, "file_id", "left_semi")), lines
        ) as validated:
            valid_files = validated.checks.filter(col("rejected_rows") == 0)
            checked_requests = checkpoint_dataframe(
                join_lookup(requests.distinct(), valid_files, ["file_id"], "left")
            )
            pending_loads = (
                checked_requests.filter(col("good_rows").isNotNull())
                .groupBy("label")
                .agg(
                    F.min(struct(*_REQUEST_ORDER, *_VALIDATION_COLUMNS)).alias(
                        "request"
                    )
                )
                .join(self.labels(), "label", "left_anti")
                .select("label", "request.*")
                # Format as a string, since Python would convert a timestamp to the local time zone.
                .withColumn(
                    "submitted_at", date_format("submitted_at", _TIMESTAMP_FORMAT)
                )
            )
            if errors := self.load_all(
                new_run_id(), pending_loads, validated, concurrency, timeout
            ):
                raise errors[0]
        return self._statuses(checked_requests)

    def _rows(self, load: Row, files: ValidatedFiles) -> DataFrame:
        trades = super()._rows(load, files)
        if not self.journal.target.file_by_file:
            return trades
        if load.load_bytes > MAX_SINGLE_FILE_BYTES:
            raise LoadTooLargeError(
                f"{load.load_bytes} bytes need a table in the layout by_load"
            )
        return trades.coalesce(1)

    def _statuses(self, checked_requests: DataFrame) -> DataFrame:
        request_key = struct(*_REQUEST_ORDER)
        loaded_request_key = col("loader")
        loaded_labels = self.labels().select(
            "label", request_key.alias("loader"), "loaded_rows"
        )
        has_valid_file = col("good_rows").isNotNull()
        status = (
            when(request_key == loaded_request_key, "loaded")
            .when((request_key > loaded_request_key) | has_valid_file, "duplicate")
            .otherwise("failed")
        )
        return join_lookup(checked_requests, loaded_labels, ["label"], "left").select(
            *LOAD_REQUESTS_SCHEMA.names,
            status.alias("status"),
            when(request_key == loaded_request_key, col("loaded_rows"))
            .otherwise(0)
            .alias("loaded_rows"),
        )


def load_with_label(
    spark: SparkSession,
    path: str,
    folder: str,
    event_date: dt.date,
    label: str,
    file_format: FileFormat = FileFormat(),
    table: str | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Load a file for one date into ``table`` (or ``folder``), unless ``label`` is already loaded."""
    files, lines = read_trade_file(spark, path, file_format)
    request = files.select(
        lit(label).alias("label"),
        "file_id",
        lit(event_date).alias("event_date"),
        lit(dt.datetime.now(dt.timezone.utc)).alias("submitted_at"),
    )
    return LabelledLoader(spark, folder, table).submit(
        request, files, lines, timeout=timeout
    )
