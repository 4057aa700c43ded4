"""Append-only change log for streaming state, with cost proportional to the batch, not the history.

Each batch commits one immutable directory with a single rename. Commits are therefore atomic and
idempotent across retries, and any session can read while the stream runs. The directory holds the
batch's changes to a keyed table, plus any state passed to the next batch.

Keys are hashed into ``BUCKETS`` buckets. Every ``FOLD_EVERY`` batches, one bucket is compacted in
round-robin order. A batch rewrites at most one bucket, and readers need only one compaction cycle
of directories.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from tickloom.plans.runs import run_concurrently
from tickloom.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, StagingFolder

BUCKETS = 16
FOLD_EVERY = 16

_MERGE_FUNCTIONS = {
    "latest": lambda name: max_by(name, "_batch"),
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}
_LAYOUT_FILE = "_layout.json"


class LogMismatchError(ValueError):
    """Raised when a log was written with different settings or a different checkpoint."""


class Snapshot:
    """Read-only view of the log at ``path`` as of its last committed ``batch`` (-1 if none).

    Its DataFrames remain valid for at least ``FOLD_EVERY`` more batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        layout_json = Folder(spark, path).read_note(_LAYOUT_FILE)
        if not layout_json:
            raise FileNotFoundError(f"No stream keeps a table at {path}")
        self._layout = json.loads(layout_json)
        self.settings = self._layout["settings"]
        self.buckets, self.fold_every = (
            self._layout["buckets"],
            self._layout["fold_every"],
        )
        cycles = sorted(self._numbered(path, "cycle="), reverse=True)
        batch_ids_per_cycle = (
            self._numbered(f"{path}/cycle={cycle}", "batch=") for cycle in cycles
        )
        self.batch = max(next(filter(None, batch_ids_per_cycle), [-1]))

    @property
    def oldest(self) -> int:
        """The ID of the oldest batch whose directory is still needed."""
        return max(
            0, (self.batch // self.fold_every - self.buckets + 1) * self.fold_every
        )

    def rows(self, bucket: int | None = None) -> DataFrame:
        """Return one merged row per key, optionally filtered to a single bucket."""
        batch_ids = range(self.oldest, self.batch + 1)
        compactions = {
            self.bucket_due(batch): batch
            for batch in batch_ids[:: self.fold_every]
            if batch
        }
        compacted_at = lit(
            [compactions.get(bucket_id, 0) for bucket_id in range(self.buckets)]
        )
        uncompacted = self._read("changes", batch_ids).filter(
            col("_batch") >= compacted_at[col("_bucket")]
        )
        rows = uncompacted.union(self._read("folded", list(compactions.values())))
        if bucket is not None:
            rows = rows.filter(col("_bucket") == bucket)
        aggregates = (
            _MERGE_FUNCTIONS[strategy](name)
            .cast(rows.schema[name].dataType)
            .alias(name)
            for name, strategy in self._layout["merges"].items()
        )
        return rows.groupBy(*self._layout["keys"]).agg(*aggregates)

    def carried(self, name: str) -> DataFrame:
        """Return the named state table from the last batch; empty before the first commit."""
        return self._read(name, [self.batch], self._layout["carried"][name])

    def bucket_due(self, batch: int) -> int | None:
        """Return the bucket that the given batch compacts, if any."""
        compaction_no, remainder = divmod(batch, self.fold_every)
        return compaction_no % self.buckets if compaction_no and not remainder else None

    def folder_of(self, batch: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/cycle={batch // (self.buckets * self.fold_every)}/batch={batch}"

    def _read(
        self, name: str, batches: Sequence[int], columns: str | None = None
    ) -> DataFrame:
        columns = columns or f"{self._layout['columns']}, _batch long, _bucket int"
        paths = (f"{self.folder_of(batch)}/{name}" for batch in batches if batch >= 0)
        return self.spark.read.schema(columns).parquet(*paths)

    def _numbered(self, path: str, prefix: str) -> list[int]:
        names = Folder(self.spark, path).names()
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]


class ChangeLog:
    """Writer for a change log owned by a single stream.

    Rows with the same key are merged using the per-column strategies in ``merges``: ``sum``,
    ``min``, ``max`` or ``latest`` (the default). ``carried`` holds the schemas of the state tables
    passed between batches. Reopening a log with a different schema or ``settings`` raises
    :class:`LogMismatchError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        merges: Mapping[str, str] | None = None,
        carried: Mapping[str, StructType] | None = None,
        settings: Mapping[str, float | str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._columns = columns
        self._carried = dict(carried or {})
        self._written: dict[int, StagingFolder] = {}
        default_merges = {name: "latest" for name in columns.names if name not in keys}
        layout = {
            "columns": _to_nullable_ddl(columns),
            "keys": self.keys,
            "merges": default_merges | dict(merges or {}),
            "carried": {
                name: _to_nullable_ddl(state_schema)
                for name, state_schema in self._carried.items()
            },
            "settings": dict(settings or {}),
        }
        folder = Folder(spark, path)
        if not folder.exists(_LAYOUT_FILE):
            compaction_config = {"buckets": BUCKETS, "fold_every": FOLD_EVERY}
            folder.add_note(_LAYOUT_FILE, json.dumps(layout | compaction_config))
        elif (
            stored_layout := json.loads(folder.read_note(_LAYOUT_FILE))
        ) != stored_layout | layout:
            raise LogMismatchError(
                f"{path} was begun as {stored_layout}; take a new application id"
            )

    def snapshot(self, spark: SparkSession | None = None) -> Snapshot:
        """Return the current snapshot of the log."""
        return Snapshot(spark or self.spark, self.path)

    def add(self, batch_id: int, changes: DataFrame, **carried: DataFrame) -> None:
        """Commit a batch idempotently. ``changes`` must have at most one row per key.

        ``changes`` is evaluated exactly once even if the batch is already committed, as stateful
        streams require.
        """
        previous = self.snapshot()
        if batch_id == previous.batch:
            changes.write.format("noop").mode("append").save()
            return
        if batch_id != previous.batch + 1:
            raise LogMismatchError(
                f"Batch {batch_id} cannot follow {previous.batch} in {self.path}"
            )
        tables = {
            name: carried[name].select(*_cast_columns(state_schema))
            for name, state_schema in self._carried.items()
        }
        tables["changes"] = self._tagged(changes, batch_id, previous.buckets)
        if (bucket := previous.bucket_due(batch_id)) is not None:
            tables["folded"] = self._tagged(
                previous.rows(bucket), previous.batch, previous.buckets
            )

        staging = StagingFolder(self.spark, f"{self.path}/_staging")

        def write_table(name: str) -> None:
            tables[name].write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
                f"{staging.path}/{name}"
            )

        try:
            run_concurrently(self.spark, write_table, tables, len(tables))
        except Exception:
            staging.discard()
            raise
        staging.publish(previous.folder_of(batch_id))
        self._written[batch_id] = staging
        for expired_id in [
            n for n in self._written if n < previous.oldest - previous.fold_every
        ]:
            self._written.pop(expired_id).discard()

    def _tagged(self, rows: DataFrame, batch_id: int, buckets: int) -> DataFrame:
        bucket = pmod(xxhash64(*self.keys), buckets).cast("int")
        metadata_columns = {"_batch": lit(batch_id).cast("long"), "_bucket": bucket}
        return rows.select(*_cast_columns(self._columns)).withColumns(metadata_columns)


class BatchMetadataStore:
    """Stores a small JSON value for each of the last two batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self, batch_id: int):
        """Return a batch's value, or ``None`` if it is missing or only partially written."""
        try:
            stored_batch_id, value = json.loads(
                self._folder.read_note(str(batch_id % 2))
            )
        except json.JSONDecodeError:
            return None
        return value if stored_batch_id == batch_id else None

    def write(self, batch_id: int, value) -> None:
        """Write a batch's value, preserving the previous batch's value."""
        self._folder.write_note(str(batch_id % 2), json.dumps([batch_id, value]))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears. Use with ``update`` mode.

    Uses an aggregation instead of ``dropDuplicates`` so that large numbers of duplicates are
    combined before the shuffle. State retains every distinct row, because a duplicate can arrive
    arbitrarily late.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def _cast_columns(columns: StructType) -> list[Column]:
    return [col(field.name).cast(field.dataType) for field in columns.toNullable()]


def _to_nullable_ddl(columns: StructType) -> str:
    return columns.toNullable().toDDL()
