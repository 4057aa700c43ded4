"""A partitioned Parquet table whose updates can be safely retried after a failure."""

import json
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from tickloom.operators.joins import null_safe_join
from tickloom.schemas import TRADES_SCHEMA
from tickloom.sources.folders import Folder, StagingFolder, new_attempt_options

# Spark's readers ignore names that start with an underscore.
_STAGING_DIR = "_staging"
_PENDING = "_pending"
_APPLIED = "_applied"
_REPLACEABLE = "_replaceable"
_MARKER_PREFIX = "id-"
_REPARTITION_THRESHOLD = 4


class ParquetTable:
    """A Parquet table with Hive-style partitioning, readable by any engine.

    "Partition" here means a value of the first partition column, as a string; use dates, numbers
    or simple strings. Plain Parquet has no transactions: only one writer is supported at a time,
    and readers may see a partially applied change.

    Writes rebalance by the partition columns to avoid small files, and adaptive query execution
    splits large partitions across tasks. Pass ``cluster=False`` to skip that shuffle when each
    task holds rows for only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        rows_per_file: int | None = None,
    ):
        self.rows_per_file = rows_per_file
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._folder = Folder(spark, self.path)
        self._applied = Folder(spark, f"{self.path}/{_APPLIED}")
        self._prefix = f"{self.partition_by[0]}="

    def partitions(self) -> set[str]:
        """Return the table's existing partitions."""
        names = self._folder.names()
        return {
            name.removeprefix(self._prefix)
            for name in names
            if name.startswith(self._prefix)
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.select(col(self.partition_by[0]).cast("string")).distinct()
        return {value for (value,) in partitions_df.collect()}

    def files(self) -> DataFrame:
        """Return one row per data file, with its ``path`` and partition columns."""
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        files_df = reader.load([self.path] if self._folder.exists() else [])
        partition_exprs = {
            field.name: regexp_extract("path", f".*/{field.name}=(.*?)/", 1).cast(
                field.dataType
            )
            for field in self.schema
            if field.name in self.partition_by
        }
        return files_df.select("path").withColumns(partition_exprs)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        if partitions is None:
            paths = [self.path] if self._folder.exists() else []
        else:
            paths = [
                self._path_of(name)
                for name in sorted(self.partitions() & set(partitions))
            ]
        df = reader.parquet(*paths) if paths else self._no_rows()
        return df.select(*self.schema.names)

    def append(self, df: DataFrame, cluster: bool = True) -> None:
        """Append ``df``, matching columns by name."""
        writer = self._writer(df, cluster).options(**new_attempt_options())
        writer.mode("append").parquet(self.path)

    def put(self, df: DataFrame, cluster: bool = True) -> None:
        """Overwrite the leaf partitions present in ``df`` (dynamic partition overwrite).

        The write is idempotent. ``df`` must not be derived from this table.
        """
        writer = self._writer(df, cluster).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from it.

        Only the output of a previous call can be overwritten, so a mistyped path cannot wipe an
        unrelated table.
        """
        if not self._folder.exists(_REPLACEABLE):
            if self.partitions():
                raise FileExistsError(
                    f"{self.path} holds a table that is not an earlier output"
                )
            self._folder.write_note(_REPLACEABLE, "")
        self.rewrite(None, lambda _: df)

    def insert_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        candidates_df: DataFrame | None = None,
    ) -> None:
        """Deduplicate ``df`` and append the rows whose keys are not already in the table.

        ``candidates_df`` holds the only rows that may already exist (by default, all of ``df``).
        Duplicates are identical in every column, so the lookup reads only the keys, pruned to the
        partitions and ``time_col`` range of the candidates.
        """
        if partitions := self.partitions_of(df):
            scan_partitions, time_filter = self.extent_of(
                df if candidates_df is None else candidates_df, time_col
            )
            existing_df = self.read(scan_partitions).filter(time_filter).select(*keys)
            new_df = null_safe_join(
                df.select(*self.schema.names).distinct(), existing_df, keys, "left_anti"
            )
            self.append(new_df, cluster=should_repartition(partitions))

    def extent_of(self, df: DataFrame, time_col: str) -> tuple[set[str], Column]:
        """Return the partitions in ``df`` and a predicate covering its ``time_col`` range."""
        partition = col(self.partition_by[0]).cast("string")
        data_type = df.schema[time_col].dataType
        # Collect timestamps as epoch microseconds, since Python would convert them to local time.
        is_timestamp = data_type.typeName() == "timestamp"
        numeric_time = unix_micros(time_col) if is_timestamp else col(time_col)
        partitions, *bounds = df.agg(
            collect_set(partition), F.min(numeric_time), F.max(numeric_time)
        ).first()
        bounds = [lit(bound).cast("long") for bound in bounds]
        lower, upper = map(timestamp_micros, bounds) if is_timestamp else bounds
        return set(partitions), col(time_col).between(lower, upper)

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        cluster: bool = True,
    ) -> None:
        """Rewrite ``partitions`` (all of them if None) by applying ``transform`` to their rows.

        The output is staged and recorded as pending before existing data is modified, so the next
        rewrite completes an interrupted one without data loss. Partitions with no output rows are
        left empty. Pass a ``change_id`` if the change must not be applied twice.
        """
        self.recover()
        if change_id is not None and self.has_applied(change_id):
            return
        existing = (
            self.partitions()
            if partitions is None
            else self.partitions() & set(partitions)
        )
        result_df = transform(self.read(existing))
        if not existing and change_id is None:
            self.put(result_df, cluster)
            return
        staging_dir = StagingFolder(self.spark, f"{self.path}/{_STAGING_DIR}")
        self._at(staging_dir.path).append(result_df, cluster)
        pending = {
            "stage": staging_dir.path,
            "partitions": sorted(existing),
            "change_id": change_id,
        }
        self._folder.write_note(_PENDING, json.dumps(pending))
        self._publish(**pending)
        staging_dir.discard()

    def recover(self) -> None:
        """Complete a change that was staged but not fully published."""
        try:
            pending = json.loads(self._folder.read_note(_PENDING))
        except json.JSONDecodeError:
            # The pending file is missing, empty or truncated, so no existing data was modified.
            return
        self._publish(**pending)

    def settled(self) -> DataFrame:
        """Recover any interrupted change, then read the table. Only the writer should call this."""
        self.recover()
        return self.read()

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID has been published."""
        return self._applied.exists(_marker_name(change_id))

    def applied(self) -> set[str]:
        """Return the IDs of all published changes."""
        return {
            unquote(name.removeprefix(_MARKER_PREFIX)) for name in self._applied.names()
        }

    def _publish(
        self, stage: str, partitions: list[str], change_id: str | None
    ) -> None:
        staging_table = self._at(stage)
        self.put(staging_table.read(), cluster=False)
        empty_df = self._no_rows().drop(*self.partition_by)
        for name in set(partitions) - staging_table.partitions():
            empty_df.write.mode("overwrite").parquet(self._path_of(name))
        if change_id is not None:
            self._applied.write_note(_marker_name(change_id), "")
        self._folder.write_note(_PENDING, "")

    def _writer(self, df: DataFrame, cluster: bool) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if cluster:
            df = df.hint("rebalance", *self.partition_by)
        options = (
            {"maxRecordsPerFile": self.rows_per_file} if self.rows_per_file else {}
        )
        return df.write.options(**options).partitionBy(*self.partition_by)

    def _no_rows(self) -> DataFrame:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).filter(lit(False)).select(*null_cols)

    def _at(self, path: str) -> "ParquetTable":
        return ParquetTable(
            self.spark, path, self.schema, self.partition_by, self.rows_per_file
        )

    def _path_of(self, partition: str) -> str:
        return f"{self.path}/{self._prefix}{partition}"


def should_repartition(partitions: Collection[str]) -> bool:
    """Return whether a write spans enough partitions to justify a shuffle.

    Most streaming micro-batches do not.
    """
    return len(partitions) > _REPARTITION_THRESHOLD


def _marker_name(change_id: str) -> str:
    return _MARKER_PREFIX + quote(change_id, safe="")


def trades_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the ten-column trades table at ``path``, partitioned by ``event_date``.

    The ``by_load`` layout is rejected because rewriting a date would delete partitions that are
    registered in a catalog.
    """
    table = ParquetTable(spark, path, TRADES_SCHEMA, ["event_date"])
    if dates := table.partitions():
        child_names = Folder(spark, f"{table.path}/event_date={min(dates)}").names()
        if any(name.startswith("load_key=") for name in child_names):
            raise ValueError(
                f"{path} has a partition for each load, and not just for each date"
            )
    return table
