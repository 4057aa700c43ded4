"""Streaming query runner scoped to an application ID, and sinks shared by the streaming jobs.

Spark replays a micro-batch after a failure, so every sink here is idempotent: processing the same
batch twice produces the same table.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.sources.dataset import records_to_dataframe
from tickloom.sources.parquet_table import ParquetTable
from tickloom.streaming.change_log import ChangeLog, Snapshot
from tickloom.workspace import is_local

BatchSink = Callable[[DataFrame, int], object]
BatchTransform = Callable[[DataFrame, Snapshot], Iterator[Mapping[str, DataFrame]]]

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


@dataclass(frozen=True)
class StreamApp:
    """A streaming job's run settings, with its checkpoint and tables under ``<folder>/<app_id>``.

    Restarting with the same ID resumes from the checkpoint; a new ID reads from the earliest
    offset. By default the job processes the available data and stops. With ``follow`` it polls
    every ``trigger_seconds``. In both modes it stops after ``run_seconds``, if set.
    """

    folder: str
    app_id: str = "main"
    follow: bool = False
    run_seconds: float | None = None
    trigger_seconds: float = 5

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the application's directory."""
        return f"{self.folder}/{self.app_id}/{name}"

    def table(
        self, name: str, template_df: DataFrame, *partition_by: str
    ) -> ParquetTable:
        """Return the application's table ``name``, using the schema of ``template_df``."""
        return ParquetTable(
            template_df.sparkSession, self.path(name), template_df.schema, partition_by
        )

    def run(
        self, stream_df: DataFrame, sink: BatchSink, output_mode: str = "append"
    ) -> None:
        """Pass each micro-batch to ``sink``, resuming from the checkpoint, and block until stopped.

        On timeout, the sink finishes its in-flight batch before the query stops.
        """
        batch_lock = threading.Lock()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with batch_lock:
                sink(batch_df, batch_id)

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(process_batch)
        )
        if self.follow:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with _local_state_partitions(stream_df.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination(self.run_seconds)
            batch_lock.acquire()
            batch_lock.release()
        finally:
            query.stop()

    def save(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as the latest snapshot of the small table ``name``."""
        snapshot_df = df.withColumn("snapshot", lit("latest"))
        self.table(name, snapshot_df, "snapshot").put(snapshot_df)

    def load(self, name: str, template_df: DataFrame) -> DataFrame:
        """Load the latest snapshot of ``name``, or an empty DataFrame if none was saved."""
        snapshot_df = template_df.withColumn("snapshot", lit("latest"))
        return self.table(name, snapshot_df, "snapshot").read().drop("snapshot")

    def keep_snapshot(self, name: str, agg_df: DataFrame) -> DataFrame:
        """Run a low-cardinality aggregation, saving the complete result after each batch."""
        self.run(agg_df, lambda batch_df, _: self.save(name, batch_df), "complete")
        return self.load(name, agg_df)

    def keep_upserted(
        self, name: str, agg_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Run an aggregation in update mode, upserting the groups that each batch changes."""
        return self.keep_merged(
            name, agg_df, lambda batch_df: batch_df, keys, {}, "update"
        ).rows()

    def keep_merged(
        self,
        name: str,
        stream_df: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        merge_rules: Mapping[str, str],
        output_mode: str = "append",
    ) -> Snapshot:
        """Aggregate each batch by ``keys`` and combine the batch results using ``merge_rules``."""
        spark = stream_df.sparkSession
        output_schema = aggregate_batch(
            records_to_dataframe(spark, [], stream_df.schema)
        ).schema
        change_log = ChangeLog(spark, self.path(name), output_schema, keys, merge_rules)
        self.run(
            stream_df,
            lambda df, batch_id: change_log.add(batch_id, aggregate_batch(df)),
            output_mode,
        )
        return change_log.snapshot()

    def keep_carrying(
        self, change_log: ChangeLog, stream_df: DataFrame, transform: BatchTransform
    ) -> Snapshot:
        """Run a stateless stream, passing state tables between batches through ``change_log``.

        ``transform`` receives a batch and the log's previous snapshot. It yields once: a mapping of
        ``changes`` and the state tables by name. These are written before it resumes, so it can
        cache intermediate results that they share.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The batch has its own session, so this config does not leak to the caller's session.
            batch_df.sparkSession.conf.set(_CACHED_PLAN_PARTITIONING_CONF, True)
            prev_snapshot = change_log.snapshot(batch_df.sparkSession)
            if batch_id != prev_snapshot.batch:
                with contextmanager(transform)(batch_df, prev_snapshot) as tables:
                    change_log.add(batch_id, **tables)

        self.run(stream_df, process_batch)
        return change_log.snapshot()


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core in local mode, unless shuffle partitions are set explicitly.

    Adaptive query execution does not coalesce state partitions, so Spark's default of 200 would
    make one machine commit 200 state stores per batch. A query copies the config when it starts.
    """
    if (
        not is_local(spark)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is not None
    ):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_CONF)
