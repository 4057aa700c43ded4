"""Replay captured deliveries as a stream, in arrival order."""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tickloom.functions.times import NS_PER_MS
from tickloom.schemas import DELIVERIES_SCHEMA
from tickloom.sources.folders import Folder, StagingFolder
from tickloom.sources.message_streams import read_message_stream

ROWS_PER_FILE = 1_000_000


class TopicReplay:
    """A file-backed topic in ``folder``, where each file covers one range of arrival times.

    Spark reads the oldest files first, so arrival order is preserved across micro-batches. Rows
    with the same arrival time may be split across a batch boundary.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def release(self, deliveries_df: DataFrame, min_batches: int = 1) -> DataFrame:
        """Append ``deliveries_df`` to the topic and return the topic as a stream.

        Each micro-batch has about ``ROWS_PER_FILE`` rows per core, regardless of how many files
        Spark writes. There are at least ``min_batches`` batches, provided there are enough files.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_batches = max(
            min_batches, math.ceil(deliveries_df.count() / (num_cores * ROWS_PER_FILE))
        )
        staging_dir = StagingFolder(self.spark, f"{self._folder.path}/_staging")
        (
            deliveries_df.withColumn("_origin", spark_partition_id())
            .repartitionByRange(
                num_batches * num_cores, "arrived_at", "msg_offset", "_origin"
            )
            .sortWithinPartitions("arrived_at")
            .select(*DELIVERIES_SCHEMA.names)
            .write.parquet(staging_dir.path)
        )
        part_files = [name for name in staging_dir.names() if name.endswith(".parquet")]
        part_files.sort(key=_parse_part_file_name)
        for mtime_ms, name in enumerate(part_files, time.time_ns() // NS_PER_MS):
            staging_dir.set_time(name, mtime_ms)
            staging_dir.move(name, f"{self._folder.path}/{mtime_ms}-{name}")
        staging_dir.discard()
        files_per_batch = max(1, len(part_files) // num_batches)
        options = {
            "path": self._folder.path,
            "maxFilesPerTrigger": str(files_per_batch),
        }
        return read_message_stream(self.spark, "parquet", **options)


def _parse_part_file_name(name: str) -> tuple[int, int]:
    """Parse the task ID and file counter from a name like ``part-00003-<job>-c001.parquet``."""
    _, task_id, *_, file_counter = name.partition(".")[0].split("-")
    return int(task_id), int(file_counter.removeprefix("c"))
