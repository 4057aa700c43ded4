"""Test helpers for feeding files to streaming jobs and forcing micro-batch replays."""

import itertools
import os
import time
from pathlib import Path

from tests import samples
from tickloom.sources.dataset import stream_table
from tickloom.streaming.app import StreamApp


class FileStreamSource:
    """File-based streaming source that tests append to one Parquet file at a time."""

    def __init__(self, spark, folder: Path, table: str = "messages"):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.numbers = itertools.count()
        self.began = time.time()

    def add(self, rows: list[dict], **options):
        """Append the rows as a new file and return the whole table as a streaming DataFrame."""
        file_index = next(self.numbers)
        file_path = self.folder / f"{self.table}.parquet" / f"{file_index}.parquet"
        staging_path = file_path.with_name(f"_{file_index}")
        samples.write_table(staging_path, self.table, rows)
        # Spark orders files by modification time, which it reads at only millisecond precision.
        os.utime(staging_path, (self.began + file_index,) * 2)
        staging_path.rename(file_path)
        return self.stream(**options)

    def stream(self, **options):
        return stream_table(self.spark, str(self.folder), self.table, **options)


def delete_last_commit(app: StreamApp) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the sink write."""
    commits_dir = Path(app.path("checkpoint"), "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in [
        *commits_dir.glob(f"{last_batch_id}"),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        file.unlink()


def read_change_log(spark, app: StreamApp, name: str):
    """Read all rows that a job's batches appended to the change log ``name``, without merging."""
    batch_dirs = Path(app.path(name)).glob("cycle=*/batch=*/changes")
    return spark.read.parquet(*map(str, batch_dirs))
