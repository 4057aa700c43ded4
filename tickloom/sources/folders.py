"""File system utilities for any path supported by the Hadoop FileSystem API."""

import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.workspace import get_shared_folder, unique_name

# Skip the _SUCCESS marker for outputs that are never checked for completeness.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def new_attempt_options() -> dict[str, str]:
    """Return write options that isolate an append from an earlier, killed attempt.

    Hadoop's committer stages finished task output in a directory named after the attempt ID
    (always 0 in Spark) and commits everything in it. Without a unique ID, a retry would also
    commit the leftover output of the killed job.
    """
    return {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1))
    }


class Folder:
    """A directory holding a job's tables and the small metadata files that track its progress."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._make_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified, normalized path, including its scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` (by default, the directory itself) exists."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._child(""))
        ]

    def read_note(self, name: str) -> str:
        """Read a metadata file, returning an empty string if it does not exist."""
        if not self.exists(name):
            return ""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a metadata file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def add_note(self, name: str, text: str) -> None:
        """Create a new metadata file atomically, so readers never see a partial write."""
        temp_name = f"_{unique_name('draft')}"
        self.write_note(temp_name, text)
        self.move(temp_name, f"{self.path}/{name}")

    def read_json_notes(self, schema: StructType) -> DataFrame:
        """Read the ``*.json`` metadata files into a DataFrame with one row per line."""
        paths = [self.path] if self.exists() else []
        return self.spark.read.schema(schema).json(paths, pathGlobFilter="*.json")

    def move(self, name: str, destination: str) -> None:
        """Move the entry ``name`` (the directory itself if ``""``) to a path that must not exist."""
        target = self._make_path(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(
                f"Cannot move {self._child(name).toString()} to {destination}"
            )

    def set_time(self, name: str, epoch_ms: int) -> None:
        """Set the modification time of the entry ``name``, if the file system supports it."""
        self._fs.setTimes(self._child(name), epoch_ms, -1)

    def _child(self, name: str):
        return self._make_path(f"{self.path}/{name}" if name else self.path)


class StagingFolder(Folder):
    """A uniquely named staging directory, the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{unique_name('stage')}")

    def publish(self, destination: str) -> None:
        """Rename the directory to ``destination``, exposing all its contents to readers at once."""
        self.move("", destination)
        self.path = destination

    def discard(self) -> None:
        """Delete the directory and everything this run has written to it."""
        self._fs.delete(self._child(""), True)


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the shared directory for the duration of a ``with`` block.

    Unlike caching, this truncates the lineage, so plans that reuse the DataFrame stay small.
    """
    spark = rows.sparkSession
    staging_dir = StagingFolder(spark, get_shared_folder(spark))
    try:
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.discard()
