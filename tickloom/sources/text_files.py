"""Read delimited trade files in place and identify them by content fingerprint.

A line is identified by its file, its split's byte offset and its position in that split. Each task
derives all three from its own input, so one pass is enough and the text does not need to be copied.
"""

import datetime as dt
import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tickloom.operators.delimited import select_valid_rows, parse_lines
from tickloom.operators.joins import join_lookup
from tickloom.schemas import FILE_FIELDS_SCHEMA, TRADE_FILES_SCHEMA
from tickloom.sources.dataset import records_to_dataframe


@dataclass(frozen=True)
class FileFormat:
    """Parsing options for a delimited file: column order, separator and number of header lines."""

    columns: Sequence[str] = tuple(FILE_FIELDS_SCHEMA.names)
    sep: str = ","
    skip_header: int = 1

    def __post_init__(self):
        if sorted(name.strip() for name in self.columns) != sorted(
            FILE_FIELDS_SCHEMA.names
        ):
            raise ValueError(
                f"Columns must be {FILE_FIELDS_SCHEMA.names} in some order"
            )
        if len(self.sep) != 1:
            raise ValueError("The separator must be one character")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source with its file path and split offset."""
    return text_df.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def with_scan_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that increments by one per line within a split."""
    return lines_df.withColumn("position", monotonically_increasing_id())


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file, without shuffling the lines.

    ``lines_df`` must have file metadata and scan positions. It is scanned twice and must be
    partitioned identically both times, as a persisted table or a micro-batch is.
    """
    split_keys = ["path", "split_start"]
    running_count = F.sum("lines").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(*split_keys, (running_count - col("last")).alias("shift"))
    )
    line_no = col("position") + col("shift")
    numbered_df = join_lookup(lines_df, offsets_df, split_keys).withColumn(
        "line_no", line_no
    )
    return numbered_df.drop("split_start", "position", "shift")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob, with file metadata and ``position`` in the split.

    ``line_no`` is set for a file's first split, which contains the header, and is null elsewhere.
    :func:`with_line_numbers` fills it in once the lines are persisted.
    """
    split_start = col("split_start")
    position = col("position")
    return (
        with_file_metadata(spark.read.text(path))
        .withColumn("position", _consecutive_row_number(xxhash64("path", split_start)))
        .withColumn("line_no", when(split_start == 0, position))
    )


def compute_fingerprint(lines_df: DataFrame) -> int:
    """Compute a 63-bit content fingerprint of the output of :func:`read_lines`.

    It depends only on what determines a load's result: the lines, their counts and which come
    first in a file. File names, line endings, compression and split size do not affect it.
    """
    is_first_line = col("line_no").eqNullSafe(1)
    hashes = (xxhash64(lit(seed), "line", is_first_line) for seed in range(2))
    checksums_df = lines_df.agg(
        count("*"), *(F.sum(h.cast("decimal(28, 0)")) for h in hashes)
    )
    digest = hashlib.sha256(" ".join(map(str, checksums_df.first())).encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def read_trade_file(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = FileFormat(),
    start_date: dt.date | None = None,
    days: int = 0,
    file_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return a file's settings (``TRADE_FILES_SCHEMA``) and lines (``TRADE_LINES_SCHEMA``).

    ``path`` may also be a directory or glob, in which case each file has its own header. If
    ``file_id`` is omitted, the file is read eagerly to derive it with :func:`compute_fingerprint`.
    """
    lines_df = read_lines(spark, path)
    settings = {
        "file_id": compute_fingerprint(lines_df) if file_id is None else file_id,
        "file_name": path,
        "csv_columns": ",".join(file_format.columns),
        "sep": file_format.sep,
        "skip_header": file_format.skip_header,
        "start_date": start_date,
        "days": days,
    }
    trade_lines_df = lines_df.withColumn(
        "file_id", lit(settings["file_id"]).cast("long")
    )
    return records_to_dataframe(spark, [settings], TRADE_FILES_SCHEMA), trade_lines_df


def read_valid_csv_rows(
    spark: SparkSession, path: str, file_format: FileFormat = FileFormat()
) -> DataFrame:
    """Parse a delimited file's valid lines into typed rows in one pass, mapping fields by position."""
    files_df, lines_df = read_trade_file(spark, path, file_format, file_id=0)
    return select_valid_rows(parse_lines(lines_df, files_df)).drop("file_id")


def _consecutive_row_number(key: Column) -> Column:
    """Return the 1-based row number within each run of consecutive equal keys in a task.

    A task may read many small files, and no built-in function resets a counter without a
    shuffle. Only the key is serialized to Python, not the lines.
    """

    @arrow_udf("long")
    def row_number_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_key, prev_row_num = None, 0
        for batch in batches:
            keys = batch.to_numpy()
            indices = np.arange(len(batch))
            run_starts = np.maximum.accumulate(
                np.where(keys != np.roll(keys, 1), indices, 0)
            )
            row_nums = (
                indices
                - run_starts
                + 1
                + prev_row_num * ((run_starts == 0) & (keys == prev_key))
            )
            if len(batch):
                prev_key, prev_row_num = keys[-1], row_nums[-1]
            yield pa.array(row_nums)

    return row_number_udf.asNondeterministic()(key)
