"""Per-batch timing and progress reporting for generated rows, measured inside the write job.

A task generates and writes rows sequentially, one chunk of a batch at a time, so it only needs to
sample its clock and row counter at the first and last row of each chunk. These timing marks are
returned as observed metrics, so no batch needs its own job, task or file.
"""

import datetime as dt
import json
import logging
import threading
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    java_method,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tickloom.functions.times import NS_PER_SECOND
from tickloom.operators.expand import CHUNK_ROWS
from tickloom.schemas import DATE, DOUBLE, LONG, schema
from tickloom.sources.folders import Folder

# ``seconds`` is the task time spent on the batch. ``done`` and ``planned`` count the run's
# batches, and ``planned_rows`` is the request's target row count for the day.
BATCH_REPORT_SCHEMA = schema(
    run_id=LONG,
    event_date=DATE,
    request_id=LONG,
    batch_idx=LONG,
    planned_rows=LONG,
    batch_size=LONG,
    row_count=LONG,
    seconds=DOUBLE,
    done=LONG,
    planned=LONG,
    rows_done=LONG,
)
# Columns that :class:`BatchTimer` requires in addition to ``request_id`` and ``id``.
PLAN_COLUMNS = ("batch_idx", "planned_rows", "batch_size", "first_id", "row_count")
_BATCH_COLUMNS = ("request_id", "batch_idx", "planned_rows", "batch_size")
_LOG_FORMAT = (
    "%(event_date)s, request %(request_id)d, batch %(batch_idx)d: %(row_count)d rows in "
    "%(seconds).6f s; %(done)d of %(planned)d batches done"
)

logger = logging.getLogger(__name__)


class BatchTimer:
    """Instruments DataFrames of generated rows with timing marks."""

    def __init__(self):
        offset = col("id") - col("first_id")
        is_chunk_end = (offset % CHUNK_ROWS == CHUNK_ROWS - 1) | (
            offset == col("row_count") - 1
        )
        time_ns = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        boundary_time_ns = when(is_chunk_end | (offset % CHUNK_ROWS == 0), time_ns)
        row_id = monotonically_increasing_id()
        partition_id = spark_partition_id()
        self._readings = {
            "_row": row_id,
            "_clock": boundary_time_ns,
            "_task": partition_id,
        }
        mark = struct(*self._readings, *_BATCH_COLUMNS)
        self._marks = collect_list(when(col("_clock").isNotNull(), mark)).alias("marks")

    def observe(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Return the DataFrame to write and an observation that holds ``marks`` after the write."""
        observation = Observation()
        return (
            df.withColumns(self._readings).observe(observation, self._marks),
            observation,
        )


def compute_batch_metrics(marks: Iterable[Row]) -> list[dict]:
    """Compute ``row_count`` and ``seconds`` per batch from the deltas between each task's marks."""
    row_counts = Counter()
    elapsed_ns = Counter()
    last_marks = {}
    for row_id, time_ns, partition_id, *fields in sorted(marks):
        batch, (prev_row_id, prev_time_ns) = tuple(fields), last_marks.get(
            partition_id, (row_id - 1, time_ns - 1)
        )
        row_counts[batch] += row_id - prev_row_id
        elapsed_ns[batch] += time_ns - prev_time_ns
        last_marks[partition_id] = row_id, time_ns
    return [
        dict(
            zip(_BATCH_COLUMNS, batch),
            row_count=row_counts[batch],
            seconds=elapsed_ns[batch] / NS_PER_SECOND,
        )
        for batch in sorted(row_counts)
    ]


class BatchProgress:
    """Tracks a run's progress and writes one line per batch to the log and to ``folder``."""

    def __init__(self, folder: Folder, run_id: int, planned: int):
        self.folder = folder
        self._run = {"run_id": run_id, "done": 0, "planned": planned, "rows_done": 0}
        self._turn = threading.Lock()

    def report(self, date: dt.date, batches: Iterable[dict]) -> None:
        """Log and persist the metrics of completed batches for ``date``."""
        records = []
        with self._turn:
            for batch in batches:
                self._run["done"] += 1
                self._run["rows_done"] += batch["row_count"]
                records.append(batch | self._run | {"event_date": date.isoformat()})
                logger.info(_LOG_FORMAT, records[-1])
            file_name = "{run_id}-{done:012}.json".format(**self._run)
        self.folder.add_note(file_name, "\n".join(map(json.dumps, records)))
