"""Statistics on the batches written by fill runs. Log rows are deduplicated first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, shiftright, try_divide, when

from tickloom.functions.numbers import ratio_if_positive
from tickloom.operators.running import with_running_sums

_RUN_DAY_KEY = ["run_id", "event_date"]
# No task sorts more than 2**12 batches of one day.
_BATCH_BLOCK_BITS = 12


def write_progress(write_log: DataFrame) -> DataFrame:
    """Return cumulative rows, seconds and fraction of planned rows after each batch of a day."""
    sums = {"rows_written": col("row_count"), "seconds_so_far": col("seconds")}
    block = shiftright("batch_idx", _BATCH_BLOCK_BITS)
    return with_running_sums(
        write_log.distinct(), _RUN_DAY_KEY, ["batch_idx"], sums, block
    ).select(
        *_RUN_DAY_KEY,
        "batch_idx",
        "row_count",
        "planned_rows",
        *sums,
        ratio_if_positive(col("rows_written"), col("planned_rows")).alias("share_done"),
    )


def write_throughput(write_log: DataFrame) -> DataFrame:
    """Return batch count, row count, duration and throughput at the ``day`` and ``run`` levels.

    A run writes its batches sequentially, so their durations can be summed.
    """
    level = when(grouping("event_date") == 1, "run").otherwise("day")
    return (
        write_log.distinct()
        .groupingSets([_RUN_DAY_KEY, ["run_id"]], *_RUN_DAY_KEY)
        .agg(
            level.alias("level"),
            count("*").alias("batches"),
            F.sum("row_count").alias("rows_written"),
            F.sum("seconds").alias("seconds"),
        )
        .select(
            "level",
            *_RUN_DAY_KEY,
            "batches",
            "rows_written",
            "seconds",
            try_divide("rows_written", "seconds").alias("rows_per_s"),
        )
    )
