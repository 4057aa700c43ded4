"""Build a catalog table of trades from synthetic data and delimited files."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tickloom.functions.numbers import sum_or_zero
from tickloom.plans.backfill import Backfill
from tickloom.plans.file_loader import DEFAULT_TIMEOUT_SECONDS
from tickloom.plans.fill import FillJob
from tickloom.plans.runs import DEFAULT_CONCURRENCY, Stopwatch
from tickloom.sources.folders import Folder


def build_table(
    table: str,
    folder: str,
    requests: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    concurrency: int = DEFAULT_CONCURRENCY,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Append the requested synthetic trades to the existing ``table``, then backfill the files.

    Both steps log progress under ``folder`` and resume after an interruption. Each run's row count,
    wall time and throughput are saved there under ``summaries``. The result reconciles the table's
    contents with the logged counts for each date.
    """
    spark, stopwatch = files.sparkSession, Stopwatch()
    fill = FillJob(spark, table, f"{folder}/fill")
    backfill = Backfill(spark, f"{folder}/loads", table=table)
    generated_rows = fill.run(requests, concurrency).rows
    run_id = backfill.run(files, lines, concurrency, timeout)
    load_records = backfill.receipts().filter(col("run_id") == run_id)
    total_rows = (
        generated_rows + load_records.agg(sum_or_zero("loaded_rows")).first()[0]
    )
    seconds = stopwatch.seconds
    summary = {
        "rows": total_rows,
        "wall_seconds": seconds,
        "rows_per_s": total_rows / seconds,
    }
    Folder(spark, f"{folder}/summaries").add_note(f"{run_id}.json", json.dumps(summary))

    is_from_file = col("etl_time").isNull()
    table_stats = (
        backfill.stored()
        .groupBy("event_date")
        .agg(
            count("etl_time").alias("generated_rows"),
            count_if(is_from_file).alias("loaded_rows"),
            sum_or_zero(when(is_from_file, col("quantity"))).alias("loaded_quantity"),
        )
    )
    batches = fill.batches().select(
        "event_date", "row_count", lit(True).alias("is_batch")
    )
    loads = backfill.loaded().select("event_date", "loaded_rows", lit(False))
    logged_stats = (
        batches.union(loads)
        .groupBy("event_date")
        .agg(
            count_if("is_batch").alias("batches"),
            count_if(~col("is_batch")).alias("loads"),
            F.sum("row_count").alias("reported_rows"),
        )
    )
    return table_stats.join(logged_stats, "event_date", "right").fillna(0)
