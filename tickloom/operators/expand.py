"""Explode rows over date ranges and integer sequences."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence, when

from tickloom.functions.times import noon

CHUNK_ROWS = 65_536
CHUNK_START = "_chunk_start"


def date_spine(
    df: DataFrame, start: Column | str = "start_date", days: str = "days"
) -> DataFrame:
    """Explode each row into ``days`` consecutive ``event_date`` values beginning at ``start``.

    Rows with a day count below one are dropped.
    """
    num_days = col(days)
    dates = when(num_days > 0, sequence(start, date_add(start, num_days - 1)))
    return df.withColumn("event_date", explode(dates))


def backfill_days(df: DataFrame, start: dt.date, days: int = 100) -> DataFrame:
    """Replicate each row across ``days`` dates from ``start``, keeping its ids and timestamps."""
    return date_spine(df.withColumn("_days", lit(days)), lit(start), "_days").drop(
        "_days"
    )


def with_event_date(
    df: DataFrame, event_date: Column | dt.date, etl_time: bool = False
) -> DataFrame:
    """Set ``event_date``, and set ``etl_time`` to noon UTC on that date if enabled, else null."""
    date_col = lit(event_date)
    etl_timestamp = noon(date_col) if etl_time else lit(None).cast("timestamp")
    return df.withColumns({"event_date": date_col, "etl_time": etl_timestamp})


def spread_evenly(chunks: DataFrame) -> DataFrame:
    """Repartition chunks round-robin across all tasks.

    The partition count is explicit because adaptive query execution would otherwise coalesce the
    small chunk rows into one partition, regardless of how many rows they later explode into.
    """
    spark = chunks.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


def replicate_rows(
    df: DataFrame,
    count: Column,
    name: str,
    repartition_fn: Callable[[DataFrame], DataFrame] = spread_evenly,
) -> DataFrame:
    """Replicate each row ``count`` times, with a 0-based copy index in the column ``name``.

    Rows are first split into chunks of ``CHUNK_ROWS`` copies, which ``repartition_fn`` distributes.
    A row with a very large count is therefore expanded across the whole cluster, and the copies
    themselves are never shuffled.
    """
    last_index = col("_last")
    chunk_start = col(CHUNK_START)
    chunks = (
        df.filter(count > 0)
        .withColumn("_last", count.cast("long") - 1)
        .withColumn(CHUNK_START, explode(sequence(lit(0), last_index, lit(CHUNK_ROWS))))
    )
    indices = sequence(chunk_start, least(chunk_start + (CHUNK_ROWS - 1), last_index))
    return (
        repartition_fn(chunks)
        .withColumn(name, explode(indices))
        .drop("_last", CHUNK_START)
    )
