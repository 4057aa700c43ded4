"""Measure consumer lag from the send and arrival times of delivered messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    timestamp_seconds,
    when,
)

from tickloom.functions.numbers import sum_or_zero
from tickloom.functions.times import HOUR, MINUTE, period_number, seconds_between
from tickloom.operators.expand import replicate_rows
from tickloom.schemas import MESSAGE_KEY, PARTITION_KEY
from tickloom.workspace import checkpoint_dataframe


def consumer_backlog(
    deliveries: DataFrame,
    period_seconds: int = MINUTE,
    max_latency_seconds: int = 12 * HOUR,
) -> DataFrame:
    """Return the ``received`` count and end-of-period backlog for each partition and period.

    Duplicate deliveries of a message are reduced to the earliest send and arrival times. A latency
    that is negative or above ``max_latency_seconds`` is treated as clock skew, and the message is
    excluded from the backlog. Periods run from a partition's first arrival to its last, including
    idle periods.

    Messages are pre-aggregated by period. The backlog is then a reverse cumulative sum within each
    partition: messages received in later periods minus messages sent in later periods.
    """
    latency = seconds_between("sent", "received")
    period = col("period")
    valid_sent_at = when(latency.between(0, max_latency_seconds), col("sent"))
    message_counts = checkpoint_dataframe(
        deliveries.groupBy(*MESSAGE_KEY)
        .agg(F.min("record_ts").alias("sent"), F.min("arrived_at").alias("received"))
        .groupBy(
            *PARTITION_KEY,
            period_number(valid_sent_at, period_seconds).alias("sent_in"),
            period_number("received", period_seconds).alias("period"),
        )
        .agg(count("*").alias("received"), F.min(valid_sent_at).alias("oldest"))
    )
    period_bounds = message_counts.groupBy(*PARTITION_KEY).agg(
        F.min(period).alias("first"), F.max(period).alias("last")
    )
    period_spine = replicate_rows(
        period_bounds, col("last") - col("first") + 1, "step"
    ).select(
        *PARTITION_KEY,
        (col("first") + col("step")).alias("period"),
        lit(True).alias("shown"),
    )
    valid_count = when(col("sent_in").isNotNull(), col("received"))
    send_deltas = message_counts.filter(valid_count.isNotNull()).select(
        *PARTITION_KEY, col("sent_in").alias("period"), (-valid_count).alias("waiting")
    )
    descending_window = Window.partitionBy(*PARTITION_KEY).orderBy(period.desc())
    later_periods = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    oldest_age = seconds_between(
        F.min("oldest").over(later_periods),
        timestamp_seconds((period + 1) * period_seconds),
    )
    return (
        message_counts.withColumn("waiting", valid_count)
        .unionByName(send_deltas, allowMissingColumns=True)
        .unionByName(period_spine, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY, period)
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("received", "waiting")),
            F.min("oldest").alias("oldest"),
            bool_or("shown").alias("shown"),
        )
        .withColumns(
            {
                "backlog": coalesce(F.sum("waiting").over(later_periods), lit(0)),
                "age": oldest_age,
            }
        )
        .filter("shown")
        .select(
            *PARTITION_KEY,
            timestamp_seconds(period * period_seconds).alias("minute_start"),
            "received",
            "backlog",
            when(col("backlog") > 0, col("age")).alias("oldest_wait_seconds"),
        )
    )
