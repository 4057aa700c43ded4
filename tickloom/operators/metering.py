"""Message and byte throughput metrics for raw topics.

Functions that take ``messages`` accept a batch or streaming DataFrame; the others operate on their
stored results. Redeliveries are not deduplicated. Message size is the byte length of the value
(0 if null), and event time is the producer's ``record_ts``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    window,
)

from tickloom.functions.numbers import BYTES_PER_MB, sum_or_zero, trunc_div
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    period_start,
    seconds_between,
)
from tickloom.operators.expand import replicate_rows
from tickloom.operators.joins import join_lookup
from tickloom.operators.running import with_preceding_max, with_running_sums

INTERVAL_SECONDS = 5
TOTAL_COLUMNS = {"messages": "total_messages", "bytes": "total_bytes"}


def message_size() -> Column:
    """Return the size of the message value in bytes."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("long")


def arrival_time(messages: DataFrame) -> Column:
    """Return the arrival timestamp, or null if the source does not record it."""
    has_arrival_time = "arrived_at" in messages.columns
    return col("arrived_at") if has_arrival_time else lit(None).cast("timestamp")


def counter_aggregates() -> list[Column]:
    """Return aggregates for message count, total bytes, and first and last timestamps."""
    return [
        count("*").alias("messages"),
        sum_or_zero(message_size()).alias("bytes"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    ]


def throughput_rates(seconds: Column | float) -> dict[str, Column]:
    """Return ``msg_per_s`` and ``mb_per_s`` over ``seconds``; both are null if it is 0 or null."""
    return {
        "msg_per_s": try_divide(col("messages"), lit(seconds)),
        "mb_per_s": try_divide(col("bytes") / BYTES_PER_MB, lit(seconds)),
    }


def stream_totals(messages: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute :func:`counter_aggregates` per group, or for the whole stream."""
    return messages.groupBy(*by).agg(*counter_aggregates())


def stream_interval_rates(
    messages: DataFrame, seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Compute counters and rates per topic and non-empty, epoch-aligned interval."""
    interval = period_start("record_ts", seconds).alias("interval_start")
    return stream_totals(messages, ["topic", interval]).withColumns(
        throughput_rates(seconds)
    )


def stream_summary(
    totals: DataFrame, by: Sequence[str] = (), elapsed_seconds: float | None = None
) -> DataFrame:
    """Roll up counters at any grain into message count, bytes, mean size, elapsed time and rates.

    Elapsed time defaults to the span of the message timestamps, which gives arrival rates. Pass a
    run's measured ``elapsed_seconds`` to get consumption rates.
    """
    span = seconds_between(F.min("first_ts"), F.max("last_ts"))
    elapsed = span if elapsed_seconds is None else lit(float(elapsed_seconds))
    mean_size = try_divide(F.sum("bytes"), F.sum("messages"))
    return (
        totals.groupBy(*by)
        .agg(
            sum_or_zero("messages").alias("messages"),
            sum_or_zero("bytes").alias("bytes"),
            coalesce(mean_size, lit(0.0)).alias("avg_size"),
            elapsed.alias("elapsed_seconds"),
        )
        .withColumns(throughput_rates(col("elapsed_seconds")))
    )


def stream_running_totals(
    intervals: DataFrame, seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Compute running totals from each topic's first interval to its last, including idle ones."""
    return with_throughput(
        running_interval_totals(intervals, TOTAL_COLUMNS, seconds), intervals, seconds
    )


def running_interval_totals(
    counts: DataFrame,
    total_columns: Mapping[str, str],
    seconds: int,
    previous_totals: DataFrame | None = None,
) -> DataFrame:
    """Return counts and running totals per topic and interval, filling in idle intervals.

    ``counts`` may have any number of rows per topic and ``interval_start``. ``total_columns`` maps
    each of its metrics to the name of the running total column.

    If ``previous_totals`` provides each topic's latest output row, the result is incremental:
    deltas to existing rows from the earliest affected interval, plus new rows that continue from
    the previous totals. Summing all increments by interval is equivalent to a full recompute.
    """
    start = unix_seconds("interval_start")
    previous_end = col("end")
    epoch_seconds = col("at")
    bounds = counts.groupBy("topic").agg(
        F.min(start).alias("first"), F.max(start).alias("last")
    )
    if previous_totals is None:
        null_long = lit(None).cast("long")
        bounds = bounds.withColumns(
            dict.fromkeys(["end", *total_columns.values()], null_long)
        )
    else:
        previous_totals = previous_totals.select(
            "topic", start.alias("end"), *total_columns.values()
        )
        bounds = bounds.join(previous_totals, "topic", "left")
    first = least("first", previous_end + seconds)
    last = greatest("last", previous_end)
    interval_spine = (
        replicate_rows(bounds, trunc_div(last - first, seconds) + 1, "step")
        .withColumn("at", first + col("step") * seconds)
        .select(
            "topic",
            timestamp_seconds(epoch_seconds).alias("interval_start"),
            *(
                when(epoch_seconds == previous_end + seconds, col(name)).alias(name)
                for name in total_columns.values()
            ),
        )
    )
    filled = (
        interval_spine.unionByName(counts, allowMissingColumns=True)
        .groupBy("topic", "interval_start")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in [*total_columns, *total_columns.values()]
            )
        )
    )
    sums = {total: col(metric) + col(total) for metric, total in total_columns.items()}
    day = period_number("interval_start", DAY)
    return with_running_sums(filled, ["topic"], ["interval_start"], sums, day)


def with_throughput(
    running_totals: DataFrame, counters: DataFrame, seconds: int
) -> DataFrame:
    """Add rates and elapsed time to running totals that have the ``TOTAL_COLUMNS``.

    Elapsed time is measured from each topic's first interval in ``counters``.
    """
    first_interval = F.min(period_number("first_ts", seconds)).alias("origin")
    elapsed = (period_number("interval_start", seconds) - col("origin") + 1) * seconds
    return join_lookup(
        running_totals, counters.groupBy("topic").agg(first_interval), ["topic"]
    ).select(
        "topic",
        "interval_start",
        elapsed.alias("elapsed_seconds"),
        "messages",
        "bytes",
        *(rate.alias(name) for name, rate in throughput_rates(seconds).items()),
        "total_messages",
        (col("total_bytes") / BYTES_PER_MB).alias("total_mb"),
    )


def peak_rates(
    intervals: DataFrame,
    seconds: int = INTERVAL_SECONDS,
    window_seconds: int = MINUTE,
    top_n: int = 10,
) -> DataFrame:
    """Return each topic's ``top_n`` windows by bytes, sliding one interval at a time.

    Windows are summed from pre-aggregated intervals, so each message is processed once rather than
    once per window.
    """
    sliding_window = window(
        "interval_start", f"{window_seconds} seconds", f"{seconds} seconds"
    )
    rank_window = Window.partitionBy("topic").orderBy(
        desc("bytes"), desc("messages"), "window_start"
    )
    return (
        intervals.groupBy("topic", sliding_window["start"].alias("window_start"))
        .agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
        .withColumn("peak_rank", row_number().over(rank_window))
        .filter(col("peak_rank") <= top_n)
        .select("topic", "peak_rank", "window_start", "messages", "bytes")
        .withColumns(throughput_rates(window_seconds))
    )


def size_quantiles(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate p50, p95 and p99 message sizes per topic and hour.

    The rank error is at most ``1 / accuracy`` of the hour's message count.
    """
    quantiles = {"p50_size": 0.5, "p95_size": 0.95, "p99_size": 0.99}
    sizes = percentile_approx(message_size(), list(quantiles.values()), accuracy)
    return messages.groupBy(
        "topic", period_start("record_ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        F.max(message_size()).alias("max_size"),
        *(sizes[i].cast("double").alias(name) for i, name in enumerate(quantiles)),
    )


def key_activity(messages: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Return the first and last timestamps per topic, message key and period of ``seconds``."""
    return (
        messages.filter(col("msg_key").isNotNull())
        .groupBy(
            "topic", "msg_key", period_start("record_ts", seconds).alias("period_start")
        )
        .agg(F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))
    )


def find_idle_gaps(activity: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than ``seconds`` between consecutive messages with the same key.

    ``activity`` must use periods of that same length. Such a gap cannot fit within one period, so
    it runs from one period's last message to the first message of the next non-empty period.
    """
    partition_keys = ["topic", "msg_key"]
    day = period_number("period_start", DAY)
    return (
        with_preceding_max(
            activity, partition_keys, ["period_start"], "last_seen", col("last_ts"), day
        )
        .select(
            *partition_keys,
            "last_seen",
            col("first_ts").alias("resumed_at"),
            seconds_between("last_seen", "first_ts").alias("idle_seconds"),
        )
        .filter(col("idle_seconds") > seconds)
    )
