"""Consumer monitoring by arrival time: received messages, new messages and offset gaps."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    to_json,
)

from tickloom.functions.numbers import BYTES_PER_MB
from tickloom.functions.times import finish_time, period_start
from tickloom.operators import metering, offset_ranges
from tickloom.schemas import BOOLEAN, LONG, MESSAGE_KEY, STRING, TIMESTAMP, schema
from tickloom.sources.folders import set_aside
from tickloom.streaming.app import StreamApp
from tickloom.streaming.change_log import ChangeLog, Snapshot
from tickloom.workspace import cached

_INTERVAL_KEY = ["topic", "interval_start"]
_RUNNING_TOTAL_COLUMNS = {
    "received": "total_received",
    "bytes": "total_bytes",
    "new_messages": "total_messages",
    "gaps": "open_gaps",
}
_METRIC_COLUMNS = [*_RUNNING_TOTAL_COLUMNS, *_RUNNING_TOTAL_COLUMNS.values()]
_INTERVAL_METRICS_SCHEMA = schema(
    topic=STRING, interval_start=TIMESTAMP, **dict.fromkeys(_METRIC_COLUMNS, LONG)
)
_LATEST_INTERVALS_SCHEMA = schema(*_INTERVAL_METRICS_SCHEMA, final=BOOLEAN)

logger = logging.getLogger(__name__)


def monitor_consumer(
    app: StreamApp, deliveries: DataFrame, seconds: int = metering.INTERVAL_SECONDS
) -> DataFrame:
    """Maintain the ``consumer`` table: counts and running totals per topic and arrival interval.

    Each row reports the messages ``received``, their bytes, the ``new_messages`` among them and the
    ``open_gaps`` in the topic's offsets. Idle intervals are included. A row is written once, when a
    message arrives in a later interval, and is never updated. Messages without ``arrived_at`` use
    the batch timestamp, and out-of-order messages count toward the currently open interval.

    Each topic's latest interval and the offset ranges seen so far persist across batches and
    restarts. A per-topic ``summary`` is saved when the job stops.
    """
    interval_start = col("interval_start")
    arrival = coalesce(metering.arrival_time(deliveries), current_timestamp())
    with_intervals = deliveries.select(
        *MESSAGE_KEY,
        period_start(arrival, seconds).alias("interval_start"),
        metering.message_size().alias("bytes"),
    )

    def process_batch(batch: DataFrame, previous: Snapshot):
        latest_intervals = previous.carried("ends")
        seen_ranges = previous.carried("seen")
        clamped_start = greatest(
            interval_start, latest_intervals.agg(F.max(interval_start)).scalar()
        )
        with cached(batch.withColumn("interval_start", clamped_start)) as rows:
            first_arrivals = rows.groupBy(*MESSAGE_KEY).agg(
                F.min(interval_start).alias("interval_start")
            )
            with (
                set_aside(
                    offset_ranges.unseen(first_arrivals, seen_ranges)
                ) as new_messages,
                set_aside(
                    _aggregate_interval_counts(rows, new_messages, seen_ranges)
                ) as counts,
                set_aside(
                    _build_interval_metrics(counts, latest_intervals, seconds)
                ) as metrics,
            ):
                latest_row = F.max(struct(*_LATEST_INTERVALS_SCHEMA.names[1:])).alias(
                    "last"
                )
                new_ranges = offset_ranges.with_singleton_ranges(new_messages)
                yield {
                    "changes": metrics.filter(col("final") & ~col("stored")),
                    "ends": metrics.groupBy("topic")
                    .agg(latest_row)
                    .select("topic", "last.*"),
                    "seen": offset_ranges.merge_ranges(
                        seen_ranges, new_ranges, disjoint=True
                    ),
                }
        if logger.isEnabledFor(logging.INFO):
            for row in (
                change_log.snapshot()
                .carried("ends")
                .select(to_json(struct("*")))
                .collect()
            ):
                logger.info("%s", *row)

    change_log = ChangeLog(
        deliveries.sparkSession,
        app.path("consumer"),
        _INTERVAL_METRICS_SCHEMA,
        _INTERVAL_KEY,
        carried={"ends": _LATEST_INTERVALS_SCHEMA, "seen": offset_ranges.RANGE_SCHEMA},
        settings={"seconds": seconds},
    )
    metrics = consumer_lines(
        app.keep_carrying(change_log, with_intervals, process_batch)
    )
    interval_end = finish_time(interval_start, lit(seconds))
    summary_input = metrics.withColumns(
        {
            "messages": metrics.received,
            "first_ts": interval_start,
            "last_ts": interval_end,
        }
    )
    app.save("summary", metering.stream_summary(summary_input, ["topic"]))
    return metrics


def consumer_lines(stored: Snapshot) -> DataFrame:
    """Read the output of :func:`monitor_consumer`, including the currently open interval."""
    open_intervals = stored.carried("ends").filter(~col("final")).drop("final")
    return (
        stored.rows()
        .unionByName(open_intervals)
        .select(
            *_INTERVAL_KEY,
            "received",
            "bytes",
            "new_messages",
            "total_received",
            (col("total_bytes") / BYTES_PER_MB).alias("total_mb"),
            "total_messages",
            "open_gaps",
        )
    )


def _aggregate_interval_counts(
    rows: DataFrame, new_messages: DataFrame, seen_ranges: DataFrame
) -> DataFrame:
    delta_dfs = (
        rows.select(*_INTERVAL_KEY, "bytes", lit(1).alias("received")),
        new_messages.select(*_INTERVAL_KEY, lit(1).alias("new_messages")),
        offset_ranges.compute_gap_deltas(new_messages, seen_ranges, "interval_start"),
    )
    deltas = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), delta_dfs)
    return deltas.groupBy(*_INTERVAL_KEY).agg(
        *(F.sum(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS)
    )


def _build_interval_metrics(
    counts: DataFrame, latest_intervals: DataFrame, seconds: int
) -> DataFrame:
    """Build metrics from each topic's last known interval on, with ``final``/``stored`` flags."""
    interval_start = col("interval_start")
    current_start = (
        counts.select(interval_start)
        .union(latest_intervals.select(interval_start))
        .agg(F.max(interval_start))
        .scalar()
    )
    is_stored = bool_or("final").eqNullSafe(True).alias("stored")
    return (
        metering.running_interval_totals(
            counts, _RUNNING_TOTAL_COLUMNS, seconds, latest_intervals
        )
        .unionByName(latest_intervals, allowMissingColumns=True)
        .groupBy(*_INTERVAL_KEY)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS), is_stored)
        .withColumn("final", interval_start < current_start)
    )
