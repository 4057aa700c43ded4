"""Throughput metering for unbounded topics, dropping rows that arrive after their interval closes.

Spark's watermark is global to the stream, advances only between batches, and follows any message,
even one with an invalid timestamp. This module tracks a watermark per partition and advances it on
each arrival. A fast partition therefore cannot cause a slow one to drop rows, and the result is
independent of batch boundaries, provided that batches are processed in arrival order.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    least,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.numbers import sum_or_zero
from tickloom.functions.times import MINUTE, US_PER_SECOND, period_start
from tickloom.operators import metering
from tickloom.operators.joins import join_lookup
from tickloom.schemas import (
    BOOLEAN,
    INT,
    LONG,
    PARTITION_KEY,
    STRING,
    TIMESTAMP,
    schema,
)
from tickloom.sources.folders import set_aside
from tickloom.streaming.app import StreamApp
from tickloom.streaming.change_log import ChangeLog, Snapshot
from tickloom.workspace import cached

_INTERVAL_KEY = [*PARTITION_KEY, "interval_start"]
_COUNT_COLUMNS = ("messages", "bytes", "too_late")
_RATES_SCHEMA = schema(
    topic=STRING,
    partition_no=INT,
    interval_start=TIMESTAMP,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
)
_OPEN_INTERVALS_SCHEMA = schema(*_RATES_SCHEMA, closed=BOOLEAN)
# Arrival times are epoch microseconds. An interval is final once a row arrives after its close
# time; until then, more rows with an arrival time equal to the close time can still be counted.
_WATERMARKS_SCHEMA = schema(
    topic=STRING,
    partition_no=INT,
    last_arrival=LONG,
    closed_through=TIMESTAMP,
    final_through=TIMESTAMP,
    claimed_through=TIMESTAMP,
    claim_offset=LONG,
)
_MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class LatenessPolicy:
    """Policy for closing intervals and handling late or future-dated rows.

    An interval lasts ``seconds`` and closes once its partition's maximum send time is ``limit``
    seconds past its end. A send time more than ``max_lead`` seconds ahead of the arrival time is
    invalid: the row is counted in its interval but does not advance the watermark.
    """

    seconds: int = metering.INTERVAL_SECONDS
    limit: int = MINUTE
    max_lead: int = 5


def meter_with_lateness_limit(
    app: StreamApp, deliveries: DataFrame, lateness: LatenessPolicy = LatenessPolicy()
) -> DataFrame:
    """Maintain the ``rates`` table: accepted and ``too_late`` counts per partition and interval.

    A row is too late if earlier arrivals have already closed its interval. A closed interval's
    message and byte counts are written once; after that, only its late-row count is incremented.
    State consists of one watermark per partition and one row per open interval.

    Rows without ``arrived_at`` use the batch timestamp, which cannot reliably expose invalid send
    times in a backlog. These rows advance the watermark only as far as both of the partition's two
    most recently used intervals allow, so a single message cannot advance it.
    """

    def process_batch(batch: DataFrame, previous: Snapshot):
        watermarks = previous.carried("clocks")
        open_intervals = previous.carried("open")
        with cached(batch) as rows, set_aside(
            _compute_interval_closures(rows, watermarks, open_intervals)
        ) as closures:
            pending = rows.unionByName(
                open_intervals.drop("too_late"), allowMissingColumns=True
            )
            with cached(_aggregate_interval_counts(pending, closures)) as intervals:
                yield {
                    "changes": intervals.filter("final"),
                    "open": intervals.filter(~col("final")),
                    "clocks": _compute_watermarks(closures),
                }

    change_log = ChangeLog(
        deliveries.sparkSession,
        app.path("rates"),
        _RATES_SCHEMA,
        _INTERVAL_KEY,
        dict.fromkeys(_COUNT_COLUMNS, "sum"),
        carried={"open": _OPEN_INTERVALS_SCHEMA, "clocks": _WATERMARKS_SCHEMA},
        settings=asdict(lateness),
    )
    return bounded_rates(
        app.keep_carrying(
            change_log, _assign_intervals(deliveries, lateness), process_batch
        )
    )


def bounded_rates(stored: Snapshot) -> DataFrame:
    """Read the output of :func:`meter_with_lateness_limit`, including open intervals."""
    rates = metering.throughput_rates(stored.settings["seconds"])
    intervals = (
        stored.rows()
        .withColumn("closed", lit(True))
        .unionByName(stored.carried("open"))
    )
    return intervals.withColumns(rates).select(
        *_INTERVAL_KEY, "messages", "bytes", *rates, "too_late", "closed"
    )


def _assign_intervals(deliveries: DataFrame, lateness: LatenessPolicy) -> DataFrame:
    """Derive each row's interval, arrival time and the latest interval it closes (``through``)."""

    def send_time_minus(seconds: int) -> Column:
        return timestamp_micros(unix_micros("record_ts") - seconds * US_PER_SECOND)

    recorded_arrival = metering.arrival_time(deliveries)
    arrival = coalesce(recorded_arrival, current_timestamp())
    closes_through = period_start(
        send_time_minus(lateness.limit + lateness.seconds), lateness.seconds
    )
    return deliveries.select(
        *PARTITION_KEY,
        period_start("record_ts", lateness.seconds).alias("interval_start"),
        lit(1).alias("messages"),
        metering.message_size().alias("bytes"),
        unix_micros(arrival).alias("arrival"),
        when(send_time_minus(lateness.max_lead) <= arrival, closes_through).alias(
            "through"
        ),
        when(recorded_arrival.isNull(), col("msg_offset")).alias("claim_offset"),
    )


def _compute_interval_closures(
    rows: DataFrame, watermarks: DataFrame, open_intervals: DataFrame
) -> DataFrame:
    """Compute each active interval's ``closed_at`` time, if any, and its ``claim`` recency rank.

    ``closed_at`` is the earliest arrival of any row that closes this interval or a later one. Rows
    are aggregated by interval before sorting, so each partition's window scales with the time range
    rather than the row count.
    """
    interval_start = col("interval_start")
    arrival = col("arrival")
    claim_offset = col("claim_offset")

    def build_marker(
        interval_col: str, closed_at=None, arrived_at=None, offset=None
    ) -> Column:
        fields = {"closed_at": closed_at, "arrival": arrived_at, "claim_offset": offset}
        long_columns = (
            lit(value).cast("long").alias(name) for name, value in fields.items()
        )
        return struct(col(interval_col).alias("interval_start"), *long_columns)

    def explode_markers(df: DataFrame, *markers: Column) -> DataFrame:
        return df.select(*PARTITION_KEY, inline(array(*markers)))

    last_arrival = col("last_arrival")
    row_markers = explode_markers(
        rows,
        build_marker("interval_start", arrived_at=arrival),
        build_marker(
            "through", when(claim_offset.isNull(), arrival), offset=claim_offset
        ),
    )
    watermark_markers = explode_markers(
        watermarks,
        build_marker("final_through", _MIN_TIMESTAMP),
        build_marker("closed_through", last_arrival, last_arrival),
        build_marker("claimed_through", offset=claim_offset),
    )
    window = Window.partitionBy(*PARTITION_KEY)
    recency_rank = when(
        claim_offset.isNotNull(),
        row_number().over(window.orderBy(claim_offset.desc(), interval_start)),
    )
    recent_start = when(col("claim") <= 2, interval_start)
    is_confirmed = (count(recent_start).over(window) == 2) & (
        interval_start == F.min(recent_start).over(window)
    )
    close_time = least("closed_at", when(is_confirmed, last_arrival))
    return (
        row_markers.union(watermark_markers)
        .union(explode_markers(open_intervals, build_marker("interval_start")))
        .filter(interval_start.isNotNull())
        .groupBy(*_INTERVAL_KEY)
        .agg(
            F.min("closed_at").alias("closed_at"),
            *(F.max(name).alias(name) for name in ("arrival", "claim_offset")),
        )
        .withColumns(
            {"last_arrival": F.max(arrival).over(window), "claim": recency_rank}
        )
        .withColumn("closed_at", close_time)
        .withColumn(
            "closed_at", F.min("closed_at").over(window.orderBy(interval_start.desc()))
        )
        .withColumn("final", (col("closed_at") < last_arrival).eqNullSafe(True))
    )


def _aggregate_interval_counts(rows: DataFrame, closures: DataFrame) -> DataFrame:
    """Aggregate counts for each non-empty interval, with its ``closed`` and ``final`` flags."""
    is_late = (col("arrival") > col("closed_at")).eqNullSafe(True)
    return (
        join_lookup(
            rows, closures.select(*_INTERVAL_KEY, "closed_at", "final"), _INTERVAL_KEY
        )
        .groupBy(*_INTERVAL_KEY, col("closed_at").isNotNull().alias("closed"), "final")
        .agg(
            *(
                sum_or_zero(when(~is_late, col(name))).alias(name)
                for name in metering.TOTAL_COLUMNS
            ),
            count_if(is_late).alias("too_late"),
        )
    )


def _compute_watermarks(closures: DataFrame) -> DataFrame:
    def latest_interval_where(condition: Column) -> Column:
        return F.max(when(condition, col("interval_start")))

    return closures.groupBy(*PARTITION_KEY).agg(
        F.max("last_arrival").alias("last_arrival"),
        latest_interval_where(col("closed_at").isNotNull()).alias("closed_through"),
        latest_interval_where(col("final")).alias("final_through"),
        latest_interval_where(col("claim") == 1).alias("claimed_through"),
        F.max("claim_offset").alias("claim_offset"),
    )
