"""Streaming jobs that measure raw topic throughput. ``messages`` is a streaming DataFrame."""

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickloom.operators import feed, metering
from tickloom.operators.metering import INTERVAL_SECONDS, TOTAL_COLUMNS
from tickloom.plans.runs import Stopwatch
from tickloom.schemas import LONG, STRING, TIMESTAMP, schema
from tickloom.streaming.app import StreamApp
from tickloom.streaming.change_log import ChangeLog, Snapshot
from tickloom.workspace import cached, unique_name

_INTERVAL_KEY = ["topic", "interval_start"]
_METRIC_COLUMNS = [*TOTAL_COLUMNS, *TOTAL_COLUMNS.values()]
_INTERVAL_METRICS_SCHEMA = schema(
    topic=STRING, interval_start=TIMESTAMP, **dict.fromkeys(_METRIC_COLUMNS, LONG)
)
_TOPIC_STATE_SCHEMA = schema(
    topic=STRING,
    interval_start=TIMESTAMP,
    messages=LONG,
    bytes=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
)


def meter_intervals(
    app: StreamApp, messages: DataFrame, seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Maintain the ``intervals`` table: counters and rates per topic and interval.

    Late messages are never dropped, so state holds a row for every interval seen. For unbounded
    topics, use ``bounded_meter.meter_with_lateness_limit``.
    """
    intervals = metering.stream_interval_rates(messages, seconds)
    return app.keep_upserted("intervals", intervals, _INTERVAL_KEY)


def meter_throughput(
    app: StreamApp, messages: DataFrame, seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Maintain the ``throughput`` table: rates and running totals per topic and interval.

    Idle intervals are included. Each batch writes its rows on completion and retains only one state
    row per topic. A late message is counted in its own interval and corrects the running totals of
    later intervals without reading them. A per-topic ``summary`` is saved when the job stops.
    """

    def process_batch(batch: DataFrame, previous: Snapshot):
        previous_state = previous.carried("topics")
        with cached(
            metering.stream_interval_rates(batch, seconds).select(
                *_TOPIC_STATE_SCHEMA.names
            )
        ) as batch_counts:
            topic_state = (
                batch_counts.union(previous_state)
                .groupBy("topic")
                .agg(
                    *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
                    *(
                        F.max(name).alias(name)
                        for name in ("interval_start", "last_ts")
                    ),
                    F.min("first_ts").alias("first_ts"),
                )
            )
            previous_totals = previous_state.withColumnsRenamed(TOTAL_COLUMNS)
            yield {
                "changes": metering.running_interval_totals(
                    batch_counts, TOTAL_COLUMNS, seconds, previous_totals
                ),
                "topics": topic_state,
            }

    change_log = ChangeLog(
        messages.sparkSession,
        app.path("throughput"),
        _INTERVAL_METRICS_SCHEMA,
        _INTERVAL_KEY,
        dict.fromkeys(_METRIC_COLUMNS, "sum"),
        carried={"topics": _TOPIC_STATE_SCHEMA},
        settings={"seconds": seconds},
    )
    snapshot = app.keep_carrying(
        change_log, messages.select("topic", "record_ts", "msg_value"), process_batch
    )
    app.save("summary", metering.stream_summary(snapshot.carried("topics"), ["topic"]))
    return throughput(snapshot)


def throughput(stored: Snapshot) -> DataFrame:
    """Read the output of :func:`meter_throughput`."""
    seconds = stored.settings["seconds"]
    return metering.with_throughput(stored.rows(), stored.carried("topics"), seconds)


def meter_totals(app: StreamApp, messages: DataFrame) -> DataFrame:
    """Maintain stream-wide ``totals`` and return the elapsed time, rates and mean message size."""
    return metering.stream_summary(
        app.keep_snapshot("totals", metering.stream_totals(messages))
    )


def meter_run(app: StreamApp, messages: DataFrame, run_name: str) -> DataFrame:
    """Consume the application's unprocessed messages and record their counts under ``run_name``.

    Saves and returns ``totals``, with one row per run and partition: the counts for that run and
    the application's cumulative ``total_messages`` at the end of it.
    """
    partition_key = ["topic", "partition_no"]

    def aggregate_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return (
            batch.groupBy(*partition_key)
            .agg(
                *metering.counter_aggregates(), F.max("msg_offset").alias("last_offset")
            )
            .withColumns(
                {"run_name": lit(run_name), "batch": lit(batch_id).cast("long")}
            )
        )

    batches_table = app.table("batches", aggregate_batch(messages, 0), "batch")
    app.run(
        messages,
        lambda batch, batch_id: batches_table.put(aggregate_batch(batch, batch_id)),
    )

    cumulative_window = Window.partitionBy(*partition_key).orderBy("last_batch")
    totals = (
        batches_table.read()
        .groupBy("run_name", *partition_key)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.max("last_offset").alias("last_offset"),
            F.max("batch").alias("last_batch"),
        )
        .withColumn("total_messages", F.sum("messages").over(cumulative_window))
        .drop("last_batch")
    )
    app.save("totals", totals)
    return app.load("totals", totals)


def meter_json(
    app: StreamApp,
    messages: DataFrame,
    parse: bool = True,
    field: str = feed.TIME_FIELD,
) -> DataFrame:
    """Meter each topic while parsing every payload, then save and return the ``summary``.

    The summary includes the number of successfully parsed payloads and the ``field`` value of the
    most recently sent one (0 if none). Its rates are based on send time; the ``consumption`` table
    holds wall-clock rates, which ``parse`` affects. Each run uses a new application ID, so it
    replays the stream from the earliest offset.
    """
    app = dataclasses.replace(app, app_id=unique_name(app.app_id))
    unparsed = messages.withColumn(field, lit(None).cast("long"))
    parsed = feed.with_json_long_field(messages, field) if parse else unparsed
    stopwatch = Stopwatch()
    totals = app.keep_snapshot(
        "totals",
        parsed.groupBy("topic").agg(
            *metering.counter_aggregates(),
            count(field).alias("parsed"),
            feed.last_parsed(field).alias("last"),
        ),
    )
    app.save(
        "consumption",
        metering.stream_summary(totals, elapsed_seconds=stopwatch.seconds),
    )
    last_value = coalesce(col("last")[field], lit(0)).alias(f"last_{field}")
    parse_stats = totals.select("topic", "parsed", last_value)
    summary = metering.stream_summary(totals, ["topic"]).join(parse_stats, "topic")
    app.save("summary", summary)
    return app.load("summary", summary)
