"""Streaming jobs that monitor feed and loader health. Late-arriving rows are never dropped."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    try_divide,
    unhex,
    when,
)

from tickloom.functions import json_fields
from tickloom.functions.numbers import BYTES_PER_GB
from tickloom.functions.times import HOUR, MINUTE, delay_ms, period_start, to_epoch_ns
from tickloom.operators import feed, load_log, metering, offset_ranges
from tickloom.operators.joins import join_lookup, estimate_size_bytes
from tickloom.schemas import MESSAGE_KEY
from tickloom.sources.folders import set_aside
from tickloom.streaming.app import StreamApp
from tickloom.streaming.change_log import ChangeLog, Snapshot, deduplicate_stream
from tickloom.workspace import cached

SLOW_THRESHOLD_MS = 1_000

# Counts are overestimated by at most 3.5 / 16,384 of the topic total (16,384 = sketch map size).
_MAX_TRACKED_KEYS = 10_000
# Relax the share threshold by this factor so that borderline keys are not missed.
_SHARE_MARGIN = 0.9


def track_last_values(
    app: StreamApp, messages: DataFrame, field: str = feed.TIME_FIELD
) -> DataFrame:
    """Maintain ``last_values``: the latest successfully parsed ``field`` per topic and key.

    Tracks the most recent value, not the maximum. Null keys form their own group.
    """
    key_columns = ["topic", "msg_key"]
    parsed = feed.with_json_long_field(messages, field).filter(col(field).isNotNull())

    def get_last_values(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*key_columns).agg(feed.last_parsed(field).alias("last"))

    projected = parsed.drop("msg_value")
    return last_values(
        app.keep_merged(
            "last_values", projected, get_last_values, key_columns, {"last": "max"}
        )
    )


def last_values(stored: Snapshot) -> DataFrame:
    """Build the result table of :func:`track_last_values` from a snapshot."""
    rows, last = stored.rows(), col("last")
    *position_fields, field = rows.schema["last"].dataType.names
    position_columns = (last[name].alias(name) for name in position_fields)
    return rows.select(
        "topic", "msg_key", last[field].alias(f"last_{field}"), *position_columns
    )


def track_feed_lag(
    app: StreamApp, messages: DataFrame, slow_ms: float = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Maintain ``lag``: the delay from the payload's venue time to send time, per topic and minute.

    Lag is measured only when the venue time is an unquoted positive integer. Redeliveries are
    deduplicated however late they arrive: processed offsets are stored as ranges, so state grows
    only with offset gaps.
    """
    venue_ns = json_fields.get_integer_field(col("doc"), feed.TIME_FIELD)
    lags = feed.with_parsed_payload(messages).select(
        *MESSAGE_KEY,
        period_start("record_ts", MINUTE).alias("minute_start"),
        delay_ms(when(venue_ns > 0, venue_ns), to_epoch_ns("record_ts")).alias(
            "lag_ms"
        ),
    )

    def aggregate_by_minute(df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "minute_start").agg(
            count("*").alias("messages"),
            count("lag_ms").alias("timed"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.sum("lag_ms").alias("sum_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            count_if(col("lag_ms") > slow_ms).alias("slow"),
        )

    def process_batch(batch: DataFrame, previous_snapshot: Snapshot):
        seen_ranges = previous_snapshot.carried("seen")
        with cached(batch.distinct()) as rows, set_aside(
            offset_ranges.unseen(rows, seen_ranges)
        ) as new_rows:
            new_ranges = offset_ranges.with_singleton_ranges(new_rows)
            merged_ranges = offset_ranges.merge_ranges(
                seen_ranges, new_ranges, disjoint=True
            )
            yield {"changes": aggregate_by_minute(new_rows), "seen": merged_ranges}

    sum_rules = dict.fromkeys(("messages", "timed", "sum_lag_ms", "slow"), "sum")
    change_log = ChangeLog(
        messages.sparkSession,
        app.path("lag"),
        aggregate_by_minute(lags).schema,
        ["topic", "minute_start"],
        sum_rules | {"min_lag_ms": "min", "max_lag_ms": "max"},
        carried={"seen": offset_ranges.RANGE_SCHEMA},
        settings={"slow_ms": slow_ms},
    )
    return feed_lag(app.keep_carrying(change_log, lags, process_batch))


def feed_lag(stored: Snapshot) -> DataFrame:
    """Build the result table of :func:`track_feed_lag` from a snapshot."""
    means = stored.rows().withColumn("sum_lag_ms", try_divide("sum_lag_ms", "timed"))
    return means.withColumnRenamed("sum_lag_ms", "avg_lag_ms")


def track_idle_gaps(
    app: StreamApp, messages: DataFrame, seconds: int = MINUTE
) -> DataFrame:
    """Maintain ``activity`` per key and return idle gaps longer than ``seconds``.

    Gaps are derived from the activity table, so a late message automatically splits or closes one.
    """
    snapshot = app.keep_merged(
        "activity",
        messages.select("topic", "msg_key", "record_ts"),
        lambda batch: metering.key_activity(batch, seconds),
        ["topic", "msg_key", "period_start"],
        {"first_ts": "min", "last_ts": "max"},
    )
    return metering.find_idle_gaps(snapshot.rows(), seconds)


def track_size_quantiles(app: StreamApp, messages: DataFrame) -> DataFrame:
    """Maintain ``sizes``: median and tail quantiles of message size per topic and hour."""
    quantiles = metering.size_quantiles(messages)
    return app.keep_upserted("sizes", quantiles, ["topic", "hour_start"])


def track_heavy_hitters(
    app: StreamApp, messages: DataFrame, share: float = 0.01
) -> DataFrame:
    """Return the keys that account for at least ``share`` of their topic's messages.

    Supports shares of 0.1% and above. State is one frequent-items sketch per topic, regardless of
    key cardinality. Messages with a null key count toward the topic total but are never reported.
    """
    share_threshold = share * _SHARE_MARGIN
    # Upper bound on the number of keys that can reach the threshold, plus one for the null key.
    max_candidates = lit(math.ceil(1 / share_threshold) + 1)
    top_keys = call_function(
        "approx_top_k", F.hex("msg_key"), max_candidates, lit(_MAX_TRACKED_KEYS)
    )
    topic_stats = messages.groupBy("topic").agg(
        count("*").alias("topic_messages"), top_keys.alias("frequent")
    )
    return (
        app.keep_snapshot("frequent_keys", topic_stats)
        .select("topic", "topic_messages", inline("frequent"))
        .filter(col("item").isNotNull())
        .filter(col("count") >= share_threshold * col("topic_messages"))
        .select(
            "topic",
            unhex("item").alias("msg_key"),
            col("count").alias("approx_messages"),
            "topic_messages",
        )
    )


def track_loads(app: StreamApp, receipts: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Maintain ``loads``: successes, failures, volume and durations per target table and end hour.

    ``receipts`` is the load log as a stream; duplicate rows are counted once. Attempts with no
    matching run in ``load_runs`` are grouped under a null table name.
    """
    is_success = col("ok")
    finished_attempts = load_log.with_success_flag(receipts).select(
        *load_log.ATTEMPT_KEY,
        period_start(load_log.finished_at(), HOUR).alias("hour_start"),
        "ok",
        "file_bytes",
        "seconds",
    )
    table_lookup = load_runs.select("run_id", "table_name")
    lookup_bytes = estimate_size_bytes(table_lookup)

    def aggregate_by_hour(attempts: DataFrame) -> DataFrame:
        return (
            join_lookup(attempts, table_lookup, ["run_id"], "left", lookup_bytes)
            .groupBy("table_name", "hour_start")
            .agg(
                count_if(is_success).alias("succeeded"),
                count_if(~is_success).alias("failed"),
                F.sum(load_log.loaded_bytes()).alias("loaded_bytes"),
                F.sum("seconds").alias("sum_seconds"),
                F.max("seconds").alias("max_seconds"),
            )
        )

    merge_rules = dict.fromkeys(
        ("succeeded", "failed", "loaded_bytes", "sum_seconds"), "sum"
    )
    merge_rules |= {"max_seconds": "max"}
    key_columns = ["table_name", "hour_start"]
    snapshot = app.keep_merged(
        "loads",
        deduplicate_stream(finished_attempts),
        aggregate_by_hour,
        key_columns,
        merge_rules,
        "update",
    )
    return snapshot.rows().select(
        *key_columns,
        "succeeded",
        "failed",
        (col("loaded_bytes") / BYTES_PER_GB).alias("loaded_gb"),
        (col("sum_seconds") / (col("succeeded") + col("failed"))).alias("avg_seconds"),
        "max_seconds",
    )
