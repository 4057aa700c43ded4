"""Checking a captured feed against itself and against the trades table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, shiftright

from tickloom.functions.times import seconds_between
from tickloom.functions.trades import has_key
from tickloom.operators.feed import (
    TRADE_VALUE_COLUMNS,
    feed_trades,
    deduplicate_feed_trades,
)
from tickloom.operators.running import with_preceding_max
from tickloom.schemas import MESSAGE_KEY, TRADE_KEY
from tickloom.workspace import checkpoint_dataframe

# No task orders more than 2**14 offsets of one partition.
_OFFSET_BLOCK_BITS = 14


def feed_table_reconciliation(messages: DataFrame, trades: DataFrame) -> DataFrame:
    """Per exchange and symbol, the trades that agree, differ, or are on one side only.

    Only table rows within the venue times that the feed covers take part. A trade agrees if any of
    its table rows has the price, quantity and side that the feed sent last. The sides are stacked
    and aggregated instead of joined, so copies of a trade collapse before the shuffle.
    """
    feed = checkpoint_dataframe(deduplicate_feed_trades(feed_trades(messages)))
    first, last = feed.agg(F.min("exchange_ts_ns"), F.max("exchange_ts_ns")).first()
    covered = trades.filter(has_key() & col("exchange_ts_ns").between(first, last))

    def side(rows: DataFrame, is_feed: bool) -> DataFrame:
        flags = lit(is_feed).alias("in_feed"), lit(not is_feed).alias("in_table")
        return rows.select(*TRADE_KEY, *TRADE_VALUE_COLUMNS, *flags)

    in_feed = col("in_feed")
    in_table = col("in_table")
    agrees = col("agrees")
    seen = F.max(in_feed).alias("in_feed"), F.max(in_table).alias("in_table")
    return (
        side(feed, True)
        .unionByName(side(covered, False))
        .groupBy(*TRADE_KEY, *TRADE_VALUE_COLUMNS)
        .agg(*seen)
        .groupBy(*TRADE_KEY)
        .agg(F.max(in_feed & in_table).alias("agrees"), *seen)
        .groupBy("exchange", "symbol")
        .agg(
            count_if(agrees).alias("agreeing"),
            count_if(in_feed & in_table & ~agrees).alias("differing"),
            count_if(~in_table).alias("feed_only"),
            count_if(~in_feed).alias("table_only"),
        )
    )


def message_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: redeliveries, missing offsets and messages out of time order.

    A message is late by as much as some message with a lower offset was sent after it.
    """
    partition = ["topic", "partition_no"]
    offset = col("msg_offset")
    sent = messages.groupBy(*MESSAGE_KEY, "record_ts").agg(
        count("*").alias("deliveries")
    )
    block = shiftright(offset, _OFFSET_BLOCK_BITS)
    lateness = seconds_between("record_ts", "newest_before")
    spanned = col("last_offset") - col("first_offset") + 1
    return (
        with_preceding_max(
            sent, partition, [offset], "newest_before", col("record_ts"), block
        )
        .groupBy(*partition)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count_if(lateness > 0).alias("late_messages"),
            greatest(F.max(lateness), lit(0.0)).alias("max_late_seconds"),
        )
        .select(
            *partition,
            "deliveries",
            "messages",
            (col("deliveries") - col("messages")).alias("redelivered"),
            "first_offset",
            "last_offset",
            (spanned - col("messages")).alias("missing_offsets"),
            "late_messages",
            "max_late_seconds",
        )
    )
