"""Quote extraction and as-of joins of trades to their prevailing quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from tickloom.functions import json_fields
from tickloom.functions.trades import BUY, SELL
from tickloom.operators.feed import TIME_FIELD, with_parsed_payload
from tickloom.operators.running import with_preceding_max
from tickloom.schemas import MESSAGE_KEY

BASIS_POINTS = 10_000
_MARKET_KEY = ["exchange", "symbol"]
_TRADE_COLUMNS = [
    "event_date",
    *_MARKET_KEY,
    "id",
    "exchange_ts_ns",
    "side",
    "price",
    "quantity",
]


def extract_feed_quotes(messages: DataFrame) -> DataFrame:
    """Extract valid quotes from the feed, keeping the last one sent per market and timestamp."""
    doc = when(json_fields.field_equals(col("doc"), "type", "quote"), col("doc"))
    fields = {name: json_fields.get_string_field(doc, name) for name in _MARKET_KEY} | {
        "quote_ts_ns": json_fields.get_integer_field(doc, TIME_FIELD),
        "bid": json_fields.get_number_field(doc, "bid"),
        "ask": json_fields.get_number_field(doc, "ask"),
    }
    return (
        with_parsed_payload(messages)
        .withColumns(fields)
        .dropna(subset=list(fields))
        .filter((col("bid") > 0) & (col("bid") <= col("ask")))
        .groupBy(*_MARKET_KEY, "quote_ts_ns")
        .agg(F.max(struct("record_ts", *MESSAGE_KEY, "bid", "ask")).alias("last"))
        .select(*_MARKET_KEY, "quote_ts_ns", "last.bid", "last.ask")
    )


def asof_join_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each trade to its market's latest quote at or before its exchange timestamp.

    ``cost_bps`` is what a buyer paid above the mid price, or a seller received below it. The as-of
    join is implemented as a union: trades and quotes are sorted together, range-partitioned evenly,
    and the latest quote is forward-filled, so a skewed symbol is spread across many tasks.
    """
    quote_rows = quotes.select(
        *_MARKET_KEY,
        col("quote_ts_ns").alias("exchange_ts_ns"),
        struct("quote_ts_ns", "bid", "ask").alias("own_quote"),
        lit(-1).alias("turn"),
    )
    # The tiebreaker sorts trades after a quote with the same timestamp, and lets a burst of
    # trades at one timestamp be split across partitions.
    trade_rows = trades.select(*_TRADE_COLUMNS, spark_partition_id().alias("turn"))
    events = trade_rows.unionByName(quote_rows, allowMissingColumns=True)
    mid_price = (col("bid") + col("ask")) / 2
    direction = when(col("side") == BUY, 1).when(col("side") == SELL, -1)
    return (
        with_preceding_max(
            events, _MARKET_KEY, ["exchange_ts_ns", "turn"], "quote", col("own_quote")
        )
        .filter(col("turn") >= 0)
        .select(*_TRADE_COLUMNS, "quote.*")
        .withColumn(
            "cost_bps",
            direction * BASIS_POINTS * (col("price") - mid_price) / mid_price,
        )
    )
