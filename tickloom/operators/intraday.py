"""Intraday analytics over trades with a symbol, an exchange time and a positive price and quantity.

Trades from all exchanges are combined and pre-aggregated by timestamp. Each window partition then
holds either the timestamps in one short time slice of a symbol, or the totals of a bounded range
of slices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from tickloom.functions.keys import key_hash
from tickloom.functions.numbers import floor_div, trunc_div
from tickloom.functions.times import MINUTE, NS_PER_SECOND, delay_ms, period_start_of_ns
from tickloom.functions.trades import (
    BUY,
    SELL,
    is_priced,
    notional,
    side_quantity,
    vwap,
)
from tickloom.operators.percentiles import interpolated_percentiles
from tickloom.operators.running import with_running_sums

_SLICES_PER_WINDOW = 20
_SLICE_BLOCK_BITS = 12
_SUM_COLUMNS = ("cnt", "qty", "notional")


def _filter_priced_with_timestamp(trades: DataFrame) -> DataFrame:
    return trades.filter(is_priced() & col("exchange_ts_ns").isNotNull())


def minute_bars(trades: DataFrame, bar_seconds: int = MINUTE) -> DataFrame:
    """Compute OHLCV bars with trade count and VWAP for each symbol.

    Timestamp ties are broken by id (nulls first), then by price.
    """
    sort_key = struct("exchange_ts_ns", "id", "price")
    group_keys = ["symbol", "bar_start"]
    return (
        _filter_priced_with_timestamp(trades)
        .withColumn("bar_start", period_start_of_ns(col("exchange_ts_ns"), bar_seconds))
        .groupBy(key_hash(*group_keys).alias("hash"), *group_keys)
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            count("*").alias("cnt"),
            F.sum("quantity").alias("qty"),
            vwap().alias("vwap"),
        )
        .drop("hash")
    )


def intraday_running_totals(
    trades: DataFrame, block_seconds: int = MINUTE
) -> DataFrame:
    """Compute cumulative quantities and VWAP at each timestamp of a symbol's business day.

    Totals reset on each ``event_date``. ``block_seconds`` limits the time span that one task sorts
    for a symbol; it does not affect the result.
    """
    partition_keys = ["symbol", "event_date"]
    measures = {
        "cum_qty": col("quantity"),
        "cum_buy_qty": side_quantity(BUY),
        "cum_sell_qty": side_quantity(SELL),
        "cum_notional": notional(),
    }
    timestamp_totals = (
        _filter_priced_with_timestamp(trades)
        .groupBy(*partition_keys, "exchange_ts_ns")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )
    block = trunc_div(col("exchange_ts_ns"), block_seconds * NS_PER_SECOND)
    sums = {name: col(name) for name in measures}
    return with_running_sums(
        timestamp_totals, partition_keys, ["exchange_ts_ns"], sums, block
    ).select(
        *partition_keys,
        "exchange_ts_ns",
        "cum_qty",
        "cum_buy_qty",
        "cum_sell_qty",
        (col("cum_notional") / col("cum_qty")).alias("running_vwap"),
    )


def trailing_vwap(trades: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute the trailing trade count, quantity and VWAP per symbol and trade timestamp.

    A trade exactly ``window_seconds`` old is excluded. Time is split into a fixed number of slices
    per window length, so a window consists of a prefix of the current slice, the preceding full
    slices, and a suffix of the slice one window earlier. The cost is linear in the number of
    trades, whereas a sliding frame would be quadratic during a burst. Nothing is subtracted, so a
    very large trade leaves no rounding error in later windows.
    """
    slice_ns = window_seconds * NS_PER_SECOND // _SLICES_PER_WINDOW
    exchange_ts = col("exchange_ts_ns")
    timestamp_totals = (
        _filter_priced_with_timestamp(trades)
        .withColumns(
            {
                "slice": floor_div(exchange_ts, slice_ns),
                "at": pmod(exchange_ts, slice_ns),
            }
        )
        .groupBy("symbol", "slice", "at")
        .agg(
            count("*").alias("cnt"),
            F.sum("quantity").alias("qty"),
            F.sum(notional()).alias("notional"),
        )
    )

    # Add a copy of each row (flagged "echo") one window later, when it expires from the window.
    with_expirations = timestamp_totals.withColumn(
        "echo", explode(lit([False, True]))
    ).withColumn("slice", col("slice") + col("echo").cast("int") * _SLICES_PER_WINDOW)
    combined = with_expirations.unionByName(_aggregate_full_slices(timestamp_totals))

    slice_window = Window.partitionBy("hash", "slice", "symbol")
    prefix_window = slice_window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = slice_window.orderBy(desc("at"), "echo").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_expiration = col("echo")
    window_sums = {
        name: F.sum(when(~is_expiration, col(name))).over(prefix_window)
        + coalesce(F.sum(when(is_expiration, col(name))).over(suffix_window), lit(0))
        for name in _SUM_COLUMNS
    }
    return (
        combined.withColumn("hash", key_hash("symbol", "slice"))
        .withColumns(window_sums)
        .filter(~is_expiration & (col("at") >= 0))
        .select(
            "symbol",
            (col("slice") * slice_ns + col("at")).alias("exchange_ts_ns"),
            "cnt",
            "qty",
            (col("notional") / col("qty")).alias("vwap"),
        )
    )


def _aggregate_full_slices(timestamp_totals: DataFrame) -> DataFrame:
    """Build an initial row per slice that sums the full slices shared by all its trailing windows.

    Slices are summed in blocks; those at the end of a block are replicated into the next block.
    """
    source_block = shiftright("slice", _SLICE_BLOCK_BITS)
    last_block = shiftright(col("slice") + _SLICES_PER_WINDOW, _SLICE_BLOCK_BITS)
    block_window = Window.partitionBy("block", "symbol").orderBy("slice")
    preceding_window = block_window.rangeBetween(1 - _SLICES_PER_WINDOW, -1)
    return (
        timestamp_totals.groupBy("symbol", "slice")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("block", explode(sequence(source_block, last_block)))
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in _SUM_COLUMNS}
        )
        .filter((col("block") == source_block) & col("cnt").isNotNull())
        .select(
            "symbol",
            "slice",
            lit(-1).alias("at"),
            *_SUM_COLUMNS,
            lit(False).alias("echo"),
        )
    )


def capture_latency_percentiles(trades: DataFrame) -> DataFrame:
    """Compute exact percentiles of exchange-to-capture latency per exchange and day.

    Uses every row that has both timestamps. ``negative`` counts rows captured before their
    exchange time, which indicates clock skew.
    """
    exchange_ts = col("exchange_ts_ns")
    capture_ts = col("local_ts_ns")
    return interpolated_percentiles(
        trades.filter(exchange_ts.isNotNull() & capture_ts.isNotNull()),
        delay_ms(exchange_ts, capture_ts),
        {"min_ms": 0, "p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100},
        by=["exchange", "event_date"],
        measures={"negative": (F.sum, (capture_ts < exchange_ts).cast("long"))},
    )
