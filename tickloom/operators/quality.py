"""Data quality checks and cleanup for the trades table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_subtract,
    when,
)

from tickloom.functions.keys import key_hash
from tickloom.functions.numbers import sum_or_zero
from tickloom.functions.times import noon
from tickloom.functions.trades import BUY, SELL, has_key, trade_date
from tickloom.operators.running import with_preceding_max
from tickloom.schemas import TRADE_KEY, TRADES_SCHEMA

# When a trade has several versions, the one that sorts last by these columns is current.
_VERSION_ORDER = (
    "local_ts_ns",
    "exchange_ts_ns",
    "price",
    "quantity",
    "side",
    "etl_time",
)
# Each task sorts at most 2**12 words of a group's id bitmap.
_WORD_BLOCK_BITS = 12


def checks() -> dict[str, Column]:
    """Return a mapping from check name to failure condition. Conditions are never null."""
    exchange_ts = col("exchange_ts_ns")
    local_ts = col("local_ts_ns")
    pass_conditions = {
        "missing_key": has_key() & (col("symbol") != "") & (col("exchange") != ""),
        "missing_time": exchange_ts.isNotNull() & local_ts.isNotNull(),
        "bad_price": col("price") > 0,
        "bad_quantity": col("quantity") > 0,
        "bad_side": col("side").isin(BUY, SELL),
        "wrong_day": trade_date() == col("event_date"),
        "clock_skew": exchange_ts.isNull()
        | local_ts.isNull()
        | (local_ts >= exchange_ts),
    }
    return {
        name: ~coalesce(condition, lit(False))
        for name, condition in pass_conditions.items()
    }


def _fails_any_check() -> Column:
    return reduce(lambda a, b: a | b, checks().values())


def find_invalid_trades(trades: DataFrame) -> DataFrame:
    """Return trades that fail any check, with the names of those checks in ``failed_checks``."""
    failed_checks = array(*(when(fails, name) for name, fails in checks().items()))
    return trades.filter(_fails_any_check()).withColumn(
        "failed_checks", array_compact(failed_checks)
    )


def quality_by_day(trades: DataFrame) -> DataFrame:
    """Count total rows, failures of each check, valid rows and exact duplicates per day."""
    row_count = col("count")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, row_count))

    return (
        trades.groupBy(*TRADES_SCHEMA.names)
        .count()
        .groupBy("event_date")
        .agg(
            F.sum(row_count).alias("cnt"),
            *(count_where(fails).alias(name) for name, fails in checks().items()),
            count_where(~_fails_any_check()).alias("clean_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
        )
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the latest captured version of each trade, dropping duplicates from repeated loads.

    Rows with an incomplete key cannot be matched to a trade, so each distinct one is kept.
    """
    version = struct(*_VERSION_ORDER)
    return (
        trades.groupBy(key_hash(*TRADE_KEY), *TRADE_KEY, when(~has_key(), version))
        .agg(F.max(version).alias("latest"))
        .select(*TRADE_KEY, "latest.*")
        .select(*TRADES_SCHEMA.names)
    )


def find_trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find ranges of missing ids between the minimum and maximum per day, exchange and symbol.

    Ids are nearly consecutive, so they are packed into 64-bit bitmap words on the map side. A gap
    ends just before a set bit whose next lower bit is clear, and only those ids are unpacked.
    """
    group_key = ["event_date", "exchange", "symbol"]
    bits = col("bits")
    base_id = shiftleft("word", 6)
    start_bit = col("start")
    bitmaps = (
        trades.filter(has_key())
        .groupBy(*group_key, shiftright("id", 6).alias("word"))
        .agg(bit_or(_shift_left(1, col("id").bitwiseAND(63))).alias("bits"))
    )
    block = shiftright("word", _WORD_BLOCK_BITS)
    ordered = with_preceding_max(
        bitmaps,
        group_key,
        ["word"],
        "earlier_id",
        base_id + _highest_set_bit(bits),
        block,
    )

    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    lower_bits = bits.bitwiseAND(bitwise_not(_shift_left(-1, start_bit)))
    previous_id = when(
        lower_bits != 0, base_id + _highest_set_bit(lower_bits)
    ).otherwise(col("earlier_id"))
    return (
        ordered.withColumn(
            "start", explode(sequence(lit(0), _highest_set_bit(run_starts)))
        )
        .filter(getbit(run_starts, start_bit) == 1)
        .select(
            *group_key,
            (previous_id + 1).alias("gap_start"),
            (base_id + start_bit).alias("next_id"),
        )
        .filter(col("gap_start") < col("next_id"))
        .select(
            *group_key,
            "gap_start",
            (col("next_id") - 1).alias("gap_end"),
            try_subtract("next_id", "gap_start").alias("missing_ids"),
        )
    )


def _shift_left(word: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(word).cast("long"), num_bits.cast("int"))


def _highest_set_bit(word: Column) -> Column:
    return length(F.bin(word)) - 1


def realign_event_dates(trades: DataFrame) -> DataFrame:
    """Set each trade's ``event_date`` from its exchange timestamp.

    If the date changes, a non-null ``etl_time`` is reset to noon on the new date.
    """
    should_reset = (trade_date() != col("event_date")) & col("etl_time").isNotNull()
    etl_time = when(should_reset, noon(trade_date())).otherwise(col("etl_time"))
    return trades.withColumns({"event_date": trade_date(), "etl_time": etl_time})


def count_date_realignments(trades: DataFrame) -> DataFrame:
    """Count each date's current rows and those that ``realign_event_dates`` moves in and out."""
    stored_date = col("stamped")
    true_date = col("true_date")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    event_date = col("event_date")
    return (
        trades.groupBy(
            col("event_date").alias("stamped"), trade_date().alias("true_date")
        )
        .count()
        .withColumn(
            "event_date", explode(array_distinct(array(stored_date, true_date)))
        )
        .groupBy("event_date")
        .agg(
            count_where(stored_date == event_date).alias("rows_before"),
            count_where(stored_date != event_date).alias("moved_in"),
            count_where(true_date != event_date).alias("moved_out"),
        )
    )
