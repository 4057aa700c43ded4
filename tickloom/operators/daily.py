"""Additional daily reports over the trades table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
)

from tickloom.functions.numbers import ratio_if_positive
from tickloom.functions.trades import is_priced
from tickloom.operators.reports import (
    daily_totals,
    previous_day_value,
    trailing_row_window,
    volume_rank,
)


def daily_symbol_report(trades: DataFrame) -> DataFrame:
    """Return volume, prices, volume change, buy share, rank and moving average per symbol and day.

    ``qty_ratio`` is the quantity relative to the previous calendar day. Trades with a null symbol
    are excluded.
    """
    qty = col("qty")
    return daily_totals(trades.filter(col("symbol").isNotNull())).select(
        "symbol",
        "event_date",
        "cnt",
        "qty",
        "avg_price",
        ratio_if_positive(col("notional"), qty).alias("vwap"),
        ratio_if_positive(coalesce("buy_qty", lit(0.0)), qty).alias("buy_share"),
        ratio_if_positive(qty, previous_day_value("qty")).alias("qty_ratio"),
        volume_rank().alias("volume_rank"),
        avg("avg_price").over(trailing_row_window()).alias("ma14"),
    )


def top_symbols_by_day(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` symbols by notional value, with their share of the daily total.

    The rank filter is applied before the shuffle and the daily total is aggregated separately, so
    no single task sorts all the symbols for a day.
    """
    symbol_totals = daily_totals(trades.filter(is_priced())).select(
        "event_date", "symbol", "notional"
    )
    day_totals = symbol_totals.groupBy("event_date").agg(
        F.sum("notional").alias("day_notional")
    )
    rank_window = Window.partitionBy("event_date").orderBy(desc("notional"), "symbol")
    cumulative_window = Window.partitionBy("event_date").orderBy("day_rank")
    return (
        symbol_totals.withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= top_n)
        .join(day_totals, "event_date")
        .withColumn("day_share", try_divide("notional", "day_notional"))
        .select(
            "event_date",
            "day_rank",
            "symbol",
            "notional",
            "day_share",
            F.sum("day_share").over(cumulative_window).alias("cumulative_share"),
        )
    )


def missing_trade_days(trades: DataFrame) -> DataFrame:
    """Return the dates with no rows between each symbol's first and last trading day.

    ``table_wide`` flags dates missing from the entire table, which suggests a missed load rather
    than an inactive symbol.
    """
    next_trade_date = lead("last_traded").over(
        Window.partitionBy("symbol").orderBy("last_traded")
    )
    missing_dates = (
        trades.filter(col("symbol").isNotNull())
        .select("symbol", col("event_date").alias("last_traded"))
        .distinct()
        .withColumn("resumed", next_trade_date)
        .filter(datediff("resumed", "last_traded") > 1)
        .withColumn(
            "event_date",
            explode(sequence(date_add("last_traded", 1), date_sub("resumed", 1))),
        )
    )
    # At most one row per calendar date, so this is always small enough to broadcast.
    loaded_dates = trades.select("event_date", lit(True).alias("loaded")).distinct()
    return missing_dates.join(broadcast(loaded_dates), "event_date", "left").select(
        "symbol",
        "event_date",
        "last_traded",
        col("loaded").isNull().alias("table_wide"),
    )
