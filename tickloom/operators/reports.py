"""The twelve standard reports over a trades table.

Each scans the table once and uses map-side aggregation. Windows run over daily aggregates, so a
window partition holds one row per day regardless of how many trades its symbol has.

Symbols are matched exactly, duplicate rows are counted, and sums and means ignore nulls. Every
report is returned in full and in a deterministic order; ``.limit(n)`` turns that sort into a top-n.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    element_at,
    grouping,
    lag,
    lit,
    percentile_approx,
    row_number,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from tickloom.functions.numbers import ratio_if_positive
from tickloom.functions.trades import BUY, SELL, notional, side_quantity, vwap

ANOMALY_FRAME_ROWS = 14

# Relative tolerance below which a difference between means is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-10
# 8,192 hashes per symbol: exact up to that many ids, and a standard error of 1.1% beyond.
_THETA_LOG_SIZE = 13


def daily_totals(trades: DataFrame) -> DataFrame:
    """Aggregate trades by symbol and day. Catalyst prunes the measures a caller does not use."""
    return trades.groupBy("symbol", "event_date").agg(
        count("*").alias("cnt"),
        F.sum("quantity").alias("qty"),
        F.sum(notional()).alias("notional"),
        avg("price").alias("avg_price"),
        F.sum(side_quantity(BUY)).alias("buy_qty"),
        F.sum(side_quantity(SELL)).alias("sell_qty"),
        avg(when(col("side") == BUY, col("price"))).alias("avg_buy_price"),
        avg(when(col("side") == SELL, col("price"))).alias("avg_sell_price"),
    )


def previous_day_value(column: str) -> Column:
    """Return the symbol's ``column`` value on the previous calendar day, or null after a gap."""
    window = Window.partitionBy("symbol").orderBy("event_date")
    is_consecutive = datediff("event_date", lag("event_date").over(window)) == 1
    return when(is_consecutive & col("symbol").isNotNull(), lag(column).over(window))


def volume_rank() -> Column:
    """Rank each symbol's days by descending quantity, breaking ties by earliest date.

    Quantities are rounded to six decimals, so summation order cannot break a tie.
    """
    by_volume = Window.partitionBy("symbol").orderBy(
        F.round("qty", 6).desc(), "event_date"
    )
    return row_number().over(by_volume)


def trailing_row_window(frame_rows: int = ANOMALY_FRAME_ROWS) -> WindowSpec:
    """Return a per-symbol window of ``frame_rows`` days with trades, ending at the current row."""
    return (
        Window.partitionBy("symbol")
        .orderBy("event_date")
        .rowsBetween(1 - frame_rows, 0)
    )


def vwap_by_symbol(trades: DataFrame) -> DataFrame:
    """Compute VWAP and total quantity for each symbol whose total quantity is positive."""
    return (
        trades.groupBy("symbol")
        .agg(vwap().alias("vwap"), F.sum("quantity").alias("qty"))
        .filter(col("qty") > 0)
        .orderBy(desc("qty"), "symbol")
    )


def daily_vwap_deviation(trades: DataFrame) -> DataFrame:
    """Compute the deviation of each day's mean price from its symbol's all-time VWAP.

    Rows are ordered by descending absolute deviation. Trades with a null symbol are excluded.
    """
    symbol_window = Window.partitionBy("symbol")
    vwap_all = try_divide(
        F.sum("notional").over(symbol_window), F.sum("qty").over(symbol_window)
    )
    return (
        daily_totals(trades.filter(col("symbol").isNotNull()))
        .select("symbol", "event_date", "avg_price", vwap_all.alias("vwap_all"))
        .withColumn("dev", col("avg_price") - col("vwap_all"))
        .orderBy(F.abs("dev").desc(), "symbol", "event_date")
    )


def day_over_day(trades: DataFrame) -> DataFrame:
    """Compute each symbol's change in quantity and mean price from the previous calendar day.

    The changes are null after a day without trades, and for trades with a null symbol.
    ``qty_dod_pct`` is a fraction.
    """
    qty_change = col("qty") - col("previous_qty")
    return (
        daily_totals(trades)
        .withColumns(
            {
                "previous_qty": previous_day_value("qty"),
                "previous_price": previous_day_value("avg_price"),
            }
        )
        .select(
            "symbol",
            "event_date",
            "qty",
            "avg_price",
            qty_change.alias("qty_dod_abs"),
            ratio_if_positive(qty_change, col("previous_qty")).alias("qty_dod_pct"),
            (col("avg_price") - col("previous_price")).alias("price_dod_abs"),
        )
        .orderBy("symbol", "event_date")
    )


def side_imbalance(trades: DataFrame) -> DataFrame:
    """Compare buy and sell quantity and mean price per symbol and day, newest first.

    ``total_qty`` is the symbol's quantity over all days and sides. Trades with a null symbol are
    excluded.
    """
    return (
        daily_totals(trades.filter(col("symbol").isNotNull()))
        .select(
            "symbol",
            "event_date",
            "buy_qty",
            "sell_qty",
            ratio_if_positive(col("buy_qty"), col("sell_qty")).alias("qty_ratio"),
            (col("avg_buy_price") - col("avg_sell_price")).alias("avg_price_spread"),
            F.sum("qty").over(Window.partitionBy("symbol")).alias("total_qty"),
        )
        .orderBy(desc("event_date"), desc("qty_ratio"), "symbol")
    )


def top_days_by_volume(trades: DataFrame, days: int = 5) -> DataFrame:
    """Return each symbol's top ``days`` days by quantity."""
    return (
        daily_totals(trades)
        .withColumn("rank", volume_rank())
        .filter(col("rank") <= days)
        .orderBy("symbol", "rank")
        .select("symbol", "event_date", "qty")
    )


def volume_rollup(trades: DataFrame) -> DataFrame:
    """Sum quantity per day and symbol, with daily subtotals and a grand total.

    ``level`` distinguishes a subtotal from the row for trades with a null symbol. The rollup runs
    on daily aggregates rather than raw trades because it triples its input rows.
    """
    level = element_at(
        lit(["symbol_day", "day", "total"]),
        (grouping("event_date") + grouping("symbol") + 1).cast("int"),
    )
    return (
        daily_totals(trades)
        .rollup("event_date", "symbol")
        .agg(level.alias("level"), F.sum("qty").alias("qty"))
        .select("level", "event_date", "symbol", "qty")
        .orderBy(desc("event_date"), desc("qty"), "symbol", "level")
    )


def quantity_tail(
    trades: DataFrame, quantile: float = 0.99, accuracy: int = 10_000
) -> DataFrame:
    """Estimate a trade size quantile per symbol, largest first, with the symbol's total quantity.

    The relative rank error of ``q99`` is at most ``1 / accuracy``.
    """
    return (
        trades.groupBy("symbol")
        .agg(
            percentile_approx("quantity", quantile, accuracy).alias("q99"),
            F.sum("quantity").alias("qty_sum"),
        )
        .orderBy(desc("q99"), "symbol")
    )


def price_anomalies(
    trades: DataFrame, frame_rows: int = ANOMALY_FRAME_ROWS, deviations: float = 2.0
) -> DataFrame:
    """Find symbol-days whose mean price is an outlier relative to its moving average."""
    daily_means = daily_totals(trades).select(
        "symbol", "event_date", col("avg_price").alias("avg_p")
    )
    anomalies = with_moving_band(daily_means, frame_rows).filter(
        is_outside_band(deviations)
    )
    return anomalies.orderBy("symbol", "event_date")


def with_moving_band(
    daily_means: DataFrame, frame_rows: int = ANOMALY_FRAME_ROWS
) -> DataFrame:
    """Add the moving average ``ma14`` and sample standard deviation ``sd14`` of ``avg_p``.

    The per-symbol frame covers the current and preceding rows, so days without trades are skipped.
    """
    window = trailing_row_window(frame_rows)
    return daily_means.withColumns(
        {"ma14": avg("avg_p").over(window), "sd14": stddev_samp("avg_p").over(window)}
    )


def is_outside_band(deviations: float = 2.0) -> Column:
    """Return whether ``avg_p`` is over ``deviations`` sample standard deviations from ``ma14``."""
    distance = F.abs(col("avg_p") - col("ma14"))
    return (distance > deviations * col("sd14")) & (
        distance > _ROUNDING_TOLERANCE * F.abs("ma14")
    )


def trade_count(trades: DataFrame) -> DataFrame:
    """Count the rows in the trades table."""
    return trades.agg(count("*").alias("cnt"))


def count_by_symbol(trades: DataFrame) -> DataFrame:
    """Count rows per symbol, ordered by ascending count."""
    return (
        trades.groupBy("symbol").agg(count("*").alias("cnt")).orderBy("cnt", "symbol")
    )


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids per symbol.

    Ids reset each day, so this counts ids rather than trades. A theta sketch gives the same
    estimate for the same set of ids, regardless of duplicates or input order.
    """
    estimate = theta_sketch_estimate(theta_sketch_agg("id", _THETA_LOG_SIZE))
    return (
        trades.groupBy("symbol")
        .agg(estimate.alias("approx_distinct_trades"))
        .orderBy("symbol")
    )


def count_by_symbol_day(trades: DataFrame) -> DataFrame:
    """Count rows per symbol and day, ordered by ascending count."""
    counts = daily_totals(trades).select("symbol", "event_date", "cnt")
    return counts.orderBy("cnt", "symbol", "event_date")
