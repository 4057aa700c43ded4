"""Exact per-symbol statistics, for when the standard reports' approximations are insufficient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide, when

from tickloom.functions.trades import BUY, SELL, is_priced
from tickloom.operators.joins import join_lookup, null_safe_join
from tickloom.operators.percentiles import (
    discrete_percentiles,
    interpolated_percentiles,
)
from tickloom.operators.running import with_running_sums
from tickloom.workspace import checkpoint_dataframe


def symbol_stats_exact(trades: DataFrame) -> DataFrame:
    """Return the row, distinct id and distinct trade counts and the p99 quantity per symbol.

    A trade is keyed by date, exchange and id. The counts are rolled up from trades to ids to
    symbols, which shuffles the table once where two distinct counts would shuffle it twice.
    """
    has_trade_key = col("exchange").isNotNull() & col("id").isNotNull()
    counts = (
        trades.groupBy("symbol", "id", "event_date", "exchange")
        .agg(count("*").alias("cnt"))
        .groupBy("symbol", "id")
        .agg(F.sum("cnt").alias("cnt"), count_if(has_trade_key).alias("trades"))
        .groupBy("symbol")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("id").alias("distinct_ids"),
            F.sum("trades").alias("distinct_trades"),
        )
    )
    return null_safe_join(counts, _quantity_p99_by_symbol(trades), ["symbol"], "left")


def outsized_trades(trades: DataFrame) -> DataFrame:
    """Return trades whose quantity is strictly above their symbol's exact 99th percentile."""
    valid_trades = trades.filter(
        col("symbol").isNotNull() & col("quantity").isNotNull()
    )
    return (
        join_lookup(
            valid_trades,
            checkpoint_dataframe(_quantity_p99_by_symbol(valid_trades)),
            ["symbol"],
        )
        .filter(col("quantity") > col("q99"))
        .select("symbol", "event_date", "exchange", "id", "price", "quantity", "q99")
    )


def _quantity_p99_by_symbol(trades: DataFrame) -> DataFrame:
    return discrete_percentiles(trades, "quantity", {"q99": 99}, ["symbol"]).drop("cnt")


def generation_profile(trades: DataFrame) -> DataFrame:
    """Compute each symbol's weight, price range, quantity limit and buy share for synthetic data.

    Only trades with a symbol and a positive price and quantity are used. Ranges span the 1st to
    the 99th percentile, so that outliers do not widen them. ``cumulative_weight`` is the running
    sum of the weights in descending order of trade count and ends at 1.
    """
    side = col("side")
    unpivoted_df = trades.filter(is_priced()).unpivot(
        ["symbol", "side"], ["price", "quantity"], "measure", "value"
    )
    ranges = interpolated_percentiles(
        unpivoted_df,
        "value",
        {"low": 1, "high": 99},
        by=["symbol", "measure"],
        measures={
            "buys": (F.sum, when(side == BUY, 1).otherwise(0)),
            "sided": (F.sum, when(side.isin(BUY, SELL), 1).otherwise(0)),
        },
    )
    is_price = col("measure") == "price"
    symbol_stats = ranges.groupBy("symbol").agg(
        F.max("cnt").alias("cnt"),
        F.max(when(is_price, col("low"))).alias("price_low"),
        F.max(when(is_price, col("high"))).alias("price_high"),
        F.max(when(~is_price, col("high"))).alias("quantity_high"),
        try_divide(F.max("buys"), F.max("sided")).alias("buy_share"),
    )
    cumulative_df = with_running_sums(
        symbol_stats, [], [desc("cnt"), "symbol"], {"rows_so_far": col("cnt")}
    )
    total_rows = cumulative_df.agg(F.sum("cnt")).first()[0]
    return cumulative_df.select(
        "symbol",
        "cnt",
        (col("cnt") / total_rows).alias("weight"),
        (col("rows_so_far") / total_rows).alias("cumulative_weight"),
        "price_low",
        "price_high",
        "quantity_high",
        "buy_share",
    )
