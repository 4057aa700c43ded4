"""Mergeable daily sketches for aggregating longer periods without rescanning the trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    unix_date,
)

# 8,192 registers: at most 8 KB per symbol and day, and a standard error of 1.2%.
_HLL_LOG_SIZE = 13
# Ranks are exact up to this many trades; beyond that, the rank error is below 0.15%.
_KLL_SIZE = 2_048


def daily_id_sketches(trades: DataFrame) -> DataFrame:
    """Return the count and a HyperLogLog sketch of non-null ids per symbol and day."""
    return (
        trades.filter(col("id").isNotNull())
        .groupBy("symbol", "event_date")
        .agg(count("*").alias("cnt"), hll_sketch_agg("id", _HLL_LOG_SIZE).alias("ids"))
    )


def distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Count rows and approximate distinct ids per symbol by week, by month and overall.

    ``period_start`` is a week's Monday or a month's first day, and null for the level ``all``.
    """
    periods = create_map(
        lit("week"),
        trunc("event_date", "week"),
        lit("month"),
        trunc("event_date", "month"),
        lit("all"),
        lit(None).cast("date"),
    )
    return (
        sketches.select(
            "symbol", "cnt", "ids", explode(periods).alias("level", "period_start")
        )
        .groupBy("symbol", "level", "period_start")
        .agg(
            F.sum("cnt").alias("cnt"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def rolling_quantity_tail(
    trades: DataFrame, days: int = 7, quantile: float = 0.99
) -> DataFrame:
    """Return the rolling row count, maximum quantity and approximate quantity quantile per symbol.

    Trades are aggregated into daily quantile sketches, which are merged over a trailing window of
    ``days`` calendar days.
    """
    trailing_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    merged_sketch = kll_merge_agg_double("sizes").over(trailing_window)
    return (
        trades.filter(col("symbol").isNotNull() & col("quantity").isNotNull())
        .groupBy("symbol", "event_date")
        .agg(
            count("*").alias("cnt"),
            F.max("quantity").alias("max_quantity"),
            kll_sketch_agg_double("quantity", _KLL_SIZE).alias("sizes"),
        )
        .select(
            "symbol",
            "event_date",
            F.sum("cnt").over(trailing_window).alias("cnt"),
            F.max("max_quantity").over(trailing_window).alias("max_quantity"),
            kll_sketch_get_quantile_double(merged_sketch, lit(quantile)).alias("q99"),
        )
    )
