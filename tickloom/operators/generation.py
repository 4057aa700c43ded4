"""Synthetic trade generation: date and batch planning, and row sampling."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, least, lit, xxhash64

from tickloom.functions import draws
from tickloom.functions.draws import Band
from tickloom.functions.numbers import trunc_div
from tickloom.functions.trades import BUY, SELL
from tickloom.operators.expand import (
    date_spine,
    replicate_rows,
    spread_evenly,
    with_event_date,
)
from tickloom.schemas import TRADES_SCHEMA

# Default synthetic market: the exchange, symbol and side weights, and the bands used to sample
# prices and quantities. Prices are independent of the symbol.
EXCHANGE = "binance-futures"
SYMBOL_WEIGHTS = {
    "BTCUSDT": 0.4,
    "ETHUSDT": 0.18,
    "BNBUSDT": 0.084,
    "SOLUSDT": 0.0168,
    "ADAUSDT": 0.3192,
}
SIDE_WEIGHTS = {BUY: 0.5, SELL: 0.5}
PRICE_BANDS = (
    Band(43000.0, 45000.0, 0.2),
    Band(2300.0, 2500.0, 0.16),
    Band(310.0, 340.0, 0.128),
    Band(102.0, 122.0, 0.1024),
    Band(0.58, 0.68, 0.4096),
)
QUANTITY_BANDS = (Band(0.0, 10.0),)


@dataclass(frozen=True)
class MarketConfig:
    """Settings for synthetic trade generation. The same config produces the same rows."""

    seed: int = 0
    exchange: str = EXCHANGE
    symbols: Mapping[str, float] = field(default_factory=SYMBOL_WEIGHTS.copy)
    sides: Mapping[str, float] = field(default_factory=SIDE_WEIGHTS.copy)
    prices: Sequence[Band] = PRICE_BANDS
    quantities: Sequence[Band] = QUANTITY_BANDS


def explode_request_dates(requests: DataFrame) -> DataFrame:
    """Return one row per date for each fill request with a positive row count and batch size."""
    return date_spine(
        requests.filter((col("records_per_day") > 0) & (col("batch_size") > 0))
    )


def generation_batch_plan(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each requested day's ids into batches, with any remainder in the last batch.

    Columns in ``keep`` are passed through.
    """
    records_per_day = col("records_per_day")
    batch_size = col("batch_size")
    days = explode_request_dates(requests).withColumn(
        "batches", trunc_div(records_per_day - 1, batch_size) + 1
    )
    first_id = col("batch_idx") * batch_size
    return replicate_rows(days, col("batches"), "batch_idx").select(
        "request_id",
        "event_date",
        "batch_idx",
        first_id.alias("first_id"),
        least(batch_size, records_per_day - first_id).alias("row_count"),
        "batches",
        records_per_day.alias("planned_rows"),
        *keep,
    )


def explode_batch_ids(
    batches: DataFrame, repartition: Callable[[DataFrame], DataFrame] = spread_evenly
) -> DataFrame:
    """Expand each batch into ``row_count`` rows with a sequential ``id`` from ``first_id``."""
    rows = replicate_rows(batches, col("row_count"), "id", repartition)
    return rows.withColumn("id", col("first_id") + col("id"))


def row_seed(market: MarketConfig) -> Column:
    """Derive a per-row sampling seed from the market seed, request id, date and trade id."""
    return xxhash64(lit(market.seed).cast("long"), "request_id", "event_date", "id")


def sample_trades(
    ids: DataFrame, market: MarketConfig = MarketConfig(), keep: Sequence[str] = ()
) -> DataFrame:
    """Generate a trade for each ``request_id``, ``event_date`` and ``id``, without a shuffle.

    Fields are sampled independently, so capture time precedes exchange time in half of the rows.
    Columns in ``keep`` are passed through.
    """
    seed = col("_identity")

    def sample_timestamp(name: str) -> Column:
        return draws.uniform_day_timestamps(seed, name, "event_date")

    sampled = ids.withColumn("_identity", row_seed(market)).withColumns(
        {
            "symbol": draws.weighted_category(seed, "symbol", market.symbols),
            "exchange": lit(market.exchange),
            "exchange_ts_ns": sample_timestamp("venue time"),
            "local_ts_ns": sample_timestamp("capture time"),
            "price": draws.banded_uniform(seed, "price", market.prices),
            "quantity": draws.banded_uniform(seed, "quantity", market.quantities),
            "side": draws.weighted_category(seed, "side", market.sides),
        }
    )
    trades = with_event_date(sampled, col("event_date"), etl_time=True)
    return trades.select("request_id", *TRADES_SCHEMA.names, *keep)


def generate_requested_trades(
    requests: DataFrame, market: MarketConfig = MarketConfig()
) -> DataFrame:
    """Generate the trades for all fill requests. Ids restart at 0 for each request and day."""
    return sample_trades(
        replicate_rows(explode_request_dates(requests), col("records_per_day"), "id"),
        market,
    )


def generate_trades_range(
    spark: SparkSession,
    start: dt.date,
    days: int,
    rows_per_day: int,
    market: MarketConfig = MarketConfig(),
) -> DataFrame:
    """Generate ``rows_per_day`` trades on each of ``days`` consecutive dates, as fill request 0."""
    row_index = col("id")
    divisor = max(rows_per_day, 1)
    ids = spark.range(max(days, 0) * max(rows_per_day, 0)).select(
        lit(0).cast("long").alias("request_id"),
        date_add(lit(start), trunc_div(row_index, divisor).cast("int")).alias(
            "event_date"
        ),
        (row_index % divisor).alias("id"),
    )
    return sample_trades(ids, market).drop("request_id")


def generate_trades(
    spark: SparkSession, day: dt.date, count: int, market: MarketConfig = MarketConfig()
) -> DataFrame:
    """Generate ``count`` trades for a single day."""
    return generate_trades_range(spark, day, 1, count, market)
