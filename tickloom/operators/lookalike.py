"""Generate synthetic trades from a profile of real data, and audit generated distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.draws import uniform
from tickloom.functions.numbers import sum_or_zero, trunc_div
from tickloom.functions.trades import BUY, SELL
from tickloom.operators.generation import (
    MarketConfig,
    generate_requested_trades,
    row_seed,
)
from tickloom.operators.joins import join_lookup
from tickloom.schemas import DOUBLE, STRING, TRADES_SCHEMA, schema
from tickloom.sources.dataset import records_to_dataframe
from tickloom.workspace import checkpoint_dataframe

_SHARE_SCHEMA = schema(attribute=STRING, value=STRING, expected_share=DOUBLE)


def generate_lookalike_trades(
    requests: DataFrame, profile: DataFrame, market: MarketConfig = MarketConfig()
) -> DataFrame:
    """Generate the requested trades from ``profile`` instead of the market's small symbol set.

    ``profile`` comes from ``generation_profile``. Each symbol keeps the frequency, price
    range, quantity limit and buy share of its real trades, so load tests get realistic skew and
    cardinality without containing real trades.

    Symbols are chosen by weighted sampling: each covers an index range as long as its trade count,
    and each row samples one index. Indices are split into about as many equal-width buckets as
    there are symbols, which turns the range lookup into a balanced equi-join with at most two
    candidates per row on average.
    """
    symbol_count, trade_count = profile.agg(
        count("*"), coalesce(F.sum("cnt"), lit(1))
    ).first()
    bucket_width = trade_count // max(symbol_count, 1)
    range_end = F.round(col("cumulative_weight") * trade_count).cast("long")
    buckets = sequence(
        trunc_div(col("first"), bucket_width), trunc_div(col("end") - 1, bucket_width)
    )
    ranges = profile.withColumns({"first": range_end - col("cnt"), "end": range_end})
    symbol_lookup = checkpoint_dataframe(ranges.withColumn("cell", explode(buckets)))

    def sample_uniform(name: str) -> Column:
        return uniform(row_seed(market), name)

    sample_index = col("ticket")
    price_low = col("price_low")
    trades = (
        generate_requested_trades(requests, market)
        .drop("symbol")
        .withColumn(
            "ticket", pmod(xxhash64(row_seed(market), lit("ticket")), trade_count)
        )
        .withColumn("cell", trunc_div(sample_index, bucket_width))
    )
    is_buy = sample_uniform("side") < coalesce("buy_share", lit(0.5))
    return (
        join_lookup(trades, symbol_lookup, ["cell"])
        .filter((col("first") <= sample_index) & (sample_index < col("end")))
        .withColumns(
            {
                "price": price_low
                + sample_uniform("price") * (col("price_high") - price_low),
                "quantity": (1 - sample_uniform("quantity")) * col("quantity_high"),
                "side": when(is_buy, BUY).otherwise(SELL),
            }
        )
        .select("request_id", *TRADES_SCHEMA.names)
    )


def audit_shares(trades: DataFrame, market: MarketConfig = MarketConfig()) -> DataFrame:
    """Compare the observed and configured shares of each symbol, side and price band.

    ``deviations`` is the difference in standard errors (a z-score). A magnitude above about five
    means the table was generated with another config, or rows were lost or duplicated unevenly.
    Values that the config cannot produce are grouped under a null ``value``. The configured price
    bands must not overlap.
    """
    price = col("price")
    bands = {f"[{band.low:g}, {band.high:g})": band for band in market.prices}
    band_labels = (
        when((b.low <= price) & (price < b.high), name) for name, b in bands.items()
    )
    attributes = {
        "symbol": (col("symbol"), market.symbols),
        "side": (col("side"), market.sides),
        "price": (
            coalesce(*band_labels),
            {name: band.weight for name, band in bands.items()},
        ),
    }
    expected_records = [
        {
            "attribute": name,
            "value": value,
            "expected_share": weight / sum(weights.values()),
        }
        for name, (_, weights) in attributes.items()
        for value, weight in weights.items()
    ]
    known_values = {
        name: when(value.isin(*weights), value)
        for name, (value, weights) in attributes.items()
    }
    counts = (
        trades.groupBy(*(value.alias(name) for name, value in known_values.items()))
        .count()
        .unpivot("count", list(known_values), "attribute", "value")
    )

    # Window partitions stay small, with one row per configured value.
    total = F.sum("cnt").over(Window.partitionBy("attribute"))
    expected_share = col("expected_share")
    standard_error = sqrt(expected_share * (1 - expected_share) / col("total"))
    return (
        records_to_dataframe(trades.sparkSession, expected_records, _SHARE_SCHEMA)
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("attribute", "value")
        .agg(
            sum_or_zero("count").alias("cnt"),
            sum_or_zero(expected_share).alias("expected_share"),
        )
        .withColumn("total", total)
        .filter(col("total") > 0)
        .withColumn("share", col("cnt") / col("total"))
        .withColumn(
            "deviations", try_divide(col("share") - expected_share, standard_error)
        )
        .drop("total")
    )
