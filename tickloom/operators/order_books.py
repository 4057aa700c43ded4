"""Liquidity and execution cost metrics from the feed's order book snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    forall,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from tickloom.functions import json_fields
from tickloom.operators import feed
from tickloom.operators.parsing import with_column_no_pushdown
from tickloom.schemas import MESSAGE_KEY

DEPTH = "depth"
ORDER_VALUE = 500.0

_SNAPSHOT_KEY = ("exchange", "symbol", feed.TIME_FIELD)


def parse_order_books(messages: DataFrame) -> DataFrame:
    """Parse each valid snapshot into a row with ``bids`` and ``asks`` sorted best price first.

    A valid level is an array of exactly two finite positive numbers: ``price`` and ``quantity``.
    Other entries are dropped. Accepts batch and streaming DataFrames, and does not deduplicate
    redeliveries.
    """
    doc, book = col("doc"), col("book")
    fields = {
        "exchange": json_fields.get_string_field(doc, "exchange"),
        "symbol": json_fields.get_string_field(doc, "symbol"),
        feed.TIME_FIELD: json_fields.get_integer_field(doc, feed.TIME_FIELD),
        "bids": sort_array(
            _parse_levels(json_fields.get_array_field(doc, "bids")), asc=False
        ),
        "asks": sort_array(_parse_levels(json_fields.get_array_field(doc, "asks"))),
    }
    parsed = feed.with_parsed_payload(messages.filter(feed.may_have_type(DEPTH)))
    book_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return (
        with_column_no_pushdown(
            parsed.filter(json_fields.field_equals(doc, "type", DEPTH)),
            "book",
            book_struct,
        )
        .filter(least(*(book[name].isNotNull() for name in fields)))
        .select(*MESSAGE_KEY, "book.*")
    )


def order_book_liquidity(
    messages: DataFrame, order_value: float = ORDER_VALUE
) -> DataFrame:
    """Compute best prices, notional per side and average market order fill prices per snapshot.

    The simulated order fills best price first until it reaches ``order_value`` or exhausts the
    side. An empty side has zero notional and null prices. Deduplication runs last, when rows are
    narrow.
    """
    bids, asks = col("bids"), col("asks")
    return (
        parse_order_books(messages)
        .select(
            *MESSAGE_KEY,
            *_SNAPSHOT_KEY,
            get(bids, 0)["price"].alias("best_bid"),
            get(asks, 0)["price"].alias("best_ask"),
            _total_notional(bids).alias("bid_value"),
            _total_notional(asks).alias("ask_value"),
            _average_fill_price(asks, order_value).alias("buy_price"),
            _average_fill_price(bids, order_value).alias("sell_price"),
        )
        .distinct()
    )


def _parse_levels(entries: Column) -> Column:
    def parse_numbers(entry: Column) -> Column:
        return transform(json_fields.as_array(entry), json_fields.as_number)

    def is_valid_level(pair: Column) -> Column:
        return (size(pair) == 2) & forall(pair, lambda x: (x > 0) & (x < float("inf")))

    def build_level(pair: Column) -> Column:
        return struct(pair[0].alias("price"), pair[1].alias("quantity"))

    return transform(
        F.filter(transform(entries, parse_numbers), is_valid_level), build_level
    )


def _total_notional(levels: Column) -> Column:
    return aggregate(
        levels, lit(0.0), lambda acc, level: acc + level["price"] * level["quantity"]
    )


def _average_fill_price(levels: Column, order_value: float) -> Column:
    def build_fill(value: Column, quantity: Column) -> Column:
        return struct(value.alias("value"), quantity.alias("quantity"))

    def accumulate_fill(acc: Column, level: Column) -> Column:
        remaining_value = greatest(order_value - acc["value"], lit(0.0))
        quantity = least(level["quantity"], remaining_value / level["price"])
        return build_fill(
            acc["value"] + quantity * level["price"], acc["quantity"] + quantity
        )

    def compute_average_price(acc: Column) -> Column:
        return try_divide(acc["value"], acc["quantity"])

    return aggregate(
        levels, build_fill(lit(0.0), lit(0.0)), accumulate_fill, compute_average_price
    )
