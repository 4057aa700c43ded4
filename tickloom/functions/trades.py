"""Metrics and predicates shared across trade analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tickloom.functions.numbers import ratio_if_positive
from tickloom.functions.times import utc_date_of_ns

BUY = "buy"
SELL = "sell"


def notional() -> Column:
    """Return the notional value of a trade."""
    return col("price") * col("quantity")


def vwap() -> Column:
    """Aggregate to the volume-weighted average price; null unless total quantity is positive.

    Trades with a null price still count toward the total quantity.
    """
    return ratio_if_positive(F.sum(notional()), F.sum("quantity"))


def side_quantity(side: str) -> Column:
    """Return the trade's quantity if its side matches ``side`` exactly, else 0."""
    return when(col("side") == side, col("quantity")).otherwise(0.0)


def is_priced() -> Column:
    """Return whether a trade has a non-null symbol and a positive price and quantity."""
    return col("symbol").isNotNull() & (col("price") > 0) & (col("quantity") > 0)


def has_key() -> Column:
    """Return whether exchange, symbol and id (the trade key, along with date) are non-null."""
    return (
        col("exchange").isNotNull() & col("symbol").isNotNull() & col("id").isNotNull()
    )


def trade_date() -> Column:
    """Return the UTC date of the exchange timestamp, falling back to ``event_date`` if null."""
    return coalesce(utc_date_of_ns(col("exchange_ts_ns")), col("event_date"))
