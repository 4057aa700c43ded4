"""Parse the JSON payloads of the message feed. Supports both batch and streaming DataFrames.

Payloads are decoded as UTF-8 with invalid bytes replaced. A payload is readable if it is exactly
one JSON object with no duplicate keys. Malformed payloads never raise an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, make_valid_utf8, struct, when

from tickloom.functions import json_fields
from tickloom.functions.keys import key_hash
from tickloom.functions.times import to_epoch_ns, utc_date_of_ns
from tickloom.operators.parsing import with_column_no_pushdown, with_json
from tickloom.schemas import MESSAGE_KEY, TRADE_KEY

TIME_FIELD = "transaction_ts"
TRADE = "trade"
OTHER = "other"

TRADE_VALUE_COLUMNS = ("price", "quantity", "side")
FEED_TRADE_COLUMNS = (
    *MESSAGE_KEY,
    "symbol",
    "id",
    "exchange",
    "exchange_ts_ns",
    "local_ts_ns",
    *TRADE_VALUE_COLUMNS,
    "event_date",
)


def with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Add ``doc``, the parsed payload for use with ``json_fields``, or null if it is unreadable."""
    decoded = messages.withColumn(
        "_decoded", make_valid_utf8(col("msg_value").cast("string"))
    )
    text = col("_decoded")
    return with_json(decoded, when(json_fields.starts_with_object(text), text)).drop(
        "_decoded"
    )


def with_json_long_field(
    messages: DataFrame, field: str = TIME_FIELD, missing: int = 0
) -> DataFrame:
    """Extract ``field`` from the JSON payload into a long column of the same name.

    Quoted integers are accepted and non-integer numbers are truncated toward zero. An absent or
    null field defaults to ``missing``; an unreadable payload or any other value yields null.
    """
    value = json_fields.get_long_field_lenient(col("doc"), field, missing)
    return with_parsed_payload(messages).withColumn(field, value).drop("doc")


def classify_payloads(messages: DataFrame) -> DataFrame:
    """Add typed trade columns and a ``verdict`` column that classifies each payload.

    The verdict is ``trade`` for type "trade" with strings for exchange, symbol and side, integers
    for id and exchange timestamp, and numbers for price and quantity. It is ``incomplete_trade`` if
    any of these fields is missing or invalid, ``unreadable`` for a null or unreadable payload, and
    ``other`` for anything else.
    """
    doc, trade_doc = col("doc"), col("trade_doc")
    trade_fields = {
        "symbol": json_fields.get_string_field(trade_doc, "symbol"),
        "id": json_fields.get_integer_field(trade_doc, "id"),
        "exchange": json_fields.get_string_field(trade_doc, "exchange"),
        "exchange_ts_ns": json_fields.get_integer_field(trade_doc, TIME_FIELD),
        "price": json_fields.get_number_field(trade_doc, "price"),
        "quantity": json_fields.get_number_field(trade_doc, "quantity"),
        "side": json_fields.get_string_field(trade_doc, "side"),
    }
    verdict = (
        when(doc.isNull(), "unreadable")
        .when(trade_doc.isNull(), OTHER)
        .when(
            greatest(*(col(name).isNull() for name in trade_fields)), "incomplete_trade"
        )
        .otherwise(TRADE)
    )
    parsed_messages = (
        with_parsed_payload(messages)
        .withColumn(
            "trade_doc", when(json_fields.field_equals(doc, "type", TRADE), doc)
        )
        .withColumns(trade_fields)
        .withColumn("local_ts_ns", to_epoch_ns("record_ts"))
        .withColumn("event_date", utc_date_of_ns(col("exchange_ts_ns")))
    )
    return with_column_no_pushdown(parsed_messages, "verdict", verdict).drop(
        "doc", "trade_doc"
    )


def feed_trades(messages: DataFrame) -> DataFrame:
    """Return a typed row for each message that contains a complete trade."""
    return (
        classify_payloads(messages.filter(may_have_type(TRADE)))
        .filter(col("verdict") == TRADE)
        .select(*FEED_TRADE_COLUMNS)
    )


def may_have_type(message_type: str) -> Column:
    """Return a cheap prefilter on message type that avoids parsing most of the feed.

    A matching payload must contain either the quoted type name or a Unicode escape.
    """
    text = col("msg_value").cast("string")
    return text.contains(f'"{message_type}"') | text.contains("\\u")


def trade_version() -> Column:
    """Return a struct of a message's trade values that sorts in send order."""
    return struct("local_ts_ns", *MESSAGE_KEY, "exchange_ts_ns", *TRADE_VALUE_COLUMNS)


def deduplicate_feed_trades(trades: DataFrame) -> DataFrame:
    """Keep the most recently sent feed trade for each date, exchange, symbol and id."""
    return (
        trades.groupBy(key_hash(*TRADE_KEY), *TRADE_KEY)
        .agg(F.max(trade_version()).alias("latest"))
        .select(*TRADE_KEY, "latest.*")
        .select(*FEED_TRADE_COLUMNS)
    )


def last_parsed(field: str = TIME_FIELD) -> Column:
    """Return an aggregate expression that selects the latest message with a non-null ``field``.

    The result is a struct of send time, partition, offset and ``field``. Messages are ordered by
    send time, partition and offset, regardless of arrival order.
    """
    message = struct("record_ts", "partition_no", "msg_offset", field)
    return F.max(when(col(field).isNotNull(), message))
