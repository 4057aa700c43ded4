"""Tests for parsing JSON payloads and load responses. All inputs, valid or not, are synthetic."""

import datetime as dt
import json

from tests.samples import make_message, trade_payload
from tests.support import UTC, make_df, get_physical_plan, rows_of
from tickloom.operators import feed, load_log
from tickloom.schemas import (
    BINARY,
    INT,
    LOAD_LOG_SCHEMA,
    LONG,
    MESSAGES_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from tickloom.sources.dataset import read_table
from tickloom.sources.message_streams import from_kafka

TIMESTAMP_CASES = [
    ('{"transaction_ts":5}', 5),
    (' \n{ "transaction_ts" : -5 }\r\n', -5),
    ('{"transaction_ts":9223372036854775807}', 2**63 - 1),
    ('{"transaction_ts":"1745874005312905001"}', 1745874005312905001),
    ('{"transaction_ts":7.9}', 7),
    ('{"transaction_ts":-7.9}', -7),
    ('{"transaction_ts":1745874005312905001.5}', 1745874005312905001),
    ('{"transaction_ts":1e3}', 1000),
    ('{"transaction\\u005fts":4}', 4),
    (b'{"transaction_ts":3,"memo":"\xff\xe2\x82"}', 3),
    ('{"transaction_ts":null}', 0),
    ('{"Transaction_ts":1}', 0),
    ('{"inner":{"transaction_ts":1}}', 0),
    ("{}", 0),
    ('{"transaction_ts":9223372036854775808}', None),
    ('{"transaction_ts":1e19}', None),
    ('{"transaction_ts":"abc"}', None),
    ('{"transaction_ts":"7.9"}', None),
    ('{"transaction_ts":" 7"}', None),
    ('{"transaction_ts":"7\\n"}', None),
    ('{"transaction_ts":true}', None),
    ('{"transaction_ts":[1]}', None),
    ('{"transaction_ts":{}}', None),
    ('{"transaction_ts":1,"transaction_ts":2}', None),
    ('{"transaction_ts":1,"a":1,"a":1}', None),
    ('{"transaction_ts":1} and more', None),
    ('{"transaction_ts":1}{"transaction_ts":2}', None),
    ('{"transaction_ts":1},{"transaction_ts":2}', None),
    ('{"transaction_ts":1}]', None),
    ('{"transaction_ts":1,}', None),
    ("{'transaction_ts':1}", None),
    ('{"transaction_ts":1,"a":NaN}', None),
    ('﻿{"transaction_ts":1}', None),
    ('[{"transaction_ts":1}]', None),
    ('{"a":' * 5000, None),
    ("null", None),
    (b"\xff\x7b", None),
    ("", None),
    (None, None),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        MESSAGES_SCHEMA,
        *(make_message(n, payload) for n, payload in enumerate(payloads))
    )


def column_by_offset(df, column):
    return [value for _, value in sorted(rows_of(df.select("msg_offset", column)))]


def test_extracts_exchange_timestamp_from_valid_and_malformed_payloads(spark):
    parsed_df = feed.with_json_long_field(
        make_messages_df(spark, [payload for payload, _ in TIMESTAMP_CASES])
    )
    assert column_by_offset(parsed_df, "transaction_ts") == [
        expected for _, expected in TIMESTAMP_CASES
    ]


def test_extracts_custom_field_with_custom_default(spark):
    parsed_df = feed.with_json_long_field(
        make_messages_df(spark, [{"seq": 3}, {}]), "seq", missing=-1
    )
    assert column_by_offset(parsed_df, "seq") == [3, -1]


def test_classifies_trade_payloads(spark):
    cases = [
        (trade_payload(1), "trade"),
        (trade_payload(1, price=10, quantity=1e-30, symbol=""), "trade"),
        (json.dumps(trade_payload(1)).replace('"trade"', '"tr\\u0061de"'), "trade"),
        (trade_payload(1.0), "incomplete_trade"),
        (trade_payload(2**63), "incomplete_trade"),
        (trade_payload(1, transaction_ts="5"), "incomplete_trade"),
        (trade_payload(1, price=None), "incomplete_trade"),
        (trade_payload(1, price="10"), "incomplete_trade"),
        (trade_payload(1, quantity=True), "incomplete_trade"),
        (trade_payload(1, quantity=[1]), "incomplete_trade"),
        (trade_payload(1, symbol=7), "incomplete_trade"),
        (trade_payload(1, type="Trade"), "other"),
        (trade_payload(1, type=["trade"]), "other"),
        ({"relayed": trade_payload(1)}, "other"),
        (json.dumps([trade_payload(1)]), "unreadable"),
        (None, "unreadable"),
    ]
    messages_df = make_messages_df(spark, [payload for payload, _ in cases])
    classifications = column_by_offset(feed.classify_payloads(messages_df), "verdict")
    assert classifications == [expected for _, expected in cases]
    assert column_by_offset(feed.feed_trades(messages_df), "price") == [10.0] * 3


def test_payload_is_parsed_once(spark, standard_dir, settings):
    settings("spark.sql.debug.maxToStringFields", "1000")
    trades_df = feed.feed_trades(read_table(spark, standard_dir, "messages"))
    assert (
        get_physical_plan(trades_df.filter("price > 0 AND symbol <> side")).count(
            "parseJson"
        )
        == 1
    )


def test_parses_and_deduplicates_load_responses(spark):
    complete_body = '{"Status":"Success","NumberLoadedRows":9,"NumberTotalRows":10,"LoadBytes":2000000000}'
    null_count_body = '{"Status":"Success","NumberLoadedRows":null,"NumberTotalRows":10,"LoadBytes":"5"}'
    cases = [
        (200, complete_body, (True, 9, 2.0, None)),
        (500, complete_body, (False, 9, 2.0, None)),
        (200, '{"status":"Success","NumberTotalRows":10}', (True, 10, None, None)),
        (200, '{"Status":"Fail","status":"Success"}', (True, None, None, None)),
        (200, null_count_body, (True, None, None, None)),
        (200, '{"Status":"success"}', (False, None, None, None)),
        (200, '["Success"]', (False, None, None, None)),
        (200, "null", (False, None, None, None)),
        (200, "502 bad gateway", (False, None, None, "502 bad gateway")),
        (200, "", (False, None, None, "")),
        (None, None, (False, None, None, None)),
    ]
    log_rows = [
        {"run_id": run_id, "label": "l", "http_status": status, "body": body}
        for run_id, (status, body, _) in enumerate(cases)
    ]
    parsed_rows = sorted(
        rows_of(
            load_log.load_receipt_parse(
                make_df(spark, LOAD_LOG_SCHEMA, *log_rows, *log_rows)
            )
        )
    )
    assert [row[2:] for row in parsed_rows] == [expected for *_, expected in cases]


def test_maps_kafka_records_to_message_schema(spark):
    kafka_schema = schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    sent_at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    record = dict(zip(kafka_schema.names, (b"k", b"v", "t", 1, 2, sent_at)))
    messages_df = from_kafka(make_df(spark, kafka_schema, record))
    assert messages_df.schema == schema(*MESSAGES_SCHEMA, arrived_at=TIMESTAMP)
    assert rows_of(messages_df) == [
        ("t", 1, 2, sent_at.replace(tzinfo=None), b"k", b"v", None)
    ]
