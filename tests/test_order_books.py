"""Tests for order book snapshots. All payloads, valid and malformed, are synthetic."""

import json

import pytest

from tests import samples
from tests.samples import make_message
from tests.support import assert_matches_sql, sorted_rows
from tickloom.operators import queries
from tickloom.plain_sql import load_statement

INVALID_LEVELS = [
    [0, 1],
    [1, -1],
    ["9", 1],
    [9],
    [9, 1, 1],
    [True, 1],
    [None, 1],
    [[9], 1],
    {},
    None,
]


def make_order_book(**overrides) -> dict:
    defaults = {
        "type": "depth",
        "exchange": "north",
        "symbol": "AAA",
        "transaction_ts": 7,
    }
    return defaults | {"bids": [], "asks": []} | overrides


def test_orders_fill_across_price_levels_and_ignore_invalid_entries(spark, tmp_path):
    payloads = [
        make_order_book(
            bids=[[50, 1], [100, 2], [100, 2]],
            asks=[[400, 9], *INVALID_LEVELS, [100, 1.0]],
        ),
        make_order_book(bids=INVALID_LEVELS),
        json.dumps(make_order_book(asks=[[2, 1], [3, 4444]]))
        .replace("4444", "1e999")
        .replace("d", "\\u0064"),
        make_order_book(type="quote"),
        make_order_book(bids=None),
        make_order_book(asks={"0": [1, 1]}),
        make_order_book(asks="[[1, 1]]"),
        make_order_book(symbol=1),
        make_order_book(transaction_ts="7"),
        make_order_book(transaction_ts=7.5),
        json.dumps(make_order_book())[:-1],
        None,
    ]
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    data_dir = samples.write(tmp_path, {"messages": rows + rows[:1]})
    liquidity_df = queries.order_book_liquidity(spark, data_dir)
    assert [row[6:] for row in sorted_rows(liquidity_df)] == [
        (100, 100, 450, 3_700, pytest.approx(500 / 2), pytest.approx(450 / 5)),
        (None, None, 0, 0, None, None),
        (None, 2, 0, 2, 2, None),
    ]
    assert_matches_sql(liquidity_df, load_statement("order_book_liquidity"), data_dir)
