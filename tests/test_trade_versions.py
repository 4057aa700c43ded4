"""Tests for trade version tracking: parity with a Python reference, and state store size."""

import datetime as dt
import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tests.feeds import delete_last_commit
from tests.samples import make_message, trade_payload
from tests.support import rows_of, sorted_rows
from tickloom.operators.feed import feed_trades
from tickloom.streaming import trade_versions
from tickloom.streaming.trade_versions import track_version_changes


def process_new_messages(app, messages) -> list[tuple]:
    """Process unread messages and return the changes as sorted (symbol, id, price, sign) tuples."""
    changes = []

    def sink(batch_df, _):
        changes.extend(sorted_rows(batch_df.select("symbol", "id", "price", "sign")))

    app.run(track_version_changes(feed_trades(messages)), sink, "update")
    return sorted(changes)


def get_state_size(spark, app) -> tuple[int, int]:
    state = spark.read.format("statestore").load(app.path("checkpoint"))
    return rows_of(state.agg(count("*"), F.sum(length("value.groupState.versions"))))[0]


def test_out_of_order_and_duplicate_versions_match_python_reference(feed, app):
    rng = random.Random(7)
    ids = [-(2**63), -1, 0, 1, 1_023, 1_024, 2**53 + 1, 2**63 - 1]
    versions = [
        (rng.randrange(9), n, rng.choice(["", "é"]), rng.choice(ids)) for n in range(90)
    ]
    latest = {}
    for _ in range(3):
        previous, batch = latest.copy(), rng.choices(versions, k=40)
        for second, offset, *trade_key in batch:
            latest[tuple(trade_key)] = max(
                (second, offset), latest.get(tuple(trade_key), (-1, -1))
            )
        expected = sorted(
            (*trade_key, float(offset), sign)
            for sign, left, right in ((1, latest, previous), (-1, previous, latest))
            for trade_key, (_, offset) in left.items() - right.items()
        )
        rows = [
            make_message(n, trade_payload(i, symbol=s, price=n), second)
            for second, n, s, i in batch
        ]
        assert process_new_messages(app, feed.add(rows)) == expected
    delete_last_commit(app)
    assert process_new_messages(app, feed.stream()) == expected and any(
        row[-1] < 0 for row in expected
    )


def test_corrections_and_redeliveries_do_not_grow_state(spark, feed, app):
    sizes, rows = [], []
    for batch_idx in range(3):
        trades = (trade_payload(n, price=batch_idx) for n in range(2_000))
        rows += [
            make_message(2_000 * batch_idx + n, trade, batch_idx)
            for n, trade in enumerate(trades)
        ]
        assert len(process_new_messages(app, feed.add(rows))) == (
            4_000 if batch_idx else 2_000
        )
        sizes.append(get_state_size(spark, app))
    ((state_rows, state_bytes),) = set(sizes)
    assert state_rows == 2 and state_bytes < 70 * 2_000


def test_new_trade_among_duplicates_preserves_id_precision(feed, app):
    initial_messages = [
        make_message(n, trade_payload(n << trade_versions.BLOCK_BITS))
        for n in range(100)
    ]
    assert len(process_new_messages(app, feed.add(initial_messages))) == 100
    new_message = make_message(100, trade_payload(2**53 + 1))
    assert process_new_messages(app, feed.add([*initial_messages, new_message])) == [
        ("AAA", 2**53 + 1, 10, 1)
    ]
    assert (
        process_new_messages(
            app, feed.add([new_message, make_message(101, "no trade")])
        )
        == []
    )


def test_hot_key_is_deduplicated_within_partition(monkeypatch):
    monkeypatch.setattr(trade_versions, "COMBINED_ROWS", 4_000)
    trade = {
        "event_date": dt.date(2025, 1, 1),
        "topic": "t",
        "partition_no": 0,
        "local_ts_ns": 5,
    }
    trade |= trade_payload(1, exchange_ts_ns=5)
    versions = pa.Table.from_pylist([trade | {"msg_offset": n} for n in range(10_000)])
    deduplicated = pa.Table.from_batches(
        trade_versions._deduplicate_within_partition(versions.to_batches(1_000))
    )
    assert deduplicated["msg_offset"].to_pylist() == [3_999, 7_999, 9_999]
    assert not list(trade_versions._deduplicate_within_partition([]))
