"""Tests for streaming change logs: per-bucket compaction and reads from other sessions."""

import dataclasses
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.samples import make_message
from tests.support import make_df, rows_of, sorted_rows
from tickloom.schemas import LONG, schema
from tickloom.streaming import change_log, meters, monitors
from tickloom.streaming.change_log import ChangeLog, LogMismatchError, Snapshot
from tickloom.streaming.views import read_live_table

CHANGE_LOG_SCHEMA = schema(key=LONG, total=LONG, last=LONG)


@pytest.fixture(autouse=True)
def short_cycles(monkeypatch):
    monkeypatch.setattr(change_log, "BUCKETS", 3)
    monkeypatch.setattr(change_log, "FOLD_EVERY", 2)


def entries(folder: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_compaction_is_per_bucket_and_preserves_reader_snapshots(spark, folder):
    log, rows_by_key = (
        ChangeLog(spark, folder, CHANGE_LOG_SCHEMA, ["key"], {"total": "sum"}),
        {},
    )
    snapshots = []
    for batch_id in range(15):
        keys = [None, *range(batch_id % 4, 60, 1 + batch_id % 5)]
        rows = [
            {"key": key, "total": batch_id, "last": batch_id or None} for key in keys
        ]
        for _ in range(2):
            log.add(batch_id, make_df(spark, CHANGE_LOG_SCHEMA, *rows).coalesce(1))
        rows_by_key |= {
            key: (key, rows_by_key.get(key, (0, 0))[1] + batch_id, batch_id or None)
            for key in keys
        }
        snapshots = [
            *snapshots[-2:],
            (Snapshot(spark, folder).rows(), set(rows_by_key.values())),
        ]
        for rows, expected in (snapshots[0], snapshots[-1]):
            actual = rows_of(rows)
            assert set(actual) == expected and len(actual) == len(expected)

    compacted_dfs = [
        spark.read.parquet(str(path)) for path in Path(folder).glob("*/*/folded")
    ]
    assert all(df.select("_bucket").distinct().count() == 1 for df in compacted_dfs)
    assert (
        3 <= len(compacted_dfs) and len(list(Path(folder).glob("cycle=*/batch=*"))) <= 9
    )


def test_log_rejects_mismatched_checkpoint_and_key_columns(spark, folder):
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, folder)
    log = ChangeLog(spark, folder, CHANGE_LOG_SCHEMA, ["key"])
    assert log.snapshot().rows().isEmpty()
    with pytest.raises(LogMismatchError):
        log.add(5, make_df(spark, CHANGE_LOG_SCHEMA))
    with pytest.raises(LogMismatchError):
        ChangeLog(spark, folder, CHANGE_LOG_SCHEMA, ["key", "last"])


def last_values(table) -> int:
    """Return the visible batch number (0 if empty), asserting that all 40 keys share it."""
    rows = rows_of(table.select("last_transaction_ts"))
    assert len(rows) in (0, 40) and len(set(rows)) <= 1
    return rows[0][0] if rows else 0


def running_totals(table) -> int:
    """Return the batch count, asserting that each has 40 messages and the correct running total."""
    rows = sorted_rows(table.select("total_messages", "messages"))
    assert rows == [(40 * batch_no, 40) for batch_no in range(1, len(rows) + 1)]
    return len(rows)


@pytest.mark.parametrize(
    "name, job, wave_of",
    [
        ("last_values", monitors.track_last_values, last_values),
        ("throughput", meters.meter_throughput, running_totals),
    ],
)
def test_concurrent_session_reads_only_complete_batches(
    spark, feed, app, name, job, wave_of
):
    job(app, feed.add([]))
    follow_app = dataclasses.replace(
        app, follow=True, run_seconds=200, trigger_seconds=0.1
    )
    reader_session = spark.newSession()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, follow_app, feed.stream())
        try:
            for batch_no in range(1, 5):
                payload = {"transaction_ts": batch_no}
                feed.add(
                    [
                        make_message(batch_no, payload, 5 * batch_no, key=bytes([n]))
                        for n in range(40)
                    ]
                )
                while wave_of(read_live_table(reader_session, app, name)) < batch_no:
                    assert not future.done(), future.result()
                    time.sleep(0.05)
        finally:
            for query in spark.streams.active:
                query.stop()
    mtimes_before = entries(app.folder)
    assert (
        wave_of(read_live_table(reader_session, app, name)) == 4
        and entries(app.folder) == mtimes_before
    )
