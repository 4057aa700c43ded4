"""Streaming job tests covering incremental input, restarts and micro-batch replay."""

import collections
import dataclasses
import datetime as dt
import os
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.feeds import FileStreamSource, delete_last_commit, read_change_log
from tests.samples import make_message, trade_payload
from tests.support import (
    assert_matches_sql,
    assert_rank_between,
    fail_once,
    make_df,
    fetch_sql_rows,
    rows_of,
    sorted_rows,
)
from tickloom.operators import metering
from tickloom.plain_sql import load_statement
from tickloom.schemas import FILE_FIELDS_SCHEMA, MESSAGES_SCHEMA, TRADE_FILES_SCHEMA
from tickloom.sources.dataset import read_table
from tickloom.sources.folders import StagingFolder
from tickloom.streaming import (
    change_log,
    consumption,
    ingest,
    live_prices,
    meters,
    monitors,
    queries,
)
from tickloom.streaming.change_log import Snapshot
from tickloom.streaming.views import read_live_table

EDGE_CASE_TABLES = samples.edge_case_tables()


def peaks(app, messages):
    return metering.peak_rates(meters.meter_intervals(app, messages))


def inventory(app, messages):
    return ingest.summarize_archive(ingest.archive_messages(app, messages))


RESUMABLE_JOBS = {
    "stream_throughput_meter": ("messages", meters.meter_throughput),
    "stream_summary": ("messages", meters.meter_totals),
    "stream_json_meter": ("messages", meters.meter_json),
    "stream_peak_rates": ("messages", peaks),
    "stream_last_value": ("messages", monitors.track_last_values),
    "stream_feed_lag": ("messages", monitors.track_feed_lag),
    "stream_idle_gaps": ("messages", monitors.track_idle_gaps),
    "message_archive": ("messages", inventory),
    "feed_trades": ("messages", ingest.ingest_trades),
    "stream_feed_vwap": ("messages", live_prices.track_minute_vwap),
    "price_anomalies": ("trades", live_prices.track_price_anomalies),
    "stream_load_monitor": ("load_log", monitors.track_loads),
}


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_results_match_sql_after_restart_and_batch_replay(
    spark, odd_dir, tmp_path, app, name
):
    table, job = RESUMABLE_JOBS[name]
    extra_args = (
        [read_table(spark, odd_dir, "load_runs")] if table == "load_log" else []
    )
    source = FileStreamSource(spark, tmp_path, table)
    rows = EDGE_CASE_TABLES[table]

    job(app, source.add(rows[0::3]), *extra_args)
    if job is not meters.meter_json:
        delete_last_commit(app)
    source.add(rows[1::3])
    source.add([])
    result = job(app, source.add(rows[2::3], maxFilesPerTrigger="1"), *extra_args)
    assert_matches_sql(result, load_statement(name), odd_dir)


@pytest.mark.parametrize(
    "name", ["stream_throughput_meter", "stream_feed_lag", "stream_feed_vwap"]
)
@pytest.mark.parametrize("after", [False, True])
def test_job_recovers_from_sink_failure(odd_dir, feed, app, monkeypatch, name, after):
    _, job = RESUMABLE_JOBS[name]
    job(app, feed.add(EDGE_CASE_TABLES["messages"][::2]))
    fail_once(
        monkeypatch,
        StagingFolder,
        "publish",
        after=after,
        error=OSError("lost connection"),
    )
    with pytest.raises(StreamingQueryException):
        job(app, feed.add(EDGE_CASE_TABLES["messages"][1::2]))
    assert_matches_sql(job(app, feed.stream()), load_statement(name), odd_dir)


def test_same_app_id_resumes_and_new_app_id_replays(feed, app):
    meters.meter_run(
        app,
        feed.add(
            [make_message(5, "abc"), make_message(6, None), make_message(6, None)]
        ),
        "first",
    )
    resumed = meters.meter_run(
        app, feed.add([make_message(2, "é"), make_message(0, "x", partition=1)]), "next"
    )
    assert sorted_rows(resumed) == [
        ("first", "t", 0, 3, 3, 6, 3),
        ("next", "t", 0, 1, 2, 2, 4),
        ("next", "t", 1, 1, 1, 0, 1),
    ]
    replay = meters.meter_run(
        dataclasses.replace(app, app_id="fresh"), feed.stream(), "replay"
    )
    assert sorted_rows(replay) == [
        ("replay", "t", 0, 4, 5, 6, 4),
        ("replay", "t", 1, 1, 1, 0, 1),
    ]


def test_meter_follows_until_timeout_and_writes_summary(spark, feed, app):
    follow_app = dataclasses.replace(
        app, follow=True, run_seconds=6, trigger_seconds=0.5
    )
    start_time = time.monotonic()
    rates = meters.meter_throughput(
        follow_app, feed.add([make_message(0, "abcd"), make_message(1, None, 10)])
    )
    assert time.monotonic() - start_time >= 6 and not spark.streams.active
    assert [row[2:5] for row in sorted_rows(rates)] == [
        (5, 1, 4),
        (10, 0, 0),
        (15, 1, 0),
    ]
    summary = spark.read.parquet(app.path("summary")).drop("snapshot")
    assert rows_of(summary) == [("t", 2, 4, 2.0, 10.0, 0.2, 4 / 2**20 / 10)]


@pytest.mark.parametrize("chosen", [None, "3"])
def test_state_partitions_use_session_conf_or_default_parallelism(
    spark, feed, app, settings, chosen
):
    key = "spark.sql.shuffle.partitions"
    settings(key, "3")
    if chosen is None:
        spark.conf.unset(key)
    meters.meter_intervals(app, feed.add([make_message(0, "a")]))
    state = spark.read.format("state-metadata").load(app.path("checkpoint"))
    assert state.first().numPartitions == int(
        chosen or spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(key, None) == chosen


def test_metering_supports_batch_dataframes_with_explicit_elapsed_time(spark):
    messages = make_df(
        spark, MESSAGES_SCHEMA, make_message(0, "abcd"), make_message(1, None)
    )
    totals = metering.stream_totals(messages)
    assert rows_of(metering.stream_summary(totals)) == [(2, 4, 2.0, 0.0, None, None)]
    assert rows_of(metering.stream_summary(totals, elapsed_seconds=4)) == [
        (2, 4, 2, 4, 0.5, 2**-20)
    ]


def test_json_meter_keeps_last_timestamp_instead_of_max(feed, app):
    payloads = [{"transaction_ts": 9}, {"transaction_ts": 3}, "{cut off"]
    stream = feed.add(
        [make_message(n, payload, n) for n, payload in enumerate(payloads)]
    )
    columns = ("messages", "parsed", "last_transaction_ts")
    assert rows_of(meters.meter_json(app, stream).select(*columns)) == [(3, 2, 3)]
    assert rows_of(meters.meter_json(app, stream, parse=False).select(*columns)) == [
        (3, 0, 0)
    ]


def test_consumption_is_reported_while_files_arrive(feed, app):
    stream = feed.add([make_message(0, "abcd")])
    follow_app = dataclasses.replace(
        app, follow=True, run_seconds=8, trigger_seconds=0.2
    )
    interim_reports = []

    def list_reports_and_add_messages():
        interim_reports.extend(Path(app.folder).glob("*/reports/*.json"))
        feed.add([make_message(n, "abcd") for n in range(5)])

    threading.Timer(4, list_reports_and_add_messages).start()
    reports, summary = consumption.meter_consumption(follow_app, stream, 1)
    rates = reports.orderBy("interval_no").collect()
    total = summary.first()
    assert len(interim_reports) >= 2
    assert [row.interval_no for row in rates] == list(range(len(rates)))
    assert (rates[-1].total_messages, rates[-1].total_mb) == (6, 24 / 2**20)
    assert sum(row.interval_seconds for row in rates) == pytest.approx(
        rates[-1].elapsed_seconds
    )
    assert sum(row.msg_per_s * row.interval_seconds for row in rates) == pytest.approx(
        6
    )
    assert total.elapsed_seconds == rates[-1].elapsed_seconds >= 8
    assert total.msg_per_s == pytest.approx(6 / total.elapsed_seconds)


def test_parse_cost_counts_the_same_rows_in_both_runs(feed, app):
    stream = feed.add(
        [
            make_message(0, {"transaction_ts": 1}),
            make_message(1, "{cut"),
            make_message(2, None),
        ]
    )
    runs = consumption.measure_parse_cost(app, stream).select(
        "run_name", "bytes", "parsed", "reported_messages"
    )
    assert sorted_rows(runs) == [("parsing", 25, 1, 3), ("raw", 25, None, 3)]


def test_reads_file_with_month_old_mtime(feed, app):
    meters.meter_totals(app, feed.add([make_message(0, "a")]))
    stream = feed.add([make_message(1, "b")])
    month_ago = time.time() - 30 * 86_400
    os.utime(feed.folder / "messages.parquet" / "1.parquet", (month_ago, month_ago))
    assert meters.meter_totals(app, stream).first().messages == 2


def test_running_totals_are_written_incrementally(spark, feed, app):
    def update_totals(*seconds):
        result = meters.meter_throughput(
            app, feed.add([make_message(0, "ab", s) for s in seconds])
        )
        return sorted_rows(
            result.select("elapsed_seconds", "messages", "total_messages")
        )

    assert update_totals(10, 11, 16) == [(5, 2, 2), (10, 1, 3)]
    assert update_totals(31) == [
        (5, 2, 2),
        (10, 1, 3),
        (15, 0, 3),
        (20, 0, 3),
        (25, 1, 4),
    ]
    assert update_totals(27)[-3:] == [(15, 0, 3), (20, 1, 4), (25, 1, 5)]
    assert [row[2] for row in update_totals(0, 35)] == [1, 1, 3, 4, 4, 5, 6, 7]
    rows_per_batch = read_change_log(spark, app, "throughput").groupBy("_batch").count()
    assert sorted_rows(rows_per_batch) == [(0, 2), (1, 3), (2, 2), (3, 8)]
    assert Snapshot(spark, app.path("throughput")).carried("topics").count() == 1

    batch_rates = metering.stream_interval_rates(
        read_table(spark, str(feed.folder), "messages")
    )
    expected = sorted_rows(metering.stream_running_totals(batch_rates))
    assert sorted_rows(read_live_table(spark, app, "throughput")) == expected


def test_lag_monitor_stores_offset_ranges_instead_of_messages(spark, feed, app):
    def process_offsets(*offsets):
        lag = monitors.track_feed_lag(
            app, feed.add([make_message(n, None) for n in offsets])
        )
        seen_ranges = Snapshot(spark, app.path("lag")).carried("seen")
        return lag.first().messages, [row[2:] for row in sorted_rows(seen_ranges)]

    assert process_offsets(*range(5_000, 9_000), 10) == (
        4_001,
        [(10, 10), (5_000, 8_999)],
    )
    assert process_offsets(*range(12, 7_000), 10, 10) == (
        8_989,
        [(10, 10), (12, 8_999)],
    )
    assert process_offsets(11, 8_999, 9_000) == (8_991, [(10, 9_000)])
    assert not Path(app.path("checkpoint"), "state").exists()


@pytest.mark.parametrize("name", ["stream_last_value", "stream_feed_vwap"])
def test_change_log_compaction_preserves_results(odd_dir, feed, app, monkeypatch, name):
    monkeypatch.setattr(change_log, "FOLD_EVERY", 2)
    _, job = RESUMABLE_JOBS[name]
    for batch_idx in range(3):
        stream = feed.add(
            EDGE_CASE_TABLES["messages"][batch_idx::3], maxFilesPerTrigger="1"
        )
    job(app, stream)
    delete_last_commit(app)
    assert_matches_sql(job(app, stream), load_statement(name), odd_dir)
    assert list(Path(app.folder).glob("*/*/cycle=0/batch=2/folded/*.parquet"))


def test_quantity_correction_leaves_no_rounding_error(feed, app):
    trades = [
        trade_payload(n, quantity=q) for n, q in enumerate([0.1, 0.2, 7e11 + 0.3])
    ]
    live_prices.track_minute_vwap(
        app, feed.add([make_message(n, t) for n, t in enumerate(trades)])
    )
    corrections = [
        make_message(9, trade_payload(n, quantity=0.0), 5, partition=n)
        for n in range(3)
    ]
    minute_vwap = live_prices.track_minute_vwap(app, feed.add(corrections))
    assert rows_of(minute_vwap.select("cnt", "qty", "vwap")) == [(3, 0.0, None)]


def test_late_message_splits_idle_gap(feed, app):
    def update_gaps(*seconds):
        result = monitors.track_idle_gaps(
            app, feed.add([make_message(0, None, s) for s in seconds])
        )
        return [row[-1] for row in sorted_rows(result)]

    assert update_gaps(0, 60, 250) == [190]
    assert update_gaps(120.5) == [60.5, 129.5]
    assert update_gaps(90, 180, 200) == []


def test_correction_moves_trade_to_another_minute_window(feed, app):
    def update_vwap(*messages):
        result = live_prices.track_minute_vwap(app, feed.add(list(messages)))
        return [(row[1].minute, *row[2:5]) for row in sorted_rows(result)]

    original = make_message(0, trade_payload(1, 0), 0)
    other = make_message(1, trade_payload(2, 60), 61)
    assert update_vwap(original, other) == [(50, 1, 1, 10), (51, 1, 1, 10)]
    assert update_vwap(make_message(2, trade_payload(1, 61, price=20), 62)) == [
        (51, 2, 2, 15)
    ]
    assert update_vwap(original) == [(51, 2, 2, 15)]


def test_alert_is_retracted_when_late_data_invalidates_it(spark, tmp_path, app):
    def make_trade(day: int, price: float) -> dict:
        return {"event_date": dt.date(2025, 1, day), "price": price}

    source = FileStreamSource(spark, tmp_path, "trades")
    history = [make_trade(day, 100.0) for day in range(1, 7)] + [make_trade(7, 200.0)]
    alerts = live_prices.track_price_anomalies(app, source.add(history))
    assert [row[:3] for row in rows_of(alerts)] == [(None, dt.date(2025, 1, 7), 200)]
    assert live_prices.track_price_anomalies(
        app, source.add([make_trade(2, 300.0)])
    ).isEmpty()


def test_new_day_is_scored_over_full_window_and_written_incrementally(
    spark, tmp_path, app
):
    def make_trade(day: int, price: float | None) -> dict:
        return {"symbol": "A", "event_date": dt.date(2025, 1, day), "price": price}

    source = FileStreamSource(spark, tmp_path, "trades")
    # The first day falls outside the window frame; the null-price day still counts as a row in it.
    history = [
        make_trade(1, 1e6),
        make_trade(3, None),
        *(make_trade(day, 100.0) for day in range(5, 17)),
    ]
    live_prices.track_price_anomalies(app, source.add(history))
    alerts = live_prices.track_price_anomalies(app, source.add([make_trade(20, 230.0)]))
    (alert,) = rows_of(alerts)
    assert alert[1:4] == (dt.date(2025, 1, 20), 230, pytest.approx(110))
    assert read_change_log(spark, app, "alerts").filter("_batch = 1").count() == 1


def test_archive_and_quarantine_preserve_raw_bytes(spark, odd_dir, feed, app):
    stream = feed.add(EDGE_CASE_TABLES["messages"])
    archive = ingest.archive_messages(app, stream).drop("record_date")
    assert sorted_rows(archive) == sorted_rows(
        read_table(spark, odd_dir, "messages").distinct()
    )

    ingest_app = dataclasses.replace(app, app_id="ingest")
    ingest.ingest_trades(ingest_app, stream)
    ingest.ingest_trades(ingest_app, feed.add(EDGE_CASE_TABLES["messages"][:50]))
    rejected_sql = f"""
        SELECT DISTINCT topic, partition_no, msg_offset, msg_value
        FROM ({load_statement("message_payloads")}) AS payloads
        ANTI JOIN ({load_statement("feed_trades")}) AS sound USING (topic, partition_no, msg_offset)
        WHERE doc IS NULL OR (doc ->> 'type') = 'trade'
    """
    quarantine = spark.read.parquet(ingest_app.path("quarantine"))
    assert_matches_sql(
        quarantine.select("topic", "partition_no", "msg_offset", "msg_value"),
        rejected_sql,
        odd_dir,
    )


def test_finds_heavy_hitters_when_key_cardinality_exceeds_state_capacity(feed, app):
    rare = [make_message(0, None, key=str(n).encode()) for n in range(40_000)]
    counts = {b"\xff": 6_000, b"": 500, b"light": 399, None: 3_101}
    frequent = [
        make_message(0, None, key=key)
        for key, count in counts.items()
        for _ in range(count)
    ]
    monitors.track_heavy_hitters(app, feed.add(frequent[::2] + rare[:25_000]))
    actual = rows_of(
        monitors.track_heavy_hitters(app, feed.add(rare[25_000:] + frequent[1::2]))
    )
    assert {key for _, key, _, _ in actual} == {b"\xff", b""}
    assert all(
        abs(estimate - counts[key]) <= 50 and n == 50_000
        for _, key, estimate, n in actual
    )


@pytest.mark.parametrize("tables", ["standard_dir", "odd_dir"])
def test_stream_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_sizes = fetch_sql_rows(
        data_dir,
        f"""SELECT topic, date_trunc('hour', interval_start), list_sort(list(size))
            FROM ({load_statement("sized_messages")}) GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows_of(queries.stream_size_quantiles(spark, data_dir))
    }
    assert len(actual) == len(hourly_sizes)
    for topic, hour, sizes in hourly_sizes:
        count, max_size, *quantiles = actual[topic, hour]
        assert (count, max_size) == (len(sizes), sizes[-1])
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_rank_between(value, sizes, probability - 0.005, probability + 0.005)

    key_counts = collections.Counter(
        fetch_sql_rows(data_dir, "SELECT topic, msg_key FROM messages")
    )
    totals = dict(
        fetch_sql_rows(data_dir, "SELECT topic, count(*) FROM messages GROUP BY topic")
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in rows_of(queries.stream_heavy_keys(spark, data_dir))
    }
    assert all(
        value == (key_counts[key], totals[key[0]])
        for key, value in heavy_hitters.items()
    )
    for (topic, key), count in key_counts.items():
        if key is None or count < 0.008 * totals[topic]:
            assert (topic, key) not in heavy_hitters
        elif count * 100 >= totals[topic]:
            assert (topic, key) in heavy_hitters


def test_each_new_file_is_loaded_once_with_its_own_settings(spark, tmp_path, app):
    day = dt.date(2025, 1, 1)
    columns = ",".join(FILE_FIELDS_SCHEMA.names)
    file_configs = make_df(
        spark,
        TRADE_FILES_SCHEMA,
        {
            "file_id": 1,
            "csv_columns": columns,
            "sep": ",",
            "skip_header": 1,
            "start_date": day,
        },
        {
            "file_id": 2,
            "csv_columns": columns,
            "sep": "|",
            "skip_header": 0,
            "start_date": day,
        },
    )

    def write_and_load(name: str, text: str):
        file = tmp_path / "inbox" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        return sorted_rows(
            ingest.load_arriving_files(app, str(tmp_path / "inbox"), file_configs)
        )

    # Synthetic input: the blank line and the line with the wrong delimiter are invalid.
    assert write_and_load("file_id=1/a (é).csv", "header\n,,,,,,,2\n\n") == [
        (1, day, 1, 1, 2)
    ]
    delete_last_commit(app)
    assert write_and_load("file_id=9/stray.csv", ",,,,,,,2\n") == [(1, day, 1, 1, 2)]
    write_and_load("file_id=1/b.csv", "header\n,,,,,,,3\n")
    assert write_and_load("file_id=2/c.psv", "|||||||\n,,,,,,,2") == [
        (1, day, 2, 1, 5),
        (2, day, 1, 1, 0),
    ]
    quarantine = spark.read.parquet(app.path("quarantine")).select(
        "file_id", "line_no", "reason"
    )
    assert sorted_rows(quarantine) == [(1, 3, "blank"), (2, 2, "too_few_fields")]
