"""Tests for named queries on small synthetic datasets with hand-calculated expected results."""

import datetime as dt

import pytest

from tests import samples
from tests.samples import epoch_ns, make_message, trade_payload
from tests.support import UTC, assert_same_rows, rows_of
from tickloom.registry import discover_queries

QUERIES = discover_queries()
DAY = dt.date(2025, 3, 3)
NOON = dt.datetime(2025, 3, 3, 12, tzinfo=UTC)
SUCCESS_BODY = '{"Status": "Success"}'


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on the given tables and checks the selected columns."""

    def assert_query_result(
        name: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        result = QUERIES[name](spark, samples.write(tmp_path, tables))
        assert_same_rows(rows_of(result.select(*columns.split())), expected)

    return assert_query_result


def day(offset: int) -> dt.date:
    return DAY + dt.timedelta(days=offset)


def after_noon(seconds: float) -> dt.datetime:
    """Return ``NOON`` plus ``seconds`` as a naive datetime, to match query results."""
    return (NOON + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def make_trade(
    second: float = 0, price=10.0, quantity=1.0, on: int = 0, **changes
) -> dict:
    ts_ns = epoch_ns(NOON + dt.timedelta(days=on, seconds=second))
    row = {
        "symbol": "AAA",
        "exchange": "north",
        "side": "buy",
        "id": 1,
        "event_date": day(on),
    }
    timestamps = {"exchange_ts_ns": ts_ns, "local_ts_ns": ts_ns}
    return row | timestamps | {"price": price, "quantity": quantity} | changes


def make_query_run(
    run_id: int, repeat_no: int, seconds: float, start: float = 0, error=None
) -> dict:
    return {
        "run_id": run_id,
        "table_name": "t",
        "query_no": 1,
        "query_name": "q",
        "repeat_no": repeat_no,
        "seconds": seconds,
        "started_at": NOON + dt.timedelta(seconds=start),
        "result_rows": None if error else 1,
        "error": error,
    }


def make_load_attempt(
    label: str, start: float, seconds: float, body=SUCCESS_BODY, **changes
) -> dict:
    return {
        "label": label,
        "run_id": 1,
        "concurrency": 2,
        "event_date": DAY,
        "file_bytes": 10**9,
        "http_status": 200,
        "body": body,
        "seconds": seconds,
        "started_at": NOON + dt.timedelta(seconds=start),
    } | changes


def test_missing_trade_days(check):
    rows = [make_trade(on=0), make_trade(on=3), make_trade(on=1, symbol="BBB")]
    expected = [("AAA", day(1), DAY, False), ("AAA", day(2), DAY, True)]
    check(
        "missing_trade_days",
        "symbol event_date last_traded table_wide",
        expected,
        trades=rows,
    )


def test_outsized_trades(check):
    rows = [make_trade(quantity=float(n)) for n in range(1, 201)]
    check("outsized_trades", "quantity", [(199.0,), (200.0,)], trades=rows)


def test_latency_percentiles_interpolate_and_ignore_duplicates(check):
    runs = [
        make_query_run(1, n, seconds) for n, seconds in enumerate([1.0, 2.0, 3.0, 10.0])
    ]
    columns = "runs p50_seconds p95_seconds p99_seconds"
    check(
        "query_latency_summary",
        columns,
        [(4, 2.5, 8.95, 9.79)],
        query_runs=runs + runs[:1],
    )


def test_receipts_allow_duplicate_json_keys(check):
    bodies = [
        '{"Status":"Success","NumberLoadedRows":5,"d":{"a":1,"a":2}}',
        '{"Status":"Fail", "Status" :"Success","NumberLoadedRows":null,"NumberTotalRows":7}',
        '{"a":"x\\\\\\":","a":1,"NumberLoadedRows":5.0,"d":{"Status":"Success"}}',
        '[{"a":1,"a":2}]',
        '{"a":1,"a":2',
    ]
    expected = [
        ("0", True, 5, None),
        ("1", True, None, None),
        ("2", False, None, None),
        ("3", False, None, None),
        ("4", False, None, bodies[4]),
    ]
    log = [make_load_attempt(str(n), 0, 1.0, body) for n, body in enumerate(bodies)]
    check("load_receipt_parse", "label ok loaded_rows raw_text", expected, load_log=log)


def test_payloads_reject_duplicate_json_keys_and_int64_overflow(check):
    values = [
        "9.223372036854775808e18",
        "-9.223372036854775808e18",
        '1,"a":1,"a":2',
        "7.9",
    ]
    rows = [
        make_message(n, f'{{"transaction_ts":{value}}}')
        for n, value in enumerate(values)
    ]
    expected = [(0, None), (1, -(2**63)), (2, None), (3, 7)]
    check(
        "payload_transaction_ts", "msg_offset transaction_ts", expected, messages=rows
    )


def test_asof_join_matches_trades_to_prevailing_quote(check):
    def make_quote(offset: int, second: float, bid, ask, **changes) -> dict:
        ts_ns = epoch_ns(NOON + dt.timedelta(seconds=second))
        base_fields = {"exchange": "north", "symbol": "AAA", "transaction_ts": ts_ns}
        return make_message(
            offset, {"type": "quote", **base_fields, "bid": bid, "ask": ask} | changes
        )

    quotes = [
        make_quote(0, 1, 1, 3),
        make_quote(1, 1, 9, 11),
        make_quote(2, 5, 19, 21),
        make_quote(3, 3, 7, 6),
    ]
    quotes += [
        make_quote(1, 1, 9, 11),
        make_quote(4, 2, "1", 2),
        make_quote(5, 0, 1, 1, type="depth"),
    ]
    rows = [
        make_trade(0, id=0),
        make_trade(1, 10.1, id=1),
        make_trade(1, 10.1, id=1),
        make_trade(4.999, 9.9, id=2, side="sell"),
    ]
    rows += [
        make_trade(0, on=9, id=3, side="BUY"),
        make_trade(6, id=4, symbol=None),
        make_trade(id=5, exchange_ts_ns=None),
    ]
    expected = [
        (0, None, None),
        (1, 9.0, 100.0),
        (1, 9.0, 100.0),
        (2, 9.0, 100.0),
        (3, 19.0, None),
    ]
    expected += [(4, None, None), (5, None, None)]
    check(
        "trade_quote_match", "id bid cost_bps", expected, trades=rows, messages=quotes
    )


def test_top_symbol_shares_are_relative_to_daily_total(check):
    rows = [make_trade(price=1.0, symbol=symbol) for symbol in "kjihgfedcba"] + [
        make_trade(price=9.0, symbol="z")
    ]
    expected = [(1, "z", 0.45)] + [
        (n + 2, symbol, 0.5 + n / 20) for n, symbol in enumerate("abcdefghi")
    ]
    check(
        "top_symbols_by_day", "day_rank symbol cumulative_share", expected, trades=rows
    )


def test_bars_break_ties_by_id_then_price(check):
    rows = [
        make_trade(0, 5.0, id=1),
        make_trade(0, 6.0, id=None),
        make_trade(59, 3.0, 2.0),
        make_trade(59, 4.0),
    ]
    rows += [make_trade(30, 99.0, 0.0), make_trade(60, 7.0)]
    columns = "bar_start open_price high_price low_price close_price cnt vwap"
    expected = [
        (after_noon(0), 6.0, 6.0, 3.0, 4.0, 4, 4.2),
        (after_noon(60), 7.0, 7.0, 7.0, 7.0, 1, 7.0),
    ]
    check("minute_bars", columns, expected, trades=rows)


def test_running_totals_group_equal_timestamps_and_reset_daily(check):
    rows = [
        make_trade(0),
        make_trade(0, 20.0, side="sell"),
        make_trade(1, 30.0, 2.0, side="BUY"),
        make_trade(on=1),
    ]
    expected = [(2.0, 1.0, 1.0, 15.0), (4.0, 1.0, 1.0, 22.5), (1.0, 1.0, 0.0, 10.0)]
    columns = "cum_qty cum_buy_qty cum_sell_qty running_vwap"
    check("intraday_running_totals", columns, expected, trades=rows)


def test_capture_latency_includes_negative_values(check):
    rows = [make_trade(local_ts_ns=epoch_ns(NOON) + ms * 10**6) for ms in (-2, 0, 8)]
    expected = [(3, 1, -2.0, 0.0, 7.2, 8.0)]
    columns = "cnt negative min_ms p50_ms p95_ms max_ms"
    check(
        "capture_latency_percentiles",
        columns,
        expected,
        trades=[*rows, make_trade(local_ts_ns=None)],
    )


def test_exact_symbol_stats(check):
    rows = [
        make_trade(),
        make_trade(),
        make_trade(on=1, quantity=-3.0),
        make_trade(id=2, exchange=None, quantity=4.0),
    ]
    check(
        "symbol_stats_exact",
        "cnt distinct_ids distinct_trades q99",
        [(4, 2, 2, 4.0)],
        trades=rows,
    )


def test_generation_profile(check):
    rows = [
        make_trade(price=100.0),
        make_trade(price=200.0, side="sell"),
        make_trade(price=300.0, side="?"),
    ]
    expected = [("AAA", 0.75, 102.0, 298.0, 0.5), ("BBB", 1.0, 10.0, 10.0, None)]
    columns = "symbol cumulative_weight price_low price_high buy_share"
    check(
        "generation_profile",
        columns,
        expected,
        trades=[*rows, make_trade(symbol="BBB", side=None)],
    )


def test_reconciliation_counts_keys_within_feed_time_range(check):
    def make_stored_trade(trade_id: int, second: int, price: float = 10.0) -> dict:
        ts_ns = trade_payload(trade_id, second)["transaction_ts"]
        return make_trade(
            price=price,
            id=trade_id,
            exchange_ts_ns=ts_ns,
            event_date=samples.FEED_START.date(),
        )

    feed = [make_message(n, trade_payload(n, 10 * n)) for n in (1, 2, 3)]
    rows = [
        make_stored_trade(1, 10),
        make_stored_trade(1, 10, 5.0),
        make_stored_trade(2, 20, 11.0),
        make_stored_trade(4, 25),
        make_stored_trade(5, 31),
    ]
    columns = "agreeing differing feed_only table_only"
    check(
        "feed_table_reconciliation", columns, [(1, 1, 1, 1)], trades=rows, messages=feed
    )


def test_offset_audit(check):
    rows = [
        make_message(offset, "x", second)
        for offset, second in [(3, 10), (4, 10), (7, 4), (7, 4), (8, 9)]
    ]
    columns = "deliveries messages missing_offsets late_messages max_late_seconds"
    check("message_offset_audit", columns, [(5, 4, 2, 2, 6.0)], messages=rows)


def test_workload_counts_empty_error_as_failure(check):
    runs = [make_query_run(1, 1, 8.0), make_query_run(1, 2, 1.0, start=3, error="")]
    columns = "total failed wall_seconds sum_seconds queries_per_s"
    check(
        "query_workload_summary",
        columns,
        [(2, 1, 8.0, 9.0, 0.25)],
        query_runs=runs + runs,
    )


def test_comparison_skips_runs_with_only_failures(check):
    runs = [
        make_query_run(9, 1, 1.0),
        make_query_run(9, 2, 3.0),
        make_query_run(5, 1, 9.0, 10, "boom"),
    ]
    expected = [(9, 2.0, None, None), (2, 5.0, 9, 2.5)]
    columns = "run_id p50_seconds previous_run_id ratio"
    check(
        "query_run_comparison",
        columns,
        expected,
        query_runs=[*runs, make_query_run(2, 1, 5.0, 20)],
    )


def test_failures_are_grouped_by_pattern(check):
    runs = [
        make_query_run(1, n, 2.0, error=f"timeout after {n} s") for n in (10, 25)
    ] + [make_query_run(1, 3, 1.0)]
    check("query_failure_reasons", "failures", [(2,)], query_runs=runs)


def test_load_failures_by_cause(check):
    log = [
        make_load_attempt("a", 0, 1.0),
        make_load_attempt("b", 0, 1.0, "<html>"),
        make_load_attempt("c", 0, 1.0, "{}"),
    ]
    log += [
        make_load_attempt("d", 0, 1.0, http_status=500),
        make_load_attempt("e", 0, 1.0, None, http_status=None),
    ]
    causes = ["http_error", "no_answer", "refused", "unreadable_answer"]
    check(
        "load_failure_reasons",
        "cause failures",
        [(cause, 1) for cause in causes],
        load_log=log,
    )


LOAD_ATTEMPTS = [
    make_load_attempt("b", 0, 4.0),
    make_load_attempt("b", 0, 4.0),
    make_load_attempt("a", 2, 2.0, '{"Status": "success"}'),
    make_load_attempt("c", 0, 1.0, run_id=2, concurrency=4),
]
RUNS = [
    {"run_id": n, "table_name": "t", "start_date": DAY, "days": n + 1} for n in (1, 2)
]


def test_load_summary_includes_failures_in_duration_but_not_bytes(check):
    expected = [(1, 1, 1, 4.0, 3.9, 15.0), (2, 1, 0, 1.0, 1.0, 60.0)]
    columns = "run_id succeeded failed wall_seconds p95_seconds gb_per_min"
    check("load_run_summary", columns, expected, load_log=LOAD_ATTEMPTS)


def test_speedup_is_relative_to_lowest_concurrency(check):
    expected = [(2, 0.5, 0.25, 1.0), (4, 0.0, 1.0, 4.0)]
    check(
        "load_concurrency_scaling",
        "concurrency failure_rate gb_per_s speedup",
        expected,
        load_log=LOAD_ATTEMPTS,
    )


def test_progress_breaks_ties_by_label(check):
    expected = [("a", 1, 0, 2), ("b", 2, 1, 2), ("c", 1, 1, None)]
    check(
        "load_progress",
        "label done succeeded total",
        expected,
        load_log=LOAD_ATTEMPTS,
        load_runs=RUNS[:1],
    )


def test_day_status(check):
    log = [
        *LOAD_ATTEMPTS,
        make_load_attempt("d", 0, 1.0, "", event_date=day(1)),
        make_load_attempt("e", 0, 1.0, event_date=day(7)),
    ]
    expected = [
        (day(0), 2, 3, "duplicated"),
        (day(1), 2, 1, "failed"),
        (day(2), 1, 0, "missing"),
    ]
    columns = "event_date planned_runs attempts status"
    check("backfill_day_status", columns, expected, load_log=log, load_runs=RUNS)


def test_load_overlap_treats_end_time_as_exclusive(check):
    spans = [(-10, 20.0), (5, 5.0), (10, 1.0), (10, 1.0), (10, 0.0)]
    log = [make_load_attempt(str(n), *span) for n, span in enumerate(spans)]
    expected = [
        (after_noon(-3_600), 1, 1, after_noon(-10)),
        (after_noon(0), 3, 2, after_noon(5)),
    ]
    check(
        "load_overlap_peaks",
        "hour_start attempts peak_in_flight peak_at",
        expected,
        load_log=log,
    )


def test_load_monitor_groups_attempts_by_completion_hour(check):
    log = [*LOAD_ATTEMPTS, make_load_attempt("d", -6, 6.0)]
    expected = [
        ("t", after_noon(0), 2, 1, 2.0, 4.0),
        (None, after_noon(0), 1, 0, 1.0, 1.0),
    ]
    columns = "table_name hour_start succeeded failed loaded_gb avg_seconds"
    check("stream_load_monitor", columns, expected, load_log=log, load_runs=RUNS[:1])


def test_write_progress_skips_missing_batches(check):
    base_fields = {
        "run_id": 1,
        "event_date": DAY,
        "row_count": 4,
        "planned_rows": 16,
        "seconds": 0.5,
    }
    log = [base_fields | {"batch_idx": index} for index in (0, 2, 2)]
    expected = [(0, 4, 0.5, 0.25), (2, 8, 1.0, 0.5)]
    check(
        "write_progress",
        "batch_idx rows_written seconds_so_far share_done",
        expected,
        write_log=log,
    )


def test_additional_backfill_days_add_rows_but_no_distinct_ids(check):
    fields = "exchange,symbol,exchange_ts_ns,local_ts_ns,id,side,price,quantity"
    file_config = {
        "file_id": 1,
        "csv_columns": fields,
        "sep": ",",
        "skip_header": 0,
        "start_date": DAY,
        "days": 3,
    }
    csv_lines = ["x,AAA,,,1,,10,1", "x,AAA,,,2,,20,3", "x,AAA,,,3,,n/a,1"]
    lines = [
        {"file_id": 1, "line_no": n, "line": text}
        for n, text in enumerate(csv_lines, 1)
    ]
    columns = "cnt active_days distinct_ids qty vwap"
    check(
        "backfill_symbol_report",
        columns,
        [(6, 3, 2, 12.0, 17.5)],
        trade_files=[file_config],
        trade_lines=lines,
    )


def test_peak_rates_use_sliding_windows_and_break_ties_by_earliest_start(check):
    start = samples.FEED_START.replace(tzinfo=None)
    later_windows = [
        (n + 3, start + dt.timedelta(seconds=5 + 5 * n), 5) for n in range(8)
    ]
    expected = [(1, start - dt.timedelta(seconds=5), 7), (2, start, 7), *later_windows]
    rows = [make_message(0, "ab", 0), make_message(1, "abcde", 50)]
    check("stream_peak_rates", "peak_rank window_start bytes", expected, messages=rows)


def test_last_value_uses_latest_parseable_message(check):
    payloads = [{"transaction_ts": 9}, {"transaction_ts": "3"}, "[]"]
    rows = [make_message(n, payload, n) for n, payload in enumerate(payloads)] + [
        make_message(5, {}, key=None)
    ]
    expected = [(b"k", 3, 1), (None, 0, 5)]
    check(
        "stream_last_value",
        "msg_key last_transaction_ts msg_offset",
        expected,
        messages=rows,
    )


def test_lag_deduplicates_redeliveries_and_includes_negative_values(check):
    rows = [
        make_message(0, trade_payload(1, 0), 3),
        make_message(1, trade_payload(2, 5), 4),
        make_message(2, {}, 5),
    ]
    columns = "messages timed min_lag_ms avg_lag_ms slow"
    check(
        "stream_feed_lag",
        columns,
        [(3, 2, -1_000.0, 1_000.0, 1)],
        messages=rows + rows[:1],
    )
