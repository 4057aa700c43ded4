"""Small versions of the standard tables, populated with dirty data.

All data is synthetic, including the deliberately corrupted lines, payloads and HTTP responses.
Quantities are multiples of 0.25, so their floating-point sums are exact in any order.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.schemas import DATASET_TABLES, FILE_FIELDS_SCHEMA

UTC = dt.timezone.utc
FIRST_DAY = dt.date(2025, 3, 20)
FEED_START = dt.datetime(2025, 4, 28, 23, 50, tzinfo=UTC)
SECOND_NS = 10**9

SYMBOLS = ["AAA"] * 6 + [
    "BBB",
    "BBB",
    "aaa",
    " AAA",
    "",
    "雲É",
    "\U0001f600",
    "Ａ",
    None,
]
EXCHANGES = ["north", "north", "north", "south", "", None]
SIDES = ["buy", "buy", "sell", "sell", "BUY", " buy", "", None]


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every standard table to ``folder``. Any missing from ``tables`` are written empty."""
    for name in DATASET_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of the standard table ``name`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(DATASET_TABLES[name])), path
    )


def epoch_ns(timestamp: dt.datetime) -> int:
    """Convert a timestamp to epoch nanoseconds."""
    return (
        (timestamp - dt.datetime(1970, 1, 1, tzinfo=UTC))
        // dt.timedelta(microseconds=1)
        * 1000
    )


def at_hour(day: dt.date, hour: int) -> dt.datetime:
    """Return the UTC timestamp for the given date and hour."""
    return dt.datetime.combine(day, dt.time(hour), UTC)


def make_message(
    offset: int, value, seconds: float = 0, key=b"k", topic="t", partition=0
) -> dict:
    """Build a message sent ``seconds`` after ``FEED_START``. Dict values are serialized as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": topic,
        "partition_no": partition,
        "msg_offset": offset,
        "record_ts": FEED_START + dt.timedelta(seconds=seconds),
        "msg_key": key,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_delivery(
    offset: int, sent_seconds: float, arrival_seconds: float, **fields
) -> dict:
    """Build a two-byte message with send and arrival times in seconds after ``FEED_START``."""
    arrived_at = FEED_START + dt.timedelta(seconds=arrival_seconds)
    return make_message(offset, "ab", sent_seconds, **fields) | {
        "arrived_at": arrived_at
    }


def at_second(seconds: float) -> dt.datetime:
    """Return ``FEED_START`` plus ``seconds`` as naive UTC, matching the row helpers' output."""
    return (FEED_START + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def trade_payload(trade_id: int, seconds: float = 0, **overrides) -> dict:
    """Build the payload of a valid trade executed ``seconds`` after ``FEED_START``."""
    return {
        "type": "trade",
        "exchange": "north",
        "symbol": "AAA",
        "transaction_ts": epoch_ns(FEED_START + dt.timedelta(seconds=seconds)),
        "id": trade_id,
        "side": "buy",
        "price": 10.0,
        "quantity": 1.0,
    } | overrides


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for every standard table, with duplicates in tables that allow them."""
    rng = random.Random(7)
    messages, feed_trades = _generate_messages(rng)
    files, lines = _generate_files(rng)
    runs, log = _generate_loads(rng)
    return {
        "trades": _with_duplicates(rng, _generate_trades(rng) + feed_trades),
        "trade_files": files,
        "trade_lines": lines,
        "load_requests": _with_duplicates(rng, _generate_requests(rng)),
        "messages": _with_duplicates(rng, messages),
        "query_runs": _with_duplicates(rng, _generate_query_runs(rng)),
        "load_runs": runs,
        "load_log": _with_duplicates(rng, log),
        "fill_requests": _generate_fill_requests(),
        "write_log": _with_duplicates(rng, _generate_write_log(rng)),
        "deliveries": _with_duplicates(rng, _generate_deliveries(rng)),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_trades(rng: random.Random) -> list[dict]:
    days = [FIRST_DAY + dt.timedelta(days=n) for n in range(22) if n != 9]
    rows = []
    for _ in range(1500):
        day = rng.choice(days)
        # Use multiples of 15 seconds, +/- 1 ns, to exercise window boundaries.
        offset = rng.randrange(-30, 30) * 15 * SECOND_NS + rng.choice([0, 0, 0, 1, -1])
        exchange_ts = epoch_ns(at_hour(day, rng.choice([0, 9, 9]))) + offset
        local_ts = exchange_ts + rng.randrange(10**7)
        price = rng.choice([None, 0.0, 1000.0] + [100 + rng.randrange(40) / 8] * 40)
        rows.append(
            {
                "symbol": rng.choice(SYMBOLS),
                "id": rng.choice(
                    [None, -rng.randrange(70)] + [rng.randrange(140)] * 10
                ),
                "exchange": rng.choice(EXCHANGES),
                "exchange_ts_ns": rng.choice([None] + [exchange_ts] * 20),
                "local_ts_ns": rng.choice(
                    [None, exchange_ts, exchange_ts - 1] + [local_ts] * 9
                ),
                "price": price,
                "quantity": rng.choice(
                    [None, 0.0, -2.5] + [rng.randrange(1, 400) / 4] * 15
                ),
                "side": rng.choice(SIDES),
                "event_date": day,
                "etl_time": rng.choice([None, at_hour(day, 12)]),
            }
        )
    base_row = {"exchange": "north", "event_date": FIRST_DAY, "side": "sell"}
    rows += [
        base_row | {"symbol": "WIDE", "id": n}
        for n in (-(2**61), 63, 64, 127, 129, 2**62)
    ]
    rows += [base_row | {"symbol": "ZERO", "price": 1.0, "quantity": 0.0}]
    rows += [
        base_row
        | {"symbol": "OLD", "exchange_ts_ns": -1000, "price": 1.0, "quantity": 1.0}
    ]
    rows += [
        base_row
        | {"event_date": dt.date(2025, 2, 1), "exchange_ts_ns": epoch_ns(FEED_START)}
    ]
    rows += [
        base_row | {"symbol": "FLAT", "event_date": day, "price": 0.1, "quantity": 1.0}
        for count, day in enumerate(days, start=1)
        for _ in range(count)
    ]
    return rows


def _generate_messages(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate feed messages, plus ``trades`` rows for a subset of their trades."""
    edge_cases = [
        None,
        b"",
        b"\xff{",
        "[1]",
        "7",
        "{bad",
        '{"type":"trade"',
        '{"a":1}{"a":2}',
        "{}",
    ]
    edge_cases += [
        '{"transaction_ts":1,"transaction_ts":2}',
        b'{"transaction_ts":5,"memo":"\xff"}',
    ]
    edge_cases += [
        {"transaction_ts": value}
        for value in ("6", 7.9, -7.9, None, "n/a", True, [1], 2**63)
    ]
    edge_cases += [
        {"inner": trade_payload(1)},
        {"type": "heartbeat"},
        trade_payload(1, price=None),
    ]
    edge_cases += [
        trade_payload(1, id=1.5),
        trade_payload(1, side=3),
        trade_payload(1, quantity="1"),
    ]
    messages, trade_rows = [], []
    for offset in range(500):
        seconds = offset * 3 + rng.choice([0, 0, 0.25, -200])
        trade = trade_payload(
            rng.randrange(60),
            int(seconds) - rng.randrange(3),
            symbol=rng.choice(["AAA", "AAA", "aaa", "雲É"]),
            side=rng.choice(["buy", "sell", "BUY"]),
            price=rng.choice([10, 10.5]),
            quantity=rng.choice([0, -1.0, 1.0, 2.25]),
        )
        if not 300 < offset < 330:
            value = rng.choice([trade, rng.choice(edge_cases)])
            key = rng.choice([b"a", b"a", b"a", b"A", b"", b"\xff", None])
            topic = rng.choice(["t", "t", "T"])
            partition = rng.randrange(2)
            messages.append(
                make_message(2**33 + offset, value, seconds, key, topic, partition)
            )
        if offset % 3 == 0:
            exchange_ts = trade["transaction_ts"]
            day = dt.datetime.fromtimestamp(exchange_ts // SECOND_NS, UTC).date()
            overrides = {
                "price": rng.choice([10.0, 10.5, None]),
                "quantity": float(trade["quantity"]),
            }
            trade_rows.append(
                trade | overrides | {"exchange_ts_ns": exchange_ts, "event_date": day}
            )
    return messages, trade_rows


def _generate_deliveries(rng: random.Random) -> list[dict]:
    """Generate deliveries with many tied arrivals and delays on both sides of every threshold."""
    delays = [0, 0, 0, 1, 30, 60, 64.999999, 65, 70, 300, -5, -5.000001, -90, -172_800]
    delays += [43_200, 43_200.000001]
    rows = []
    for topic, partition, count in [
        ("t", 0, 220),
        ("t", 1, 60),
        ("T", 0, 40),
        ("", -1, 1),
    ]:
        arrival_seconds = 400 + 100 * partition
        for offset in range(2**33 - 20, 2**33 - 20 + count):
            arrival_seconds += rng.choice([0, 0, 0, 0, 0.25, 2.5, 5] * 6 + [70])
            for extra_delay in rng.choice([[0]] * 8 + [[], [45], [0, 130]]):
                sent_seconds = arrival_seconds - rng.choice(delays)
                row = make_delivery(
                    offset,
                    sent_seconds,
                    arrival_seconds + extra_delay,
                    topic=topic,
                    partition=partition,
                )
                rows.append(
                    row | {"msg_value": rng.choice([None, b"", b"\xff", b"four"])}
                )
    return rows + [make_delivery(0, 9_000, 500, topic="ahead")]


def _generate_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    schema_cols = FILE_FIELDS_SCHEMA.names
    reversed_cols = FILE_FIELDS_SCHEMA.names[::-1]
    malformed_values = [
        "n/a",
        "NaN",
        " 1",
        "+1",
        "1.",
        ".5",
        "1e999",
        "1d",
        "0x1",
        "١",
        str(2**63) + ".",
    ]
    files, lines = [], []
    # Each tuple is (file ID, separator, column order, header lines, days, data lines).
    for file_id, sep, columns, header_count, days, line_count in [
        (1, ",", schema_cols, 1, 3, 60),
        (2, "|", reversed_cols, 0, 2, 60),
        (3, "\t", reversed_cols, 1, 1, 12),
        (4, "\\", schema_cols, 0, 0, 5),
        (5, ";", schema_cols, 1, 2, 0),
        (6, "^", schema_cols, 0, -1, 0),
    ]:
        files.append(
            {
                "file_id": file_id,
                "file_name": f"file {file_id}.csv",
                "csv_columns": " , ".join(columns),
                "sep": sep,
                "skip_header": header_count,
                "start_date": dt.date(2024, 2, 28),
                "days": days,
            }
        )
        file_lines = [sep.join(schema_cols)] * header_count
        for _ in range(line_count):
            fields = {
                "exchange": rng.choice(["north", '"south"', ""]),
                "symbol": rng.choice(["AAA", " AAA ", "雲É", ""]),
                "exchange_ts_ns": rng.choice([str(2**63 - 1), "-007", ""]),
                "local_ts_ns": str(rng.randrange(10**18)),
                "id": rng.choice([str(rng.randrange(9)), ""]),
                "side": rng.choice(["buy", "sell", ""]),
                "price": rng.choice(["1.5", "-2", "1E2", "2.5e-1", ""]),
                "quantity": rng.choice(["0", "4.25", ""]),
            }
            if file_id < 3 and rng.random() < 0.4:
                fields |= dict.fromkeys(
                    rng.sample(schema_cols[2:], 2), rng.choice(malformed_values)
                )
            line = sep.join(fields[name] for name in columns)
            malformed_lines = [
                "",
                " ",
                line + sep,
                line.partition(sep)[2],
                sep.join(schema_cols),
            ]
            file_lines.append(
                rng.choice(malformed_lines)
                if file_id < 3 and rng.random() < 0.2
                else line
            )
        lines += [
            {"file_id": file_id, "line_no": n, "line": t}
            for n, t in enumerate(file_lines, 1)
        ]
    lines.append({"file_id": 99, "line_no": 1, "line": "a line of an unlisted file"})
    rng.shuffle(lines)
    return files, lines


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "label": rng.choice(["a", "A", "", "1e3", "x/y=z", "long" * 100, "b", "c"]),
            "file_id": rng.choice([1, 2, 3, 4, 5, 6, 99]),
            "event_date": FIRST_DAY + dt.timedelta(days=rng.randrange(2)),
            "submitted_at": at_hour(FIRST_DAY, rng.randrange(3)),
        }
        for _ in range(30)
    ]


def _generate_query_runs(rng: random.Random) -> list[dict]:
    errors = [
        "",
        " padded ",
        'a,"b"\\',
        "one\ntwo\r\nthree\r",
        "\U0001f600" * 300,
        "#é",
    ]
    rows = []
    for run_id in range(9):
        for query_no, repeat_no in rng.sample(
            [(q, r) for q in (1, 2) for r in range(1, 5)], 5
        ):
            error = rng.choice([None, None, rng.choice(errors)])
            rows.append(
                {
                    "run_id": run_id,
                    "table_name": "T" if run_id % 3 == 0 else "t",
                    "query_no": query_no,
                    "query_name": rng.choice(["name", " new, name ", ""]),
                    "repeat_no": repeat_no,
                    "seconds": rng.choice([0.0, 1234567.25, round(rng.random(), 6)]),
                    "result_rows": (
                        None if error is not None else rng.choice([None, 0, 2**40])
                    ),
                    "error": error,
                    "started_at": at_hour(FIRST_DAY, rng.randrange(3)),
                }
            )
    return rows + [rows[0] | {"run_id": 50, "seconds": 0.0}]


def _generate_loads(rng: random.Random) -> tuple[list[dict], list[dict]]:
    runs = [
        {
            "run_id": n,
            "table_name": "tT"[n % 2],
            "start_date": FIRST_DAY,
            "days": 2 * n - 1,
        }
        for n in range(6)
    ]
    bodies = [
        None,
        "",
        "<html>",
        '["Success"]',
        '"Success"',
        '{"Status":"Succ',
        '{"Status":7}',
    ]
    bodies += ['{"Status":"Success"} ok', '{"Status":"Fail","status":"Success"}']
    bodies += [
        '{"Message":"full; line 1: bad;line 22: bad"}',
        '{"Message":"full\\nline 3: bad;"}',
    ]
    bodies += ['{"status":"success","NumberTotalRows":3,"LoadBytes":"5"}']
    bodies += [
        '{"Status":"Success","NumberLoadedRows":null,"NumberTotalRows":3,"LoadBytes":1.5}'
    ]
    bodies += ['{"Status":"Success","NumberLoadedRows":9.5,"LoadBytes":true}']
    bodies += ['{"Status":"Success","NumberLoadedRows":9,"LoadBytes":2000000000}'] * 8
    log = [
        {
            "label": f"load_{n // 2}",
            "run_id": rng.choice([[0, 2, 2, 4], [1, 3, 77]][n % 2]),
            "concurrency": rng.choice([1, 4, 4, 8]),
            "event_date": FIRST_DAY + dt.timedelta(days=rng.randrange(8)),
            "http_status": rng.choice([200] * 6 + [500, None]),
            "body": rng.choice(bodies),
            "seconds": rng.choice([0.0, 600.0, 7200.0, round(rng.random() * 900, 3)]),
            "file_bytes": rng.choice([0, 10**8, 2 * 10**9, 5 * 10**9]),
            "started_at": at_hour(dt.date(2025, 4, 9), 21)
            + dt.timedelta(minutes=10 * rng.randrange(30)),
        }
        for n in range(160)
    ]
    return runs, log


def _generate_fill_requests() -> list[dict]:
    columns = ("request_id", "days", "records_per_day", "batch_size")
    requests = [
        (1, 3, 10, 4),
        (2, 2, 7, 2**63 - 1),
        (3, 0, 5, 1),
        (4, 1, 0, 1),
        (5, 1, 5, 0),
    ]
    requests += [(6, -1, 5, 5), (7, 1, 8, 4), (8, 1, 70_000, 66_000)]
    return [
        dict(zip(columns, request), start_date=dt.date(2024, 2, 28))
        for request in requests
    ]


def _generate_write_log(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "event_date": FIRST_DAY + dt.timedelta(days=day),
            "batch_idx": batch_idx,
            "row_count": rng.choice([0, 5, 2**32]),
            "planned_rows": day * 2**33,
            "seconds": run_id * rng.randrange(8) / 4,
        }
        for run_id in range(3)
        for day in range(3)
        for batch_idx in rng.sample([0, 1, 2, 5, 2**16 - 1, 2**16, 2**31 - 1], 5)
    ]
