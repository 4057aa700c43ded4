"""Test the bounded-lateness meter against a Python reference that reads rows in arrival order."""

import datetime as dt
import itertools
from collections import Counter, defaultdict
from operator import itemgetter
from pathlib import Path

import pytest

from tests import samples
from tests.feeds import delete_last_commit, read_change_log
from tests.samples import at_second, make_delivery, make_message
from tests.support import make_df, rows_of, sorted_rows
from tickloom.schemas import DELIVERIES_SCHEMA
from tickloom.sources.message_streams import read_message_stream
from tickloom.sources.replay import TopicReplay
from tickloom.streaming.bounded_meter import LatenessPolicy, meter_with_lateness_limit
from tickloom.streaming.change_log import LogMismatchError, Snapshot

COLUMNS = (
    "topic",
    "partition_no",
    "interval_start",
    "messages",
    "bytes",
    "too_late",
    "closed",
)
DELIVERIES_BY_ARRIVAL = sorted(
    samples.edge_case_tables()["deliveries"], key=lambda row: row["arrived_at"]
)
TWO_DAYS = 2 * 86_400


def reference_meter_rows(rows: list[dict], lateness: LatenessPolicy) -> list[tuple]:
    interval = dt.timedelta(seconds=lateness.seconds)
    max_lead = dt.timedelta(seconds=lateness.max_lead)
    close_after = interval + dt.timedelta(seconds=lateness.limit)
    epoch = dt.datetime.fromtimestamp(0, samples.UTC)
    max_event_times = defaultdict(lambda: epoch)
    counts = defaultdict(Counter)
    for arrived_at, arrival_group in itertools.groupby(
        rows, lambda row: row["arrived_at"]
    ):
        prev_max_event_times = max_event_times.copy()
        for row in arrival_group:
            partition = (row["topic"], row["partition_no"])
            event_time = row["record_ts"]
            start = event_time - (event_time - epoch) % interval
            if prev_max_event_times[partition] >= start + close_after:
                counts[partition, start]["too_late"] += 1
            else:
                counts[partition, start].update(
                    messages=1, bytes=len(row["msg_value"] or b"")
                )
            if event_time <= arrived_at + max_lead:
                max_event_times[partition] = max(max_event_times[partition], event_time)
    get_metrics = itemgetter("messages", "bytes", "too_late")
    return sorted(
        (
            *key,
            start.replace(tzinfo=None),
            *get_metrics(counter),
            max_event_times[key] >= start + close_after,
        )
        for (key, start), counter in counts.items()
    )


@pytest.mark.parametrize(
    "lateness", [LatenessPolicy(), LatenessPolicy(seconds=7, limit=0, max_lead=0)]
)
def test_matches_reference_regardless_of_batch_boundaries(
    spark, arrivals, app, lateness
):
    times = [row["arrived_at"] for row in DELIVERIES_BY_ARRIVAL]
    tie_indices = [n for n in range(1, len(times)) if times[n] == times[n - 1]]
    boundaries = [
        0,
        *tie_indices[len(tie_indices) // 5 :: len(tie_indices) // 5],
        len(times),
    ]
    for start, end in itertools.pairwise(boundaries):
        rates = meter_with_lateness_limit(
            app, arrivals.add(DELIVERIES_BY_ARRIVAL[start:end][::-1]), lateness
        )
        assert sorted_rows(rates.select(*COLUMNS)) == reference_meter_rows(
            DELIVERIES_BY_ARRIVAL[:end], lateness
        )
        delete_last_commit(app)
    logged_df = (
        read_change_log(spark, app, "rates").filter("messages > 0").select(*COLUMNS[:3])
    )
    assert logged_df.count() == logged_df.distinct().count() > 20


def test_interval_includes_rows_arriving_at_close_time(arrivals, app):
    def meter_first_interval(*rows):
        rates = meter_with_lateness_limit(app, arrivals.add(list(rows)))
        return sorted_rows(rates.select(*COLUMNS[2:]))[0]

    assert meter_first_interval(make_delivery(0, 1, 1), make_delivery(1, 64, 65)) == (
        at_second(0),
        1,
        2,
        0,
        False,
    )
    assert meter_first_interval(make_delivery(2, 65, 70), make_delivery(3, 2, 70)) == (
        at_second(0),
        2,
        4,
        0,
        True,
    )
    assert meter_first_interval(make_delivery(4, 3, 70), make_delivery(5, 4, 71)) == (
        at_second(0),
        3,
        6,
        1,
        True,
    )
    # A persisted interval's totals are final, so even an out-of-order row counts as too late.
    assert meter_first_interval(make_delivery(6, 4, 5)) == (at_second(0), 3, 6, 2, True)


@pytest.mark.parametrize("table", ["deliveries", "messages"])
def test_clock_skew_and_faster_partitions_do_not_drop_messages(
    spark, tmp_path, app, table
):
    batches = [
        [make_delivery(0, 0, 1), make_delivery(1, TWO_DAYS, 2)],
        [make_delivery(n, 3_600 + 9 * n, 3_700, partition=1) for n in range(3)],
        [
            make_delivery(2, 3, 3_701),
            make_delivery(3, 9, 3_702),
            make_delivery(4, TWO_DAYS + 900, 3_703),
        ],
        [
            make_delivery(5, 4, 3_704),
            make_delivery(6, 200, 3_705),
            make_delivery(7, 206, 3_706),
        ],
    ]
    for batch_idx, rows in enumerate(batches):
        samples.write_table(tmp_path / "topic" / f"{batch_idx}.parquet", table, rows)
        topic = read_message_stream(spark, "parquet", path=str(tmp_path / "topic"))
        rates = meter_with_lateness_limit(app, topic)
    assert rows_of(rates.groupBy().sum("messages", "too_late")) == [(11, 0)]
    closed_df = rates.filter("closed").select(
        "partition_no", "interval_start", "messages"
    )
    assert sorted_rows(closed_df) == [(0, at_second(0), 3), (0, at_second(5), 1)]


def test_lateness_uses_batch_order_without_arrival_times(feed, app):
    def run_meter(*seconds):
        rows = [
            make_message(100 * len(seconds) + n, "ab", s) for n, s in enumerate(seconds)
        ]
        return sorted_rows(
            meter_with_lateness_limit(app, feed.add(rows)).select(*COLUMNS[2:])
        )

    assert run_meter(0, 1, 40, 100, 105)[0] == (at_second(0), 2, 4, 0, True)
    assert run_meter(2, 2, 3, 39, 41, 106)[:3] == [
        (at_second(0), 2, 4, 3, True),
        (at_second(35), 0, 0, 1, True),
        (at_second(40), 2, 4, 0, False),
    ]


def test_state_stays_bounded_and_rejects_policy_changes(spark, arrivals, app):
    state_sizes = []
    for hour in range(3):
        rows = [make_delivery(n, n, n) for n in range(3_600 * hour, 3_600 * (hour + 1))]
        meter_with_lateness_limit(app, arrivals.add(rows))
        state = Snapshot(spark, app.path("rates"))
        state_sizes.append(
            (state.carried("open").count(), state.carried("clocks").count())
        )
    assert state_sizes == [(13, 1)] * 3 and state.rows().count() == 3 * 720 - 13
    assert not Path(app.path("checkpoint"), "state").exists()
    with pytest.raises(LogMismatchError):
        meter_with_lateness_limit(app, arrivals.stream(), LatenessPolicy(limit=600))


def test_replay_emits_batches_in_arrival_order(spark, app, folder):
    batches = []
    replay = TopicReplay(spark, f"{folder}/topic")
    replay.release(
        make_df(spark, DELIVERIES_SCHEMA, *DELIVERIES_BY_ARRIVAL[:100][::-1])
    )
    topic = replay.release(
        make_df(spark, DELIVERIES_SCHEMA, *DELIVERIES_BY_ARRIVAL[100:][::-1]),
        min_batches=3,
    )
    app.run(
        topic, lambda batch, _: batches.append(sorted_rows(batch.select("arrived_at")))
    )
    times = [time for batch in batches for time in batch]
    assert (
        len(batches) >= 3
        and times == sorted(times)
        and len(times) == len(DELIVERIES_BY_ARRIVAL)
    )


@pytest.mark.parametrize("rows, rows_per_file", [(3, 0), (90, 1)])
def test_replay_batches_are_independent_of_file_count(
    spark, app, folder, settings, rows, rows_per_file
):
    settings("spark.sql.files.maxRecordsPerFile", rows_per_file)
    deliveries = make_df(
        spark,
        DELIVERIES_SCHEMA,
        *(make_delivery(n, n, n) for n in reversed(range(rows))),
    )
    topic = TopicReplay(spark, f"{folder}/topic").release(deliveries, min_batches=3)
    batches = []
    app.run(
        topic, lambda batch, _: batches.append(sorted_rows(batch.select("msg_offset")))
    )
    assert [len(batch) for batch in batches] == [rows // 3] * 3
    assert [offset for batch in batches for (offset,) in batch] == [*range(rows)]
