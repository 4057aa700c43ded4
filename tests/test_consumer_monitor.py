"""Test consumer interval metrics and backlog against hand-computed values and reference SQL."""

import itertools
import logging

from tests import samples
from tests.feeds import delete_last_commit, read_change_log
from tests.samples import at_second, make_delivery, make_message
from tests.support import assert_matches_sql, make_df, rows_of, sorted_rows
from tickloom.operators.backlog import consumer_backlog
from tickloom.plain_sql import load_statement
from tickloom.schemas import DELIVERIES_SCHEMA
from tickloom.streaming.change_log import Snapshot
from tickloom.streaming.consumer_monitor import monitor_consumer

METRIC_COLUMNS = (
    "interval_start",
    "received",
    "new_messages",
    "total_messages",
    "open_gaps",
)


def test_metrics_are_unaffected_by_mid_interval_restarts_and_batch_replays(
    spark, arrivals, app
):
    rows = sorted(
        samples.edge_case_tables()["deliveries"], key=lambda row: row["arrived_at"]
    )
    for start, end in itertools.pairwise([0, 1, 150, 150, 310, len(rows)]):
        metrics_df = monitor_consumer(app, arrivals.add(rows[start:end]))
        assert_matches_sql(
            metrics_df, load_statement("consumer_lines"), str(arrivals.folder)
        )
        delete_last_commit(app)
    logged_df = read_change_log(spark, app, "consumer").select(
        "topic", "interval_start"
    )
    assert (
        metrics_df.count() - 3
        <= logged_df.count()
        == logged_df.distinct().count()
        < metrics_df.count()
    )


def test_offset_gaps_open_split_and_close(spark, arrivals, app):
    def run_monitor(*deliveries):
        rows = [make_delivery(offset, 0, second) for offset, second in deliveries]
        return sorted_rows(
            monitor_consumer(app, arrivals.add(rows)).select(*METRIC_COLUMNS)
        )

    assert run_monitor((1, 0), (1, 1), (7, 2), (4, 5)) == [
        (at_second(0), 3, 2, 2, 1),
        (at_second(5), 1, 1, 3, 2),
    ]
    # The first delivery is out of order, so it counts in the interval that is still open.
    assert run_monitor((2, 3), (3, 6), (7, 15), (5, 20), (6, 20)) == [
        (at_second(0), 3, 2, 2, 1),
        (at_second(5), 3, 3, 5, 1),
        (at_second(10), 0, 0, 5, 1),
        (at_second(15), 1, 0, 5, 1),
        (at_second(20), 2, 2, 7, 0),
    ]
    state = Snapshot(spark, app.path("consumer"))
    assert (
        rows_of(state.carried("seen")) == [("t", 0, 1, 7)]
        and state.carried("ends").count() == 1
    )
    summary = spark.read.parquet(app.path("summary")).first()
    assert (summary.messages, summary.avg_size, summary.msg_per_s) == (9, 2, 9 / 25)


def test_missing_arrival_times_default_to_batch_time(feed, app, caplog):
    caplog.set_level(logging.INFO, "tickloom")
    metrics_df = monitor_consumer(
        app, feed.add([make_message(n, "ab", 99 * n) for n in (0, 0, 2)])
    )
    assert rows_of(metrics_df.select(*METRIC_COLUMNS[1:])) == [(3, 2, 2, 1)]
    assert '"open_gaps":1' in caplog.text


def test_backlog_counts_pending_messages_at_end_of_each_minute(spark):
    rows = [
        make_delivery(0, -100, 10),
        make_delivery(1, 30, 120),
        make_delivery(1, 35, 500),
        make_delivery(2, 60, 190),
        # Clock skew: one event time is after arrival, the other over twelve hours before it.
        make_delivery(3, 900, 190),
        make_delivery(4, -50_000, 190),
    ]
    backlog = consumer_backlog(make_df(spark, DELIVERIES_SCHEMA, *rows, *rows))
    assert [row[2:] for row in sorted_rows(backlog)] == [
        (at_second(0), 1, 1, 30),
        (at_second(60), 0, 2, 90),
        (at_second(120), 1, 1, 120),
        (at_second(180), 3, 0, None),
    ]
