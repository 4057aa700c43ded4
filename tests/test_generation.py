"""Tests for synthetic trades: distributions, determinism and resumable table fills."""

import datetime as dt
import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    SimulatedCrash,
    get_parquet_mtimes,
    fail_once,
    get_physical_plan,
    rows_of,
    sorted_rows,
)
from tickloom.functions.draws import Band
from tickloom.functions.times import NS_PER_DAY
from tickloom.operators import generation, queries
from tickloom.operators.generation import (
    MarketConfig,
    generate_trades,
    generate_trades_range,
)
from tickloom.operators.lookalike import audit_shares
from tickloom.operators.write_log import write_progress
from tickloom.plans import fill
from tickloom.plans.batch_progress import BatchProgress, compute_batch_metrics
from tickloom.plans.commits import CommitLog
from tickloom.schemas import TRADES_SCHEMA
from tickloom.sources import catalog
from tickloom.sources.dataset import read_table
from tickloom.sources.folders import Folder
from tickloom.workspace import unique_name

DAY = dt.date(2025, 1, 20)


def assert_proportion_close(mask, expected: float) -> None:
    assert abs(np.mean(mask) - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(mask)
    )


@pytest.fixture
def table(spark, folder):
    name = unique_name("trades")
    catalog.create_trades_table(spark, name, f"{folder}/trades")
    return name


def test_samples_match_market_distribution_and_are_independent(spark):
    trades = generate_trades_range(spark, DAY, 2, 100_000).toPandas()
    midnight_ns = (trades.event_date - dt.date(1970, 1, 1)).map(
        lambda delta: delta.days
    ) * NS_PER_DAY
    fractions = {
        "quantity": trades.quantity / 10,
        "venue": (trades.exchange_ts_ns - midnight_ns) / NS_PER_DAY,
        "capture": (trades.local_ts_ns - midnight_ns) / NS_PER_DAY,
    }
    assert not trades.isna().any().any() and set(trades.exchange) == {
        generation.EXCHANGE
    }
    for fraction in fractions.values():
        assert fraction.between(0, 1, inclusive="left").all()
        for decile in range(10):
            assert_proportion_close(np.floor(fraction * 10) == decile, 0.1)

    band_masks = {
        band: trades.price.between(*band[:2], inclusive="left")
        for band in generation.PRICE_BANDS
    }
    assert sum(mask.sum() for mask in band_masks.values()) == len(trades)
    for band, in_band in band_masks.items():
        assert_proportion_close(trades.price[in_band] < (band.low + band.high) / 2, 0.5)
        for symbol, weight in generation.SYMBOL_WEIGHTS.items():
            assert_proportion_close(
                in_band & (trades.symbol == symbol), band.weight * weight
            )

    is_buy = (trades.side == "buy").to_numpy()
    assert_proportion_close(is_buy, 0.5)
    assert_proportion_close(is_buy[1:] & is_buy[:-1], 0.25)
    assert_proportion_close(is_buy[:100_000] & is_buy[100_000:], 0.25)
    assert_proportion_close(is_buy & (fractions["quantity"] < 0.5), 0.25)
    assert_proportion_close(trades.local_ts_ns < trades.exchange_ts_ns, 0.5)


def test_date_range_avoids_shuffle_and_resets_ids_daily(spark):
    trades = generate_trades_range(spark, DAY, 2, 3)
    assert "Exchange" not in get_physical_plan(trades)
    assert trades.dtypes == [
        (field.name, field.dataType.simpleString()) for field in TRADES_SCHEMA
    ]
    noon = dt.datetime(2025, 1, 20, 12)
    etl_times = [noon, noon + dt.timedelta(days=1)]
    assert sorted_rows(trades.select("etl_time", "id")) == [
        (t, n) for t in etl_times for n in range(3)
    ]
    assert sorted_rows(trades.where(col("event_date") == DAY)) == sorted_rows(
        generate_trades(spark, DAY, 3)
    )
    assert generate_trades_range(spark, DAY, 0, 3).isEmpty()
    assert generate_trades(spark, DAY, 0).isEmpty()


def test_rows_depend_on_seed_but_not_on_partitioning_or_batching(
    spark, odd_dir, settings
):
    requests = read_table(spark, odd_dir, "fill_requests").where(
        "records_per_day < 100"
    )
    rows = sorted_rows(generation.generate_requested_trades(requests))
    assert len({(row[0], row[2], row[9]) for row in rows}) == len(rows) == 52
    assert len({row[4] for row in rows}) == 52

    settings("spark.sql.shuffle.partitions", "23")
    batched_df = generation.explode_batch_ids(
        generation.generation_batch_plan(requests)
    )
    assert sorted_rows(generation.sample_trades(batched_df)) == rows
    assert not set(
        rows_of(generation.generate_requested_trades(requests, MarketConfig(seed=1)))
    ) & set(rows)


def test_custom_market_config(spark):
    market = MarketConfig(symbols={"ONLY": 3, "NEVER": 0}, prices=[Band(5.0, 6.0)])
    trades = generate_trades(spark, DAY, 500, market)
    assert trades.where("symbol = 'ONLY' AND price >= 5 AND price < 6").count() == 500
    with pytest.raises(ValueError):
        generate_trades(spark, DAY, 1, MarketConfig(symbols={"A": 0}))


def test_lookalike_trades_match_source_profile(spark, odd_dir):
    profile = queries.generation_profile(spark, odd_dir).toPandas().set_index("symbol")
    trades = queries.lookalike_trades(spark, odd_dir).toPandas()
    assert (
        len(trades) == 70_052
        and not trades.duplicated(["request_id", "event_date", "id"]).any()
    )
    assert set(trades.symbol) == set(profile.index)
    for symbol, stats in profile.iterrows():
        symbol_trades = trades[trades.symbol == symbol]
        assert_proportion_close(trades.symbol == symbol, stats.weight)
        assert_proportion_close(symbol_trades.side == "buy", stats.buy_share)
        assert symbol_trades.price.between(stats.price_low, stats.price_high).all()
        assert symbol_trades.quantity.between(
            0, stats.quantity_high, inclusive="right"
        ).all()


def test_share_audit_passes_valid_data_and_flags_corrupted_data(spark):
    trades = generate_trades(spark, DAY, 20_000)
    valid_audit = audit_shares(trades).toPandas()
    assert len(valid_audit) == 12 and (valid_audit.deviations.abs() < 5).all()
    assert valid_audit.groupby("attribute").cnt.sum().tolist() == [20_000] * 3

    corrupted_df = trades.replace("SOLUSDT", "solusdt", "symbol")
    corrupted_audit = {row.value: row for row in audit_shares(corrupted_df).collect()}
    assert (
        corrupted_audit["SOLUSDT"].cnt == 0
        and corrupted_audit["SOLUSDT"].deviations < -5
    )
    assert (
        corrupted_audit[None].cnt
        == valid_audit.cnt[valid_audit.value == "SOLUSDT"].item()
    )


def test_fill_logs_batches_and_extended_range_appends_only_new_days(
    spark, table, folder
):
    job = fill.fill_days(spark, table, folder, DAY, 1, 10, 4, seed=5)
    assert sorted_rows(job.batches().select("batch_idx", "row_count")) == [
        (0, 4),
        (1, 4),
        (2, 2),
    ]
    (run,) = job.throughput().where("level = 'run'").collect()
    assert (run.batches, run.rows_written) == (3, 10) and run.rows_per_s > 0

    fill.fill_days(spark, table, folder, DAY, 2, 10, 4, seed=5)
    stored_df = spark.table(table).select(*TRADES_SCHEMA.names)
    assert sorted_rows(stored_df) == sorted_rows(
        generate_trades_range(spark, DAY, 2, 10, MarketConfig(seed=5))
    )


@pytest.mark.parametrize(
    "owner, step, on_call",
    [
        (CommitLog, "commit", 2),
        (CommitLog, "_finish", 2),
        (Folder, "move", 8),
        (CommitLog, "_leave", 2),
    ],
)
def test_fill_preserves_completed_days_and_resumes_after_crash(
    spark, table, folder, monkeypatch, owner, step, on_call
):
    monkeypatch.setattr(fill, "ROWS_PER_TASK", 40_000)
    fill_args = (spark, table, folder, DAY, 3, 70_000, 20_000)
    fail_once(monkeypatch, owner, step, on_call)
    with pytest.raises(SimulatedCrash):
        fill.fill_days(*fill_args, concurrency=1)
    assert spark.table(table).where(col("event_date") == DAY).count() == 70_000

    job = fill.fill_days(*fill_args)
    report = job.day_report().select("cnt", "distinct_ids", "batches")
    assert rows_of(report) == [(70_000, 70_000, 4)] * 3
    assert (
        len({row.seconds for row in job.throughput().where("level = 'day'").collect()})
        == 3
    )


@pytest.mark.parametrize("step", [None, "commit", "_finish", "_leave"])
def test_fill_appends_despite_identical_rows_from_earlier_fill(
    spark, table, folder, monkeypatch, step
):
    fill.fill_days(spark, table, f"{folder}/first", DAY, 1, 10, 4)
    second_fill_args = (spark, table, f"{folder}/second", DAY, 1, 10, 4)
    if step:
        fail_once(monkeypatch, CommitLog, step)
        with pytest.raises(SimulatedCrash):
            fill.fill_days(*second_fill_args)
    assert (
        fill.fill_days(*second_fill_args).batches().count() == 3
        and spark.table(table).count() == 20
    )


def test_batches_are_timed_and_reported_before_day_is_committed(
    spark, table, folder, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "tickloom")
    monkeypatch.setattr(fill, "BATCHES_PER_WAVE", 2)
    job = fill.FillJob(spark, table, folder)
    original_report = BatchProgress.report
    observed_counts = []

    def report_spy(*args):
        original_report(*args)
        observed_counts.append(
            (job.progress().count(), job.batches().count(), spark.table(table).count())
        )

    monkeypatch.setattr(BatchProgress, "report", report_spy)
    fill.fill_days(spark, table, folder, DAY, 1, 600_001, 200_000)
    assert (
        observed_counts == [(2, 0, 0), (4, 0, 0)]
        and spark.table(table).count() == 600_001
    )
    batches = job.batches().orderBy("done").collect()
    assert [
        (b.batch_idx, b.row_count, b.done, b.planned, b.rows_done) for b in batches
    ] == [
        (0, 200_000, 1, 4, 200_000),
        (1, 200_000, 2, 4, 400_000),
        (2, 200_000, 3, 4, 600_000),
        (3, 1, 4, 4, 600_001),
    ]
    *full_batch_seconds, single_row_seconds = (batch.seconds for batch in batches)
    assert (
        len(set(full_batch_seconds)) == 3
        and 0 < single_row_seconds < min(full_batch_seconds) / 2
    )
    assert "batch 3: 1 rows in" in caplog.text and "4 of 4 batches done" in caplog.text
    assert write_progress(job.write_log()).agg(F.max("share_done")).first()[0] == 1


def test_job_and_file_counts_are_independent_of_batch_count(spark, table, folder):
    def count_jobs_and_files(batch_size: int) -> tuple[int, int]:
        job_group = unique_name("fill")
        files_before = len(get_parquet_mtimes(folder))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            job = fill.fill_days(
                spark, table, f"{folder}/{job_group}", DAY, 1, 3_000, batch_size
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        batch_sizes = job.batches().where("seconds > 0").groupBy("row_count").count()
        assert rows_of(batch_sizes) == [(batch_size, 3_000 // batch_size)]
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        return len(job_ids), len(get_parquet_mtimes(folder)) - files_before

    assert count_jobs_and_files(3) == count_jobs_and_files(3_000)


def test_timing_markers_are_attributed_to_batches_per_task():
    first_batch = (7, 0, 9, 5)
    second_batch = (7, 1, 9, 5)
    markers = [
        (0, 10**9, 0, *first_batch),
        (2, 3 * 10**9, 0, *first_batch),
        (6, 4 * 10**9, 0, *second_batch),
    ]
    markers += [(101, 2 * 10**9, 1, *first_batch), (100, 0, 1, *first_batch)]
    metrics = [
        (batch["row_count"], round(batch["seconds"]))
        for batch in compute_batch_metrics(markers)
    ]
    assert metrics == [(5, 4), (4, 1)]


def test_fill_rejects_changed_settings(spark, table, folder):
    fill.fill_days(spark, table, folder, DAY, 1, 10, 4)
    for records_per_day, batch_size, seed in [(20, 4, 0), (10, 5, 0), (10, 4, 1)]:
        with pytest.raises(fill.SettingsMismatchError):
            fill.fill_days(
                spark, table, folder, DAY, 1, records_per_day, batch_size, seed
            )
    assert spark.table(table).count() == 10
