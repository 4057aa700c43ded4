"""Tests for trade reports: hand-calculated results, query plans and approximation error bounds."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.support import (
    assert_rank_between,
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows_of,
)
from tickloom.operators import intraday, quality, reports, sketches
from tickloom.plans.report_suite import STANDARD_REPORTS
from tickloom.schemas import TRADES_SCHEMA
from tickloom.sources.dataset import read_table

SECOND_NS = 10**9


def january(day: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=day - 1)


def make_trade(day: int = 1, **columns) -> dict:
    return {
        "symbol": "AAA",
        "event_date": january(day),
        "price": 1.0,
        "quantity": 1.0,
    } | columns


@pytest.fixture(scope="module")
def trades(spark):
    field_names = ("symbol", "id", "day", "side", "price", "quantity")
    rows = [
        ("AAA", 1, 1, "buy", 10.0, 1.0),
        ("AAA", 2, 1, "sell", 20.0, 3.0),
        ("AAA", 3, 2, "buy", 30.0, 2.0),
        ("AAA", 3, 4, "sell", 40.0, 2.0),
        ("BBB", 5, 1, "buy", 5.0, 0.0),
        ("BBB", 6, 2, "BUY", 7.0, 4.0),
        ("BBB", 7, 2, "sell", None, 1.0),
        ("ZZZ", 8, 1, "sell", 1.0, 0.0),
    ]
    return make_df(
        spark,
        TRADES_SCHEMA,
        *(make_trade(**dict(zip(field_names, row))) for row in rows),
    )


def test_vwap_denominator_includes_trades_with_null_price(trades):
    assert rows_of(reports.vwap_by_symbol(trades)) == [
        ("AAA", 26.25, 8),
        ("BBB", 5.6, 5),
    ]


def test_vwap_deviation_sorts_zero_volume_symbol_last(trades):
    rows = rows_of(reports.daily_vwap_deviation(trades))
    assert rows[0] == ("AAA", january(4), 40, 26.25, 13.75)
    assert rows[-1] == ("ZZZ", january(1), 1, None, None)


def test_day_over_day_changes_are_null_after_missing_day(trades):
    changes = [row[4:] for row in rows_of(reports.day_over_day(trades))]
    all_null = (None, None, None)
    assert changes == [
        all_null,
        (-2, -0.5, 15),
        all_null,
        all_null,
        (5, None, 2),
        all_null,
    ]


def test_side_imbalance_matches_side_case_sensitively(trades):
    assert rows_of(reports.side_imbalance(trades))[:4] == [
        ("AAA", january(4), 0, 2, 0, None, 8),
        ("BBB", january(2), 0, 1, 0, None, 5),
        ("AAA", january(2), 2, 0, None, None, 8),
        ("AAA", january(1), 1, 3, 1 / 3, -10, 8),
    ]


def test_top_days_breaks_volume_ties_by_earliest_date(trades):
    assert rows_of(reports.top_days_by_volume(trades, 2))[:3] == [
        ("AAA", january(1), 4),
        ("AAA", january(2), 2),
        ("BBB", january(2), 5),
    ]


def test_rollup_sorts_days_descending_with_grand_total_last(trades):
    rows = rows_of(reports.volume_rollup(trades))
    assert [qty for level, _, _, qty in rows if level == "day"] == [2, 7, 4]
    assert len(rows) == 10 and rows[-1] == ("total", None, None, 13)


def test_counts_and_estimates_are_exact_for_symbols_with_few_trades(trades):
    assert rows_of(reports.trade_count(trades)) == [(8,)]
    assert rows_of(reports.count_by_symbol(trades)) == [
        ("ZZZ", 1),
        ("BBB", 3),
        ("AAA", 4),
    ]
    assert rows_of(reports.count_by_symbol_day(trades))[-1] == ("BBB", january(2), 2)
    assert rows_of(reports.distinct_trades(trades)) == [
        ("AAA", 3),
        ("BBB", 3),
        ("ZZZ", 1),
    ]
    assert rows_of(reports.quantity_tail(trades)) == [
        ("BBB", 4, 5),
        ("AAA", 3, 8),
        ("ZZZ", 0, 0),
    ]


@pytest.mark.parametrize(
    ("days", "figures"),
    [
        (5, None),
        (6, (700 / 6, 100 / 6**0.5)),
        (14, (1500 / 14, 100 / 14**0.5)),
        (20, (1500 / 14, 100 / 14**0.5)),
    ],
)
def test_price_anomaly_requires_six_days_of_data(spark, days, figures):
    rows = [
        make_trade(2 * n, price=200.0 if n == days else 100.0)
        for n in range(1, days + 1)
    ]
    expected = [("AAA", january(2 * days), 200.0, *figures)] if figures else []
    assert_same_rows(
        rows_of(reports.price_anomalies(make_df(spark, TRADES_SCHEMA, *rows))), expected
    )


def test_rounding_error_is_not_flagged_as_anomaly(spark):
    rows = [make_trade(day, price=0.1) for day in range(1, 15)] + [
        make_trade(14, price=0.1)
    ] * 2
    assert reports.price_anomalies(make_df(spark, TRADES_SCHEMA, *rows)).isEmpty()


@pytest.mark.parametrize("report", STANDARD_REPORTS, ids=lambda report: report.name)
def test_report_plan_has_one_pruned_scan_and_no_joins(spark, standard_dir, report):
    plan = get_physical_plan(
        report.build(read_table(spark, standard_dir, "trades")).limit(report.kept_rows)
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "local_ts_ns" not in plan and "rangepartitioning" not in plan


@pytest.fixture(scope="module")
def busy_trades(spark):
    """Return 300,000 trades for one symbol over ten days.

    Quantities range from 1 to 300,000, and there are 50,000 distinct IDs.
    """
    row_index = col("id")
    return spark.range(0, 300_000, 1, 7).select(
        lit("AAA").alias("symbol"),
        (row_index % 50_000).alias("id"),
        (row_index * 7_919 % 300_000 + 1.0).alias("quantity"),
        date_add(lit(january(1)), (row_index / 30_000).cast("int")).alias("event_date"),
    )


def test_estimates_for_high_volume_symbol_are_within_error_bounds(busy_trades):
    ((_, q99, _),) = rows_of(reports.quantity_tail(busy_trades))
    assert 0.989 * 300_000 <= q99 <= 0.991 * 300_000
    ((_, distinct_count),) = rows_of(reports.distinct_trades(busy_trades))
    assert distinct_count == pytest.approx(50_000, rel=0.08)
    duplicated_df = busy_trades.unionByName(busy_trades).repartition(3)
    assert rows_of(reports.distinct_trades(duplicated_df)) == [("AAA", distinct_count)]

    periods = rows_of(
        sketches.distinct_ids_by_period(sketches.daily_id_sketches(busy_trades))
    )
    assert len(periods) == 4
    assert all(estimate == pytest.approx(50_000, rel=0.08) for *_, estimate in periods)

    trades_pdf = busy_trades.toPandas()
    for _, day, count, max_qty, q99 in rows_of(
        sketches.rolling_quantity_tail(busy_trades)
    ):
        window_quantities = trades_pdf[
            trades_pdf.event_date.between(day - dt.timedelta(days=6), day)
        ].quantity
        assert (count, max_qty) == (len(window_quantities), window_quantities.max())
        assert_rank_between(q99, sorted(window_quantities), 0.985, 0.995)


def test_trailing_vwap_evicts_large_trade_at_exact_boundary_without_precision_loss(
    spark,
):
    rows = [
        make_trade(exchange_ts_ns=5, quantity=1e18),
        make_trade(exchange_ts_ns=6, quantity=0.25, price=2.0),
        make_trade(exchange_ts_ns=300 * SECOND_NS + 5, quantity=0.75, price=6.0),
        make_trade(exchange_ts_ns=300 * SECOND_NS + 6, quantity=0.25, price=2.0),
    ]
    windows = sorted(
        rows_of(intraday.trailing_vwap(make_df(spark, TRADES_SCHEMA, *rows)))
    )
    assert [row[2:] for row in windows[2:]] == [(2, 1.0, 5.0), (2, 1.0, 5.0)]


@pytest.mark.parametrize("seconds", [1, 7, 300])
def test_trailing_vwap_matches_brute_force(spark, seconds):
    rng = random.Random(seconds)
    rows = [
        make_trade(
            exchange_ts_ns=rng.randrange(-60, 60) * seconds * SECOND_NS // 20
            + rng.randrange(-1, 2),
            price=rng.uniform(1, 2),
            quantity=rng.uniform(1, 9),
        )
        for _ in range(150)
    ]
    expected = []
    for end_ns in {row["exchange_ts_ns"] for row in rows}:
        window = [
            row
            for row in rows
            if 0 <= end_ns - row["exchange_ts_ns"] < seconds * SECOND_NS
        ]
        qty = sum(row["quantity"] for row in window)
        notional = sum(row["price"] * row["quantity"] for row in window)
        expected.append(("AAA", end_ns, len(window), qty, notional / qty))
    assert_same_rows(
        rows_of(intraday.trailing_vwap(make_df(spark, TRADES_SCHEMA, *rows), seconds)),
        expected,
    )


def test_finds_id_gaps_at_bitmap_word_and_int64_boundaries(spark):
    ids = [
        -(2**63),
        -(2**63) + 2,
        -1,
        0,
        62,
        63,
        64,
        66,
        2**22 - 1,
        2**22,
        2**63 - 3,
        2**63 - 1,
    ]
    rows = [make_trade(id=trade_id, exchange="north") for trade_id in ids]
    gaps_df = quality.find_trade_id_gaps(make_df(spark, TRADES_SCHEMA, *rows))
    expected = [(a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b - a > 1]
    assert sorted(row[3:] for row in rows_of(gaps_df)) == expected
