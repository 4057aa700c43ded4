"""Tests for fitted models using brute-force references, held-out rows and degenerate data."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    UTC,
    assert_same_rows,
    get_dataset_dir,
    make_df,
    fetch_sql_rows,
    rows_of,
    sorted_rows,
)
from tickloom.models import load_models, queries
from tickloom.models.price_bands import fit_price_bands
from tickloom.models.symbol_clusters import FEATURES, cluster_symbols
from tickloom.models.volume_forecast import forecast_daily_volume
from tickloom.operators.load_log import attempts
from tickloom.plain_sql import load_statement
from tickloom.schemas import LOAD_LOG_SCHEMA, TRADES_SCHEMA
from tickloom.sources.dataset import read_table

SPLIT = queries.LOAD_MODEL_SPLIT
TRAIN_FILTER = f"start_us < {int(SPLIT.timestamp()) * 10**6}"


def bands_by_brute_force(prices: list[float], max_steps: int = 50) -> list[tuple]:
    prices = np.array(prices)
    x = np.log10(prices)
    centroids, labels = x.min() + (x.max() - x.min()) / 5 * (np.arange(5) + 0.5), None
    for _ in range(max_steps):
        previous_labels, labels = labels, np.abs(x[:, None] - centroids).argmin(axis=1)
        centroids = np.array(
            [
                x[labels == n].mean() if n in labels else c
                for n, c in enumerate(centroids)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    prices_by_band = {n: prices[labels == n] for n in set(labels.tolist())}
    return [
        (
            n + 1,
            len(p),
            len(p) / len(x),
            float(p.min()),
            float(p.max()),
            float(10 ** centroids[n]),
        )
        for n, p in prices_by_band.items()
    ]


@pytest.mark.parametrize(
    ("tables", "max_steps"),
    [("standard_dir", 50), ("standard_dir", 2), ("odd_dir", 50)],
)
def test_price_bands_match_brute_force(spark, request, tables, max_steps):
    data_dir = request.getfixturevalue(tables)
    prices = [
        price
        for (price,) in fetch_sql_rows(
            data_dir, "SELECT price FROM trades WHERE price > 0"
        )
    ]
    bands_df = fit_price_bands(
        read_table(spark, data_dir, "trades"), max_steps=max_steps
    )
    assert_same_rows(rows_of(bands_df), bands_by_brute_force(prices, max_steps))


@pytest.mark.parametrize("prices", [[7.0, 7.0], [1.0, 10.0, 1e5], [0.001, 0.002, 1e6]])
def test_price_bands_with_ties_and_empty_bands(spark, prices):
    bands_df = fit_price_bands(
        make_df(spark, TRADES_SCHEMA, *({"price": price} for price in prices))
    )
    assert_same_rows(rows_of(bands_df), bands_by_brute_force(prices))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clustering_converges_with_low_within_cluster_variance(spark, scale):
    clusters_pdf = queries.symbol_clusters(spark, get_dataset_dir(scale)).toPandas()
    expected_features = fetch_sql_rows(
        get_dataset_dir(scale),
        f"""SELECT symbol, ln(count(*)), avg(ln(price * quantity)),
                   ln(0.01 + stddev_samp(ln(price)))
            FROM ({load_statement("priced_trades")}) GROUP BY symbol HAVING count(*) > 1""",
    )
    assert_same_rows(
        list(clusters_pdf[["symbol", *FEATURES]].itertuples(index=False, name=None)),
        expected_features,
    )

    points = clusters_pdf[list(FEATURES)].to_numpy()
    points, labels = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), clusters_pdf.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.5 * (points**2).sum()
    )


def test_clustering_recovers_four_synthetic_clusters(spark):
    rng = random.Random(2)
    # Trade count, base price and log-price spread for each cluster.
    cluster_specs = [(3, 1.0, 0.0), (3, 1e4, 2.0), (60, 1.0, 2.0), (60, 1e4, 0.0)]
    rows = [
        {
            "symbol": f"{label}-{n}",
            "price": price * math.exp(spread * (t % 2)),
            "quantity": quantity,
        }
        for label, (trade_count, price, spread) in enumerate(cluster_specs)
        for n in range(6)
        for quantity in [rng.uniform(1, 2)]
        for t in range(trade_count)
    ]
    rows += [
        {"symbol": None, "price": 1.0, "quantity": 1.0},
        {"symbol": "FREE", "price": 0.0},
    ] * 2
    assignments = rows_of(
        cluster_symbols(make_df(spark, TRADES_SCHEMA, *rows)).select(
            "symbol", "cluster_no"
        )
    )
    label_pairs = {(symbol[0], cluster) for symbol, cluster in assignments}
    assert (
        len(assignments) == 24
        and len(label_pairs) == len({cluster for _, cluster in label_pairs}) == 4
    )


@pytest.mark.parametrize("symbols", [["A"], ["A", "B"]])
def test_single_symbol_or_identical_features_yield_one_cluster(spark, symbols):
    rows = [
        {"symbol": symbol, "price": 2.0, "quantity": 1.0}
        for symbol in symbols * 2 + ["ONCE"]
    ]
    result_df = cluster_symbols(make_df(spark, TRADES_SCHEMA, *rows)).select(
        "symbol", "cluster_no"
    )
    assert sorted_rows(result_df) == [(symbol, 0) for symbol in symbols]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_day_baseline(spark, scale):
    forecast_df = queries.daily_volume_forecast(spark, get_dataset_dir(scale))
    expected = fetch_sql_rows(
        get_dataset_dir(scale),
        """
        SELECT symbol, event_date, sum(quantity) AS qty, lag(qty) OVER days
        FROM trades
        WHERE symbol IS NOT NULL AND quantity > 0
        GROUP BY symbol, event_date
        WINDOW days AS (PARTITION BY symbol ORDER BY event_date)
        QUALIFY row_number() OVER days > 7 AND event_date > max(event_date) OVER () - 14
        """,
    )
    assert_same_rows(rows_of(forecast_df.drop("predicted_qty")), expected)
    forecast_pdf = forecast_df.toPandas()
    errors = [
        np.abs(np.log(forecast_pdf[name] / forecast_pdf.qty)).mean()
        for name in ("predicted_qty", "previous_qty")
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_forecast_has_no_same_day_or_future_data_leakage(spark, odd_dir):
    trades_df = read_table(spark, odd_dir, "trades").where("event_date < '2025-04-11'")
    on_or_after_cutoff = col("event_date") >= dt.date(2025, 4, 5)
    perturbed_df = trades_df.withColumn(
        "quantity", col("quantity") * when(on_or_after_cutoff, 50).otherwise(1)
    )
    expected, actual = (
        rows_of(
            forecast_daily_volume(df).where("event_date <= '2025-04-05'").drop("qty")
        )
        for df in (trades_df, perturbed_df)
    )
    assert expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("days", [8, 22, 30])
def test_forecast_predicts_constant_volume(spark, days):
    start_date = dt.date(2025, 1, 1)
    rows = [
        {"symbol": "A", "event_date": start_date + dt.timedelta(n), "quantity": 4.0}
        for n in range(days)
    ]
    forecast_pdf = forecast_daily_volume(
        make_df(spark, TRADES_SCHEMA, *rows)
    ).toPandas()
    assert forecast_pdf.predicted_qty.tolist() == pytest.approx(
        [4.0] * min(14, days - 7)
    )


def test_forecast_learns_weekly_seasonality(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(70)]
    rows = [
        {
            "symbol": symbol,
            "event_date": day,
            "quantity": base_qty * (0.2 if day.weekday() > 4 else 1),
        }
        for symbol, base_qty in [
            ("SMALL", 5.0),
            ("LARGE", 5e6),
            (None, 1.0),
            ("REFUNDS", -1.0),
        ]
        for day in days
    ]
    forecast_pdf = forecast_daily_volume(
        make_df(spark, TRADES_SCHEMA, *rows)
    ).toPandas()
    assert len(forecast_pdf) == 28
    assert forecast_pdf.predicted_qty.tolist() == pytest.approx(
        forecast_pdf.qty.tolist(), rel=0.1
    )


def test_load_models_recover_synthetic_durations_and_failure_rates(spark):
    def make_load_record(day: int, size_gb: int, concurrency: int, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "label": f"{day} {size_gb} {concurrency}",
            "concurrency": concurrency,
            "http_status": 500 if run_id < concurrency else 200,
            "body": '{"Status":"Success"}',
            "seconds": 0.0 if run_id == 19 else 8 * size_gb * concurrency**0.5,
            "file_bytes": size_gb * 10**9,
            "started_at": dt.datetime(2025, 4, day, tzinfo=UTC),
        }

    rows = [
        make_load_record(9, size_gb, level, n)
        for size_gb in (1, 4)
        for level in (1, 2, 8)
        for n in range(20)
    ]
    rows += [make_load_record(10, 2, level, 10) for level in (1, 4, 8)]
    loads_df = attempts(make_df(spark, LOAD_LOG_SCHEMA, *rows, *rows[:30]))
    durations_pdf = load_models.predict_durations(loads_df, SPLIT).toPandas()
    assert durations_pdf.predicted_seconds.tolist() == pytest.approx(
        durations_pdf.seconds.tolist(), rel=0.02
    )
    risks = [
        risk for *_, risk in sorted_rows(load_models.predict_failures(loads_df, SPLIT))
    ]
    assert risks == pytest.approx([0.05, 0.2, 0.4], abs=0.03)


def test_duration_model_outperforms_median_baseline(spark):
    data_dir = get_dataset_dir("sf0.1")
    loads_pdf = queries.load_duration_model(spark, data_dir).toPandas()
    valid_loads_sql = f"FROM ({load_statement('load_attempts')}) WHERE ok AND seconds > 0 AND file_bytes > 0"
    ((median,),) = fetch_sql_rows(
        data_dir, f"SELECT median(seconds) {valid_loads_sql} AND {TRAIN_FILTER}"
    )
    assert fetch_sql_rows(
        data_dir, f"SELECT count(*) {valid_loads_sql} AND NOT {TRAIN_FILTER}"
    ) == [(len(loads_pdf),)]
    errors = [
        (abs(prediction - loads_pdf.seconds) / loads_pdf.seconds).median()
        for prediction in (loads_pdf.predicted_seconds, median)
    ]
    assert errors[0] <= 0.5 * errors[1]


def test_failure_model_meets_auc_threshold_and_outperforms_base_rate(spark):
    data_dir = get_dataset_dir("sf0.1")
    loads_pdf = queries.load_failure_model(spark, data_dir).toPandas()
    from_clause = f"FROM ({load_statement('load_attempts')})"
    ((base_rate,),) = fetch_sql_rows(
        data_dir, f"SELECT avg((NOT ok)::INTEGER) {from_clause} WHERE {TRAIN_FILTER}"
    )
    assert fetch_sql_rows(
        data_dir, f"SELECT count(*) {from_clause} WHERE NOT {TRAIN_FILTER}"
    ) == [(len(loads_pdf),)]
    failed = loads_pdf.failed.to_numpy()
    risk = loads_pdf.failure_risk.to_numpy()
    assert (np.sign(risk[failed, None] - risk[~failed]).mean() + 1) / 2 >= 0.65
    assert ((risk - failed) ** 2).mean() < ((base_rate - failed) ** 2).mean()


@pytest.mark.parametrize(
    "predict", [load_models.predict_durations, load_models.predict_failures]
)
def test_holdout_loads_do_not_leak_into_training(spark, odd_dir, predict):
    loads_df = attempts(read_table(spark, odd_dir, "load_log"))
    is_holdout = col("started_at") >= SPLIT
    slower_df = loads_df.withColumn(
        "seconds", col("seconds") * when(is_holdout, 9).otherwise(1)
    )
    perturbed_df = slower_df.withColumn(
        "ok", col("ok") & (~is_holdout | (predict is load_models.predict_durations))
    )
    expected_df, actual_df = (
        predict(df, SPLIT).drop("seconds", "failed") for df in (loads_df, perturbed_df)
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_load_models_with_zero_or_one_training_row(spark):
    def make_load_record(day: int, file_bytes: int) -> dict:
        return {
            "label": str(day),
            "concurrency": 2,
            "http_status": 200,
            "body": '{"Status":"Success"}',
            "seconds": 3.0,
            "file_bytes": file_bytes,
            "started_at": dt.datetime(2025, 4, day, tzinfo=UTC),
        }

    cases = [
        ([], None, None),
        ([make_load_record(9, 5)], pytest.approx(3), pytest.approx(0)),
    ]
    for train_rows, expected_seconds, expected_risk in cases:
        loads_df = attempts(
            make_df(spark, LOAD_LOG_SCHEMA, *train_rows, make_load_record(10, 10**18))
        )
        assert (
            load_models.predict_durations(loads_df, SPLIT).first().predicted_seconds
            == expected_seconds
        )
        assert (
            load_models.predict_failures(loads_df, SPLIT).first().failure_risk
            == expected_risk
        )
