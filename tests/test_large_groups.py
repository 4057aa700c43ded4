"""Tests for skew-resistant operators that distribute large groups across tasks."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    lit,
    repeat,
    shiftright,
    spark_partition_id,
    struct,
)

from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows_of,
    sorted_rows,
)
from tickloom.operators import expand, joins, percentiles, running
from tickloom.schemas import DOUBLE, LONG, STRING, schema

VALUES_SCHEMA = schema(key=STRING, at=LONG, value=DOUBLE)


def skewed_rows(count: int = 400) -> list[dict]:
    """Generate rows with unique positions, about half on a hot key, some with null keys or values."""
    rng = random.Random(3)
    return [
        {
            "key": rng.choice(["hot", "hot", "hot", "cold", "", None]),
            "at": position,
            "value": rng.choice(
                [None, 0.0, 2.5, rng.uniform(-9, 9), rng.lognormvariate(0, 9)]
            ),
        }
        for position in rng.sample(range(-500, 500), count)
    ]


def group_rows_by_key(rows: list[dict]) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda row: row["at"]):
        groups.setdefault(row["key"], []).append(row)
    return groups


@pytest.fixture
def many_ranges(settings):
    """Disable AQE coalescing so that small DataFrames keep multiple range partitions."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, monkeypatch, settings, how):
    facts = make_df(spark, VALUES_SCHEMA, *skewed_rows()).repartition(5)
    lookup_rows = [
        {"key": key, "name": name}
        for key, name in [("hot", "h"), (None, "n"), ("x", "x")]
    ]
    lookup = make_df(spark, schema(key=STRING, name=STRING), *lookup_rows)
    broadcast_df = joins.join_lookup(facts, lookup, ["key"], how)
    assert "_salt" not in get_physical_plan(broadcast_df)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    monkeypatch.setattr(joins, "SALTS", 16)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    salted_df = joins.join_lookup(facts, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert sorted_rows(salted_df) == sorted_rows(broadcast_df)
    match_count = sum(row["key"] in ("hot", None) for row in skewed_rows())
    assert salted_df.count() == {"left": 400, "left_anti": 400 - match_count}.get(
        how, match_count
    )


def test_lookup_with_few_large_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    facts = spark.range(3)
    long_string = repeat(lit("x"), 20_000)
    for value in (
        long_string,
        struct(long_string),
        array(long_string),
        create_map(lit(1), long_string),
    ):
        assert "_salt" in get_physical_plan(
            joins.join_lookup(facts, spark.range(1).withColumn("v", value), ["id"])
        )


def test_salted_join_distributes_duplicate_rows(
    spark, monkeypatch, settings, many_ranges
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = spark.range(0, 4000, 1, 40).select(lit("hot").alias("key"))
    joined_df = joins.join_lookup(
        duplicates_df, make_df(spark, VALUES_SCHEMA, {"key": "hot"}), ["key"]
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 4000 / 3


@pytest.mark.parametrize("block_bits", [None, 0, 4, 20])
def test_running_aggregates_match_python_reference(spark, many_ranges, block_bits):
    rows = skewed_rows()
    df = make_df(spark, VALUES_SCHEMA, *rows)
    block = None if block_bits is None else shiftright("at", block_bits)
    expected_sums, expected_maxima = [], []
    for key, group in group_rows_by_key(rows).items():
        seen = []
        for row in group:
            expected_maxima.append(
                (key, row["at"], row["value"], max(seen, default=None))
            )
            seen += [] if row["value"] is None else [row["value"]]
            expected_sums.append(
                (key, row["at"], row["value"], math.fsum(seen) if seen else None)
            )

    value = col("value")
    assert_same_rows(
        rows_of(running.with_running_sums(df, ["key"], ["at"], {"sum": value}, block)),
        expected_sums,
    )
    assert_same_rows(
        rows_of(running.with_preceding_max(df, ["key"], ["at"], "max", value, block)),
        expected_maxima,
    )


def test_running_sum_of_non_negative_values_is_monotonic(spark):
    rng = random.Random(1)
    rows = [
        {"at": position, "value": rng.random() if position % 8 else 0.0}
        for position in range(2000)
    ]
    result_df = running.with_running_sums(
        make_df(spark, VALUES_SCHEMA, *rows),
        [],
        ["at"],
        {"sum": col("value")},
        shiftright("at", 3),
    )
    sums = [total for _, total in sorted_rows(result_df.select("at", "sum"))]
    assert all(previous <= current for previous, current in itertools.pairwise(sums))


@pytest.mark.parametrize("sort_rows", [percentiles.SORT_ROWS, 0])
def test_percentiles_match_numpy(spark, monkeypatch, many_ranges, sort_rows):
    monkeypatch.setattr(percentiles, "SORT_ROWS", sort_rows)
    rows = skewed_rows(900) + [{"key": "single", "at": 0, "value": -7.0}]
    rows += [{"key": "narrow", "at": n, "value": 1 + n * 1e-7} for n in range(200)]
    rows += [
        {"key": "wide", "at": 0, "value": v}
        for v in (-1e300, -5e-324, -0.0, 5e-324, 1e300)
    ]
    df = make_df(spark, VALUES_SCHEMA, *rows, {"key": "nothing", "at": 5})
    percentile_levels = {"least": 0, "p1": 1, "p50": 50, "p99": 99, "greatest": 100}
    measures = {"last_at": (F.max, col("at"))}

    for percentile_fn, method, default in [
        (percentiles.interpolated_percentiles, "linear", 0.0),
        (percentiles.discrete_percentiles, "inverted_cdf", None),
    ]:
        expected = [("nothing", 0, 5, *[default] * len(percentile_levels))]
        for key, group in group_rows_by_key(rows).items():
            values = [row["value"] for row in group if row["value"] is not None]
            numpy_percentiles = np.percentile(
                values, list(percentile_levels.values()), method=method
            ).tolist()
            expected.append((key, len(values), group[-1]["at"], *numpy_percentiles))
        assert_same_rows(
            rows_of(percentile_fn(df, "value", percentile_levels, ["key"], measures)),
            expected,
        )


def test_percentiles_without_grouping_keys(spark):
    df = make_df(
        spark, VALUES_SCHEMA, *({"value": value} for value in (1.0, 2.0, 3.0, 10.0))
    )
    percentile_levels = {"p50": 50, "p95": 95, "p99": 99}
    assert_same_rows(
        rows_of(percentiles.interpolated_percentiles(df, "value", percentile_levels)),
        [(4, 2.5, 8.95, 9.79)],
    )
    assert rows_of(
        percentiles.interpolated_percentiles(df.limit(0), "value", percentile_levels)
    ) == [(0, 0, 0, 0)]
    with pytest.raises(ValueError):
        percentiles.interpolated_percentiles(df, "value", {"p": 101})


def test_replicate_rows_distributes_large_fanout_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(expand, "CHUNK_ROWS", 10)
    counts_df = make_df(
        spark, VALUES_SCHEMA, *({"key": str(n), "at": n} for n in (-1, 0, 1, 10, 995))
    )
    replicated_df = expand.replicate_rows(counts_df, col("at"), "n")
    assert sorted_rows(replicated_df.select("at", "n")) == [
        (c, n) for c in (1, 10, 995) for n in range(c)
    ]
    assert (
        replicated_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_backfill_days_repeats_rows_unchanged(spark):
    df = make_df(spark, VALUES_SCHEMA, {"key": "a", "at": 1}, {"key": "a", "at": 1})
    backfilled_df = expand.backfill_days(df, dt.date(2024, 2, 28), 3)
    days = [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert sorted_rows(backfilled_df) == [
        ("a", 1, None, day) for day in days for _ in range(2)
    ]
    assert expand.backfill_days(df, days[0], 0).isEmpty()


def test_with_event_date_adds_date_and_optional_etl_time(spark):
    day = dt.date(2025, 1, 20)
    assert rows_of(expand.with_event_date(spark.range(1), day)) == [(0, day, None)]
    result_df = expand.with_event_date(spark.range(1), day, etl_time=True)
    assert rows_of(result_df) == [(0, day, dt.datetime(2025, 1, 20, 12))]
