"""Tests comparing each named query with its reference SQL on standard, dirty and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tickloom import plain_sql
from tickloom.registry import discover_queries
from tickloom.streaming import queries as streams

QUERIES = discover_queries()
# Streaming jobs whose final output must match a batch SQL statement.
SQL_NAME_OVERRIDES = {
    "stream_trade_ingest": "feed_trades",
    "stream_price_anomalies": "price_anomalies",
}
SQL_NAME_BY_QUERY = {
    name: name for name in QUERIES if name in plain_sql.names()
} | SQL_NAME_OVERRIDES
APPROXIMATE_QUERIES = sorted(set(QUERIES) - set(SQL_NAME_BY_QUERY))

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


def check_against_sql(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result_df, plain_sql.load_statement(SQL_NAME_BY_QUERY[name]), data_dir
    )
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each uses only one core on small tables."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            check_against_sql, spark, name, request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["standard_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_query_without_sql_runs_on_empty_tables(spark, empty_dir, monkeypatch, name):
    monkeypatch.setattr(streams, "CONSUME_SECONDS", 1)
    expected_counts = {
        "trade_report_suite": 12,
        "stream_parse_cost": 2,
        "stream_timed_consumption": 1,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )


def test_every_query_has_single_line_docstring():
    assert all(
        query.__doc__ and "\n" not in query.__doc__ for query in QUERIES.values()
    )
