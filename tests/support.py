"""Helpers for building small DataFrames and comparing results with reference SQL."""

import datetime as dt
import itertools
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.dataset import records_to_dataframe

UTC = dt.timezone.utc
TOLERANCE = 1e-9
DERBY_JDBC_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


class SimulatedCrash(BaseException):
    """Simulates an abrupt job crash that bypasses ``except Exception`` handlers."""


def get_dataset_dir(scale: str) -> str:
    """Return the directory of the standard tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null."""
    return records_to_dataframe(spark, rows, schema)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with a view registered for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(rows_of(df), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query over the standard tables in ``data_dir`` and return its rows as tuples."""
    return _to_tuples(run_sql(data_dir, sql))


def assert_rank_between(value, sorted_values: list, low: float, high: float) -> None:
    """Assert ``value`` is between the quantiles ``low`` and ``high``, rounded outward to ranks."""
    count = len(sorted_values)
    min_rank = max(1, math.floor(low * count))
    max_rank = min(count, math.ceil(high * count))
    assert sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def get_parquet_mtimes(path: str) -> dict[str, int]:
    """Map each Parquet file under ``path`` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")
    }


def fail_once(
    monkeypatch, target, name: str, on_call=1, after=False, error=SimulatedCrash
) -> None:
    """Patch ``target.name`` to raise ``error`` on call ``on_call``, before or ``after`` it runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise error

    monkeypatch.setattr(target, name, wrapper)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert ``df`` has the same columns, types and rows as the query, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert both lists have the same rows in any order, comparing floats within ``TOLERANCE``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize(value):
        if isinstance(value, dt.datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    return list(
        zip(*([normalize(v) for v in column.to_pylist()] for column in table.columns))
    )


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so floating-point error cannot reorder keyed rows."""
    exact = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    rounded = [float(f"{v:.7g}") if isinstance(v, float) else -math.inf for v in row]
    return exact, rounded


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return got == wanted
