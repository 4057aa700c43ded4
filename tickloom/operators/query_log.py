"""Statistics over the log of timed report executions.

Duplicate log rows count as one execution. An execution failed if its error is non-null, even if
empty. Durations of failed executions are included unless a function says otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    substring,
    try_divide,
)

from tickloom.functions.errors import normalize_error_message, failure_aggregates
from tickloom.functions.numbers import ratio_if_positive
from tickloom.functions.times import finish_time, seconds_between
from tickloom.operators.percentiles import interpolated_percentiles
from tickloom.operators.running import with_preceding_max
from tickloom.workspace import checkpoint_dataframe

ERROR_PREFIX = "ERROR: "
ERROR_CHARACTERS = 200

_EXECUTION_KEY = ("run_id", "query_no", "repeat_no")
_LATENCY_PERCENTILES = {"min": 0, "p50": 50, "p95": 95, "p99": 99, "max": 100}


def _deduplicate_executions(query_runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per execution, reducing ``error`` to a ``failed`` flag before the shuffle."""
    columns = dict.fromkeys([*_EXECUTION_KEY, "seconds", "started_at", *extra_columns])
    return query_runs.select(
        *columns, col("error").isNotNull().alias("failed")
    ).distinct()


def summarize_latency(
    query_runs: DataFrame,
    by: Sequence[str] = ("table_name", "query_no"),
    include_failed: bool = True,
) -> DataFrame:
    """Compute min, mean, max and exact percentile latencies per report and table.

    A renamed report still produces one row, under its latest name.
    """
    executions = _deduplicate_executions(query_runs, "query_name", *by)
    if not include_failed:
        executions = executions.filter(~col("failed"))
    summary = interpolated_percentiles(
        checkpoint_dataframe(executions),
        "seconds",
        {
            f"{name}_seconds": percentile
            for name, percentile in _LATENCY_PERCENTILES.items()
        },
        by,
        measures={
            "latest": (
                F.max,
                struct("started_at", "run_id", "repeat_no", "query_name"),
            ),
            "failed": (F.sum, col("failed").cast("long")),
            "sum_seconds": (F.sum, col("seconds")),
        },
    )
    return summary.select(
        *by,
        "latest.query_name",
        col("cnt").alias("runs"),
        "failed",
        "min_seconds",
        try_divide("sum_seconds", "cnt").alias("avg_seconds"),
        "p50_seconds",
        "p95_seconds",
        "p99_seconds",
        "max_seconds",
    )


def summarize_workload(
    query_runs: DataFrame, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Summarize attempts, failures, wall time and queries per second for each suite run."""
    failed = col("failed")
    wall_seconds = seconds_between(
        F.min("started_at"), F.max(finish_time("started_at", col("seconds")))
    )
    return (
        _deduplicate_executions(query_runs, *by)
        .groupBy(*by)
        .agg(
            count("*").alias("total"),
            count_if(~failed).alias("succeeded"),
            count_if(failed).alias("failed"),
            wall_seconds.alias("wall_seconds"),
            F.sum("seconds").alias("sum_seconds"),
            avg("seconds").alias("avg_seconds"),
        )
        .withColumn(
            "queries_per_s", ratio_if_positive(col("total"), col("wall_seconds"))
        )
    )


def compare_runs(query_runs: DataFrame) -> DataFrame:
    """Compare each report's median latency in a run with its previous run on the same table.

    Only successful executions count, so a run in which the report always failed is skipped.
    """
    report_key = ["table_name", "query_no"]
    order_by = ["first_started_at", "run_id"]
    medians = interpolated_percentiles(
        _deduplicate_executions(query_runs.filter(col("error").isNull()), "table_name"),
        "seconds",
        {"p50_seconds": 50},
        by=[*report_key, "run_id"],
        measures={"first_started_at": (F.min, col("started_at"))},
    )
    return with_preceding_max(
        medians, report_key, order_by, "previous", struct(*order_by, "p50_seconds")
    ).select(
        *report_key,
        "run_id",
        col("cnt").alias("executions"),
        "first_started_at",
        "p50_seconds",
        col("previous.run_id").alias("previous_run_id"),
        col("previous.p50_seconds").alias("previous_p50_seconds"),
        try_divide("p50_seconds", "previous.p50_seconds").alias("ratio"),
    )


def failure_reasons(query_runs: DataFrame) -> DataFrame:
    """Summarize failed executions and their time spent by report and error pattern."""
    failures = query_runs.filter(col("error").isNotNull())
    return (
        _deduplicate_executions(
            failures.withColumn("pattern", normalize_error_message(col("error"))),
            "pattern",
        )
        .groupBy("query_no", "pattern")
        .agg(*failure_aggregates())
    )


def format_executions(query_runs: DataFrame) -> DataFrame:
    """Format executions for the CSV report: seconds to six decimals, and the row count or error."""
    error_text = concat(lit(ERROR_PREFIX), substring("error", 1, ERROR_CHARACTERS))
    return query_runs.select(
        "run_id",
        col("query_no").alias("id"),
        col("query_name").alias("name"),
        col("repeat_no").alias("repeat"),
        call_function("format_number", col("seconds"), lit("0.000000")).alias(
            "seconds"
        ),
        coalesce(error_text, col("result_rows").cast("string")).alias("result_rows"),
    ).distinct()
