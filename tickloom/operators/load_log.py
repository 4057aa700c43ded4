"""Statistics on file load attempts, derived from the data store's raw responses.

Duplicate log rows count as one attempt. An attempt succeeded if the HTTP status is 200 and
the body is a JSON object whose ``Status`` or ``status`` is exactly ``Success``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    first,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.functions import json_fields
from tickloom.functions.errors import normalize_error_message, failure_aggregates
from tickloom.functions.numbers import BYTES_PER_GB, ratio_if_positive
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    finish_time,
    period_start,
    seconds_between,
)
from tickloom.operators.expand import date_spine
from tickloom.operators.joins import join_lookup
from tickloom.operators.parsing import with_lenient_json
from tickloom.operators.percentiles import interpolated_percentiles
from tickloom.operators.running import with_running_sums
from tickloom.workspace import checkpoint_dataframe

ATTEMPT_KEY = ("run_id", "label")


def _is_successful() -> Column:
    doc = col("doc")
    capitalized_ok, lowercase_ok = (
        json_fields.field_equals(doc, name, "Success") for name in ("Status", "status")
    )
    return col("http_status").eqNullSafe(200) & (capitalized_ok | lowercase_ok)


def with_success_flag(load_log: DataFrame) -> DataFrame:
    """Replace the response columns with an ``ok`` flag.

    Does not deduplicate. Supports streaming DataFrames.
    """
    parsed = with_lenient_json(load_log, col("body"))
    return parsed.withColumn("ok", _is_successful()).drop("doc", "body", "http_status")


def attempts(load_log: DataFrame) -> DataFrame:
    """Deduplicate the log to one row per attempt, with an ``ok`` flag.

    Response bodies are parsed and dropped before the shuffle.
    """
    return with_success_flag(load_log).distinct()


def finished_at() -> Column:
    """Return the attempt's end time."""
    return finish_time("started_at", col("seconds"))


def loaded_bytes() -> Column:
    """Return the file size if the attempt succeeded, otherwise 0."""
    return when(col("ok"), col("file_bytes")).otherwise(0)


def load_receipt_parse(load_log: DataFrame) -> DataFrame:
    """Extract each attempt's success flag, row count and size in GB, plus any non-JSON body.

    The row count is ``NumberLoadedRows`` if that field is present, even when null, and otherwise
    ``NumberTotalRows``.
    """
    doc = col("doc")
    row_count = when(
        json_fields.has_field(doc, "NumberLoadedRows"),
        json_fields.get_integer_field(doc, "NumberLoadedRows"),
    ).otherwise(json_fields.get_integer_field(doc, "NumberTotalRows"))
    return (
        with_lenient_json(load_log, col("body"))
        .select(
            *ATTEMPT_KEY,
            _is_successful().alias("ok"),
            row_count.alias("loaded_rows"),
            (json_fields.get_number_field(doc, "LoadBytes") / BYTES_PER_GB).alias(
                "load_gb"
            ),
            when(doc.isNull(), col("body")).alias("raw_text"),
        )
        .distinct()
    )


def summarize_failures(load_log: DataFrame) -> DataFrame:
    """Aggregate failed attempts by cause, HTTP status and normalized response ``Message``.

    The cause is ``no_answer`` for a missing status, ``http_error`` for a status other than 200,
    ``unreadable_answer`` for a body that is not JSON, and otherwise ``refused``.
    """
    doc, status = col("doc"), col("http_status")
    cause = (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(doc.isNull(), "unreadable_answer")
        .otherwise("refused")
    )
    pattern = normalize_error_message(json_fields.get_string_field(doc, "Message"))
    group_keys = ["cause", "http_status", "pattern"]
    return (
        with_lenient_json(load_log, col("body"))
        .filter(~_is_successful())
        .withColumns({"cause": cause, "pattern": pattern})
        .select(*ATTEMPT_KEY, *group_keys, "seconds", "started_at")
        .distinct()
        .groupBy(*group_keys)
        .agg(*failure_aggregates())
    )


def summarize_loads(
    loads: DataFrame, by: Sequence[str] = ("run_id", "concurrency")
) -> DataFrame:
    """Summarize successes, failures, volume, load durations and throughput per run.

    ``loads`` must have one row per attempt, as returned by :func:`attempts`. Volume counts only
    successful attempts, while durations include failures.
    """
    totals = interpolated_percentiles(
        checkpoint_dataframe(
            loads.select(*by, "ok", "file_bytes", "started_at", "seconds")
        ),
        "seconds",
        {"p95_seconds": 95},
        by,
        measures={
            "succeeded": (F.sum, col("ok").cast("long")),
            "bytes": (F.sum, loaded_bytes()),
            "sum_seconds": (F.sum, col("seconds")),
            "first_start": (F.min, col("started_at")),
            "last_end": (F.max, finished_at()),
        },
    )
    wall_seconds = seconds_between("first_start", "last_end")
    total_gb = col("bytes") / BYTES_PER_GB
    gb_per_s = coalesce(ratio_if_positive(total_gb, wall_seconds), lit(0.0))
    return totals.select(
        *by,
        "succeeded",
        (col("cnt") - col("succeeded")).alias("failed"),
        wall_seconds.alias("wall_seconds"),
        total_gb.alias("total_gb"),
        try_divide("sum_seconds", "cnt").alias("avg_seconds"),
        "p95_seconds",
        gb_per_s.alias("gb_per_s"),
        (gb_per_s * MINUTE).alias("gb_per_min"),
    )


def concurrency_scaling(loads: DataFrame) -> DataFrame:
    """Compute throughput, failure rate and p95 duration per concurrency level across all runs.

    ``speedup`` is the throughput relative to the lowest concurrency level.
    """
    percentiles = interpolated_percentiles(
        loads, "seconds", {"p95_seconds": 95}, ["concurrency"]
    )
    level_stats = (
        loads.groupBy("concurrency", "run_id")
        .agg(
            count_if(~col("ok")).alias("failures"),
            F.sum(loaded_bytes()).alias("bytes"),
            seconds_between(F.min("started_at"), F.max(finished_at())).alias("wall"),
        )
        .groupBy("concurrency")
        .agg(
            count("*").alias("runs"),
            F.sum("failures").alias("failures"),
            coalesce(
                ratio_if_positive(F.sum(col("bytes") / BYTES_PER_GB), F.sum("wall")),
                lit(0.0),
            ).alias("gb_per_s"),
        )
    )
    return with_speedup(level_stats.join(percentiles, "concurrency")).select(
        "concurrency",
        "runs",
        col("cnt").alias("attempts"),
        (col("failures") / col("cnt")).alias("failure_rate"),
        "p95_seconds",
        "gb_per_s",
        "speedup",
    )


def with_speedup(level_stats: DataFrame) -> DataFrame:
    """Add ``speedup`` to a small DataFrame with one row per concurrency level."""
    baseline = first("gb_per_s").over(Window.orderBy("concurrency"))
    return level_stats.withColumn("speedup", try_divide("gb_per_s", baseline))


def load_progress(loads: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Number each run's attempts in completion order, with running success and failure counts.

    ``total`` is the run's planned day count, or null if the run is not in ``load_runs``.
    """
    ok = col("ok")
    finished = loads.select(
        *ATTEMPT_KEY, "event_date", finished_at().alias("finished_at"), ok
    )
    running_counts = with_running_sums(
        finished,
        ["run_id"],
        ["finished_at", "label"],
        {"done": lit(1), "succeeded": ok.cast("long"), "failed": (~ok).cast("long")},
    )
    planned_totals = load_runs.select("run_id", col("days").alias("total"))
    return join_lookup(running_counts, planned_totals, ["run_id"], "left")


def backfill_day_status(loads: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Classify each table's planned days as ``missing``, ``failed``, ``loaded`` or ``duplicated``.

    Attempts are matched on their run's table and their own date, regardless of which run planned
    that date.
    """
    group_keys = ["table_name", "event_date"]
    planned = date_spine(load_runs).select(*group_keys, lit(True).alias("plan"))
    attempted = join_lookup(
        loads, load_runs.select("run_id", "table_name"), ["run_id"]
    ).select(*group_keys, "ok")
    successes = col("successes")
    status = (
        when(col("attempts") == 0, "missing")
        .when(successes == 0, "failed")
        .when(successes == 1, "loaded")
        .otherwise("duplicated")
    )
    return (
        planned.unionByName(attempted, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("plan").alias("planned_runs"),
            count("ok").alias("attempts"),
            count_if("ok").alias("successes"),
        )
        .filter(col("planned_runs") > 0)
        .withColumn("status", status)
    )


def hourly_peak_concurrency(load_log: DataFrame) -> DataFrame:
    """Find the peak concurrency and when it was first reached, for each hour in which loads start.

    A load is in flight from its start (inclusive) to its end (exclusive). A sweep line over the
    start and end events avoids pairwise comparisons between loads.
    """
    intervals = (
        load_log.select(*ATTEMPT_KEY, "started_at", finished_at().alias("finished_at"))
        .filter(col("finished_at") > col("started_at"))
        .distinct()
    )
    delta = col("step")
    events = create_map(lit(1), "started_at", lit(-1), "finished_at")
    timestamp_deltas = (
        intervals.select(explode(events).alias("step", "at"))
        .groupBy("at")
        .agg(count_if(delta > 0).alias("starts"), F.sum(delta).alias("step"))
    )
    peak = F.min(struct((-col("in_flight")).alias("negated"), "at"))
    return (
        with_running_sums(timestamp_deltas, [], ["at"], {"in_flight": delta})
        .filter(col("starts") > 0)
        .groupBy(period_start("at", HOUR).alias("hour_start"))
        .agg(
            F.sum("starts").alias("attempts"),
            F.max("in_flight").alias("peak_in_flight"),
            peak["at"].alias("peak_at"),
        )
    )
