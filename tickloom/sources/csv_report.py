"""Read and write the CSV report of query execution timings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tickloom.operators import query_log
from tickloom.schemas import DOUBLE, INT, LONG, STRING, schema

EXECUTIONS_SCHEMA = schema(
    run_id=LONG, id=INT, name=STRING, repeat=INT, seconds=STRING, result_rows=STRING
)
TOTALS_SCHEMA = schema(
    run_id=LONG,
    attempts=LONG,
    succeeded=LONG,
    failed=LONG,
    wall_seconds=DOUBLE,
    sum_seconds=DOUBLE,
)

# Use standard quoting with no trimming or line-ending conversion, so error messages round-trip.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(query_runs_df: DataFrame, folder: str) -> None:
    """Write ``executions`` (one row per execution) and ``totals`` (one per run) under ``folder``.

    Totals are a separate dataset because a footer row would break CSV readers. An existing
    report in the same folder is never overwritten.
    """
    totals_df = query_log.summarize_workload(query_runs_df).withColumnRenamed(
        "total", "attempts"
    )
    executions_df = query_log.format_executions(query_runs_df)
    executions_df.write.options(**_CSV_OPTIONS).option("quoteAll", "true").csv(
        f"{folder}/executions"
    )
    totals_df.select(*TOTALS_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(
        f"{folder}/totals"
    )


def read_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report's ``executions`` dataset, preserving the values as written."""
    reader = spark.read.schema(EXECUTIONS_SCHEMA).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    # The CSV reader parses empty fields as null, but ``name`` is never null.
    return reader.csv(f"{folder}/executions").withColumn(
        "name", coalesce("name", lit(""))
    )


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report's ``totals`` dataset."""
    return (
        spark.read.schema(TOTALS_SCHEMA)
        .options(**_CSV_OPTIONS, mode="FAILFAST")
        .csv(f"{folder}/totals")
    )
