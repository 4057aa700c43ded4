"""Expressions for grouping failures by normalized error message."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    count,
    count_distinct,
    regexp_replace,
    split,
)


def normalize_error_message(message: Column) -> Column:
    """Replace every number in the message with ``#`` and deduplicate its clauses.

    Clauses are split on semicolons and line breaks, so an error listing a thousand invalid lines
    normalizes to the same pattern as one listing two.
    """
    clauses = split(regexp_replace(message, "[0-9]+", "#"), r"[ \t]*[;\r\n][; \t\r\n]*")
    return array_join(array_distinct(array_remove(clauses, "")), "; ")


def failure_aggregates() -> list[Column]:
    """Return aggregates for failure count, distinct runs, time lost, and first and last start."""
    return [
        count("*").alias("failures"),
        count_distinct("run_id").alias("runs"),
        F.sum("seconds").alias("lost_seconds"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    ]
