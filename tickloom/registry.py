"""Registry of named queries, each taking a SparkSession and the folder of standard tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import queries as models
from tickloom.operators import queries as analyses
from tickloom.plans import queries as jobs
from tickloom.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (analyses, jobs, streams, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
