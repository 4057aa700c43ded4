"""Target tables shared by all file loaders: loaded trades and quarantined lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, md5, trunc

from tickloom.operators.expand import with_event_date
from tickloom.operators.joins import join_lookup, estimate_size_bytes
from tickloom.schemas import (
    INT,
    LONG,
    STRING,
    TRADE_LINES_SCHEMA,
    TRADES_SCHEMA,
    schema,
)
from tickloom.sources.parquet_table import ParquetTable

LOADED_TRADES_SCHEMA = schema(
    *TRADES_SCHEMA, file_id=LONG, label=STRING, load_key=STRING
)
BAD_LINES_SCHEMA = schema(
    *TRADE_LINES_SCHEMA, field_count=INT, reason=STRING, bad_column=STRING
)


def loaded_trades_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the trades table under ``folder``, partitioned by date and load key.

    Each load has its own partition, so a retry overwrites only that load's rows.
    """
    return ParquetTable(
        spark, f"{folder}/trades", LOADED_TRADES_SCHEMA, ["event_date", "load_key"]
    )


def quarantine_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the table of invalid lines under ``folder``, partitioned by file."""
    return ParquetTable(spark, f"{folder}/quarantine", BAD_LINES_SCHEMA, ["file_id"])


def load_key() -> Column:
    """Hash ``label``, which may be arbitrary text, into a path-safe partition value."""
    return md5(coalesce("label", lit("")))


def write_loads(table: ParquetTable, trades: DataFrame, loads: DataFrame) -> None:
    """Write each file's parsed ``trades`` once for each of its ``loads``, in a single job.

    A load consists of a ``file_id``, the ``event_date`` to assign and a ``label``. IDs and
    timestamps are preserved from the file, and ``etl_time`` is null.

    Rows are shuffled once per week of their file's loads and only then expanded to individual
    days. This gives balanced tasks and few output files with a seventh of the shuffle volume.
    """
    week = trunc("event_date", "week").alias("week")
    load_metadata = loads.select(
        "file_id", week, "event_date", "label", load_key().alias("load_key")
    )
    join_keys = ["file_id", "week"]
    lookup_bytes = estimate_size_bytes(load_metadata)
    weekly = join_lookup(
        trades,
        load_metadata.select(*join_keys).distinct(),
        ["file_id"],
        lookup_bytes=lookup_bytes,
    )
    daily = join_lookup(
        weekly.hint("rebalance", *join_keys),
        load_metadata,
        join_keys,
        lookup_bytes=lookup_bytes,
    )
    table.put(with_event_date(daily, col("event_date")), cluster=False)
