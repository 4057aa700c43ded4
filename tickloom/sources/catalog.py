"""Helpers for tables registered in the session catalog or any other configured catalog."""

from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.schemas import STRING, TRADES_SCHEMA, schema
from tickloom.sources.folders import Folder, new_attempt_options

# Partition columns for each trades table layout. ``by_load`` adds an eleventh column, ``load_key``,
# so that each load gets its own partition and becomes visible atomically, whatever its size.
LAYOUTS = {
    "by_date": ("event_date",),
    "by_load": ("event_date", "load_key"),
    "flat": (),
}


class ColumnMismatchError(ValueError):
    """Raised when a batch's columns do not match those of the target table."""


def quoted(name: str) -> str:
    """Quote a table or column identifier with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.read.table(table)


def create_trades_table(
    spark: SparkSession,
    table: str,
    location: str | None = None,
    provider: str = "parquet",
    layout: str = "by_date",
) -> None:
    """Create a trades table with one of the ``LAYOUTS`` if it does not exist.

    Existing Parquet partitions at ``location`` are registered in the catalog.
    """
    partition_cols = LAYOUTS[layout]
    table_schema = schema(
        *TRADES_SCHEMA,
        **{c: STRING for c in partition_cols if c not in TRADES_SCHEMA.names},
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    location_clause = "LOCATION :location" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({table_schema.toDDL()}) "
        f"USING {provider} {partition_clause} {location_clause}",
        args={"table": table, "location": location},
    )
    if (
        provider == "parquet"
        and partition_cols
        and location
        and Folder(spark, location).exists()
    ):
        spark.catalog.recoverPartitions(table)


def get_partition_columns(spark: SparkSession, table: str) -> tuple[str, ...]:
    """Return the names of a table's partition columns."""
    describe_rows = spark.sql("DESCRIBE IDENTIFIER(:table)", {"table": table}).collect()
    partition_section = dropwhile(
        lambda row: row.col_name != "# col_name", describe_rows
    )
    return tuple(row.col_name for row in partition_section)[1:]


def get_parquet_location(spark: SparkSession, table: str) -> str | None:
    """Return the location of an unbucketed Parquet table, or None for any other table."""
    metadata = _describe(spark, table)
    is_plain_parquet = (
        metadata.get("Provider", "").lower() == "parquet"
        and "Num Buckets" not in metadata
    )
    return metadata["Location"] if is_plain_parquet else None


def add_partition(spark: SparkSession, table: str, **values: str) -> None:
    """Add a partition if it is missing. Values are not escaped, so use dates or simple strings."""
    statement = f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {_format_partition_spec(values)}"
    spark.sql(statement, {"table": table})


def list_partitions(spark: SparkSession, table: str) -> set[str]:
    """Return a table's registered partitions, e.g. ``event_date=2025-01-20``."""
    partitions_df = spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", {"table": table})
    return {name for (name,) in partitions_df.collect()}


def get_partition_location(spark: SparkSession, table: str, **values: str) -> str:
    """Return a partition's location, which may be outside the table's location."""
    return _describe(spark, table, _format_partition_spec(values))["Location"]


def _format_partition_spec(values: dict[str, str]) -> str:
    return (
        "PARTITION ("
        + ", ".join(f"{key} = '{value}'" for key, value in values.items())
        + ")"
    )


def _describe(spark: SparkSession, table: str, partition: str = "") -> dict[str, str]:
    """Return DESCRIBE EXTENDED as a dict. Duplicate keys keep the first (partition-level) value."""
    describe_df = spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER(:table) {partition}", {"table": table}
    )
    return {row.col_name: row.data_type for row in reversed(describe_df.collect())}


def table_append(df: DataFrame, table: str, cluster: bool = True) -> None:
    """Append to an existing table, matching columns by name.

    A batch with missing or unknown columns is rejected before anything is written. ``cluster``
    rebalances by date to avoid small files; disable it if the data is already clustered by date.
    """
    columns = read_catalog_table(df.sparkSession, table).columns
    actual_cols = {c.lower() for c in df.columns}
    expected_cols = {c.lower() for c in columns}
    if actual_cols != expected_cols:
        raise ColumnMismatchError(
            f"Batch for {table} lacks {sorted(expected_cols - actual_cols)} "
            f"and has unknown columns {sorted(actual_cols - expected_cols)}"
        )
    aligned_df = df.select(*map(quoted, columns))
    if cluster and "event_date" in expected_cols:
        aligned_df = aligned_df.hint("rebalance", col("event_date"))
    options = ", ".join(
        f"'{key}' = '{value}'" for key, value in new_attempt_options().items()
    )
    df.sparkSession.sql(
        f"INSERT INTO IDENTIFIER(:table) WITH ({options}) SELECT * FROM {{rows}}",
        args={"table": table},
        rows=aligned_df,
    )
