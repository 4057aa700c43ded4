"""Migrate a catalog database by exporting its DDL, then copying and verifying its data."""

import logging
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tickloom.functions.numbers import sum_or_zero
from tickloom.plans.runs import DEFAULT_CONCURRENCY, run_concurrently
from tickloom.schemas import INT, LONG, STRING, schema
from tickloom.sources import catalog
from tickloom.sources.catalog import quoted
from tickloom.sources.dataset import records_to_dataframe
from tickloom.sources.folders import Folder

COLUMN_PROFILES_SCHEMA = schema(
    table_name=STRING,
    column_name=STRING,
    column_no=INT,
    data_type=STRING,
    row_count=LONG,
    null_count=LONG,
    value_bytes=LONG,
)

# SQL comments and identifiers may contain arbitrary text, so the patterns skip quoted content.
_TEXT = r"'(?:[^'\\]|\\.)*'"
_NAME = r"`(?:[^`]|``)*`"
_CREATE_TABLE_PATTERN = re.compile(rf"CREATE TABLE (?:{_NAME}|[^\s`])+ ")
_LOCATION_PATTERN = re.compile(rf"\nLOCATION {_TEXT}|({_TEXT}|{_NAME})", re.DOTALL)
_SCRIPT_TOKEN_PATTERN = re.compile(
    rf"\s+|--[^\n]*|CREATE TABLE ({_NAME}) ((?:{_TEXT}|{_NAME}|[^;'`])*);|(.+)",
    re.DOTALL,
)
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

logger = logging.getLogger(__name__)


class MigrationError(RuntimeError):
    """Raised when a target table differs from its source and cannot be reconciled."""


def migrate(
    spark: SparkSession,
    source_db: str,
    target_db: str,
    script_path: str,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Copy the tables in ``source_db`` to ``target_db`` and return column profiles of the copies.

    The source is never modified and nothing in the target is overwritten. Reruns are idempotent:
    after an interruption, or after the source has grown, only the missing data is added.
    """
    export_schema(spark, source_db, script_path)
    tables = rebuild_schema(spark, target_db, script_path)

    def migrate_table(table: str) -> None:
        copy_table(
            spark,
            _qualify_table_name(source_db, table),
            _qualify_table_name(target_db, table),
        )

    run_concurrently(spark, migrate_table, tables, concurrency)
    return profile_columns(spark, target_db, tables)


def export_schema(spark: SparkSession, database: str, script_path: str) -> None:
    """Write the DDL for each table, excluding views, to the UTF-8 file at ``script_path``.

    Statements omit the database and location, so they create tables with their own storage
    wherever they are run. If the script already exists, its contents must match.
    """
    catalog_tables = spark.catalog.listTables(database)
    table_names = sorted(
        t.name for t in catalog_tables if not t.isTemporary and t.tableType != "VIEW"
    )
    ddl = "".join(
        f"-- Table: {name}\nCREATE TABLE {quoted(name)} {_get_table_definition(spark, database, name)};\n\n"
        for name in table_names
    )
    folder, file_name = _split_file_path(spark, script_path)
    if not folder.exists(file_name):
        folder.add_note(file_name, ddl)
    elif folder.read_note(file_name) != ddl:
        raise FileExistsError(
            f"{script_path} is not the schema of {database}; name a new file"
        )


def rebuild_schema(spark: SparkSession, database: str, script_path: str) -> list[str]:
    """Create the database and an exported script's tables if missing, and return the table names."""
    folder, file_name = _split_file_path(spark, script_path)
    tokens = _SCRIPT_TOKEN_PATTERN.findall(folder.read_note(file_name))
    if unparsed := next((rest for _, _, rest in tokens if rest), None):
        raise ValueError(
            f"{script_path} holds more than create statements: {unparsed[:80]!r}"
        )
    definitions = {
        table[1:-1].replace("``", "`"): ddl for table, ddl, _ in tokens if table
    }
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table, definition in definitions.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_qualify_table_name(database, table)} {definition}"
        )
    return list(definitions)


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Append ``source`` rows missing from ``target`` and verify the copy, including duplicates.

    Copying to an empty table shuffles only to cluster rows by partition. Checksum verification
    does not shuffle the rows.
    """
    source_df = catalog.read_catalog_table(spark, source)
    target_df = catalog.read_catalog_table(spark, target)
    if source_df.dtypes != target_df.dtypes:
        raise MigrationError(
            f"{target} has the columns {target_df.dtypes}, not {source_df.dtypes}"
        )
    expected = compute_checksum(source_df)
    actual = compute_checksum(target_df)
    if actual != expected:
        if actual.rows and not target_df.exceptAll(source_df).isEmpty():
            raise MigrationError(f"{target} holds rows that {source} does not")
        missing_df = source_df.exceptAll(target_df) if actual.rows else source_df
        if partition_columns := catalog.get_partition_columns(spark, target):
            missing_df = missing_df.hint(
                "rebalance", *map(_quoted_col, partition_columns)
            )
        catalog.table_append(missing_df, target, cluster=False)
        if compute_checksum(catalog.read_catalog_table(spark, target)) != expected:
            raise MigrationError(f"The copy {target} differs from {source}")
    logger.info(
        "%s: %d rows verified, %d added",
        target,
        expected.rows,
        expected.rows - actual.rows,
    )


def compute_checksum(df: DataFrame) -> Row:
    """Return the row count and two sums of row hashes, independent of row order and layout."""
    hash_inputs = []
    for field in df.schema:
        column = _quoted_col(field.name)
        # Spark's hash ignores nulls at any nesting depth and does not support maps.
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        hash_inputs += [
            column.isNull(),
            to_json(column, _LOSSLESS_JSON_OPTIONS) if is_nested else column,
        ]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in range(2)
    )
    return df.agg(count("*").alias("rows"), *hash_sums).first()


def profile_columns(
    spark: SparkSession, database: str, tables: Sequence[str]
) -> DataFrame:
    """Return one ``COLUMN_PROFILES_SCHEMA`` row per column, scanning each table once.

    ``column_no`` is null for partition columns. Only string and binary columns have ``value_bytes``.
    """

    def profile_table(table: str) -> DataFrame:
        df = catalog.read_catalog_table(spark, _qualify_table_name(database, table))
        partition_columns = catalog.get_partition_columns(
            spark, _qualify_table_name(database, table)
        )
        ordinals = {
            name: n
            for n, name in enumerate(
                (c for c in df.columns if c not in partition_columns), 1
            )
        }
        profiles = []
        for field in df.schema:
            column = _quoted_col(field.name)
            data_type = field.dataType
            has_byte_length = isinstance(data_type, (StringType, BinaryType))
            value_bytes = sum_or_zero(octet_length(column)) if has_byte_length else None
            metadata = (
                table,
                field.name,
                ordinals.get(field.name),
                data_type.simpleString(),
            )
            stats = zip(
                (*metadata, count("*"), count_if(column.isNull()), value_bytes),
                COLUMN_PROFILES_SCHEMA,
            )
            profiles.append(
                struct(*(lit(x).cast(f.dataType).alias(f.name) for x, f in stats))
            )
        return df.agg(array(*profiles).alias("columns")).select(inline("columns"))

    return reduce(
        DataFrame.union,
        map(profile_table, tables),
        records_to_dataframe(spark, [], COLUMN_PROFILES_SCHEMA),
    )


def _get_table_definition(spark: SparkSession, database: str, table: str) -> str:
    """Return the ``CREATE TABLE`` DDL after the table name, without the ``LOCATION`` clause."""
    statement = spark.sql(
        f"SHOW CREATE TABLE {_qualify_table_name(database, table)}"
    ).first()[0]
    return _LOCATION_PATTERN.sub(
        r"\1", _CREATE_TABLE_PATTERN.sub("", statement, count=1)
    ).strip()


def _split_file_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent_uri, _, file_name = Folder(spark, path).uri.rpartition("/")
    return Folder(spark, parent_uri), file_name


def _qualify_table_name(database: str, table: str) -> str:
    return f"{database}.{quoted(table)}"


def _quoted_col(name: str) -> Column:
    return col(quoted(name))
