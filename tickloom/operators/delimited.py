"""Parse the lines of delimited trade files into typed fields.

Spark's CSV reader supports only one delimiter and column order per scan, drops blank lines and
accepts ``NaN`` and padded numbers. These files have per-file options and every line must be
accounted for, so lines are parsed here against the positional schema ``FILE_FIELDS_SCHEMA``.
Quotes and whitespace are treated as literal characters, and empty fields become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    col,
    count_if,
    get,
    least,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from tickloom.functions.numbers import parse_decimal, parse_integer, sum_or_zero
from tickloom.operators.joins import join_lookup
from tickloom.operators.parsing import with_column_no_pushdown
from tickloom.schemas import DOUBLE, FILE_FIELDS_SCHEMA, LONG

GOOD = "good"
HEADER = "header"

_PARSERS = {LONG: parse_integer, DOUBLE: parse_decimal}


def parse_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each line of the listed ``files``, adding typed fields, ``field_count`` and ``verdict``.

    The verdict is ``header``, ``good``, or the first matching error among ``blank``,
    ``too_few_fields``, ``too_many_fields`` and ``bad_number``. For ``bad_number``, ``bad_column``
    names the leftmost malformed field. Column names in header lines are ignored.
    """
    split_lines = join_lookup(lines, _parse_options(files), ["file_id"]).withColumn(
        "_fields", split("line", col("_pattern"), -1)
    )
    raw_fields = {
        name: nullif(get("_fields", f"_at_{name}"), lit(""))
        for name in FILE_FIELDS_SCHEMA.names
    }
    numeric_fields = {
        field.name: _PARSERS[field.dataType](raw_fields[field.name])
        for field in FILE_FIELDS_SCHEMA
        if field.dataType in _PARSERS
    }
    typed_lines = split_lines.withColumns(
        raw_fields | numeric_fields | {"field_count": size("_fields")}
    )

    first_malformed_index = least(
        *(
            when(raw_fields[name].isNotNull() & col(name).isNull(), col(f"_at_{name}"))
            for name in numeric_fields
        )
    )
    validated_lines = typed_lines.withColumn(
        "_malformed", get("_names", first_malformed_index)
    )
    return with_column_no_pushdown(validated_lines, "verdict", _classify_line()).select(
        *lines.columns,
        *FILE_FIELDS_SCHEMA.names,
        (octet_length("line") + 1).alias("line_bytes"),
        "field_count",
        "verdict",
        when(col("verdict") == "bad_number", col("_malformed")).alias("bad_column"),
    )


def _parse_options(files: DataFrame) -> DataFrame:
    column_names = transform(
        split("csv_columns", ","), lambda name: btrim(name, lit(" \t"))
    )
    return files.withColumn("_names", array_remove(column_names, "")).select(
        "file_id",
        "_names",
        col("skip_header").alias("_header_lines"),
        regexp_replace("sep", r"(\p{Punct})", r"\\$1").alias("_pattern"),
        *(
            (array_position("_names", name) - 1).cast("int").alias(f"_at_{name}")
            for name in FILE_FIELDS_SCHEMA.names
        ),
    )


def _classify_line() -> Column:
    field_count = col("field_count")
    return (
        when(col("line_no") <= col("_header_lines"), HEADER)
        .when(col("line") == "", "blank")
        .when(field_count < len(FILE_FIELDS_SCHEMA), "too_few_fields")
        .when(field_count > len(FILE_FIELDS_SCHEMA), "too_many_fields")
        .when(col("_malformed").isNotNull(), "bad_number")
        .otherwise(GOOD)
    )


def is_invalid_line() -> Column:
    """Return whether a parsed line is neither a header nor a valid row."""
    return ~col("verdict").isin(GOOD, HEADER)


def select_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the file id and typed fields of every valid line, including duplicates."""
    return parsed_lines.filter(col("verdict") == GOOD).select(
        "file_id", *FILE_FIELDS_SCHEMA.names
    )


def bad_lines(parsed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each invalid line's raw text, location, rejection reason and ``extra_columns``."""
    return parsed_lines.filter(is_invalid_line()).select(
        "file_id",
        "line_no",
        "line",
        "field_count",
        col("verdict").alias("reason"),
        "bad_column",
        *extra_columns,
    )


def compute_file_stats(parsed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count valid lines, rejected lines and bytes for every listed file, including empty files.

    The byte count is the UTF-8 size of all lines, including headers, plus one per line terminator.
    """
    return (
        parsed_lines.select("file_id", "verdict", "line_bytes")
        .unionByName(files.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            count_if(col("verdict") == GOOD).alias("good_rows"),
            count_if(is_invalid_line()).alias("rejected_rows"),
            sum_or_zero("line_bytes").alias("load_bytes"),
        )
    )
