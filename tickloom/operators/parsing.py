"""Helpers for adding expensive derived columns, such as parsed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when

from tickloom.functions import json_fields


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier, so later filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It does not do so for the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_json(df: DataFrame, text: Column, name: str = "doc") -> DataFrame:
    """Parse ``text`` into a column for ``json_fields``; null unless it is exactly one JSON value."""
    parsed = df.withColumn("_text", text).withColumn(
        "_sealed", json_fields.parse_with_checksum(col("_text"))
    )
    validated_doc = json_fields.validated_document(col("_sealed"), col("_text"))
    return with_column_no_pushdown(parsed, name, validated_doc).drop("_text", "_sealed")


def with_lenient_json(df: DataFrame, text: Column, name: str = "doc") -> DataFrame:
    """Like :func:`with_json`, but allow duplicate keys and keep the last value of each.

    Only text rejected by the strict parser is parsed a second time.
    """
    strict_doc = col("_strict")
    fallback_text = when(strict_doc.isNull(), json_fields.add_key_prefixes(text))
    parsed = with_json(with_json(df, text, "_strict"), fallback_text, "_renamed")
    doc = coalesce(strict_doc, json_fields.strip_key_prefixes(col("_renamed")))
    return with_column_no_pushdown(parsed, name, doc).drop("_strict", "_renamed")
