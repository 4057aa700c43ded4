"""Join keys for filtering documents against a narrow table of results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tickloom.operators.joins import join_lookup
from tickloom.workspace import unique_name


def row_key(docs: DataFrame) -> Column:
    """Hash ``doc_id`` and ``text`` to identify a document even if ids are null or not unique."""
    return xxhash64(docs["doc_id"], docs["text"])


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``keys`` on ``row_key``, preserving the columns of ``docs``."""
    key_col = unique_name("key")
    keyed_docs = docs.withColumn(key_col, row_key(docs))
    return join_lookup(
        keyed_docs, keys.select(col("row_key").alias(key_col)), [key_col], how
    ).drop(key_col)
