"""Composite key hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64


def key_hash(*keys: Column | str) -> Column:
    """Return a hash to use as the leading key of a window or sort-based aggregation.

    Spark's sorter caches a prefix of the first key only. If that key is a date or a hot symbol,
    most comparisons have to read the full rows. A leading hash resolves them from the prefix
    without changing the grouping.
    """
    return xxhash64(*keys)
