"""Message sets stored as offset ranges, so their size scales with gaps rather than messages.

A set is a DataFrame with ``RANGE_SCHEMA`` that holds each partition's maximal contiguous offset
ranges, with inclusive bounds. Equal sets have identical rows regardless of merge order or batching.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    inline,
    lit,
    shiftright,
    struct,
    try_subtract,
)

from tickloom.operators.running import with_preceding_max, with_running_sums
from tickloom.schemas import INT, LONG, PARTITION_KEY, STRING, schema

RANGE_SCHEMA = schema(
    topic=STRING, partition_no=INT, first_offset=LONG, last_offset=LONG
)

# Limit each task to sorting at most 2**20 offsets of a partition.
_BLOCK_BITS = 20
_MIN_OFFSET = -(2**63)


def with_singleton_ranges(messages: DataFrame) -> DataFrame:
    """Add a range to each row that covers only its ``msg_offset``."""
    return messages.withColumns(
        dict.fromkeys(("first_offset", "last_offset"), col("msg_offset"))
    )


def merge_ranges(*ranges: DataFrame, disjoint: bool = False) -> DataFrame:
    """Merge overlapping and adjacent ranges. Set ``disjoint`` to skip a pass if none overlap.

    Uses a sweep line: each range adds +1 before its first offset and -1 after its last. The deltas
    of adjacent ranges cancel, mostly before the shuffle, so only gap boundaries need sorting.
    """
    all_ranges = reduce(
        DataFrame.union, (df.select(*RANGE_SCHEMA.names) for df in ranges)
    )
    delta = col("step")
    depth = col("depth")
    block = _block(col("after"))
    boundaries = (
        _explode_boundaries(all_ranges)
        .groupBy(*PARTITION_KEY, "after")
        .agg(F.sum("step").alias("step"))
    )
    boundaries = boundaries.filter(delta != 0)
    if not disjoint:
        boundaries = with_running_sums(
            boundaries, PARTITION_KEY, ["after"], {"depth": delta}, block
        )
        boundaries = boundaries.filter((depth == 0) | (depth == delta))
    first_offset = coalesce(col("opened") + 1, lit(_MIN_OFFSET))
    return (
        with_preceding_max(
            boundaries, PARTITION_KEY, ["after"], "opened", col("after"), block
        )
        .filter(delta < 0)
        .select(
            *PARTITION_KEY,
            first_offset.alias("first_offset"),
            col("after").alias("last_offset"),
        )
    )


def unseen(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the messages not covered by the ``seen`` ranges. ``messages`` must be deduplicated."""
    offset = col("msg_offset")
    max_covered = col("_reach")
    is_message = col("_last").isNull()
    ranges = seen.withColumnsRenamed(
        {"first_offset": "msg_offset", "last_offset": "_last"}
    )
    combined = messages.unionByName(ranges, allowMissingColumns=True)
    sort_keys = [offset, is_message]
    return (
        with_preceding_max(
            combined, PARTITION_KEY, sort_keys, "_reach", col("_last"), _block(offset)
        )
        .filter(is_message & (max_covered.isNull() | (max_covered < offset)))
        .select(*messages.columns)
    )


def gaps(seen: DataFrame) -> DataFrame:
    """Return the gaps between consecutive ranges, each with its count of ``missing`` offsets."""
    start = col("first_offset")
    previous_end = col("before")
    return (
        with_preceding_max(
            seen, PARTITION_KEY, [start], "before", col("last_offset"), _block(start)
        )
        .filter(previous_end.isNotNull())
        .select(
            *PARTITION_KEY,
            (previous_end + 1).alias("first_offset"),
            (start - 1).alias("last_offset"),
            try_subtract(start - 1, previous_end).alias("missing"),
        )
    )


def compute_gap_deltas(
    new_messages: DataFrame, seen: DataFrame, time_column: str
) -> DataFrame:
    """Compute the net change in ``gaps`` from :func:`unseen` messages by topic and ``time_column``.

    Each message adds a range, and each pair of adjacent offsets merges two ranges once both have
    arrived. A partition's gap count is its range count minus one.
    """
    all_ranges = with_singleton_ranges(new_messages).unionByName(
        seen, allowMissingColumns=True
    )
    merges = (
        _explode_boundaries(all_ranges)
        .groupBy(*PARTITION_KEY, "after")
        .agg(F.max(time_column).alias(time_column), count("*").alias("sides"))
        .filter(col("sides") == 2)
    )
    new_partitions = (
        all_ranges.groupBy(*PARTITION_KEY)
        .agg(
            F.min(time_column).alias(time_column),
            bool_and(col(time_column).isNotNull()).alias("is_first"),
        )
        .filter("is_first")
    )
    deltas = (
        df.select("topic", time_column, lit(delta).alias("gaps"))
        for df, delta in ((new_messages, 1), (merges, -1), (new_partitions, -1))
    )
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("topic", time_column)
        .agg(F.sum("gaps").alias("gaps"))
    )


def _explode_boundaries(ranges: DataFrame) -> DataFrame:
    """Explode each range into start and end boundaries, with a ``step`` of +1 and -1.

    A boundary lies just past the offset in ``after``, or before all offsets if ``after`` is null.
    """
    endpoints = ((try_subtract("first_offset", lit(1)), 1), (col("last_offset"), -1))
    boundaries = (
        struct(offset.alias("after"), lit(delta).alias("step"))
        for offset, delta in endpoints
    )
    return ranges.select("*", inline(array(*boundaries)))


def _block(offset: Column) -> Column:
    return shiftright(coalesce(offset, lit(_MIN_OFFSET)), _BLOCK_BITS)
