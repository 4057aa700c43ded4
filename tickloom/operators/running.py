"""Running sums and preceding maximums over groups that are too large for a single task.

A standard window sorts an entire group in one task. Here each group is split into consecutive
blocks: one window runs within each block, and a second, over one row per block, carries the
aggregates of preceding blocks forward.

``order`` must be unique within a group, so aggregate ties first. ``block`` is an expression that
is non-decreasing in that order and has a bounded number of rows per value, such as an id divided
by a constant. If it is omitted, the data is range-partitioned into equal-sized blocks, which
requires a checkpoint but works for any distribution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from tickloom.functions.keys import key_hash
from tickloom.workspace import checkpoint_dataframe

_BLOCK_KEY = ["_hash", "_block", "_group"]


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in ``sums``."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_sums = _assign_blocks(df, by, order, block).withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
        | {"_closes": lead(lit(True)).over(block_window).isNull()}
    )
    # Take each block's total from its last row instead of re-summing in a different order, so
    # rounding cannot make a running sum of positive values decrease at a block boundary.
    offsets = block_sums.filter("_closes").select(
        *_BLOCK_KEY,
        *(
            F.sum(name).over(_preceding_blocks_window()).alias(f"_carry_{name}")
            for name in sums
        ),
    )
    totals = {
        name: coalesce(col(f"_carry_{name}") + col(name), name, f"_carry_{name}")
        for name in sums
    }
    return _restore_columns(
        block_sums.join(offsets, _BLOCK_KEY, "left").withColumns(totals),
        df,
        by,
        list(sums),
    )


def with_preceding_max(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    value: Column,
    block: Column | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null for the first row.

    If the value increases with ``order``, such as a struct that starts with the order columns,
    this is equivalent to ``lag``.
    """
    blocked_df = _assign_blocks(df, by, order, block)
    preceding_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks_max = (
        blocked_df.groupBy(*_BLOCK_KEY)
        .agg(F.max(value).alias("_carry"))
        .withColumn("_carry", F.max("_carry").over(_preceding_blocks_window()))
    )
    joined_df = blocked_df.withColumn(name, F.max(value).over(preceding_window)).join(
        prior_blocks_max, _BLOCK_KEY, "left"
    )
    return _restore_columns(
        joined_df.withColumn(name, greatest(name, "_carry")), df, by, [name]
    )


def _assign_blocks(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
) -> DataFrame:
    """Assign each row to a block and pack the group keys into a struct for null-safe joins."""
    if block is None:
        df = checkpoint_dataframe(
            df.repartitionByRange(*by, *order).withColumn(
                "_range", spark_partition_id()
            )
        )
        block = col("_range")
    return df.withColumns(
        {
            "_hash": key_hash(*by, block),
            "_block": coalesce(block, lit(0)),
            "_group": struct(*by) if by else lit(0),
        }
    ).drop(*by)


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _restore_columns(
    df: DataFrame, source_df: DataFrame, by: Sequence[str], added_columns: list[str]
) -> DataFrame:
    names = dict.fromkeys([*source_df.columns, *added_columns])
    return df.select(*(f"_group.{name}" if name in by else name for name in names))
