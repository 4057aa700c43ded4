"""Exact percentiles per group, without collecting a whole group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Here the first pass
builds a histogram with logarithmic bins for each group, using map-side aggregation, to find the
bins that contain the target ranks. The second pass sorts only the values in those bins.

``measures`` maps additional output columns to an aggregate function (``F.sum``, ``F.min`` or
``F.max``) and its input. They are computed in the first pass, which saves the caller another scan
and a join.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    rint,
    signum,
    when,
)

from tickloom.operators.joins import join_lookup, total_bytes
from tickloom.operators.running import with_running_sums
from tickloom.workspace import checkpoint_dataframe

Measures = Mapping[str, tuple[Callable[[Column], Column], Column]]

# A bin with more rows than this is sorted across multiple tasks.
SORT_ROWS = 2_000_000

# Bins are about 3% wide, so fewer than 100,000 cover the full range of doubles. The offset
# keeps the bin index of the smallest positive double above 0.
_BINS_PER_LOG_UNIT = 32
_BIN_OFFSET = 746 * _BINS_PER_LOG_UNIT


def interpolated_percentiles(
    df: DataFrame,
    value: Column | str,
    percentiles: Mapping[str, float],
    by: Sequence[str] = (),
    measures: Measures | None = None,
) -> DataFrame:
    """Return one row per group with its non-null count ``cnt`` and a column per percentile.

    Percentile p of n sorted values is interpolated linearly at zero-based rank (n-1)*p/100, so 0
    is the minimum and 100 the maximum. The result is 0 for a group with no values.
    """
    _validate_percentiles(percentiles)
    max_rank = col("cnt") - 1
    ranks, results = {}, {}
    for name, percentile in percentiles.items():
        position = max_rank * float(percentile) / 100
        ranks[f"_below_{name}"], ranks[f"_above_{name}"] = floor(position), ceil(
            position
        )
        lower = col(f"_below_{name}")
        upper = col(f"_above_{name}")
        interpolated = lower + (upper - lower) * (position - floor(position))
        results[name] = coalesce(interpolated, lit(0.0))
    return (
        _get_values_at_ranks(df, value, ranks, by, measures or {})
        .withColumns(results)
        .drop(*ranks)
    )


def discrete_percentiles(
    df: DataFrame,
    value: Column | str,
    percentiles: Mapping[str, float],
    by: Sequence[str] = (),
    measures: Measures | None = None,
) -> DataFrame:
    """Like :func:`interpolated_percentiles`, but use the nearest-rank method.

    Percentile p of n sorted values is the value at one-based rank ceil(p*n/100). The result is
    null for a group with no values.
    """
    _validate_percentiles(percentiles)
    ranks = {
        name: greatest(ceil(col("cnt") * float(percentile) / 100) - 1, lit(0))
        for name, percentile in percentiles.items()
    }
    return _get_values_at_ranks(df, value, ranks, by, measures or {})


def _validate_percentiles(percentiles: Mapping[str, float]) -> None:
    if not percentiles or not all(
        0 <= percentile <= 100 for percentile in percentiles.values()
    ):
        raise ValueError("Give at least one percentile, each from 0 to 100")


def _get_values_at_ranks(
    df: DataFrame,
    value: Column | str,
    ranks: Mapping[str, Column],
    by: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Return each group's values at zero-based ``ranks``, given as expressions over ``cnt``."""
    numeric_value = (col(value) if isinstance(value, str) else value).cast("double")
    rows = df.withColumn("_value", numeric_value).withColumn(
        "_cell", _cell(col("_value"))
    )
    bins = checkpoint_dataframe(_find_target_bins(rows, ranks, by, measures))
    bin_bytes, max_bin_rows = bins.agg(total_bytes(bins), F.max("_rows")).first()

    bin_key = [*by, "_cell"]
    bin_lookup = bins.select(*bin_key, "cnt", "_before").filter(
        col("_cell").isNotNull()
    )
    value_counts = (
        join_lookup(
            rows.select(*bin_key, "_value"), bin_lookup, bin_key, lookup_bytes=bin_bytes
        )
        .groupBy(*bin_key, "cnt", "_before", "_value")
        .agg(count("*").alias("_rows"))
    )
    if (max_bin_rows or 0) <= SORT_ROWS:
        bin_window = Window.partitionBy(*bin_key).orderBy("_value")
        value_counts = value_counts.withColumn(
            "_through", F.sum("_rows").over(bin_window)
        )
    else:
        value_counts = with_running_sums(
            value_counts, bin_key, ["_value"], {"_through": col("_rows")}
        )

    first = col("_before") + col("_through") - col("_rows")
    rank_values = [
        when(_contains_rank(first, rank), col("_value")).alias(n)
        for n, rank in ranks.items()
    ]
    return (
        value_counts.select(*by, *rank_values)
        .unionByName(bins.select(*by, "cnt", *measures), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            coalesce(F.max("cnt"), lit(0)).alias("cnt"),
            *(F.max(name).alias(name) for name in (*measures, *ranks)),
        )
    )


def _find_target_bins(
    rows: DataFrame, ranks: Mapping[str, Column], by: Sequence[str], measures: Measures
) -> DataFrame:
    """Return the bins containing a target rank, with preceding row counts and group aggregates."""
    window = Window.partitionBy(*by)
    bins = (
        rows.groupBy(*by, "_cell")
        .agg(
            count("_value").alias("_rows"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in measures.items()
            ),
        )
        .select(
            *by,
            "_cell",
            "_rows",
            (F.sum("_rows").over(window.orderBy("_cell")) - col("_rows")).alias(
                "_before"
            ),
            F.sum("_rows").over(window).alias("cnt"),
            *(
                agg_fn(col(n)).over(window).alias(n)
                for n, (agg_fn, _) in measures.items()
            ),
        )
    )
    is_target = reduce(
        lambda a, b: a | b, (_contains_rank(col("_before"), r) for r in ranks.values())
    )
    return bins.filter(is_target | (col("cnt") == 0))


def _contains_rank(first: Column, rank: Column) -> Column:
    """Return whether ``rank`` is in the range ``[first, first + _rows)``."""
    return (first <= rank) & (rank < first + col("_rows"))


def _cell(value: Column) -> Column:
    """Return the logarithmic bin index, which is monotonically non-decreasing in ``value``."""
    magnitude = rint(log(F.abs(value)) * _BINS_PER_LOG_UNIT) + _BIN_OFFSET
    return when(value == 0, 0.0).otherwise(signum(value) * magnitude)
