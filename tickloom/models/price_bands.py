"""Fit weighted price bands to real trades, for configuring synthetic price generation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, lit, log10, when

from tickloom.workspace import new_folder, checkpoint_dataframe

HISTOGRAM_BINS = 2**16


def fit_price_bands(
    trades: DataFrame, num_bands: int = 5, max_steps: int = 50
) -> DataFrame:
    """Cluster positive prices and return each non-empty band's count, weight, range and centroid.

    Runs k-means on log10 of the price. Centroids start at the midpoints of equal-width intervals,
    so the result is deterministic. Iteration stops when no price changes band, or after
    ``max_steps``. Prices are pre-aggregated once into ``HISTOGRAM_BINS`` bins. Each iteration reads
    that histogram, plus individual prices only for the few bins near a band boundary, and collects
    one row per band.
    """
    spark = trades.sparkSession
    log_price = log10("price")
    bin_index = col("cell")
    valid_trades = trades.filter(col("price") > 0)
    log_min, log_max, total_count = valid_trades.agg(
        F.min(log_price), F.max(log_price), count("*")
    ).first()
    log_min, log_max = log_min or 0.0, log_max or 0.0
    bin_width = (log_max - log_min) / HISTOGRAM_BINS or 1.0

    # Write sorted by bin so that predicate pushdown on bins skips nearly all of the data.
    folder = new_folder(spark, "prices")
    (
        valid_trades.groupBy("price")
        .agg(count("*").alias("cnt"))
        .select(floor((log_price - log_min) / bin_width).alias("cell"), "price", "cnt")
        .sortWithinPartitions("cell")
        .write.parquet(folder)
    )
    prices = spark.read.parquet(folder).select(
        bin_index,
        "cnt",
        col("price").alias("low_price"),
        col("price").alias("high_price"),
        (log_price * col("cnt")).alias("sum_x"),
    )
    aggregations = (
        F.sum("cnt").alias("cnt"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("sum_x").alias("sum_x"),
    )
    histogram = checkpoint_dataframe(prices.groupBy(bin_index).agg(*aggregations))

    def compute_band_stats(centroids: Sequence[float]) -> DataFrame:
        ordered = sorted(centroids)
        boundary_bins = (
            math.floor(((a + b) / 2 - log_min) / bin_width)
            for a, b in zip(ordered, ordered[1:])
        )
        is_near_boundary = bin_index.isin(
            [boundary + offset for boundary in boundary_bins for offset in (-1, 0, 1)]
        )
        return (
            histogram.filter(~is_near_boundary)
            .union(prices.filter(is_near_boundary))
            .groupBy(_nearest_band(log10("low_price"), centroids).alias("band"))
            .agg(*aggregations)
            .withColumn("centre", col("sum_x") / col("cnt"))
        )

    centroids = [
        log_min + (log_max - log_min) / num_bands * (band + 0.5)
        for band in range(num_bands)
    ]
    counts = None
    for _ in range(max_steps - 1):
        band_stats = {row.band: row for row in compute_band_stats(centroids).collect()}
        # Bands are intervals, so unchanged counts imply unchanged assignments.
        previous_counts = counts
        counts = {band: row.cnt for band, row in band_stats.items()}
        if counts == previous_counts:
            break
        centroids = [
            band_stats[i].centre if i in band_stats else c
            for i, c in enumerate(centroids, start=1)
        ]

    return compute_band_stats(centroids).select(
        "band",
        "cnt",
        (col("cnt") / lit(total_count)).alias("weight"),
        "low_price",
        "high_price",
        F.pow(10.0, "centre").alias("centre_price"),
    )


def _nearest_band(log_price: Column, centroids: Sequence[float]) -> Column:
    """Return the 1-based index of the nearest centroid, choosing the lower band on ties."""
    distances = [F.abs(log_price - centroid) for centroid in centroids]
    min_distance = least(*distances, lit(float("inf")))
    return coalesce(
        *(when(d == min_distance, i) for i, d in enumerate(distances, start=1))
    )
