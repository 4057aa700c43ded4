"""Cluster symbols by activity, trade value and price volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    struct,
)

from tickloom.functions.trades import is_priced
from tickloom.workspace import checkpoint_dataframe

FEATURES = ("activity", "trade_value", "movement")

# Keeps the logarithm finite for a symbol with a constant price.
_MOVEMENT_FLOOR = 0.01
# A standard deviation below this is treated as rounding error in a constant feature.
_ZERO_SPREAD_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100


def compute_symbol_features(trades: DataFrame) -> DataFrame:
    """Compute the log-scaled ``FEATURES`` for each symbol with at least two priced trades."""
    log_price = log("price")
    return (
        trades.filter(is_priced())
        .groupBy("symbol")
        .agg(
            log(count("*")).alias("activity"),
            avg(log_price + log("quantity")).alias("trade_value"),
            log(_MOVEMENT_FLOOR + stddev_samp(log_price)).alias("movement"),
        )
        .filter(col("movement").isNotNull())
    )


def cluster_symbols(
    trades: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each symbol's features and 0-based ``cluster_no`` from k-means on standardised features.

    K-means converges to a local optimum, so the lowest-cost model of ``num_runs`` seeded runs is
    selected.
    """
    symbol_features = checkpoint_dataframe(compute_symbol_features(trades))
    feature_stats = symbol_features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    # Constant features do not affect distances. If all are constant, there is only one cluster.
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if (stddev or 0) > _ZERO_SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return symbol_features.withColumn("cluster_no", lit(0))
    train_df = symbol_features.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, predictionCol="cluster_no")
    models = [kmeans.setSeed(seed).fit(train_df) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(train_df)
        .drop("features")
    )
