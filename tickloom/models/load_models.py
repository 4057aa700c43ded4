"""Predict load duration and failure probability from file size and concurrency alone.

Both models train on attempts that started before ``split`` and return predictions for the
remaining attempts, so they are evaluated on held-out data. Predictions are null if the training
set is empty. ``loads`` has one row per attempt and an ``ok`` column.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log

from tickloom.functions.numbers import BYTES_PER_GB
from tickloom.models.linear import L2_PENALTY, bounded_exp, fit_linear_predictor
from tickloom.operators.load_log import ATTEMPT_KEY
from tickloom.workspace import checkpoint_dataframe

_FEATURE_COLUMNS = ["file_bytes", "concurrency"]


def _log_scaled_features() -> tuple[Column, Column]:
    log_size = log(greatest("file_bytes", lit(1)) / BYTES_PER_GB)
    return log_size, log(greatest("concurrency", lit(1)))


def predict_durations(loads: DataFrame, split: dt.datetime) -> DataFrame:
    """Return the actual and predicted duration in seconds of each successful held-out load.

    Log duration is regressed on log size and log concurrency, so errors are relative. A quadratic
    term lets the slowdown be small at low concurrency and steep at high concurrency.
    """
    valid_loads = loads.filter(col("ok") & (least("seconds", *_FEATURE_COLUMNS) > 0))
    train_df = checkpoint_dataframe(
        valid_loads.filter(col("started_at") < split)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(avg(log("seconds")).alias("log_seconds"), count("*").alias("weight"))
    )
    log_size, log_concurrency = _log_scaled_features()
    regression = LinearRegression(solver="normal", regParam=L2_PENALTY)
    score = fit_linear_predictor(
        regression,
        train_df,
        [log_size, log_concurrency, log_concurrency * log_concurrency],
        col("log_seconds"),
    )
    predicted = lit(None).cast("double") if score is None else bounded_exp(score)
    return valid_loads.filter(col("started_at") >= split).select(
        *ATTEMPT_KEY, "seconds", predicted.alias("predicted_seconds")
    )


def predict_failures(loads: DataFrame, split: dt.datetime) -> DataFrame:
    """Return each held-out load's outcome and its failure probability from logistic regression."""
    failed = (~col("ok")).alias("failed")
    train_df = checkpoint_dataframe(
        loads.filter(col("started_at") < split)
        .groupBy(*_FEATURE_COLUMNS, failed)
        .agg(count("*").alias("weight"))
    )
    regression = LogisticRegression(regParam=L2_PENALTY)
    logit = fit_linear_predictor(
        regression, train_df, _log_scaled_features(), col("failed")
    )
    probability = (
        lit(None).cast("double") if logit is None else 1 / (1 + bounded_exp(-logit))
    )
    return loads.filter(col("started_at") >= split).select(
        *ATTEMPT_KEY, failed, probability.alias("failure_risk")
    )
