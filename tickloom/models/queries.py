"""Queries that fit each model to the standard tables in ``data_dir``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.load_models import predict_durations, predict_failures
from tickloom.models.price_bands import fit_price_bands
from tickloom.models.symbol_clusters import cluster_symbols
from tickloom.models.volume_forecast import forecast_daily_volume
from tickloom.operators.load_log import attempts
from tickloom.sources.dataset import read_table

# The load models train on attempts before this time and are evaluated on the rest.
LOAD_MODEL_SPLIT = dt.datetime(2025, 4, 10, tzinfo=dt.timezone.utc)


def price_band_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five weighted price bands to the real trades."""
    return fit_price_bands(read_table(spark, data_dir, "trades"))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by activity, trade value and price volatility."""
    return cluster_symbols(read_table(spark, data_dir, "trades"))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead forecasts of each symbol's daily quantity for the last two weeks."""
    return forecast_daily_volume(read_table(spark, data_dir, "trades"))


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each successful held-out load."""
    return predict_durations(
        attempts(read_table(spark, data_dir, "load_log")), LOAD_MODEL_SPLIT
    )


def load_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each held-out load."""
    return predict_failures(
        attempts(read_table(spark, data_dir, "load_log")), LOAD_MODEL_SPLIT
    )
