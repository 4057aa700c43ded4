"""Forecast each symbol's daily quantity one step ahead."""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, log, row_number

from tickloom.models.linear import L2_PENALTY, bounded_exp, fit_linear_predictor
from tickloom.operators.reports import daily_totals
from tickloom.workspace import checkpoint_dataframe

MIN_HISTORY_DAYS = 7

_LEVEL_DAYS = 28
_RECENT_DAYS = (1, 3, 7)


def forecast_daily_volume(trades: DataFrame, test_days: int = 14) -> DataFrame:
    """Return actual, previous and predicted quantity per symbol-day for the last ``test_days`` dates.

    A symbol's baseline level is the moving average of its log quantity over recent trading days.
    One regression across all symbols, trained on dates before the test period, adjusts that level
    for the weekday and for recent deviations from it. Features use only earlier dates, to avoid
    leakage. Days with fewer than ``MIN_HISTORY_DAYS`` prior trading days are not forecast.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("event_date")
    log_qty = log("qty")

    def trailing_mean(num_days: int) -> Column:
        return avg(log_qty).over(symbol_window.rowsBetween(-num_days, -1))

    valid_trades = trades.filter(col("symbol").isNotNull() & (col("quantity") > 0))
    history = checkpoint_dataframe(
        daily_totals(valid_trades).select(
            "symbol",
            "event_date",
            "qty",
            lag("qty").over(symbol_window).alias("previous_qty"),
            (row_number().over(symbol_window) > MIN_HISTORY_DAYS).alias("seasoned"),
            trailing_mean(_LEVEL_DAYS).alias("level"),
            *(trailing_mean(n).alias(f"last_{n}") for n in _RECENT_DAYS),
        )
    )
    last_date = history.agg(F.max("event_date")).first()[0]
    is_test_date = col("event_date") > (
        last_date and last_date - dt.timedelta(days=test_days)
    )
    eligible_days = history.filter("seasoned")

    level = col("level")
    features = [col(f"last_{n}") - level for n in _RECENT_DAYS]
    features += [
        (F.weekday("event_date") == weekday).cast("double") for weekday in range(1, 7)
    ]
    train_df = eligible_days.filter(~is_test_date).withColumn("weight", lit(1.0))
    regression = LinearRegression(solver="normal", regParam=L2_PENALTY)
    correction = fit_linear_predictor(regression, train_df, features, log_qty - level)
    predicted = bounded_exp(level if correction is None else level + correction)
    return eligible_days.filter(is_test_date).select(
        "symbol", "event_date", "qty", "previous_qty", predicted.alias("predicted_qty")
    )
