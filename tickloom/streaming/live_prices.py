"""Streaming jobs that update price metrics and retract results invalidated by later rows."""

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.streaming.state import GroupState

from tickloom.functions.numbers import ratio_if_positive
from tickloom.functions.times import MINUTE, period_start_of_ns
from tickloom.functions.trades import BUY, SELL, notional, side_quantity
from tickloom.operators.feed import feed_trades
from tickloom.operators.reports import (
    ANOMALY_FRAME_ROWS,
    is_outside_band,
    with_moving_band,
)
from tickloom.schemas import TRADE_KEY
from tickloom.streaming.app import StreamApp
from tickloom.streaming.change_log import Snapshot
from tickloom.streaming.trade_versions import track_version_changes

_MINUTE_KEY = ["symbol", "minute_start"]
_SUM_COLUMNS = ("qty", "notional", "buy_qty", "sell_qty")
# Amounts below this bound are summed as decimals so that retractions leave no rounding error.
_DECIMAL_UPPER_BOUND = 1e12

_DAY_KEY = ["symbol", "event_date"]
_METRIC_COLUMNS = ("avg_p", "ma14", "sd14")
_DAILY_SUMS_SCHEMA = "symbol string, event_date date, total double, n long"
_HISTORY_STATE_SCHEMA = "days array<int>, totals array<double>, counts array<long>"
_DAYS_TO_RECOMPUTE_SCHEMA = f"{_DAILY_SUMS_SCHEMA}, changed boolean"


def track_minute_vwap(app: StreamApp, messages: DataFrame) -> DataFrame:
    """Maintain the ``minutes`` table: VWAP and buy/sell quantity per symbol and exchange minute.

    Only the latest version of a trade is counted and held in state. A correction may move a trade
    to another minute, so each micro-batch adds the new version to its minute and retracts the
    previous version from its own, without reading stored tables. Minutes with no trades are omitted.
    """
    changed = track_version_changes(feed_trades(messages))
    aggregations = dict.fromkeys(
        ["cnt", *_SUM_COLUMNS, *(f"{name}_rest" for name in _SUM_COLUMNS)], "sum"
    )
    snapshot = app.keep_merged(
        "minutes", changed, _compute_minute_deltas, _MINUTE_KEY, aggregations, "update"
    )
    return minute_vwap(snapshot)


def minute_vwap(minutes: Snapshot) -> DataFrame:
    """Build the result of :func:`track_minute_vwap` from a ``minutes`` snapshot."""
    totals = {
        name: col(name).cast("double") + col(f"{name}_rest") for name in _SUM_COLUMNS
    }
    vwap = ratio_if_positive(col("notional"), col("qty")).alias("vwap")
    return (
        minutes.rows()
        .where(col("cnt") > 0)
        .withColumns(totals)
        .select(*_MINUTE_KEY, "cnt", "qty", vwap, "buy_qty", "sell_qty")
    )


def _compute_minute_deltas(changed: DataFrame) -> DataFrame:
    """Compute deltas per symbol and minute, adding or retracting each trade version by ``sign``."""
    amounts = dict(
        zip(
            _SUM_COLUMNS,
            (col("quantity"), notional(), *map(side_quantity, (BUY, SELL))),
        )
    )
    agg_exprs = (
        expr
        for name in _SUM_COLUMNS
        for expr in _exact_sum(name, amounts[name] * col("sign"))
    )
    minute = period_start_of_ns(col("exchange_ts_ns"), MINUTE).alias("minute_start")
    return changed.groupBy("symbol", minute).agg(F.sum("sign").alias("cnt"), *agg_exprs)


def _exact_sum(name: str, amount: Column) -> tuple[Column, Column]:
    """Return sum expressions for the decimal part of ``amount`` and its remainder as a double."""
    decimal = (
        when(F.abs(amount) < _DECIMAL_UPPER_BOUND, amount)
        .otherwise(0)
        .cast("decimal(38, 18)")
    )
    return F.sum(decimal).alias(name), F.sum(amount - decimal.cast("double")).alias(
        f"{name}_rest"
    )


def track_price_anomalies(app: StreamApp, trades: DataFrame) -> DataFrame:
    """Maintain the ``alerts`` table: symbol-days whose mean price is far from its moving average.

    The state holds each symbol's daily price sums and counts. A changed mean can also raise or
    retract alerts on later days, so each micro-batch re-evaluates its symbols from their earliest
    changed day onward and upserts results for those days only, without reading stored tables.
    """
    daily_means = (
        trades.select(*_DAY_KEY, "price")
        .mapInArrow(_preaggregate_daily_sums, _DAILY_SUMS_SCHEMA)
        .groupBy("symbol")
        .applyInPandasWithState(
            _get_days_to_recompute,
            _DAYS_TO_RECOMPUTE_SCHEMA,
            _HISTORY_STATE_SCHEMA,
            "update",
            "NoTimeout",
        )
        .withColumn("avg_p", try_divide("total", "n"))
    )

    def compute_alert_updates(batch: DataFrame) -> DataFrame:
        recomputed_days = with_moving_band(batch).where("changed")
        metrics = (
            when(is_outside_band(), col(name)).alias(name) for name in _METRIC_COLUMNS
        )
        return recomputed_days.select(*_DAY_KEY, *metrics)

    return price_alerts(
        app.keep_merged(
            "alerts", daily_means, compute_alert_updates, _DAY_KEY, {}, "update"
        )
    )


def price_alerts(alerts: Snapshot) -> DataFrame:
    """Build the result of :func:`track_price_anomalies` from an ``alerts`` snapshot."""
    return alerts.rows().where(col("avg_p").isNotNull())


def _preaggregate_daily_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition by symbol and day so that hot symbols shuffle only daily totals."""
    sums = None
    for batch in batches:
        value_columns = {
            "total": batch["price"],
            "n": batch["price"].is_valid().cast(pa.int64()),
        }
        batch_table = pa.table({name: batch[name] for name in _DAY_KEY} | value_columns)
        grouped = (
            batch_table if sums is None else pa.concat_tables([sums, batch_table])
        ).group_by(_DAY_KEY)
        sums = grouped.aggregate([(name, "sum") for name in value_columns])
        sums = sums.select([*_DAY_KEY, "total_sum", "n_sum"]).rename_columns(
            batch_table.column_names
        )
    if sums is not None:
        yield from sums.to_batches()


def _get_days_to_recompute(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a symbol's state and yield its daily sums from the earliest changed day onward.

    The preceding days needed by the moving window are included with ``changed`` set to false.
    """
    history = (
        {day: (total, n) for day, total, n in zip(*state.get)} if state.exists else {}
    )
    first_changed_day = dt.date.max.toordinal()
    for frame in frames:
        days = map(dt.date.toordinal, frame["event_date"])
        for day, total, n in zip(days, frame["total"].tolist(), frame["n"].tolist()):
            previous_total, previous_count = history.get(day, (0.0, 0))
            history[day] = previous_total + (total if n else 0), previous_count + n
            first_changed_day = min(first_changed_day, day)
    days = sorted(history)
    totals, counts = map(list, zip(*map(history.get, days)))
    state.update((days, totals, counts))

    start = max(0, days.index(first_changed_day) - ANOMALY_FRAME_ROWS + 1)
    yield pd.DataFrame(
        {
            "symbol": key[0],
            "event_date": [*map(dt.date.fromordinal, days[start:])],
            "total": totals[start:],
            "n": counts[start:],
            "changed": [day >= first_changed_day for day in days[start:]],
        }
    )
