"""An incrementally updated table of daily aggregates per symbol."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    trunc,
    try_divide,
)

from tickloom.functions.numbers import ratio_if_positive
from tickloom.functions.times import utc_date
from tickloom.functions.trades import notional, trade_date
from tickloom.schemas import DATE, DOUBLE, LONG, STRING, schema
from tickloom.sources.parquet_table import ParquetTable
from tickloom.workspace import cached, checkpoint_dataframe

# Store sums instead of means so that late-arriving trades can be merged without rereading the day.
SUMMARY_SCHEMA = schema(
    symbol=STRING,
    trade_date=DATE,
    cnt=LONG,
    qty=DOUBLE,
    notional=DOUBLE,
    price_sum=DOUBLE,
    price_count=LONG,
    last_event_date=DATE,
    trade_month=DATE,
)
_GROUP_KEY = ("trade_month", "trade_date", "symbol")
_DATES_PREFIX = "dates-"
_SUM_COLUMNS = ("cnt", "qty", "notional", "price_sum", "price_count")


class DailySummary:
    """Metrics per symbol and trade date (venue time), stored at ``path``, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, SUMMARY_SCHEMA, ["trade_month"])

    def merge(self, increment_id: str, trades: DataFrame) -> None:
        """Merge an increment of trades, unless ``increment_id`` has already been applied.

        Only the affected month partitions are read and rewritten.
        """
        if not self.table.has_applied(increment_id):
            with cached(_aggregate_metrics(_to_summary_rows(trades))) as metrics:
                self._add(increment_id, metrics, self.table.partitions_of(metrics))

    def catch_up(self, trades: DataFrame, before: dt.date | None = None) -> None:
        """Merge unprocessed dates one calendar week at a time, oldest first.

        Each increment records its dates, so a week can span several increments. All new dates are
        aggregated in one pass, and partitions of merged dates are pruned. Rows that arrive after
        their date was merged must be passed to :meth:`merge` as a separate increment. Dates on or
        after ``before`` (default: today) may still be loading, so they are left for a later call.
        """
        self.table.recover()
        trades = trades.filter(
            col("event_date") < (before or utc_date(current_timestamp()))
        )
        increments = (
            name for name in self.table.applied() if name.startswith(_DATES_PREFIX)
        )
        merged_dates = [
            date
            for name in increments
            for date in name.removeprefix(_DATES_PREFIX).split("_")
        ]
        new_trades = trades.filter(
            ~col("event_date").isin([*map(dt.date.fromisoformat, merged_dates)])
        )
        daily_metrics = checkpoint_dataframe(
            _aggregate_metrics(
                _to_summary_rows(new_trades).withColumn("day", col("last_event_date")),
                "day",
            )
        )
        week = trunc("day", "week")
        agg_exprs = (
            collect_set(col(name).cast("string")) for name in ("day", "trade_month")
        )
        for week_start, dates, months in sorted(
            daily_metrics.groupBy(week).agg(*agg_exprs).collect()
        ):
            metrics = daily_metrics.filter(week == week_start).drop("day")
            self._add(_DATES_PREFIX + "_".join(sorted(dates)), metrics, months)

    def _add(
        self, increment_id: str, metrics: DataFrame, months: Collection[str]
    ) -> None:
        self.table.rewrite(
            months,
            lambda existing: _aggregate_metrics(existing.unionByName(metrics)),
            increment_id,
        )

    def read(self) -> DataFrame:
        """Return each symbol's daily row count, quantity, mean price, VWAP and last event date."""
        return self.table.read().select(
            "symbol",
            "trade_date",
            "cnt",
            "qty",
            try_divide("price_sum", "price_count").alias("avg_price"),
            ratio_if_positive(col("notional"), col("qty")).alias("vwap"),
            "last_event_date",
        )


def _to_summary_rows(trades: DataFrame) -> DataFrame:
    return trades.select(
        "symbol",
        trade_date().alias("trade_date"),
        trunc(trade_date(), "month").alias("trade_month"),
        lit(1).alias("cnt"),
        col("quantity").alias("qty"),
        notional().alias("notional"),
        col("price").alias("price_sum"),
        col("price").isNotNull().cast("long").alias("price_count"),
        col("event_date").alias("last_event_date"),
    )


def _aggregate_metrics(metrics: DataFrame, *extra_keys: str) -> DataFrame:
    return metrics.groupBy(*_GROUP_KEY, *extra_keys).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("last_event_date").alias("last_event_date"),
    )
