"""Read a streaming job's result table from any session, whether or not the job is running."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.streaming import (
    bounded_meter,
    consumer_monitor,
    live_prices,
    meters,
    monitors,
)
from tickloom.streaming.app import StreamApp
from tickloom.streaming.change_log import Snapshot

VIEWS = {
    "throughput": meters.throughput,
    "intervals": Snapshot.rows,
    "rates": bounded_meter.bounded_rates,
    "consumer": consumer_monitor.consumer_lines,
    "last_values": monitors.last_values,
    "lag": monitors.feed_lag,
    "sizes": Snapshot.rows,
    "minutes": live_prices.minute_vwap,
    "alerts": live_prices.price_alerts,
}


def read_live_table(spark: SparkSession, app: StreamApp, name: str) -> DataFrame:
    """Return the result of the job that maintains ``name``, as of its last committed batch.

    Requires no write access, and neither waits for nor blocks the job.
    """
    return VIEWS[name](Snapshot(spark, app.path(name)))
