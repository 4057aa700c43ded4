"""Streaming job entry points. Each reads a standard table from ``data_dir`` as a stream.

Each call starts a new application in the shared folder, runs it until the source table is
consumed, and returns the job's stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import metering
from tickloom.sources.dataset import read_table, stream_table
from tickloom.sources.replay import TopicReplay
from tickloom.streaming import (
    bounded_meter,
    consumption,
    ingest,
    live_prices,
    meters,
    monitors,
)
from tickloom.streaming.app import StreamApp
from tickloom.workspace import new_folder

CONSUME_SECONDS = 60
REPLAY_BATCHES = 3
# Sized so that one core can read it well within a single reporting interval.
_SMALL_BATCH_BYTES_PER_CORE = 32 * 2**20


def stream_throughput_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message and byte rates per topic every five seconds, with running totals."""
    return meters.meter_throughput(
        _create_app(spark, "meter"), _stream_messages(spark, data_dir)
    )


def stream_bounded_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-partition rates with a one-minute lateness limit, and report rows beyond it."""
    app = _create_app(spark, "bounded_meter")
    deliveries = read_table(spark, data_dir, "deliveries")
    replayed = TopicReplay(spark, f"{app.folder}/topic").release(
        deliveries, REPLAY_BATCHES
    )
    return bounded_meter.meter_with_lateness_limit(app, replayed)


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the whole stream: message count, bytes, mean size, elapsed time and rates."""
    return meters.meter_totals(
        _create_app(spark, "totals"), _stream_messages(spark, data_dir)
    )


def stream_json_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every payload and report per-topic rates with the last venue time seen."""
    return meters.meter_json(
        _create_app(spark, "json_meter"), _stream_messages(spark, data_dir)
    )


def stream_timed_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure read throughput per topic every five seconds for one minute."""
    folder = new_folder(spark, "consumption")
    app = StreamApp(
        folder, follow=True, run_seconds=CONSUME_SECONDS, trigger_seconds=0.5
    )
    return consumption.meter_consumption(
        app, _stream_messages_in_small_batches(spark, data_dir)
    ).reports


def stream_parse_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare read throughput with and without parsing, measured in processing time."""
    return consumption.measure_parse_cost(
        _create_app(spark, "parse_cost"),
        _stream_messages_in_small_batches(spark, data_dir),
    )


def stream_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten one-minute sliding windows by bytes for each topic."""
    intervals = meters.meter_intervals(
        _create_app(spark, "peaks"), _stream_messages(spark, data_dir)
    )
    return metering.peak_rates(intervals)


def stream_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last parsed venue time for each topic and message key."""
    return monitors.track_last_values(
        _create_app(spark, "last_values"), _stream_messages(spark, data_dir)
    )


def stream_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from venue time to send time, per topic and minute."""
    return monitors.track_feed_lag(
        _create_app(spark, "feed_lag"), _stream_messages(spark, data_dir)
    )


def stream_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idle gaps longer than a minute between messages with the same topic and key."""
    return monitors.track_idle_gaps(
        _create_app(spark, "idle_gaps"), _stream_messages(spark, data_dir)
    )


def stream_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail quantiles of message size per topic and hour."""
    return monitors.track_size_quantiles(
        _create_app(spark, "sizes"), _stream_messages(spark, data_dir)
    )


def stream_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least one percent of their topic's messages."""
    return monitors.track_heavy_hitters(
        _create_app(spark, "heavy_keys"), _stream_messages(spark, data_dir)
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load successes, failures and volume for each target table."""
    load_log = stream_table(spark, data_dir, "load_log")
    load_runs = read_table(spark, data_dir, "load_runs")
    return monitors.track_loads(_create_app(spark, "load_monitor"), load_log, load_runs)


def message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each message once and summarize the archive by partition and date."""
    archive = ingest.archive_messages(
        _create_app(spark, "archive"), _stream_messages(spark, data_dir)
    )
    return ingest.summarize_archive(archive)


def stream_trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed trades into a typed table and quarantine invalid payloads."""
    return ingest.ingest_trades(
        _create_app(spark, "trade_ingest"), _stream_messages(spark, data_dir)
    )


def stream_feed_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per symbol and minute from the feed, with corrections applied."""
    return live_prices.track_minute_vwap(
        _create_app(spark, "feed_vwap"), _stream_messages(spark, data_dir)
    )


def stream_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price alerts that remain active after all trades have been processed."""
    trades = stream_table(spark, data_dir, "trades")
    return live_prices.track_price_anomalies(_create_app(spark, "price_alerts"), trades)


def _create_app(spark: SparkSession, name: str) -> StreamApp:
    return StreamApp(new_folder(spark, name))


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "messages")


def _stream_messages_in_small_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    max_bytes = _SMALL_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_table(spark, data_dir, "messages", maxBytesPerTrigger=str(max_bytes))
