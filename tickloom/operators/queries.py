"""Read-only analytical queries over the standard tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import (
    backlog,
    daily,
    delimited,
    feed,
    generation,
    intraday,
    load_log,
    lookalike,
    offset_ranges,
    order_books,
    quality,
    query_log,
    quotes,
    reconciliation,
    reports,
    sketches,
    symbol_stats,
    write_log,
)
from tickloom.schemas import MESSAGE_KEY
from tickloom.sources.dataset import read_table
from tickloom.workspace import checkpoint_dataframe


def vwap_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) and total quantity per symbol."""
    return reports.vwap_by_symbol(read_table(spark, data_dir, "trades"))


def daily_vwap_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 symbol-days whose mean price deviates most from the symbol's all-time VWAP."""
    return reports.daily_vwap_deviation(read_table(spark, data_dir, "trades")).limit(
        100
    )


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's change in quantity and mean price from the previous calendar day."""
    return reports.day_over_day(read_table(spark, data_dir, "trades"))


def side_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buy and sell quantity and mean price per symbol and day."""
    return reports.side_imbalance(read_table(spark, data_dir, "trades"))


def top_days_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five days by quantity."""
    return reports.top_days_by_volume(read_table(spark, data_dir, "trades"))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity per day and symbol, with daily subtotals and a grand total."""
    return reports.volume_rollup(read_table(spark, data_dir, "trades"))


def quantity_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99th percentile of trade size per symbol."""
    return reports.quantity_tail(read_table(spark, data_dir, "trades"))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol-days whose mean price is over two standard deviations from its moving average."""
    return reports.price_anomalies(read_table(spark, data_dir, "trades"))


def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the trades table."""
    return reports.trade_count(read_table(spark, data_dir, "trades"))


def count_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per symbol, ordered by ascending count."""
    return reports.count_by_symbol(read_table(spark, data_dir, "trades"))


def distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trade ids per symbol."""
    return reports.distinct_trades(read_table(spark, data_dir, "trades"))


def count_by_symbol_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per symbol and day, ordered by ascending count."""
    return reports.count_by_symbol_day(read_table(spark, data_dir, "trades"))


def top_symbols_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten symbols by notional, with their share of the daily total."""
    return daily.top_symbols_by_day(read_table(spark, data_dir, "trades"))


def missing_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a symbol has no trades, distinguishing table-wide gaps from inactivity."""
    return daily.missing_trade_days(read_table(spark, data_dir, "trades"))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute price bars per symbol."""
    return intraday.minute_bars(read_table(spark, data_dir, "trades"))


def trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing five-minute VWAP at every trade timestamp."""
    return intraday.trailing_vwap(read_table(spark, data_dir, "trades"))


def intraday_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative quantities and VWAP per symbol and business day."""
    return intraday.intraday_running_totals(read_table(spark, data_dir, "trades"))


def capture_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of exchange-to-capture latency per exchange and day."""
    return intraday.capture_latency_percentiles(read_table(spark, data_dir, "trades"))


def symbol_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct id count and exact 99th percentile of trade size per symbol."""
    return symbol_stats.symbol_stats_exact(read_table(spark, data_dir, "trades"))


def outsized_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades larger than their symbol's 99th percentile of trade size."""
    return symbol_stats.outsized_trades(read_table(spark, data_dir, "trades"))


def generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile symbol weights, price ranges, size limits and buy shares for synthetic trades."""
    return symbol_stats.generation_profile(read_table(spark, data_dir, "trades"))


def rolling_quantity_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99th percentile of trade size per symbol over a trailing seven-day window."""
    return sketches.rolling_quantity_tail(read_table(spark, data_dir, "trades"))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trade ids, which indicate lost trades."""
    return quality.find_trade_id_gaps(read_table(spark, data_dir, "trades"))


def csv_trade_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delimited trade files and return the valid lines as typed rows."""
    lines = read_table(spark, data_dir, "trade_lines")
    files = read_table(spark, data_dir, "trade_files")
    return delimited.select_valid_rows(delimited.parse_lines(lines, files))


def generation_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the dates and batches of each fill request, with an id range per batch."""
    requests = read_table(spark, data_dir, "fill_requests")
    return generation.generation_batch_plan(requests).drop("planned_rows")


def generated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic trades specified by the fill requests."""
    return generation.generate_requested_trades(
        read_table(spark, data_dir, "fill_requests")
    )


def generated_share_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and expected shares in the requested synthetic trades."""
    return lookalike.audit_shares(generated_trades(spark, data_dir))


def lookalike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the requested trades with symbols, prices and sizes profiled from real trades."""
    requests = read_table(spark, data_dir, "fill_requests")
    return lookalike.generate_lookalike_trades(
        requests, generation_profile(spark, data_dir)
    )


def payload_transaction_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each payload's exchange timestamp: 0 if absent, null if the payload is malformed."""
    parsed = feed.with_json_long_field(read_table(spark, data_dir, "messages"))
    return parsed.select(*MESSAGE_KEY, feed.TIME_FIELD)


def feed_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades that match, differ, or appear only in the feed or only in the table."""
    messages = read_table(spark, data_dir, "messages")
    return reconciliation.feed_table_reconciliation(
        messages, read_table(spark, data_dir, "trades")
    )


def message_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, missing offsets and late messages per topic partition."""
    return reconciliation.message_offset_audit(read_table(spark, data_dir, "messages"))


def missing_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that the consumer never received and needs to refetch."""
    received = offset_ranges.with_singleton_ranges(
        read_table(spark, data_dir, "deliveries")
    )
    return offset_ranges.gaps(
        checkpoint_dataframe(offset_ranges.merge_ranges(received))
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per partition and minute: pending messages and the oldest one's age."""
    return backlog.consumer_backlog(read_table(spark, data_dir, "deliveries"))


def order_book_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute best prices, notional depth and a market order's mean fill price per snapshot."""
    return order_books.order_book_liquidity(read_table(spark, data_dir, "messages"))


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its exchange's prevailing quote, with its cost against the mid price."""
    feed_quotes = quotes.extract_feed_quotes(read_table(spark, data_dir, "messages"))
    return quotes.asof_join_quotes(read_table(spark, data_dir, "trades"), feed_quotes)


def query_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, mean, max and percentile latencies per report and table."""
    return query_log.summarize_latency(read_table(spark, data_dir, "query_runs"))


def query_workload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, failures, wall time and queries per second for each suite run."""
    return query_log.summarize_workload(read_table(spark, data_dir, "query_runs"))


def query_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's median latency with its previous run on the same table."""
    return query_log.compare_runs(read_table(spark, data_dir, "query_runs"))


def query_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each report's failures by reason, with counts and time spent."""
    return query_log.failure_reasons(read_table(spark, data_dir, "query_runs"))


def load_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load failures by reason, with counts and time spent."""
    return load_log.summarize_failures(read_table(spark, data_dir, "load_log"))


def load_receipt_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each load attempt's success flag, rows and gigabytes from the store's raw response."""
    return load_log.load_receipt_parse(read_table(spark, data_dir, "load_log"))


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures, volume, load times and throughput per loader run."""
    return load_log.summarize_loads(_load_attempts(spark, data_dir))


def load_concurrency_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, failure rate and tail latency at each concurrency level."""
    return load_log.concurrency_scaling(_load_attempts(spark, data_dir))


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed versus planned loads after each attempt of each loader run."""
    runs = read_table(spark, data_dir, "load_runs")
    return load_log.load_progress(_load_attempts(spark, data_dir), runs)


def backfill_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each planned day as loaded, loaded twice, failed or never attempted."""
    runs = read_table(spark, data_dir, "load_runs")
    return load_log.backfill_day_status(_load_attempts(spark, data_dir), runs)


def load_overlap_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent loads per hour."""
    return load_log.hourly_peak_concurrency(read_table(spark, data_dir, "load_log"))


def write_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report written versus planned rows after each batch of a fill run."""
    return write_log.write_progress(read_table(spark, data_dir, "write_log"))


def write_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rows per second for each fill run, per day and overall."""
    return write_log.write_throughput(read_table(spark, data_dir, "write_log"))


def _load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_log.attempts(read_table(spark, data_dir, "load_log"))
