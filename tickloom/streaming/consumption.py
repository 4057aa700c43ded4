"""Live reporting of consumer throughput, measured in wall-clock time."""

import dataclasses
import json
import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.functions.numbers import BYTES_PER_MB, sum_or_zero
from tickloom.operators import feed, metering
from tickloom.plans.runs import Stopwatch
from tickloom.schemas import DOUBLE, LONG, STRING, schema
from tickloom.sources.dataset import records_to_dataframe
from tickloom.sources.folders import Folder
from tickloom.streaming.app import StreamApp
from tickloom.workspace import unique_name

REPORTS_SCHEMA = schema(
    topic=STRING,
    interval_no=LONG,
    messages=LONG,
    bytes=LONG,
    elapsed_seconds=DOUBLE,
    interval_seconds=DOUBLE,
    msg_per_s=DOUBLE,
    mb_per_s=DOUBLE,
    total_messages=LONG,
    total_mb=DOUBLE,
)
_TOTALS_SCHEMA = schema(messages=LONG, bytes=LONG, parsed=LONG)
_SUMMARY_COLUMNS = (
    "messages",
    "bytes",
    "avg_size",
    "parsed",
    "elapsed_seconds",
    "msg_per_s",
    "mb_per_s",
)

logger = logging.getLogger(__name__)


class ConsumptionResult(NamedTuple):
    """A run's reports per topic and interval, and its single-row summary."""

    reports: DataFrame
    summary: DataFrame


class ConsumptionReporter:
    """Tracks consumption counters and writes a report to ``folder`` at the end of each interval.

    A report has one line per topic seen so far, including idle topics. Until a topic has been seen,
    it has a single line with a null topic.
    """

    def __init__(self, folder: Folder, seconds: float):
        self.folder, self.seconds = folder, seconds
        self.totals: dict[str | None, Counter] = defaultdict(Counter)
        self.elapsed = 0.0
        self._reported: dict[str | None, Counter] = defaultdict(Counter)
        self._intervals = 0
        self._lock = threading.Lock()

    def count(self, topic: str, **counts: int) -> None:
        """Increment a topic's totals."""
        with self._lock:
            self.totals[topic].update(counts)

    @contextmanager
    def running(self) -> Iterator[None]:
        """Report every interval while the context is active, and once more on exit."""
        stopwatch = Stopwatch()
        stop_event = threading.Event()

        def report_periodically() -> None:
            while not stop_event.wait(self.seconds - stopwatch.seconds % self.seconds):
                self._report(stopwatch)

        reporter_thread = threading.Thread(target=report_periodically, daemon=True)
        reporter_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            reporter_thread.join()
            self._report(stopwatch)

    def _report(self, stopwatch: Stopwatch) -> None:
        with self._lock:
            elapsed = stopwatch.seconds
            totals = {topic: total.copy() for topic, total in self.totals.items()}
        interval_seconds = elapsed - self.elapsed
        lines = []
        for topic, total in (totals or {None: Counter()}).items():
            delta = total - self._reported[topic]
            rates = (
                delta["messages"] / interval_seconds,
                delta["bytes"] / BYTES_PER_MB / interval_seconds,
            )
            running_totals = total["messages"], total["bytes"] / BYTES_PER_MB
            counts = delta["messages"], delta["bytes"]
            values = (
                topic,
                self._intervals,
                *counts,
                elapsed,
                interval_seconds,
                *rates,
                *running_totals,
            )
            lines.append(json.dumps(dict(zip(REPORTS_SCHEMA.names, values))))
            logger.info("%s", lines[-1])
        self.folder.add_note(f"{self._intervals:08}.json", "\n".join(lines))
        self._reported.update(totals)
        self._intervals, self.elapsed = self._intervals + 1, elapsed


def meter_consumption(
    app: StreamApp,
    messages: DataFrame,
    seconds: float = metering.INTERVAL_SECONDS,
    parse: bool = False,
) -> ConsumptionResult:
    """Consume from the earliest offset with a new app ID, saving ``reports`` and a ``summary``.

    If ``parse`` is set, every payload is also parsed and the summary counts the successful parses.
    A batch is attributed to the interval in which it completes, so use the source's rate limit to
    keep batches short.
    """
    spark = messages.sparkSession
    app = dataclasses.replace(app, app_id=unique_name(app.app_id))
    reporter = ConsumptionReporter(Folder(spark, app.path("reports")), seconds)
    aggregates = metering.counter_aggregates()[:2]
    if parse:
        messages = feed.with_json_long_field(messages)
        aggregates.append(F.count(feed.TIME_FIELD).alias("parsed"))

    def process_batch(batch: DataFrame, _: int) -> None:
        for counts in batch.groupBy("topic").agg(*aggregates).collect():
            reporter.count(**counts.asDict())

    with reporter.running():
        app.run(messages, process_batch)

    grand_total = sum(reporter.totals.values(), Counter())
    totals_record = {
        name: grand_total[name]
        for name in _TOTALS_SCHEMA.names
        if parse or name != "parsed"
    }
    totals = records_to_dataframe(spark, [totals_record], _TOTALS_SCHEMA)
    summary = metering.stream_summary(totals, ["parsed"], reporter.elapsed)
    app.save("summary", summary)
    return ConsumptionResult(
        reporter.folder.read_json_notes(REPORTS_SCHEMA), app.load("summary", summary)
    )


def measure_parse_cost(app: StreamApp, messages: DataFrame) -> DataFrame:
    """Consume the stream twice, as runs ``raw`` and ``parsing``, and return a summary of each."""

    def run_benchmark(run_name: str, parse: bool) -> DataFrame:
        reports, summary = meter_consumption(app, messages, parse=parse)
        return summary.select(
            lit(run_name).alias("run_name"),
            *_SUMMARY_COLUMNS,
            reports.agg(sum_or_zero("messages")).scalar().alias("reported_messages"),
        )

    return run_benchmark("raw", False).union(run_benchmark("parsing", True))
