"""Streaming jobs for exactly-once ingestion of messages and files into tables.

A redelivery can arrive arbitrarily late, so no watermark can bound a state store of seen keys.
Messages are deduplicated against the target table instead. Offsets increase with arrival order, so
only messages at or below their partition's maximum offset so far can already be in the table, and
only those are looked up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    regexp_extract,
    when,
)

from tickloom.functions.numbers import sum_or_zero
from tickloom.functions.times import utc_date
from tickloom.operators import delimited, feed
from tickloom.operators.joins import join_lookup
from tickloom.operators.metering import message_size
from tickloom.plans.load_target import (
    BAD_LINES_SCHEMA,
    loaded_trades_table,
    write_loads,
)
from tickloom.schemas import (
    DATE,
    INT,
    LONG,
    MESSAGE_KEY,
    MESSAGES_SCHEMA,
    STRING,
    schema,
)
from tickloom.sources import text_files
from tickloom.sources.dataset import records_to_dataframe
from tickloom.sources.message_streams import build_file_stream_reader
from tickloom.sources.parquet_table import ParquetTable
from tickloom.streaming.app import StreamApp
from tickloom.streaming.change_log import BatchMetadataStore
from tickloom.workspace import cached

BAD_PAYLOADS_SCHEMA = schema(*MESSAGES_SCHEMA, verdict=STRING, record_date=DATE)
STREAM_BAD_LINES_SCHEMA = schema(
    *BAD_LINES_SCHEMA, path=STRING, event_date=DATE, batch=LONG
)
_MAX_OFFSETS_SCHEMA = schema(topic=STRING, partition_no=INT, mark=LONG)


def archive_messages(app: StreamApp, messages: DataFrame) -> DataFrame:
    """Maintain the ``archive`` table: deduplicated raw messages, partitioned by send date."""
    with_date = messages.select(
        *MESSAGES_SCHEMA.names, utc_date("record_ts").alias("record_date")
    )
    archive = app.table("archive", with_date, "record_date")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as incoming:
            possible_duplicates = _find_possible_duplicates(app, incoming, batch_id)
            archive.insert_new(incoming, MESSAGE_KEY, "record_ts", possible_duplicates)

    app.run(with_date, write_batch)
    return archive.read()


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the archive's message counts, byte totals and offset range per partition and date."""
    return archive.groupBy("topic", "partition_no", "record_date").agg(
        count("*").alias("messages"),
        F.sum(message_size()).alias("value_bytes"),
        sum_or_zero(octet_length("msg_key")).alias("key_bytes"),
        count_if(col("msg_value").isNull()).alias("null_values"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def ingest_trades(app: StreamApp, messages: DataFrame) -> DataFrame:
    """Maintain the ``trades`` table: one typed row per trade message, partitioned by event date.

    The event date comes from the venue timestamp. Malformed payloads and incomplete trades go to
    ``quarantine`` with their raw bytes and offsets. Other messages are skipped. A trade resent with
    a new offset produces a separate row.
    """
    verdict = col("verdict")
    is_trade = verdict == feed.TRADE
    classified = (
        feed.classify_payloads(messages)
        .filter(verdict != feed.OTHER)
        .withColumn("msg_value", when(~is_trade, col("msg_value")))
        .withColumn("record_date", utc_date("record_ts"))
    )
    trades = app.table(
        "trades", classified.select(*feed.FEED_TRADE_COLUMNS), "event_date"
    )
    quarantine = ParquetTable(
        messages.sparkSession,
        app.path("quarantine"),
        BAD_PAYLOADS_SCHEMA,
        ["record_date"],
    )
    targets = ((trades, is_trade, "local_ts_ns"), (quarantine, ~is_trade, "record_ts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as incoming:
            possible_duplicates = _find_possible_duplicates(app, incoming, batch_id)
            for table, condition, time_col in targets:
                table.insert_new(
                    incoming.filter(condition),
                    MESSAGE_KEY,
                    time_col,
                    possible_duplicates.filter(condition),
                )

    app.run(classified, write_batch)
    return trades.read()


def _find_possible_duplicates(
    app: StreamApp, incoming: DataFrame, batch_id: int
) -> DataFrame:
    """Return messages that an earlier batch, or an earlier attempt of this one, may have written.

    The maximum offset per partition is recorded before the batch writes any data.
    """
    spark = incoming.sparkSession
    partition_key = ["topic", "partition_no"]
    offset_store = BatchMetadataStore(spark, app.path("offsets"))
    attempted_offsets = offset_store.read(batch_id)
    high_watermarks = records_to_dataframe(
        spark,
        attempted_offsets or offset_store.read(batch_id - 1) or [],
        _MAX_OFFSETS_SCHEMA,
    )
    if attempted_offsets is None:
        seen_offsets = incoming.select(*partition_key, "msg_offset").union(
            high_watermarks
        )
        max_offsets = (
            seen_offsets.groupBy(*partition_key)
            .agg(F.max("msg_offset").alias("mark"))
            .collect()
        )
        offset_store.write(batch_id, [row.asDict() for row in max_offsets])
    return join_lookup(incoming, high_watermarks, partition_key).filter(
        col("msg_offset") <= col("mark")
    )


def load_arriving_files(app: StreamApp, input_dir: str, files: DataFrame) -> DataFrame:
    """Load each new text file under ``input_dir`` exactly once into ``trades`` and ``quarantine``.

    Each file must be in the ``file_id=<id>`` subdirectory matching its row in ``files``, which
    supplies its format and event date (``start_date``). Other files are ignored. Move a file in
    only after it is fully written. Returns the loaded and rejected row counts and the total
    quantity per file ID.
    """
    spark = files.sparkSession
    trades = loaded_trades_table(spark, app.path("loaded"))
    quarantine = ParquetTable(
        spark, app.path("quarantine"), STREAM_BAD_LINES_SCHEMA, ["batch"]
    )
    file_dates = files.select("file_id", col("start_date").alias("event_date"))
    file_id = regexp_extract("path", r".*/file_id=(-?[0-9]+)/", 1).try_cast("long")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = text_files.with_line_numbers(text_files.with_scan_position(batch))
        with cached(
            delimited.parse_lines(lines.withColumn("file_id", file_id), files)
        ) as parsed:
            loads = file_dates.withColumn("label", lit(f"{app.app_id}_{batch_id}"))
            write_loads(trades, delimited.select_valid_rows(parsed), loads)
            rejected = join_lookup(
                delimited.bad_lines(parsed, "path"), file_dates, ["file_id"]
            )
            quarantine.put(rejected.withColumn("batch", lit(batch_id).cast("long")))

    text_stream = build_file_stream_reader(
        spark, "text", recursiveFileLookup="true"
    ).load(input_dir)
    app.run(text_files.with_file_metadata(text_stream), load_batch)

    loaded_rows = trades.read().select("file_id", "event_date", "quantity")
    rejected_rows = quarantine.read().select("file_id", "event_date", "reason")
    return (
        loaded_rows.unionByName(rejected_rows, allowMissingColumns=True)
        .groupBy("file_id", "event_date")
        .agg(
            count_if(col("reason").isNull()).alias("loaded_rows"),
            count("reason").alias("rejected_rows"),
            sum_or_zero("quantity").alias("quantity_sum"),
        )
    )
