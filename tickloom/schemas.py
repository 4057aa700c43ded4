"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Trade IDs reset for each day, exchange and symbol. The two *_ts_ns columns are epoch nanoseconds,
# which Spark's microsecond timestamps cannot represent. The last two columns are set at write time.
TRADES_SCHEMA = schema(
    symbol=STRING,
    id=LONG,
    exchange=STRING,
    exchange_ts_ns=LONG,
    local_ts_ns=LONG,
    price=DOUBLE,
    quantity=DOUBLE,
    side=STRING,
    event_date=DATE,
    etl_time=TIMESTAMP,
)
TRADE_KEY = ("event_date", "exchange", "symbol", "id")

# Fields of a delimited trade file, in their default order. Files have no date column.
FILE_FIELDS_SCHEMA = schema(
    exchange=STRING,
    symbol=STRING,
    exchange_ts_ns=LONG,
    local_ts_ns=LONG,
    id=LONG,
    side=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
)
TRADE_FILES_SCHEMA = schema(
    file_id=LONG,
    file_name=STRING,
    csv_columns=STRING,
    sep=STRING,
    skip_header=INT,
    start_date=DATE,
    days=INT,
)
TRADE_LINES_SCHEMA = schema(file_id=LONG, line_no=LONG, line=STRING)
LOAD_REQUESTS_SCHEMA = schema(
    label=STRING, file_id=LONG, event_date=DATE, submitted_at=TIMESTAMP
)

MESSAGES_SCHEMA = schema(
    topic=STRING,
    partition_no=INT,
    msg_offset=LONG,
    record_ts=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
PARTITION_KEY = ("topic", "partition_no")
MESSAGE_KEY = (*PARTITION_KEY, "msg_offset")
# A message with its arrival time on the consumer's clock. Messages may be delivered more than once.
DELIVERIES_SCHEMA = schema(*MESSAGES_SCHEMA, arrived_at=TIMESTAMP)

QUERY_RUNS_SCHEMA = schema(
    run_id=LONG,
    table_name=STRING,
    query_no=INT,
    query_name=STRING,
    repeat_no=INT,
    seconds=DOUBLE,
    result_rows=LONG,
    error=STRING,
    started_at=TIMESTAMP,
)
LOAD_RUNS_SCHEMA = schema(run_id=LONG, table_name=STRING, start_date=DATE, days=INT)
LOAD_LOG_SCHEMA = schema(
    label=STRING,
    run_id=LONG,
    concurrency=INT,
    event_date=DATE,
    http_status=INT,
    body=STRING,
    seconds=DOUBLE,
    file_bytes=LONG,
    started_at=TIMESTAMP,
)
FILL_REQUESTS_SCHEMA = schema(
    request_id=LONG, start_date=DATE, days=INT, records_per_day=LONG, batch_size=LONG
)
WRITE_LOG_SCHEMA = schema(
    run_id=LONG,
    event_date=DATE,
    batch_idx=INT,
    row_count=LONG,
    planned_rows=LONG,
    seconds=DOUBLE,
)

DATASET_TABLES = {
    "trades": TRADES_SCHEMA,
    "trade_files": TRADE_FILES_SCHEMA,
    "trade_lines": TRADE_LINES_SCHEMA,
    "load_requests": LOAD_REQUESTS_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "query_runs": QUERY_RUNS_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
    "fill_requests": FILL_REQUESTS_SCHEMA,
    "write_log": WRITE_LOG_SCHEMA,
}
