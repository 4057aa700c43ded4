"""Streaming readers for raw message topics and directories of incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tickloom.schemas import DELIVERIES_SCHEMA

# Per-core micro-batch limits, used unless the caller sets one. They split a large backlog into
# many batches, each of which checkpoints its progress.
BYTES_PER_CORE = 256 * 2**20
RECORDS_PER_CORE = 1_000_000
# By default Spark silently skips files a week older than the newest, which can affect moved files.
UNLIMITED_FILE_AGE = "36500d"


def read_message_stream(
    spark: SparkSession, source_format: str, **options: str
) -> DataFrame:
    """Stream raw message keys and values from the earliest offset, or resume from a checkpoint.

    ``"kafka"`` requires Spark's Kafka connector on the classpath and the ``subscribe`` and
    ``kafka.bootstrap.servers`` options. Any other format is a file source with
    ``DELIVERIES_SCHEMA`` and requires ``path``. ``arrived_at`` is null unless the files record it.
    """
    if source_format != "kafka":
        return (
            build_file_stream_reader(spark, source_format, **options)
            .schema(DELIVERIES_SCHEMA)
            .load()
        )
    max_offsets = RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    defaults = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": str(max_offsets)}
    return from_kafka(
        spark.readStream.format("kafka").options(**defaults | options).load()
    )


def build_file_stream_reader(
    spark: SparkSession, source_format: str, **options: str
) -> DataStreamReader:
    """Build a file stream reader with ``options``, a batch size limit and no file age limit."""
    reader = spark.readStream.format(source_format).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if "maxfilespertrigger" not in map(str.lower, options):
        reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    return reader.options(**options)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``DELIVERIES_SCHEMA``."""
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("record_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        lit(None).cast("timestamp").alias("arrived_at"),
    )
