"""Read a dataset's standard tables and build small DataFrames from driver-side records."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import DATASET_TABLES
from tickloom.sources.message_streams import build_file_stream_reader


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    schema = DATASET_TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*schema.names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream a dataset table from its first file, passing ``options`` to the file source."""
    # A literal path must be a directory, whereas a glob can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        build_file_stream_reader(spark, "parquet", **options)
        .schema(DATASET_TABLES[name])
        .load(pattern)
    )


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame of settings or timings via Arrow, avoiding Python workers on executors."""
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
