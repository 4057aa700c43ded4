"""Schemas and readers for the standard text tables, and the train/test split of their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
NUM_FOLDS = 5
# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read(spark, data_dir, "labels").filter(~held_out())


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of training documents with a positive quality label."""
    return (
        read_training_labels(spark, data_dir)
        .filter(col("quality") == 1)
        .select("doc_id")
    )
