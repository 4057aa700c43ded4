"""Bucketed Parquet datasets that preserve partitioning, so joins shuffle only the other side."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.workspace import unique_name


def resolve_bucket_count(spark: SparkSession, requested: int | None = None) -> int:
    """Return the bucket count, defaulting to the number of shuffle partitions.

    The count is raised to at least the default parallelism, then capped at Spark's bucket limit.
    """
    if requested is None:
        requested = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max_buckets, max(spark.sparkContext.defaultParallelism, requested))


@dataclass(frozen=True)
class BucketSpec:
    """The schema and bucket count of a dataset that is bucketed and sorted by ``key``.

    Spark reads bucketing metadata only from the catalog, so each read or write temporarily
    registers an external table. Dropping the table does not delete the data files.
    """

    schema: str
    key: str
    buckets: int

    def write(self, rows: DataFrame, path: str, **options: str) -> None:
        """Write ``rows`` to the new directory ``path``, with one file per task and bucket."""
        table_name = unique_name("bucketed")
        writer = rows.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(table_name, "parquet", path=path, **options)
        rows.sparkSession.sql(f"DROP TABLE {table_name}")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the dataset at ``path`` with one partition per bucket."""
        table_name = unique_name("bucketed")
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({self.key}) "
            f"SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION :path",
            {"path": path},
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
