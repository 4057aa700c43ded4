"""Shared pytest fixtures: the Spark session and small datasets of the standard tables."""

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.feeds import FileStreamSource
from tests.support import get_dataset_dir
from tickloom.streaming.app import StreamApp
from tickloom.workspace import unique_name

# On tiny tables, runtime is dominated by code compilation and by the subprocess that Hadoop spawns
# for each local file and its checksum.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession with a time zone far from UTC, to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def standard_dir():
    """Standard dataset at a scale factor with a few thousand messages and 25,000 trades."""
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small edge-case dataset with nulls, duplicates, ties, extreme values and malformed text."""
    return samples.write(tmp_path_factory.mktemp("odd"), samples.edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every standard table is empty."""
    return samples.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path):
    """Temporary output directory for a single test."""
    return str(tmp_path)


@pytest.fixture
def app(folder):
    """Streaming application that has not run yet."""
    return StreamApp(f"{folder}/apps")


@pytest.fixture
def feed(spark, tmp_path):
    """Empty streaming source for the messages table."""
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def arrivals(spark, tmp_path):
    """Empty streaming source for the deliveries table."""
    return FileStreamSource(spark, tmp_path, "deliveries")


@pytest.fixture
def database_url(spark, tmp_path):
    """JDBC URL of an empty in-memory Derby database in the driver JVM. No port is opened."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "db.log")
    )
    return f"jdbc:derby:memory:{unique_name('db')};create=true"


@pytest.fixture
def settings(spark):
    """Function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, original_value in original_conf.items():
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
