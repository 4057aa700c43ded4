"""SparkSession builder with defaults tuned for these jobs. The library works with any session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming state in RocksDB instead of on the heap, with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark clean up checkpoints of intermediate results that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch can exceed the default of 100 generated classes, forcing a full recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tickloom") -> SparkSession:
    """Return the active session or create one. Submitted configs override ``DEFAULT_SPARK_CONF``."""
    if session := SparkSession.getActiveSession():
        return session
    # Configs passed to spark-submit are only visible once the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
