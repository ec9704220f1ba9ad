"""SparkSession configuration for these jobs. These settings affect performance only, never results."""

from __future__ import annotations

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings already partitioned by log can be joined on log and day without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Readings are small but expensive to clean, so even a small shuffle should keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Logs compress about 10x, so 1 MB of Parquet already justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep a full day of readings in the window's in-memory buffer instead of the external sorter.
    "spark.sql.windowExec.buffer.in.memory.threshold": "100000",
    # Recording a Python call site for every column makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The cleaning plan alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With Spark's default, each Arrow batch of text or file content allocates tens of MB in both the JVM and Python.
    ARROW_BATCH_SETTING: "4m",
}


def build_session(
    name: str = "kerbline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the recommended Arrow batch size to an externally created session, unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS[ARROW_BATCH_SETTING])
