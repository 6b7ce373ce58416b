"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Display timestamps in UTC. Results do not depend on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # For joins without hints, adaptive query execution broadcasts a side that is small at runtime
    # and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bars are small but window functions over them are expensive, so keep small inputs parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid recompiling across batches: one screen overflows the default codegen cache (100
    # classes), and artifact isolation would create a new class loader each time a stream starts.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # The default timestamp encoding (INT96) has no statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("barsieve").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
