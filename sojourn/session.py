"""Spark session configuration tuned for sensor data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Whether to split skewed join partitions even when that requires an extra shuffle.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    # Sensor data compresses to a few bytes per row, so even small files and shuffles benefit from several tasks.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report compiles over a hundred classes, which every streaming micro-batch reuses. The
    # default codegen cache is too small for that, and isolated sessions wouldn't share it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``, overridden by ``settings``.

    The settings only affect performance. Results are the same in any session, regardless of its time zone.
    Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("sojourn").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
