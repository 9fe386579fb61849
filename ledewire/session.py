"""Spark session builder and default settings for the CLI.

The library works with any session: results depend on neither its time zone nor its ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text compresses well and is CPU-heavy per byte, so keep even small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96 encoding, this supports data skipping with Parquet statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the defaults."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("ledewire")
        .config(map=merged_settings)
        .getOrCreate()
    )
