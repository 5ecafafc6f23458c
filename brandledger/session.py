"""Spark session configuration tuned for these jobs. The tuning does not affect their results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, which must be set before Spark starts.
STARTUP_CONF = {
    # A scorecard generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording Python call sites costs ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, executors would compile the same generated code repeatedly.
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Runtime defaults; the cluster's configuration takes precedence.
PREFERRED_CONF = {
    # Listing and order keys can be heavily skewed; split early, even at the cost of a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Sketches and per-key calendars use little memory, so delay the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # AQE replans the query and regenerates its explain output after each stage, so keep both cheap.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.lightweightPlanChangeValidation": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("brandledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate()
    for key, value in PREFERRED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
