"""Spark performance settings. They don't affect results, and jobs never apply them implicitly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When the imported keys are too large to broadcast, prefilter the history with a runtime Bloom filter.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "200m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**25),
    # Tables have few company partitions, so write them concurrently instead of sorting wide rows by company.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Most aggregations group by document or line, a cardinality far too high for the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A run generates several hundred classes; keep them cached for the next poll.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Per-session class loaders cause each generated class to be recompiled, and much more slowly.
    "spark.sql.artifact.isolation.enabled": "false",
    # Write row counts are delivered as listener events, which Spark drops when this queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording the Python call site of every column costs more than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` to a session without overriding values that are already set."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `STARTUP_DEFAULTS`, overridden by `conf`.

    If `master` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("company-sync").config(
        map={**STARTUP_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_sql_defaults(builder.getOrCreate())
