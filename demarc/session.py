"""Spark session configuration tuned for demarc's jobs, which run many short actions. It does not affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across actions, under a single class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder with ``SPARK_CONF`` applied, which callers can configure further."""
    return SparkSession.builder.appName(f"demarc {name}").config(map=SPARK_CONF)
