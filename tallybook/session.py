"""A SparkSession tuned for these jobs. The library itself works with any session and never changes these settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Static configs, fixed at session startup. They reduce the overhead of a report's many small stages.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share a lot of generated code, which is compiled only once if it stays cached in a single class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied unless overridden by spark-submit or spark-defaults.conf.
_DEFAULT_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def build_session() -> SparkSession:
    """Return the active session, or create one on the configured Spark master."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName("tallybook")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
