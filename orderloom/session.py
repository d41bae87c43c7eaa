"""Spark session setup."""

from pyspark.sql import SparkSession

# Applied to every session, including those supplied by the caller.
REQUIRED_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON with duplicate keys is still well formed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only to sessions built here.
SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A sync overflows the default codegen cache of 100 classes, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Response bodies compress 10x and are costly to parse, so the default 1 MB leaves cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the configuration that the jobs require to a running session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(conf: dict[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and checkpoint folder come from the cluster or ``conf``."""
    builder = SparkSession.builder.appName("orderloom").config(
        map=SESSION_CONF | (conf or {})
    )
    return configure(builder.getOrCreate())
