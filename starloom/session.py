"""SparkSession builder with the library's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the driver JVM does all the work, so it needs more heap and a throughput-oriented GC.
LOCAL_DEFAULTS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
    "spark.driver.memory": "4g",
}

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on these settings, so any session works."""
    builder = SparkSession.builder.appName("starloom").config(map=DEFAULTS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    spark = builder.config(map=dict(conf or {})).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF, None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, sc.defaultParallelism)
    return spark
