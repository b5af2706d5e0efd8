"""Spark session setup for the CLI. Library functions use the session passed by the caller."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state is unbounded without a watermark, so use RocksDB to let it grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A job runs many plans over hundreds of columns, which thrashes the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Whole-stage codegen over all response columns produces a method too large for the JVM to compile efficiently.
    "spark.sql.codegen.maxFields": "30",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session.

    ``settings`` override the ``spark-submit`` and cluster config, which overrides ``RECOMMENDED_SETTINGS``.
    """
    overrides = [
        *(settings or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    # SparkConf only picks up spark-submit settings once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName("crosswave").getOrCreate()
