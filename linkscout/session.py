"""SparkSession builders with defaults tuned for the linkscout jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse cached generated code across loop iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes building plans five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Streaming state holds every pair or ID seen, so use a disk-backed state store on a cluster.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_HDFS_BACKED_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and its resources come from ``spark-submit``."""
    conf = {**SETTINGS, _STATE_STORE: _ROCKSDB_PROVIDER, **(settings or {})}
    return SparkSession.builder.appName("linkscout").config(map=conf).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            _STATE_STORE: _HDFS_BACKED_PROVIDER,
            **(settings or {}),
        }
    )
