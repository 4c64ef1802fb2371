"""Spark session configuration. These settings affect performance only, not results."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE optimize joins: it broadcasts based on runtime sizes and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark would otherwise average shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loads and micro-batches repeat the same query plans, so let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local file it writes.
_VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": f"-XX:+UseParallelGC {_VFORK_JVM_OPTION}",
    "spark.sql.artifact.isolation.enabled": "false",
    # Even a small mart has one file per date: write on all cores and list files on the driver.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
}


def cluster_session(app_name: str = "orgpulse") -> SparkSession:
    """Get or create a session whose master and resources are set by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def local_session(cores: int, overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    shuffle_settings = {"spark.sql.shuffle.partitions": str(cores)}
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("orgpulse")
        .config(map=SETTINGS | LOCAL_SETTINGS | shuffle_settings | (overrides or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
