"""Spark performance settings for the jobs. None of them affects results.

Only `get_session` modifies a session permanently. A caller-provided session keeps its config.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, each stream start recompiles its code and launches new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_MODE_SETTINGS = {
    # Sales text compresses to about four bytes per line, so Spark's minimum split size of 4 MB
    # would assign a million lines to one core.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # A micro-batch of small files would otherwise launch one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

STREAM_SETTINGS = {
    # Deduplication state holds every line ID, which outgrows the heap-based state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply the defaults that are not already set on the session, and return their keys.

    Local mode also defaults to one shuffle partition per core, since a stream would otherwise keep
    a state store for each of Spark's default 200 partitions.
    """
    if is_local_mode(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        defaults = {**LOCAL_MODE_SETTINGS, **shuffle_conf, **defaults}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def borrowed_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults temporarily, for example while starting a stream, which copies the config."""
    with _settings_lock:
        applied_keys = _apply_default_settings(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or start one; master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("shelfcast")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_default_settings(spark, {})
    return spark
