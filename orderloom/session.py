"""SparkSession setup for the CLI and session configuration helpers for jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these defaults, so any other session also works."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_stateful_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a separate session with a RocksDB state store, for a streaming query whose state exceeds memory.

    ``num_partitions`` is recorded in the checkpoint when the query first starts and cannot be changed afterwards.
    """
    session = spark.newSession()
    # A new session inherits only the startup config, so copy settings applied later, such as storage credentials.
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {
        **runtime_overrides,
        **_ROCKSDB_STATE_CONFIG,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }.items():
        session.conf.set(key, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
