"""SparkSession creation, default configuration and scoped overrides."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One merchant or sender can account for a large share of all payments, so split skewed join partitions even
    # if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_CLUSTER_DEFAULTS = {
    # Start with enough partitions for a few TB. AQE coalesces them to the advisory size, also a good output file size.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # The hex id makes up most of a payment row; snappy cannot compress it, while zstd halves it.
    "spark.sql.parquet.compression.codec": "zstd",
}

_LOCAL_DEFAULTS = {"spark.sql.shuffle.partitions": "8"}

# Maps (session id, config key) to the original value, followed by the active overrides from all threads.
_scopes: dict[tuple[str, str], list[str | None]] = {}
_scopes_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs; `master` defaults to the one passed to spark-submit.

    SQL properties set through `settings` or spark-submit take precedence over the defaults.
    """
    builder = SparkSession.builder.appName("paystrata").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (
        _SQL_DEFAULTS | (_LOCAL_DEFAULTS if is_local(spark) else _CLUSTER_DEFAULTS)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a `with` block and restore the original values on exit.

    Blocks may overlap across threads, e.g. with two streams; a setting is restored only when the last block exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _scopes_lock:
        for key, value in settings.items():
            _scopes.setdefault((session_id, key), [spark.conf.get(key, None)]).append(
                value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _scopes_lock:
            for key, value in settings.items():
                original, *overrides = _scopes.pop((session_id, key))
                overrides.remove(value)
                if overrides:
                    _scopes[session_id, key] = [original, *overrides]
                if (
                    effective_value := overrides[-1] if overrides else original
                ) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, effective_value)
