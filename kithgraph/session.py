"""Spark session creation and configuration for kithgraph jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark 4.1 may skip the shuffle after a union whose inputs were co-partitioned at planning time.
# This has been seen to split a key's rows across two tasks, making a window return a stale row.
REQUIRED_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows of ids compress so well that 1 MB of shuffle data is already too much for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs run the same stages many times, so reuse classes from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
# Per session: the number of active freeing_shuffles blocks and the original setting to restore.
_cleanup_state: dict[SparkSession, tuple[int, str]] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("kithgraph").config(map=config).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the settings required for correct results to an externally created session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes."""
    with _cleanup_lock:
        depth, original = _cleanup_state.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        _cleanup_state[spark] = depth + 1, original
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            depth, original = _cleanup_state.pop(spark)
            if depth > 1:
                _cleanup_state[spark] = depth - 1, original
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original)
