"""Spark session creation, configuration and concurrent execution of independent jobs."""

from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site adds milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single incremental refresh overflows the default 100-class codegen cache, preventing reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Uploads are a few kilobytes each; Spark's default 4 MB open cost creates far too many tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# Snapshots expand to over ten times their on-disk size in memory. Use smaller input splits for
# tasks that sort or group their entire input.
SMALL_SCAN_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# Number of active ``preferring`` blocks using each (session, config key) pair.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    builder = SparkSession.builder.appName("weightbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    set_conf_if_missing(spark, _DEFAULT_CONF)
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply tuning settings without overriding user-configured values.

    Threads share a session, so each setting is unset only when the last block using it exits.
    """
    with _conf_ref_counts_lock:
        acquired_keys = [key for key in settings if (spark, key) in _conf_ref_counts]
        acquired_keys += set_conf_if_missing(spark, settings)
        _conf_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently[K: Hashable, V](
    spark: SparkSession, jobs: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run all jobs concurrently and return their results. Cancelling the caller cancels them."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            key: pool.submit(copy_context().run, make_inheritable(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}


def set_conf_if_missing(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any missing settings for the rest of the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
