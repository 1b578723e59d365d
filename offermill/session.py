"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static configs that must be set before the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let jobs, micro-batches and iterations share compiled code through the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply only when not already set by the cluster or at submit time.
TUNING_DEFAULTS = {
    # Compressed file sizes greatly underestimate the data, so broadcast on runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Lookup tables have unique keys, so shuffled hash join beats sort-merge at this partition size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Logs compress to a few bytes per row and are CPU-heavy to parse, so split even small files.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # Listing a few months of daily partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    app_name: str = "offermill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs; ``settings`` override the defaults.

    The tuning only affects performance: every job gives the same result in any session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, TUNING_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not already set in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 6
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The last tasks of one job then overlap with the first of the next instead of leaving the
    cluster idle. All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        # Each thread inherits the caller's context variables, job group and tags.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_per_key[K, V](
    spark: SparkSession, keys: Collection[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run ``action`` for each key using `run_concurrently`, and return the results by key."""
    results = run_concurrently(spark, [partial(action, key) for key in keys])
    return dict(zip(keys, results, strict=True))
