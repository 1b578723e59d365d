"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from offermill.storage.files import ManagedFolder

_FOLDERS: dict[tuple[str, str], str] = {}
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    It lasts until the application ends, or within a `scratch_scope` until that does.
    """
    return f"{_SCOPE.get() or application_folder(spark)}/{purpose}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs.

    DataFrames backed by that data must not be used after the block exits.
    """
    with ManagedFolder(spark, scratch_path(spark, "scope")) as scope_dir:
        token = _SCOPE.set(scope_dir.path)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(
    table: DataFrame,
    purpose: str = "table",
    partition_by: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Write ``table`` to shared scratch space and read it back, truncating its lineage.

    Unlike a cache, the result survives executor loss and gives downstream reads column pruning,
    filter pushdown and accurate size estimates. The output is partitioned by ``partition_by``,
    which becomes the last column. Rows within each file are sorted by the ``order`` columns.
    """
    spark = table.sparkSession
    path = scratch_path(spark, purpose)
    output_df = table.hint("rebalance", partition_by) if partition_by else table
    if order:
        output_df = output_df.sortWithinPartitions(
            *filter(None, (partition_by, *order))
        )
    output_df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(path)


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's shared scratch directory, which is deleted on exit."""
    root = _shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _FOLDERS:
        app_dir = ManagedFolder(spark, f"{root.rstrip('/')}/offermill-{uuid4().hex}")
        app_dir.remove_on_exit()
        _FOLDERS.setdefault(cache_key, app_dir.path)
    return _FOLDERS[cache_key]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="offermill-")
