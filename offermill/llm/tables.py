"""Shared DataFrame helpers for corpus operators: row keys, checkpoints and size-aware lookups."""

import ctypes
import io
import sys
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from offermill.functions.values import named, row_bytes
from offermill.session import apply_defaults
from offermill.storage.files import HadoopPath
from offermill.storage.scratch import application_folder, scratch_path

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 64
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_BLOCK_SIZE = 4096
_APPS_WITH_PACKAGE: set[str] = set()

type Batches = Iterator[pa.RecordBatch]


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Return a join key that distinguishes documents even if their IDs are null or duplicated."""
    return struct(col("doc_id"), xxhash64(text_or_empty())).cast(ROW_KEY_TYPE)


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's ``key`` and non-null ``text``, followed by ``extra_cols``."""
    return documents.select(
        row_key().alias("key"), text_or_empty().alias("text"), *extra_cols
    )


def unique_column_name(table: DataFrame, prefix: str) -> str:
    """Return a column name that starts with ``prefix`` and is not already in ``table``."""
    existing_names = {name.lower() for name in table.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def drop_by_keys(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` appears in the ``key`` column of ``excluded_keys``."""
    key_alias = unique_column_name(documents, "unwanted")
    keys = lookup(excluded_keys.select(col("key").alias(key_alias)).distinct())
    return documents.join(keys, row_key() == col(key_alias), "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``table`` in the shared checkpoint folder, where it survives executor loss.

    Upstream shuffle files are cleaned up immediately, since no later step needs them. Skew join
    optimization is forced, even if it adds a shuffle before the next aggregation.
    """
    spark = table.sparkSession
    path = scratch_path(spark, purpose)
    applied_settings = apply_defaults(spark, _STEP_SETTINGS)
    try:
        table.write.parquet(path, compression="zstd")
    finally:
        for name in applied_settings:
            spark.conf.unset(name)
    return spark.read.schema(table.schema).parquet(path)


def stored_with_total(
    table: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, int]:
    """Return the `stored` table and the sum of ``metric``, observed during the write."""
    observation = Observation()
    stored_df = stored(
        table.observe(observation, F.sum(metric.cast("bigint")).alias("total")), purpose
    )
    return stored_df, observation.get["total"] or 0


def lookup(table: DataFrame) -> DataFrame:
    """Prepare a table with about one row per key for use as the right side of a join.

    The table is materialized and measured, and broadcast only if it is small. A larger table is
    shuffled directly from storage, a plan shape that lets AQE handle skew on the other side.
    """
    row_size = row_bytes(table.schema) + _ROW_OVERHEAD_BYTES
    stored_df, total_bytes = stored_with_total(table, "lookup", row_size)
    return broadcast(stored_df) if total_bytes <= _BROADCAST_BYTES else stored_df


def bounded_sample(table: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash, so the result is deterministic."""
    num_buckets = 1 << 40
    bucket = pmod(xxhash64(*map(named, table.columns)), lit(num_buckets))
    fraction = min(1.0, 1.2 * max_rows / max(table.count(), 1))
    return (
        table.where(bucket < fraction * num_buckets)
        .distinct()
        .orderBy(bucket)
        .limit(max_rows)
    )


def map_batches(
    table: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package so executors need not install it.

    Defaults to small Arrow batches unless the session sets a batch size, because each batch of
    text is held in several copies outside the executor heap.
    """

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        release_free_memory()

    apply_defaults(table.sparkSession, _SMALL_BATCH_SETTINGS)
    _ship_package(table.sparkSession)
    return table.mapInArrow(run_task, schema)


def sum_batch_arrays(
    table: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_func`` to each batch and return the element-wise sum of the resulting arrays.

    Each task computes a partial sum and splits it into blocks, which a second stage then merges.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.ravel(sum(map(batch_func, batches), 0.0))
        starts = range(0, len(total) if total.any() else 0, _BLOCK_SIZE)
        yield _blocks_to_batch(
            {start: total[start : start + _BLOCK_SIZE] for start in starts}
        )

    def merge_blocks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, buffer in zip(*batch.to_pydict().values(), strict=True):
                totals[start] = totals.get(start, 0) + np.frombuffer(buffer)
        yield _blocks_to_batch(totals)

    blocks = map_batches(
        table, sum_partition, "start long, numbers binary"
    ).repartition("start")
    total = np.zeros(shape)
    for start, buffer in map_batches(blocks, merge_blocks, blocks.schema).collect():
        total.ravel()[start : start + _BLOCK_SIZE] = np.frombuffer(buffer)
    return total


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    buffers = pa.array(
        [block.astype(float).tobytes() for block in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(blocks), pa.int64()), "numbers": buffers}
    )


def release_free_memory() -> None:
    """Release unused memory so that reused workers do not hold their peak allocation while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors, unless it already runs from an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _APPS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{application_folder(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    HadoopPath(spark, path).write_bytes(buffer.getvalue())
    sc.addPyFile(path)
    _APPS_WITH_PACKAGE.add(sc.applicationId)
