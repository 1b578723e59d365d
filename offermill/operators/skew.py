"""Skew-aware joins and row expansion.

Adaptive Query Execution splits a skewed join only if both sides come directly from a shuffle. A
freshly aggregated side does not, and nearly every join in this library has one. Hot keys are
therefore detected from a small sample and salted. The sample affects only partitioning: every
row is joined exactly once regardless of which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from offermill.frames import get_shuffle_partitions
from offermill.functions.values import all_of, any_of, named, null_to_zero, row_bytes
from offermill.storage.scratch import materialize

# Session config keys: the row threshold for a hot key, the maximum rows to broadcast, and the
# target rows per aggregation task.
HOT_KEY_ROWS = "spark.offermill.hotKeyRows"
BROADCAST_ROWS = "spark.offermill.broadcastRows"
TASK_ROWS = "spark.offermill.taskRows"

_MIN_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
_GROUPING_TASKS_PER_SPLIT = 3
_DEFAULT_TASK_ROWS = 750_000
_DEFAULT_HOT_KEY_ROWS = 50_000
_DEFAULT_BROADCAST_ROWS = 20_000
_BROADCAST_BYTES = 32 << 20
_BROADCAST_BYTES_PER_HASH = 64
_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_KEYS_PER_PARTITION = 16
_MAX_SHARDS = 4096
_MAX_CHUNKS = 1_000_000
_SHARD = "_shard"
SALT = "_row_salt"
COPIES = "_copies"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is worth spreading across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed for ``rows`` rows to use all cores and fit in task memory."""
    rows_per_task = int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))
    cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return max(cores, math.ceil(rows / rows_per_task))


def bounded_shuffle(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition about ``rows`` rows by ``keys``, bounding both map and reduce task sizes.

    A map task in a wide shuffle buffers all of its input, and Spark splits files by size, while a
    stored event takes only a few bytes. The session's minimum scan partition count is therefore
    raised to suit the row count. It is not restored, because file splits are planned lazily.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(spark, rows)
    num_splits = math.ceil(num_tasks / _GROUPING_TASKS_PER_SPLIT)
    if num_splits > int(
        spark.conf.get(_MIN_SCAN_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    ):
        spark.conf.set(_MIN_SCAN_PARTITIONS, num_splits)
    return df.repartition(num_tasks, *map(named, keys))


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys; empty and falsy if no key is hot."""

    hashes: frozenset[int] = frozenset()
    estimated_table_rows: int = 0

    @classmethod
    def find(cls, df: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
        """Detect hot keys for each of ``key_sets`` in a single sampled pass over ``df``.

        A key is hot if its row count reaches both `get_hot_key_threshold` and 1/16 of an average
        shuffle partition. This allows at most 16 per partition, so all of them are collected.
        """
        threshold = get_hot_key_threshold(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        max_keys = (
            _HOT_KEYS_PER_PARTITION
            * get_shuffle_partitions(df.sparkSession)
            * len(key_sets)
        )
        counts = dict(
            df.sample(fraction, seed=0)
            .select(explode(array(*map(_key_hash, key_sets))).alias("hash"))
            .rollup("hash")
            .count()
            .where(F.col("count") >= threshold * fraction)
            .orderBy(desc("count"))
            .take(max_keys + 1)
        )
        total = counts.pop(None, 0)
        hashes = frozenset(
            key for key, count in counts.items() if count * max_keys >= total
        )
        return cls(hashes, round(total / fraction / len(key_sets)))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str | Column]) -> Column:
        """Return a non-null boolean column that is true where the value of ``keys`` is hot."""
        return _key_hash(keys).isin(sorted(self.hashes))

    def salted(self, rows: DataFrame, *key_sets: Sequence[str | Column]) -> DataFrame:
        """If any key is hot, add a `SALT` column that successive `lookup_join` calls can reuse."""
        return (
            with_salt(rows, SALT, any_of(map(self.contain, key_sets))) if self else rows
        )

    def gathered(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        skew_keys: Sequence[str],
        sums: Sequence[str] = (),
    ) -> DataFrame:
        """Repartition ``rows`` by ``keys``, with `COPIES` counting the input rows each represents.

        Intended for high-cardinality aggregations, where map-side aggregation holds a whole input
        split in memory for no benefit. Instead, rows stream into a shuffle whose task count scales
        with the table. Only rows with a hot value of ``skew_keys``, a subset of ``keys``, are
        pre-aggregated: the ``sums`` columns are summed, grouped by all other columns.
        """
        counted_df = rows.withColumn(COPIES, lit(1).cast("bigint"))
        if self:
            is_hot = self.contain(skew_keys)
            group_cols = (named(name) for name in rows.columns if name not in sums)
            sum_exprs = (F.sum(named(name)).alias(name) for name in (*sums, COPIES))
            aggregated_df = (
                counted_df.where(is_hot).groupBy(*group_cols).agg(*sum_exprs)
            )
            counted_df = counted_df.where(~is_hot).unionByName(aggregated_df)
        return bounded_shuffle(counted_df, keys, self.estimated_table_rows)


def with_salt(rows: DataFrame, name: str, condition: Column) -> DataFrame:
    """Add a salt that is unique per row matching ``condition``, even duplicates, and 0 otherwise.

    A random salt depends on row order, which can change when a task is retried, causing lost or
    duplicated rows. Sorting each partition by content first makes the salt deterministic across
    retries.
    """
    hashable_cols = [_to_hashable(field) for field in rows.schema]
    row_hash = xxhash64(*hashable_cols, *map(isnull, hashable_cols))
    salt = monotonically_increasing_id() + spark_partition_id()
    sorted_df = rows.sortWithinPartitions(when(condition, row_hash))
    return sorted_df.withColumn(name, when(condition, salt).otherwise(0))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    keep_unmatched: bool = True,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one or a few rows per join key.

    Rows with a hot key are salted across shards, and their lookup rows are replicated to each.
    Pass ``hot`` when the hot keys are already known or ``rows`` is too expensive to sample.
    """
    key_cols = [named(key) for key in keys]
    if _key_types(rows, keys) != _key_types(lookup_df, keys):
        # Cast both sides to a common type so that equal keys have equal hashes.
        common_schema = rows.select(*key_cols).union(lookup_df.select(*key_cols)).schema
        key_cols = [
            col.cast(field.dataType)
            for col, field in zip(key_cols, common_schema, strict=True)
        ]
        hot = None if hot else hot
    if hot is None:
        hot = HotKeys.find(rows, key_cols)
    if hot:
        num_shards = min(16 * get_shuffle_partitions(rows.sparkSession), _MAX_SHARDS)
        shards_per_key = when(hot.contain(key_cols), num_shards).otherwise(1)
        shard_id = (F.col(SALT) % shards_per_key).cast("int")
        if SALT in rows.columns:
            rows = rows.withColumn(_SHARD, shard_id)
        else:
            rows = hot.salted(rows, key_cols).withColumn(_SHARD, shard_id).drop(SALT)
        lookup_df = lookup_df.withColumn(
            _SHARD, explode(sequence(lit(0), shards_per_key - 1))
        )
        keys = (*keys, _SHARD)

    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}

    def key_matches(key: str) -> Column:
        left, right = named(key), F.col(aliases[key])
        return (
            left.eqNullSafe(right) if nulls_match and key != _SHARD else left == right
        )

    join_type = "left" if keep_unmatched else "inner"
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(aliases), all_of(map(key_matches, keys)), join_type
    )
    return joined_df.drop(_SHARD, *aliases.values())


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table that is usually small, such as one row per offer.

    It is broadcast only if it fits the broadcast limits. Otherwise it stays in shared storage and
    uses a salted shuffle join. Either way its lineage is truncated, as iterative jobs require.
    """

    rows: DataFrame
    row_count: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, usual_row_bytes: int = 1) -> LookupTable:
        """Materialize ``df``; set ``usual_row_bytes`` for wide rows so that fewer are collected.

        A row that exceeds its share of the broadcast limit is not collected to the driver, and
        the table is then measured on the cluster.
        """
        spark = df.sparkSession
        row_limit = int(spark.conf.get(BROADCAST_ROWS, str(_DEFAULT_BROADCAST_ROWS)))
        max_rows = min(row_limit, _BROADCAST_BYTES // (2 * usual_row_bytes))
        row_size = row_bytes(df.schema)
        is_narrow = row_size <= _BROADCAST_BYTES // (max_rows + 1)
        masked_cols = (when(is_narrow, named(name)).alias(name) for name in df.columns)
        masked_df = df.select(*masked_cols, when(is_narrow, True).alias("_narrow"))
        probe = masked_df.limit(max_rows + 1).toArrow()
        if probe.num_rows <= max_rows and not probe["_narrow"].null_count:
            rows = spark.createDataFrame(probe.drop_columns("_narrow"), df.schema)
            return cls(rows, probe.num_rows, is_small=True)
        stored_df = materialize(df, "lookup")
        count, size_bytes = stored_df.agg(F.count("*"), F.sum(row_size)).first()
        return cls(
            stored_df,
            count,
            is_small=count <= row_limit and size_bytes <= _BROADCAST_BYTES,
        )

    @classmethod
    def stored(cls, df: DataFrame) -> LookupTable:
        """Materialize many narrow rows to shared storage, deciding on broadcast by byte size.

        A broadcast row limit applies only if the session sets `BROADCAST_ROWS`.
        """
        stored_df = materialize(df, "lookup")
        row_size = row_bytes(df.schema) + _BROADCAST_BYTES_PER_HASH
        count, size_bytes = stored_df.agg(
            F.count("*"), null_to_zero(F.sum(row_size))
        ).first()
        max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS, str(count)))
        return cls(
            stored_df,
            count,
            is_small=count <= max_rows and size_bytes <= _BROADCAST_BYTES,
        )

    def select(self, *columns: Column | str) -> LookupTable:
        """Return this lookup table projected to ``columns``."""
        return replace(self, rows=self.rows.select(*columns))

    def attach_to(
        self, rows: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
    ) -> DataFrame:
        """Left join ``rows`` to this table on ``keys``, broadcasting the table if it is small."""
        if self.is_small:
            return lookup_join(rows, broadcast(self.rows), keys, hot=HotKeys())
        return lookup_join(rows, self.rows, keys, hot=hot)


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Before a join, filter out rows of a large ``stored_df`` that cannot match ``batch_df``.

    If the cached ``batch_df`` is small, its key hashes are broadcast, so the table is scanned but
    not shuffled. Otherwise it is returned unfiltered. Key types must match on both sides.
    """
    if batch_df.count() * _BROADCAST_BYTES_PER_HASH > _BROADCAST_BYTES:
        return stored_df
    hashes_df = batch_df.select(_key_hash(keys).alias("_wanted"))
    return stored_df.join(
        broadcast(hashes_df), _key_hash(keys) == F.col("_wanted"), "left_semi"
    )


def repeat_rows(
    df: DataFrame, copies: str, keys: Sequence[str], max_copies: float = math.inf
) -> DataFrame:
    """Repeat each row, identified by ``keys``, the number of times given in column ``copies``.

    Small counts are exploded in place. Large counts are split into chunks and repartitioned first,
    so no single task emits every copy. This requires a second scan of ``df``, which is skipped
    if ``max_copies``, the largest count, is known to be small.
    """
    spark, count = df.sparkSession, F.col(copies)
    max_local_copies = max(get_hot_key_threshold(spark) // 10, 1)
    chunks_df = df.where(count.between(1, max_local_copies))
    if max_copies > max_local_copies:
        chunk_size = greatest(lit(max_local_copies), ceil(count / _MAX_CHUNKS))
        chunks_df = chunks_df.union(
            df.where(count > max_local_copies)
            .withColumn("_run_start", explode(sequence(lit(0), count - 1, chunk_size)))
            .repartition(get_shuffle_partitions(spark), *map(named, keys), "_run_start")
            .withColumn(copies, least(count - F.col("_run_start"), chunk_size))
            .drop("_run_start")
        )
    explode_expr = explode(array_repeat(lit(True), count.cast("int")))
    return chunks_df.withColumn("_copy", explode_expr).drop(copies, "_copy")


def _key_hash(keys: Sequence[str | Column]) -> Column:
    return xxhash64(*(named(key) if isinstance(key, str) else key for key in keys))


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [df.schema[key].dataType.simpleString() for key in keys]


def _to_hashable(field: StructField) -> Column:
    """Cast a column to string if it contains a map or variant, which Spark cannot hash."""
    is_unhashable = any(
        dtype in field.dataType.simpleString() for dtype in ("map<", "variant")
    )
    return named(field.name).cast("string") if is_unhashable else named(field.name)
