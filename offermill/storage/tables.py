"""Parquet tables with exactly-once batch updates for restartable jobs."""

import json
from collections.abc import Callable, Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from offermill.frames import create_literal_df
from offermill.functions.values import all_of
from offermill.storage.files import HadoopPath
from offermill.storage.sinks import write_table

# Maximum number of directories per partition of a versioned table before it is compacted.
MOST_FOLDERS = 64

_PART = "part"
_DEFAULT_PARTITION = "all"


class AppendTable:
    """A table with one directory per batch, so a replayed batch overwrites its previous output.

    Any Parquet reader can read it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` and read them back."""
        return write_table(
            rows.select(*self._columns), f"{self._folder.path}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not self._folder.exists():
            return create_literal_df(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(self._folder.path)
        return df.select(*self._columns)


class VersionedTable:
    """A table with atomic commits across partitions. Supports only one writer at a time.

    Overwriting partitions in place can lose data if the job fails midway. Instead, a commit writes
    new directories and then publishes a small manifest listing each partition's active ones.
    The manifest also records the commit's *position*, an increasing batch number or ISO date, so
    a commit that was already applied is detected and skipped.

    ``partition_by`` is a low-cardinality expression, such as a date or a hash bucket.
    ``condense`` can reduce a partition's rows during compaction, e.g. to the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._versions = self._folder / "versions"
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = partition_by
        self._condense = condense
        self._current = {"version": 0, "position": None, "folders": {}}
        self.reload()

    def reload(self) -> None:
        """Load the latest manifest, which another process may have published."""
        if manifest_files := self._versions.names():
            self._current = json.loads(
                (self._versions / manifest_files[-1]).read_text()
            )

    @property
    def position(self) -> int | str | None:
        """The position of the last commit, or None for a new table."""
        return self._current["position"]

    @property
    def partitions(self) -> set[str]:
        """The current partition names, which are the partition values as strings."""
        return set(self._current["folders"])

    def has_applied(self, position: int | str) -> bool:
        """Return whether the commit at ``position`` has already been applied."""
        return self.position is not None and position <= self.position

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        if self._partition_by is None:
            return {_DEFAULT_PARTITION}
        return {
            name for (name,) in rows.select(self._partition_name()).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to ``partitions``."""
        paths = [
            f"{self._folder.path}/{directory}"
            for name, dirs in self._current["folders"].items()
            if partitions is None or name in partitions
            for directory in dirs
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def commit(
        self,
        rows: DataFrame,
        position: int | str,
        drop: Collection[str] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Atomically drop the partitions listed in ``drop`` and append ``rows``.

        Partitions that have reached ``MOST_FOLDERS`` directories are compacted in the same commit.
        Disable ``rebalance`` to skip the shuffle if each task already covers only a few partitions.
        """
        if self.has_applied(position):
            return
        current_dirs = self._current["folders"]
        partition_dirs = {
            name: list(current_dirs[name]) for name in current_dirs if name not in drop
        }
        rows = rows.select(*self._columns)
        if to_compact := {
            name for name in partition_dirs if len(partition_dirs[name]) >= MOST_FOLDERS
        }:
            rows = rows.unionByName(self._condense(self.read(to_compact)))
            partition_dirs = {
                name: partition_dirs[name]
                for name in partition_dirs.keys() - to_compact
            }
        for name, directory in self._write(rows, rebalance).items():
            partition_dirs.setdefault(name, []).append(directory)
        version = self._current["version"] + 1
        manifest = {"version": version, "position": position, "folders": partition_dirs}
        (self._versions / f"{version:010d}.json").write_text(
            json.dumps(manifest), replace=False
        )
        self._current = manifest

    def replace(self, rows: DataFrame, position: int | str) -> None:
        """Overwrite the entire table with ``rows``."""
        self.commit(rows, position, drop=self.partitions)

    def merge(
        self,
        rows: DataFrame,
        position: int | str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``rows`` with ``merge_fn(existing_rows, rows)``.

        ``rows`` is evaluated twice, so it should be cached or materialized.
        """
        if self.has_applied(position):
            return
        affected_partitions = self.partitions_of(rows)
        self.commit(
            merge_fn(self.read(affected_partitions), rows),
            position,
            drop=affected_partitions,
        )

    def upsert(self, rows: DataFrame, position: int | str, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows that match on ``keys``. Expects one row per key."""
        join_condition = all_of(
            col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
        )

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.alias("old").join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            return unmatched_df.unionByName(updates_df.select(*self._columns))

        self.merge(rows, position, apply_upsert)

    def obsolete_folders(self) -> list[str]:
        """List directories the current version does not reference, for a retention policy to expire.

        They are left in place because readers of earlier versions may still need them.
        """
        active_dirs = {
            directory
            for dirs in self._current["folders"].values()
            for directory in dirs
        }
        return [
            f"{self._folder.path}/{directory}"
            for commit_id in (self._folder / "data").names()
            for directory in self._folders_of(f"data/{commit_id}").values()
            if directory not in active_dirs
        ]

    def _partition_name(self) -> Column:
        return coalesce(self._partition_by.cast("string"), lit("none"))

    def _write(self, rows: DataFrame, rebalance: bool) -> dict[str, str]:
        commit_dir = f"data/{uuid4().hex}"
        path = f"{self._folder.path}/{commit_dir}"
        if self._partition_by is None:
            rows.write.parquet(path)
        else:
            with_partition_df = rows.withColumn(_PART, self._partition_name())
            output_df = (
                with_partition_df.hint("rebalance", _PART)
                if rebalance
                else with_partition_df
            )
            output_df.write.partitionBy(_PART).parquet(path)
        return self._folders_of(commit_dir)

    def _folders_of(self, commit_dir: str) -> dict[str, str]:
        if self._partition_by is None:
            return {_DEFAULT_PARTITION: commit_dir}
        names = (self._folder / commit_dir).names()
        return {
            name.removeprefix(f"{_PART}="): f"{commit_dir}/{name}" for name in names
        }
