"""Check that table writes are idempotent and atomic."""

from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from offermill.frames import create_literal_df
from offermill.session import run_concurrently
from offermill.storage.files import HadoopPath, ManagedFolder
from offermill.storage.scratch import materialize, scratch_path, scratch_scope
from offermill.storage.tables import AppendTable, VersionedTable
from tests.support import assert_same_rows

SCHEMA = "shelf int, key string, value int"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path), SCHEMA, partition_by=col("shelf")
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def test_upsert_rewrites_only_affected_partitions(open_table, rows):
    open_table().commit(
        rows((1, "a", 1), (1, None, 1), (2, "b", 1), (None, "c", 1)), position=0
    )
    unaffected_files = open_table().read({"2", "none"}).inputFiles()
    open_table().upsert(
        rows((1, None, 2), (3, "d", 2)), position=1, keys=["shelf", "key"]
    )
    table = open_table()
    assert_same_rows(
        table.read(),
        [(1, "a", 1), (1, None, 2), (2, "b", 1), (None, "c", 1), (3, "d", 2)],
    )
    assert sorted(table.read({"2", "none"}).inputFiles()) == sorted(unaffected_files)
    assert [folder.rpartition("/")[2] for folder in table.obsolete_folders()] == [
        "part=1"
    ]


def test_commit_is_idempotent_per_position(open_table, rows):
    for position in (0, 1, 1, 0):
        open_table().commit(rows((1, "a", position)), position)
    assert_same_rows(open_table().read(), [(1, "a", 0), (1, "a", 1)])


def test_partition_is_compacted_when_folder_limit_is_exceeded(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr("offermill.storage.tables.MOST_FOLDERS", 2)
    for position in range(3):
        open_table().commit(rows((1, "a", position)), position)
    assert_same_rows(open_table().read(), [(1, "a", value) for value in range(3)])
    assert len(open_table().read().inputFiles()) == 1


def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, open_table, rows
):
    open_table().commit(rows((1, "a", 1)), position=0)
    failing_df = (
        rows((1, "b", 2))
        .repartition(2)
        .withColumn("value", raise_error("disk full").cast("int"))
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        open_table().replace(failing_df, position=1)
    assert_same_rows(open_table().read(), [(1, "a", 1)])
    open_table().replace(rows((2, "b", 2)), position=1)
    assert_same_rows(open_table().read(), [(2, "b", 2)])


def test_writer_with_stale_snapshot_cannot_commit(open_table, rows):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.commit(rows((1, "a", 1)), position=0)
    with pytest.raises(Py4JJavaError, match="already exists"):
        stale_writer.commit(rows((1, "b", 2)), position=0)
    assert_same_rows(open_table().read(), [(1, "a", 1)])


def test_replayed_batch_is_not_appended_twice(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(rows((1, "a", batch_id)), batch_id)
    assert_same_rows(table.read(), [(1, "a", 0), (1, "a", 1)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()[0]]
        )
        assert HadoopPath(spark, scoped_file).exists()
    assert not HadoopPath(spark, scoped_file).exists()
    assert outer_df.count() == 3


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "anything")
