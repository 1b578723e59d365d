"""Shards are balanced by byte size, sorted by key and have contiguous slot numbers."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from offermill.llm.queries import shard_manifest
from offermill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    fetch_sql_rows,
)


def assert_balanced_and_contiguous(rows, num_shards, tolerance=0.002):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = sizes.total() / num_shards
    max_deviation = max(2 * tolerance * target_size, *(row.size for row in rows))
    assert all(
        abs(sizes[shard] - target_size) <= max_deviation for shard in range(num_shards)
    )


def test_manifest_lists_every_document(spark, medium_dir):
    rows = shard_manifest(spark, medium_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in fetch_sql_rows(
            medium_dir, "SELECT doc_id, text FROM documents"
        )
    ]
    assert_same_rows([row[:4] for row in rows], expected)


def test_duplicates_are_split_across_shards_with_single_shuffle(spark):
    rows = [(i, "copy " * 9 if i % 2 else prose(i, 8)) for i in range(3000)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        sharded_df = assign_shards(documents(spark, rows), shards=5)
        assert (
            get_physical_plan(sharded_df).count("Exchange")
            - get_physical_plan(sharded_df).count("BroadcastExchange")
            == 1
        )
        assert_balanced_and_contiguous(sharded_df.collect(), 5)


def test_custom_sort_order_is_preserved_across_written_shards(spark, tmp_path):
    ids = [None, -(2**63), *range(200), 2**62, 2**63 - 1]
    docs_df = documents(spark, [(doc_id, "abc") for doc_id in reversed(ids)])
    write_shards(
        assign_shards(docs_df, 4, col("doc_id"), tolerance=0), str(tmp_path / "out")
    )
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == ids
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(4), 51)


def test_assigns_shards_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("old")))
    assert_balanced_and_contiguous(sharded_df.collect(), 8)
    assert_same_rows(sharded_df.drop("size", "shard", "slot"), docs_df)


def test_handles_empty_and_single_row_input(spark):
    assert assign_shards(documents(spark, [])).collect() == []
    assert [
        row.slot for row in assign_shards(documents(spark, [(1, None)])).collect()
    ] == [0]
