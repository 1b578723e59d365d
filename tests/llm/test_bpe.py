"""Tests that per-word encoding and join-based decoding match the tokenizer run on whole texts."""

import hashlib
import json
import os

import pytest
from pyspark.sql.functions import array_join, col
from tokenizers import Tokenizer

from offermill.frames import create_literal_df
from offermill.llm import bpe
from offermill.llm.queries import token_round_trip, load_word_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    fetch_sql_rows,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_tokenization(path, rows):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_report_matches_reference_tokenizer(spark, medium_dir):
    rows = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for doc_id, ids, decoded in reference_tokenization(tokenizer_path(), rows)
    ]
    assert_same_rows(token_round_trip(spark, medium_dir), expected)


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 5000),
        ("byte_bpe_50k.json", 5000),
    ],
)
def test_edge_cases_match_reference_across_broadcast_limits(
    spark, name, broadcast_bytes
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  two  spaces \n\n 's ́x we'll\t123 <|startoftext|> <|ENDOFTEXT|> "),
    ]
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(name))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        encoded = bpe.encode(documents(spark, rows), vocabulary, broadcast_bytes)
        with_id_strings = encoded.withColumn(
            "piece", array_join(col("ids").cast("array<string>"), " ")
        )
        actual = bpe.decode(with_id_strings, vocabulary).collect()
    expected = reference_tokenization(tokenizer_path(name), rows)
    assert_same_rows(
        actual,
        [(doc_id, " ".join(map(str, ids)), text) for doc_id, ids, text in expected],
    )


def test_decode_skips_null_and_unknown_ids_without_shuffle(spark):
    rows = [(1, None), (2, []), (3, [None, 320, 99_999, 321]), (None, [320])]
    decoded = bpe.decode(
        create_literal_df(spark, rows, "id long, ids array<int>"),
        load_word_vocabulary(),
    )
    assert_same_rows(decoded, [(1, ""), (2, ""), (3, "a</w> b</w>"), (None, "a</w>")])
    assert "hashpartitioning" not in get_physical_plan(decoded)


def test_empty_input_returns_no_rows(spark):
    vocabulary = load_word_vocabulary()
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_config = json.load(file)
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="word by word"):
        bpe.Vocabulary.from_file(str(tmp_path / "whole.json"))
