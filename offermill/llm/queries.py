"""Queries that run the corpus operators on a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). Reports replace texts and token lists with digests to stay small.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from offermill.llm import bpe, warc
from offermill.llm.decontamination import find_leaks
from offermill.llm.licenses import LicenseClassifier, scan_licenses
from offermill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from offermill.llm.quality_classifier import Sites, TextClassifier, score_quality
from offermill.llm.quality_rules import assess_lines
from offermill.llm.secret_scan import BASE_DETECTORS, summarize_secrets
from offermill.llm.sharding import assign_shards
from offermill.llm.tables import text_or_empty
from offermill.sources.folder import load_table
from offermill.storage.scratch import scratch_path


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the lowercase word vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(vocab_dir, "word_bpe_49k.json"))


def source_sites() -> Sites:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return Sites(col("source"), col("lang"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using two-word shingles."""
    documents = load_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_word_vocabulary()
    ids_text = replace(btrim(to_json("ids"), lit("[]")), lit(","), lit(" "))
    encoded = bpe.encode(
        load_table(spark, data_dir, "documents"), vocabulary
    ).withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_text, 256)}
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the paragraphs that declare them."""
    documents = load_table(spark, data_dir, "documents")
    return scan_licenses(documents, LicenseClassifier.fit(documents))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind and verdict, and ``kind:start:end`` spans.

    A span covers a full match. ``base_sha256`` is the digest of the spans from the base detectors
    only, and ``base_secrets_sha256`` is the digest of those spans narrowed to the secret itself.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    def count_by(field: str, *values: str) -> list[Column]:
        return [
            size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    kinds = [detector.kind for detector in BASE_DETECTORS]
    base_findings = filter_findings("kind", *kinds)
    secret_spans = transform(
        base_findings,
        lambda finding: finding.withField("start", finding["secret_start"]),
    )
    return summarize_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_by("kind", *kinds),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *count_by("verdict", "live", "weak", "shared", "example"),
        sha2(format_spans(sort_array(secret_spans)), 256).alias("base_secrets_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC in scratch storage, read them back and return record metadata."""
    warc_dir = scratch_path(spark, "warc")
    index = warc.write_warc(load_table(spark, data_dir, "pages"), warc_dir)
    return warc.read_records(index, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, given its text and site, and ``kept`` flag."""
    documents = load_table(spark, data_dir, "documents")
    classifier = TextClassifier.fit(documents, load_table(spark, data_dir, "labels"))
    return score_quality(documents, classifier, source_sites())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and the match evidence."""
    documents = load_table(spark, data_dir, "documents")
    return find_leaks(documents, load_table(spark, data_dir, "benchmark"))


def line_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics, cleaned-text digest and ``kept`` flag."""
    assessed = assess_lines(load_table(spark, data_dir, "documents"))
    return assessed.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in one of eight byte-balanced shards, with a text checksum.

    ``grown_shard`` is null because byte-balanced assignments are not stable across shard counts.
    """
    return assign_shards(load_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
