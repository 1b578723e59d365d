"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, redact, tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage except the last returns documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from offermill.llm import bpe
from offermill.llm.decontamination import drop_contaminated
from offermill.llm.near_duplicates import drop_near_duplicates
from offermill.llm.quality_classifier import TextClassifier, drop_low_quality
from offermill.llm.queries import source_sites, load_word_vocabulary
from offermill.llm.secret_scan import redact_secrets
from offermill.llm.tables import stored, unique_column_name
from offermill.sources.folder import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier; a no-op without sufficient labels."""
    classifier = TextClassifier.fit(docs, load_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, source_sites())


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; a no-op if the benchmark is empty."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in length. No rows are dropped."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_secrets(docs.withColumn(original_length_col, length("text")))
    length_delta = coalesce(length("text") - col(original_length_col), lit(0))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    vocabulary = load_word_vocabulary()
    # Materialize the ids before decoding so each task needs one Python worker at a time, not two.
    encoded_df = stored(bpe.encode(docs, vocabulary), "ids").withColumn(
        "token_ids", col("ids")
    )
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_unleaked),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the ``documents`` table, materializing each stage's output."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
