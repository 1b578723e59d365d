"""Document quality scoring with hierarchical empirical Bayes: a text score plus a site prior.

A logistic regression, fitted on a bounded sample of labels, assigns each text a probability.
Aggregating these over the corpus gives the rate of high-quality documents globally, per host and
per path within a host. Host rates are shrunk toward the global rate, and path rates toward their
host's. Shrinkage is stronger with fewer documents and with lower variance between sites. The path
rate then replaces the classifier's learned prior, so a borderline text is decided by its site.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    try_parse_url,
    xxhash64,
)

from offermill.functions.values import clip
from offermill.llm.logistic import fit_softmax
from offermill.llm.tables import (
    ROW_KEY_TYPE,
    Batches,
    bounded_sample,
    select_keyed_texts,
    lookup,
    map_batches,
    stored,
    text_or_empty,
    drop_by_keys,
)
from offermill.llm.words import (
    RaggedArray,
    hash_words,
    shingles,
    slice_text_batches,
    utf8_bytes,
)

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".?",
    ",;:",
    "!",
    "|<>/\\",
    "#*$%&@^~=+_{}[]",
)
_NUM_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 5
_WORD_BUCKETS = 512
# Upper bound on prior strength, as a pseudo-count of documents. The lower bound is two.
_MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class Sites:
    """Column expressions for a document's host and path. Null is treated as a regular value."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> "Sites":
        """Extract the host and top-level directory of ``url``; both are null for an invalid URL."""
        host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
        return cls(lower(host), regexp_extract(path, "^/([^/]*)/", 1))


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the log-odds of high quality, with its training set's positive rate."""

    weights: np.ndarray
    intercept: float
    good_share: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000
    ) -> "TextClassifier":
        """Train on at most ``sample_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``quality``. Values other than 0 and 1 are ignored, and
        conflicts resolve to the lower label. If either class is missing, every text is classified
        as high quality.
        """
        valid_labels = labels.where(col("quality").cast("int").isin(0, 1))
        matched_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.min(col("quality").cast("int")).alias("good"))
            .join(documents.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels = broadcast(bounded_sample(matched_labels, sample_rows))
        examples = (
            documents.select("doc_id", text_or_empty().alias("text"))
            .join(sampled_labels, "doc_id")
            .transform(
                map_batches,
                _featurize_examples,
                "doc_id long, good int, features binary",
            )
            .groupBy("doc_id", "good")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        targets = examples["good"].to_numpy()
        num_features = _NUM_SHAPE_FEATURES + _WORD_BUCKETS
        if not 0 < targets.sum() < len(targets):
            return cls(np.zeros(num_features), float(np.log(99)), 0.99)
        features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
        features = features.reshape(-1, num_features)
        mean = features.mean(axis=0)
        scale = np.ones(num_features)
        scale[:_NUM_SHAPE_FEATURES] = (
            features[:, :_NUM_SHAPE_FEATURES].std(axis=0) + 0.01
        )
        design = np.column_stack(
            [(features - mean) / scale, np.full(len(targets), 10.0)]
        )
        class_coefs = fit_softmax(
            design.dot, design.T.dot, targets, (num_features + 1, 2), penalty=1.0
        )
        *coefs, bias = class_coefs[:, 1] - class_coefs[:, 0]
        weights = np.array(coefs) / scale
        return cls(weights, float(10 * bias - weights @ mean), float(targets.mean()))

    def score(self, batches: Batches) -> Batches:
        """Replace each row's ``text`` with its ``log_odds``."""
        for batch in slice_text_batches(batches):
            log_odds = _features(batch["text"]) @ self.weights + self.intercept
            yield batch.drop_columns("text").append_column(
                "log_odds", pa.array(log_odds)
            )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    sites: Sites,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, quality scores and a ``kept`` flag for each document.

    ``text_quality``, ``host_quality`` and ``path_quality`` are probabilities, combined in
    ``quality``. ``kept`` is true if ``quality`` is at least ``threshold``. Site statistics are
    leave-one-out, so a document is not counted twice.
    """
    scored = _score_documents(documents, classifier, sites)
    meets_threshold = col("quality") >= threshold
    return scored.select(
        "key.doc_id", *scored.drop("key").columns, meets_threshold.alias("kept")
    )


def drop_low_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    sites: Sites,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the documents that `score_quality` rejects, and any rows with the same id and text."""
    rejected = _score_documents(documents, classifier, sites).where(
        col("quality") < threshold
    )
    return drop_by_keys(documents, rejected)


def _score_documents(
    documents: DataFrame, classifier: TextClassifier, sites: Sites
) -> DataFrame:
    texts = select_keyed_texts(
        documents,
        xxhash64(sites.host).alias("host"),
        xxhash64(xxhash64(sites.host), sites.path).alias("path"),
    )
    schema = f"key {ROW_KEY_TYPE}, host long, path long, log_odds double"
    scored = stored(texts.transform(map_batches, classifier.score, schema), "evidence")
    text_quality = _sigmoid(col("log_odds"))
    path_stats = lookup(
        scored.groupBy("host", "path").agg(
            count("*").alias("path_rows"), F.sum(text_quality).alias("path_good")
        )
    )
    host_stats = lookup(
        path_stats.groupBy("host").agg(
            F.sum("path_rows").alias("host_rows"),
            F.sum("path_good").alias("host_good"),
            count("*").alias("paths"),
            F.sum(col("path_good") ** 2 / col("path_rows")).alias("path_squares"),
            F.sum(col("path_rows") ** 2).alias("size_squares"),
        )
    )
    global_rate, host_strength, path_strength = _estimate_priors(host_stats)

    def shrink_to_prior(level: str, prior: Column, strength: float) -> Column:
        positives = col(f"{level}_good") - text_quality
        rows = col(f"{level}_rows") - 1
        return (positives + strength * prior) / (rows + strength)

    host_quality = shrink_to_prior("host", lit(global_rate), host_strength)
    path_quality = shrink_to_prior("path", host_quality, path_strength)
    log_likelihood_ratio = col("log_odds") - _logit(lit(classifier.good_share))
    return (
        scored.join(path_stats.drop("host"), "path")
        .join(host_stats, "host")
        .select(
            "key",
            text_quality.alias("text_quality"),
            host_quality.alias("host_quality"),
            path_quality.alias("path_quality"),
            _sigmoid(log_likelihood_ratio + _logit(path_quality)).alias("quality"),
        )
    )


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global positive rate and the host and path prior strengths (pseudo-counts).

    These are method-of-moments estimates for a beta-binomial model: the variance between sites,
    minus the expected sampling variance, gives the intraclass correlation within a site.
    """
    rows = col("host_rows")
    positives = col("host_good")
    host_variance = positives / rows * (1 - positives / rows)
    totals = host_stats.select(
        count("*").alias("hosts"),
        F.sum(rows).alias("rows"),
        F.sum(positives).alias("good"),
        F.sum(rows**2).alias("size_squares"),
        F.sum(positives**2 / rows).alias("host_squares"),
        F.sum("path_squares").alias("path_squares"),
        F.sum(host_variance * (col("paths") - 1)).alias("path_chance"),
        F.sum(host_variance * (rows - col("size_squares") / rows)).alias("path_reach"),
    ).first()
    if not totals.hosts:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH

    def estimate_strength(
        observed_ss: float, expected_ss: float, max_ss: float
    ) -> float:
        correlation = (
            (observed_ss - expected_ss) / (max_ss - expected_ss)
            if max_ss - expected_ss > 1e-9
            else 0.0
        )
        return max(1 / max(correlation, 1 / _MAX_PRIOR_STRENGTH) - 1, 2.0)

    global_rate = totals.good / totals.rows
    variance = global_rate * (1 - global_rate)
    host_strength = estimate_strength(
        totals.host_squares - totals.good * global_rate,
        variance * (totals.hosts - 1),
        variance * (totals.rows - totals.size_squares / totals.rows),
    )
    path_strength = estimate_strength(
        totals.path_squares - totals.host_squares, totals.path_chance, totals.path_reach
    )
    return (totals.good + 1) / (totals.rows + 2), host_strength, path_strength


def _featurize_examples(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        features = [row.tobytes() for row in _features(batch["text"])]
        ids = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": ids, "good": batch["good"], "features": features}
        )


def _features(texts: pa.Array) -> np.ndarray:
    """Extract character-class, length, repetition and hashed bag-of-words features per text."""
    text_bytes = utf8_bytes(texts)
    words = hash_words(texts)
    byte_counts = np.array(
        [np.bincount(row, minlength=256) for row in text_bytes.rows()]
    )
    byte_freqs = byte_counts / np.maximum(text_bytes.lengths, 1)[:, None]
    class_freqs = [
        byte_freqs[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]
    flat_indices = words.owners * _WORD_BUCKETS + (words.values % _WORD_BUCKETS).astype(
        np.int64
    )
    term_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(len(texts), -1)
    trigrams = shingles(words, 3)
    sorted_trigrams = RaggedArray(
        np.concatenate([np.sort(row) for row in trigrams.rows()]), trigrams.offsets
    )
    word_count = np.maximum(words.lengths, 1)
    return np.column_stack(
        [
            *np.sqrt(class_freqs),
            np.log(word_count),
            word_count**-0.5,
            np.log1p(text_bytes.lengths / word_count),
            _repeat_ratio(words),
            _repeat_ratio(sorted_trigrams),
            np.sqrt(term_counts / word_count[:, None]),
        ]
    ).astype(np.float32)


def _repeat_ratio(rows: RaggedArray) -> np.ndarray:
    """Return the fraction of each row's values that equal the previous value."""
    repeats = [np.count_nonzero(row[1:] == row[:-1]) for row in rows.rows()]
    return repeats / np.maximum(rows.lengths, 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-clip(log_odds, -50.0, 50.0)))


def _logit(probability: Column) -> Column:
    clipped = clip(probability, 1e-4, 1 - 1e-4)
    return log(clipped / (1 - clipped))
