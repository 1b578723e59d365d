"""Detect licence notices with a trained paragraph classifier and confirm them against templates.

The classifier is a logistic regression on sparse word unigrams and bigrams. Each family is trained
on its templates, augmented with word dropout and surrounding background text. The `UNKNOWN` class
is trained on background text, hard negatives and grants of fictitious licences. Probabilities are
calibrated on held-out examples. Long paragraphs are scored in overlapping windows, so surrounding
text does not dilute a notice's score.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sort_array,
    split,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offermill.llm.license_texts import (
    LICENSE_FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LicenseFamily,
    templates,
)
from offermill.llm.logistic import fit_softmax, log_softmax
from offermill.llm.tables import Batches, bounded_sample, map_batches, text_or_empty
from offermill.llm.words import (
    Passages,
    RaggedArray,
    deduplicate_within_rows,
    hash_terms,
    mix_hashes,
    lengths_to_offsets,
    split_into_passages,
    slice_batch,
)

UNKNOWN = "unknown"

# A paragraph ends at a blank line, or a line that ends a sentence or is too long to be wrapped text.
_PARAGRAPH_BREAK_PATTERN = (
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n)|(?<=[^\n]{120}\n))\s*"
)
_WINDOW, _STRIDE = 32, 16
_NUM_FEATURES = 1 << 22
_EXAMPLES_PER_FAMILY = 160
_SLICE_BYTES = 2 << 20
_NOTICE_TYPE = pa.struct(
    [
        ("paragraph", pa.int32()),
        ("family", pa.string()),
        ("probability", pa.float64()),
        ("template_match", pa.float64()),
        ("confirmed", pa.bool_()),
    ]
)
_SCAN_SCHEMA = pa.schema([("doc_id", pa.int64()), ("notices", pa.list_(_NOTICE_TYPE))])


class TemplateMatcher:
    """Scores a text's coverage of a template, down-weighting n-grams shared by many families."""

    def __init__(self, families: Mapping[str, LicenseFamily]) -> None:
        self.windows = {
            name: _split_into_windows(hash_terms(pa.array(templates(family))))
            for name, family in families.items()
        }
        self._grams = {
            name: list(map(_build_ngram_set, windows))
            for name, windows in self.windows.items()
        }
        family_counts = Counter(
            ngram
            for ngram_sets in self._grams.values()
            for ngram in set().union(*ngram_sets)
        )
        self._weights = {ngram: 1 / count for ngram, count in family_counts.items()}

    def match(self, words: np.ndarray, family: str) -> float:
        """Return the highest weighted fraction of any ``family`` template found in ``words``."""
        text_ngrams = _build_ngram_set(words) & self._weights.keys()
        get_weight = self._weights.get
        coverage_scores = (
            sum(map(get_weight, common_ngrams)) / sum(map(get_weight, template_ngrams))
            for template_ngrams in self._grams[family]
            if len(common_ngrams := template_ngrams & text_ngrams) > 2
        )
        return max(coverage_scores, default=0.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """A calibrated classifier for `UNKNOWN` and each family, with one weight row per feature."""

    families: Mapping[str, LicenseFamily]
    templates: TemplateMatcher
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
        sample_rows: int = 1000,
    ) -> "LicenseClassifier":
        """Train on ``families``, using snippets of ``sample_rows`` documents as background text.

        Snippets that match a template are excluded. ``documents_df`` may be empty or contain only
        empty texts.
        """
        matcher = TemplateMatcher(families)
        text = text_or_empty()
        start = pmod(F.hash(text), greatest(length(text) - 200, lit(1))) + 1
        sample_df = bounded_sample(documents_df.select("doc_id", "text"), sample_rows)
        snippets = (
            sample_df.select(substr(text, start, lit(200)))
            .toArrow()[0]
            .combine_chunks()
        )
        background = [
            words
            for words in _split_into_windows(hash_terms(snippets))
            if all(matcher.match(words, family) < 0.3 for family in families)
        ]
        examples, labels = _build_training_examples(matcher, background)
        ngrams = _build_ngram_matrix(
            examples, split_into_passages(examples, _WINDOW, _WINDOW)
        )
        features, columns = np.unique(
            np.append(ngrams, _NUM_FEATURES), return_inverse=True
        )
        columns = columns[:-1].reshape(ngrams.shape)
        held_out = np.arange(len(labels)) % 5 == 0
        num_classes = len(families) + 1
        weights = _fit_sparse(
            columns[~held_out], labels[~held_out], len(features), num_classes
        )
        scale = _fit_calibration_scale(
            _compute_scores(columns[held_out], weights), labels[held_out]
        )
        return cls(families, matcher, features, (weights * scale).astype(np.float32))

    def row_numbers(self) -> np.ndarray:
        """Map each hashed feature to its weight row; unseen features map to the zero padding row."""
        weight_rows = np.full(_NUM_FEATURES + 1, len(self.features) - 1, np.int32)
        weight_rows[self.features] = np.arange(len(self.features))
        return weight_rows


def scan_licenses(
    documents_df: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_match_score: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``license``, ``terms`` and ``notices`` for each document.

    ``notices`` lists the zero-indexed paragraphs in which a family reaches ``min_probability``. A
    notice is confirmed if it covers at least ``min_match_score`` of one of that family's templates.
    ``licenses`` lists the confirmed families, and ``license`` is the one with the strictest
    ``terms``, with ties broken by name. ``license`` and ``terms`` are `UNKNOWN` if no family is
    confirmed, as for a null or empty text.
    """

    def scan_batches(batches: Batches) -> Batches:
        weight_rows = classifier.row_numbers()
        for batch in batches:
            for chunk in slice_batch(batch, batch["size"].to_numpy(), _SLICE_BYTES):
                detections = _detect_notices(
                    chunk["paragraphs"], classifier, weight_rows, min_probability
                )
                notices = [
                    [(*notice, notice[-1] >= min_match_score) for notice in row]
                    for row in detections
                ]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "notices": notices}, _SCAN_SCHEMA
                )

    strictness_order = ["restricted", "copyleft", "permissive"]
    terms_by_family = {
        name: family.terms for name, family in classifier.families.items()
    }
    ranked = sorted(
        terms_by_family,
        key=lambda name: (strictness_order.index(terms_by_family[name]), name),
    )
    terms_map = map_from_arrays(
        lit(ranked), lit([terms_by_family[name] for name in ranked])
    )
    confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
        "family"
    ]
    strictest_family = get(array_intersect(lit(ranked), confirmed_families), 0)
    return (
        documents_df.select(
            col("doc_id").cast("long"),
            octet_length(text_or_empty()).alias("size"),
            split(text_or_empty(), _PARAGRAPH_BREAK_PATTERN).alias("paragraphs"),
        )
        .transform(map_batches, scan_batches, from_arrow_schema(_SCAN_SCHEMA))
        .select(
            "doc_id",
            sort_array(array_distinct(confirmed_families)).alias("licenses"),
            coalesce(strictest_family, lit(UNKNOWN)).alias("license"),
            coalesce(terms_map[strictest_family], lit(UNKNOWN)).alias("terms"),
            "notices",
        )
    )


def _detect_notices(
    paragraphs: pa.ListArray,
    classifier: LicenseClassifier,
    weight_rows: np.ndarray,
    min_probability: float,
) -> list[list[tuple[int, str, float, float]]]:
    """Return each document's predictions as (paragraph, family, probability, template match)."""
    words = hash_terms(paragraphs.flatten())
    windows = split_into_passages(words, _WINDOW, _STRIDE)
    scores = _compute_scores(
        weight_rows[_build_ngram_matrix(words, windows)], classifier.weights
    )
    probabilities = np.exp(log_softmax(scores))[:, 1:]
    doc_offsets = lengths_to_offsets(paragraphs.value_lengths().to_numpy())
    family_names = list(classifier.families)
    best_evidence: list[dict] = [{} for _ in range(len(paragraphs))]
    for window_idx, family_idx in zip(
        *np.nonzero(probabilities >= min_probability), strict=True
    ):
        paragraph_idx = windows.owners[window_idx]
        doc_idx = np.searchsorted(doc_offsets, paragraph_idx, "right") - 1
        start = max(windows.starts[window_idx] - _STRIDE, words.offsets[paragraph_idx])
        stop = min(
            windows.stops[window_idx] + _STRIDE, words.offsets[paragraph_idx + 1]
        )
        match_score = classifier.templates.match(
            words.values[start:stop], family_names[family_idx]
        )
        key = int(paragraph_idx - doc_offsets[doc_idx]), family_names[family_idx]
        evidence = match_score, float(probabilities[window_idx, family_idx])
        best_evidence[doc_idx][key] = max(
            evidence, best_evidence[doc_idx].get(key, evidence)
        )
    return [
        [
            (*key, probability, match_score)
            for key, (match_score, probability) in sorted(row.items())
        ]
        for row in best_evidence
    ]


def _build_training_examples(
    matcher: TemplateMatcher, background: list[np.ndarray]
) -> tuple[RaggedArray, np.ndarray]:
    """Build training windows and their labels: 0 for unknown, then one label per family."""
    rng = np.random.default_rng(0)
    hard_negatives = _split_into_windows(hash_terms(pa.array(HARD_NEGATIVES)))
    synthetic_grants = [
        grant.format(f"brand{i} {suffix}")
        for i, suffix in enumerate(
            ("", "License", "Public License", "License, Version 2.0")
        )
        for grant in GRANT_TEMPLATES
    ]
    negatives = hard_negatives + _split_into_windows(
        hash_terms(pa.array(synthetic_grants))
    )
    filler = background or hard_negatives

    def sample_window(windows: list[np.ndarray]) -> np.ndarray:
        return windows[rng.integers(len(windows))]

    def augment(words: np.ndarray) -> np.ndarray:
        if len(words) > 12:
            words = words[rng.random(len(words)) > rng.choice([0, 0.1])]
        if rng.random() < 0.5:
            return words
        pad_len = _WINDOW - len(words)
        prefix_len = rng.integers(pad_len + 1)
        return np.concatenate(
            [
                sample_window(filler)[:prefix_len],
                words,
                sample_window(filler)[: pad_len - prefix_len],
            ]
        )

    examples_by_class = [
        background
        + [augment(sample_window(negatives)) for _ in range(4 * _EXAMPLES_PER_FAMILY)],
        *(
            [
                augment(windows[i % len(windows)])
                for i in rng.permutation(_EXAMPLES_PER_FAMILY)
            ]
            for windows in matcher.windows.values()
        ),
    ]
    windows = [
        words for class_examples in examples_by_class for words in class_examples
    ]
    labels = np.repeat(
        np.arange(len(examples_by_class)), list(map(len, examples_by_class))
    )
    return (
        RaggedArray(
            np.concatenate(windows), lengths_to_offsets(list(map(len, windows)))
        ),
        labels,
    )


def _fit_sparse(
    columns: np.ndarray, labels: np.ndarray, num_features: int, num_classes: int
) -> np.ndarray:
    """Fit a weight row per feature, then an intercept row. The last feature (padding) stays zero."""
    rows, positions = np.nonzero(columns < num_features - 1)
    active_columns = columns[rows, positions]

    def transposed_product(errors: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(active_columns, class_errors[rows], num_features)
            for class_errors in errors.T
        ]
        return np.vstack([np.column_stack(sums), errors.sum(axis=0)])

    return fit_softmax(
        lambda weights: _compute_scores(columns, weights),
        transposed_product,
        labels,
        (num_features + 1, num_classes),
        penalty=0.5,
    )


def _compute_scores(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = np.tile(weights[-1], (len(columns), 1))
    for start in range(0, len(columns), 2048):
        for column in columns[start : start + 2048].T:
            scores[start : start + 2048] += weights.take(column, axis=0)
    return scores


def _fit_calibration_scale(scores: np.ndarray, labels: np.ndarray) -> float:
    """Find the score scale (inverse temperature) that minimises log loss on held-out examples."""
    rows = np.arange(len(labels))
    return max(
        np.geomspace(0.25, 4, 25),
        key=lambda scale: log_softmax(scores * scale)[rows, labels].sum(),
    )


def _split_into_windows(words: RaggedArray) -> list[np.ndarray]:
    spans = split_into_passages(words, _WINDOW, _STRIDE)
    return [
        words.values[start:stop]
        for start, stop in zip(spans.starts, spans.stops, strict=True)
    ]


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return mix_hashes(words) + np.roll(words, -1)


def _build_ngram_set(words: np.ndarray) -> set[int]:
    return {*words.tolist(), *_hash_bigrams(words)[:-1].tolist()}


def _build_ngram_matrix(words: RaggedArray, windows: Passages) -> np.ndarray:
    """Return each window's distinct hashed unigrams and bigrams, padded with `_NUM_FEATURES`."""
    matrices = [
        spans.matrix(
            (ngrams & (_NUM_FEATURES - 1)).astype(np.int32), _WINDOW, _NUM_FEATURES
        )
        for ngrams, spans in (
            (words.values, windows),
            (_hash_bigrams(words.values), windows._replace(stops=windows.stops - 1)),
        )
    ]
    return deduplicate_within_rows(np.hstack(matrices), _NUM_FEATURES)
