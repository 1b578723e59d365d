"""Latent semantic indexing of passages: TF-IDF, a distributed randomised SVD and cosine search.

A passage is a set of hashed terms, each weighted by its IDF over all passages in the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offermill.llm.tables import sum_batch_arrays
from offermill.llm.words import (
    Passages,
    RaggedArray,
    deduplicate_within_rows,
    hash_terms,
    split_into_passages,
    slice_text_batches,
)

PASSAGE_WORDS, STRIDE = 64, 32

# Terms hash to IDs below this value. The value itself pads short passages and has zero weight.
_NUM_TERMS = 1 << 20
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_BATCH_ROWS = 256


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term ID."""
    return (word_hashes & (_NUM_TERMS - 1)).astype(np.int32)


def extract_passage_terms(words: RaggedArray) -> tuple[Passages, np.ndarray]:
    """Return each text's overlapping passages and a padded row of distinct terms per passage."""
    spans = split_into_passages(words, PASSAGE_WORDS, STRIDE)
    terms = spans.matrix(to_term_ids(words.values), PASSAGE_WORDS, _NUM_TERMS)
    return spans, deduplicate_within_rows(terms, _NUM_TERMS)


def compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute each term's IDF from the number of passages in ``texts_df`` that contain it."""

    def count_terms(batch: pa.RecordBatch) -> np.ndarray:
        counts, num_passages = np.zeros(_NUM_TERMS + 1), 0
        for chunk in slice_text_batches([batch]):
            _, terms = extract_passage_terms(hash_terms(chunk["text"]))
            counts += np.bincount(terms.ravel(), minlength=_NUM_TERMS + 1)
            num_passages += len(terms)
        counts[_NUM_TERMS] = num_passages
        return counts

    counts = sum_batch_arrays(texts_df.select("text"), count_terms, (_NUM_TERMS + 1,))
    weights = np.log1p((counts[_NUM_TERMS] + 1) / (counts[:_NUM_TERMS] + 1))
    return np.append(weights, 0).astype(np.float32)


@dataclass(frozen=True)
class LatentIndex:
    """An index of passage vectors in a latent space into which other passages can be projected.

    ``embeddings`` holds an IDF-weighted vector for each of ``terms``, followed by a zero row.
    """

    terms: np.ndarray
    embeddings: np.ndarray
    points: np.ndarray

    @classmethod
    def fit(
        cls,
        passage_terms: np.ndarray,
        training_df: DataFrame,
        idf: np.ndarray,
        rank: int,
    ) -> "LatentIndex":
        """Index rows from `extract_passage_terms` using the top ``rank`` SVD components.

        The training matrix has a unit-norm row for each passage of ``training_df`` (``text``),
        scaled by the square root of its ``weight``, and a column for each indexed term. It is never
        materialised: tasks multiply their rows by a thin random sketch, as in Halko, Martinsson
        and Tropp (2011).
        """
        vocabulary = np.setdiff1d(passage_terms, [_NUM_TERMS])
        sketch_width = min(rank + _OVERSAMPLING, len(vocabulary))
        sketch = np.random.default_rng(0).standard_normal(
            (len(vocabulary), sketch_width)
        )
        for _ in range(_POWER_ITERATIONS + 1):
            basis = np.linalg.qr(sketch).Q
            sketch = _gram_product(training_df, vocabulary, idf, basis)
        rotation = np.linalg.eigh(basis.T @ sketch).eigenvectors[:, ::-1][:, :rank]
        weighted_components = idf[vocabulary, None] * (basis @ rotation)
        embeddings = np.pad(weighted_components, ((0, 1), (0, 0))).astype(np.float32)
        return cls(
            vocabulary,
            embeddings,
            _fold_in(_columns(vocabulary)[passage_terms], embeddings),
        )

    def search(
        self, query_terms: np.ndarray, idf: np.ndarray, min_ratio: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query row, indexed passage, cosine similarity) for each candidate pair.

        The cosine is between a row's TF-IDF vector and the indexed passage's latent projection. A
        short passage cannot reach a high cosine with a long one, so the threshold is ``min_ratio``
        times the cosine that the row would have if it contained the whole passage.
        """
        norms = np.maximum(np.linalg.norm(self.points, axis=1), 1e-6)
        unit_vectors = self.points.T / norms
        columns = _columns(self.terms)
        for start in range(0, len(query_terms), _BATCH_ROWS):
            block = query_terms[start : start + _BATCH_ROWS]
            projections = _fold_in(columns[block], self.embeddings) @ unit_vectors
            for row, passage_idx in np.argwhere(
                projections >= min_ratio * norms
            ).tolist():
                cosine = projections[row, passage_idx] / np.linalg.norm(idf[block[row]])
                yield start + row, passage_idx, float(cosine)


def _columns(vocabulary: np.ndarray) -> np.ndarray:
    """Map term IDs to column indices; out-of-vocabulary terms map to ``len(vocabulary)``."""
    columns = np.full(_NUM_TERMS + 1, len(vocabulary), np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    return columns


def _fold_in(columns: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(columns), embeddings.shape[1]), np.float32)
    sorted_columns = np.sort(columns, axis=1).T
    for column in sorted_columns[sorted_columns.min(axis=1) < len(embeddings) - 1]:
        vectors += embeddings.take(column, axis=0)
    return vectors


def _gram_product(
    training_df: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the passage matrix ``A`` by summing per-task products."""
    padded_basis = np.pad(basis, ((0, 1), (0, 0))).astype(np.float32)

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        product = np.zeros(padded_basis.shape)
        columns = _columns(vocabulary)
        for chunk in slice_text_batches([batch]):
            spans, terms = extract_passage_terms(hash_terms(chunk["text"]))
            weights = chunk["weight"].to_numpy()[spans.owners]
            values = (
                idf[terms]
                * (np.sqrt(weights) / np.linalg.norm(idf[terms], axis=1))[:, None]
            )
            for start in range(0, len(terms), _BATCH_ROWS):
                row_slice = slice(start, start + _BATCH_ROWS)
                active_columns, positions = np.unique(
                    columns[terms[row_slice]], return_inverse=True
                )
                block = np.zeros((len(positions), len(active_columns)), np.float32)
                np.put_along_axis(block, positions, values[row_slice], axis=1)
                product[active_columns] += block.T @ (
                    block @ padded_basis[active_columns]
                )
        return product[:-1]

    return sum_batch_arrays(training_df, multiply_batch, basis.shape)
