"""Detect verbatim or paraphrased benchmark items in a corpus.

The benchmark is indexed in fixed-size blocks of passages, each with its own latent space, so recall
does not degrade as the benchmark grows. Document passages are projected into those spaces within
their partitions, so the corpus is not shuffled. Candidate pairs are then verified at the word
level, using their longest common subsequence and the presence of the item's answer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from offermill.frames import create_literal_df, union_all
from offermill.llm import latent
from offermill.llm.tables import (
    Batches,
    bounded_sample,
    select_keyed_texts,
    map_batches,
    release_free_memory,
    stored,
    stored_with_total,
    text_or_empty,
)
from offermill.llm.words import hash_terms, slice_text_batches

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "common_words": pa.int32(),
        "answer_found": pa.bool_(),
    }
)
_BLOCKS_PER_SCAN = 16
# Approximate weight of the corpus sample in the SVD, relative to one benchmark block.
_CORPUS_WEIGHT = 0.1
_BYTES_PER_STRIDE = 200
_TRAILING_WORDS = 4


@dataclass(frozen=True)
class LeakRules:
    """Search parameters and thresholds for leak detection.

    ``overlap`` is the IDF-weighted fraction of a benchmark passage that appears, in order, in a
    window of at most twice its length. A leak must share at least ``least_words`` words and reach
    ``sure_overlap``. The threshold drops to ``weak_overlap`` if the answer appears nearby or at
    least ``many_words`` words are shared.

    Each latent space has ``rank`` dimensions for ``block_passages`` passages, and is fitted on
    those plus at most ``sample_rows`` documents. IDF weights and the search cover all documents.
    """

    sure_overlap: float = 0.6
    weak_overlap: float = 0.4
    least_words: int = 6
    many_words: int = 20
    candidate_share: float = 0.35
    rank: int = 192
    block_passages: int = 256
    sample_rows: int = 500


class _BenchmarkPassage(NamedTuple):
    """A benchmark passage, with the text and answer of its source item."""

    item_id: int | None
    text: str
    words: np.ndarray
    terms: np.ndarray
    answer: np.ndarray


def find_leaks(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per leaked (``doc_id``, ``item_id``) pair, with its best passage's evidence.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. If an item has no answer,
    its trailing words are used instead. Case and punctuation are ignored. Null and empty texts
    never match, nor do items too short to rule out a chance match. Duplicate rows yield one row.
    """
    evidence = struct("overlap", "common_words", "answer_found", "cosine")
    texts_df = documents_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    schema = from_arrow_schema(_LEAK_SCHEMA).toDDL()
    leak_dfs = [
        stored(map_batches(texts_df, searcher.list_leaks, schema), "leaks")
        for searcher in _build_searchers(documents_df, benchmark_df, rules)
    ]
    return (
        union_all([create_literal_df(documents_df.sparkSession, [], schema), *leak_dfs])
        .groupBy("doc_id", "item_id")
        .agg(F.max(evidence).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Filter out the documents that `find_leaks` would flag, without shuffling the corpus."""
    clean_df = documents_df
    for scan_idx, searcher in enumerate(
        _build_searchers(documents_df, benchmark_df, rules)
    ):
        clean_df = (stored(clean_df, "clean") if scan_idx else clean_df).where(
            searcher.is_clean(text_or_empty())
        )
    return clean_df


def weighted_lcs(
    query: np.ndarray, weights: np.ndarray, candidate: np.ndarray
) -> tuple[float, int]:
    """Return the maximum common subsequence weight and length for ``query`` in the best window.

    Windows over ``candidate`` are twice as long as ``query``, so widely scattered words do not
    add up to a match.
    """
    width = min(2 * len(query), len(candidate))
    starts = np.append(
        np.arange(0, len(candidate) - width, -(-len(query) // 2)),
        len(candidate) - width,
    )
    windows = candidate[starts[:, None] + np.arange(width)]
    gains = np.column_stack([weights, np.ones(len(query))])[:, :, None, None]
    dp = np.zeros((2, len(starts), width + 1))
    for position in np.flatnonzero(np.isin(query, candidate)):
        extended = dp[:, :, :-1] + gains[position] * (windows == query[position])
        dp[:, :, 1:] = np.maximum.accumulate(np.maximum(extended, dp[:, :, 1:]), axis=2)
    weight, length = dp[:, dp[0, :, -1].argmax(), -1]
    return float(weight), int(length)


@dataclass(frozen=True)
class _Searcher:
    """Searches for a group of indexed benchmark blocks in a single scan of the corpus."""

    blocks: list[tuple[tuple[_BenchmarkPassage, ...], latent.LatentIndex]]
    idf: np.ndarray
    rules: LeakRules

    def list_leaks(self, batches: Batches) -> Batches:
        """Emit a row of evidence for each document passage that leaks a benchmark passage."""
        for batch in slice_text_batches(batches):
            doc_ids = batch["doc_id"].to_pylist()
            leaks = [
                {"doc_id": doc_ids[row], **leak}
                for row, leak in self._search(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    def is_clean(self, text: Column) -> Column:
        """Return a boolean column that is true where ``text`` contains no leaks."""

        @arrow_udf("boolean")
        def is_clean_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in slice_text_batches(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                contaminated_rows = {row for row, _ in self._search(batch["text"])}
                yield pa.array(
                    [row not in contaminated_rows for row in range(batch.num_rows)]
                )
            release_free_memory()

        return is_clean_udf(text)

    def _search(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        words = hash_terms(texts)
        spans, terms = latent.extract_passage_terms(words)
        for block, index in self.blocks:
            for span_idx, passage_idx, cosine in index.search(
                terms, self.idf, self.rules.candidate_share
            ):
                row = int(spans.owners[span_idx])
                start = max(spans.starts[span_idx] - latent.STRIDE, words.offsets[row])
                stop = min(
                    spans.stops[span_idx] + latent.PASSAGE_WORDS, words.offsets[row + 1]
                )
                if evidence := self._verify(
                    block[passage_idx], words.values[start:stop]
                ):
                    yield row, {"cosine": cosine, **evidence}

    def _verify(
        self, passage: _BenchmarkPassage, context_words: np.ndarray
    ) -> dict | None:
        """Return evidence that ``context_words`` leak ``passage``, or None if they do not."""
        rules = self.rules
        weights = self.idf[latent.to_term_ids(passage.words)].astype(np.float64)
        matched_weight, common_words = weighted_lcs(
            passage.words, weights, context_words
        )
        overlap = round(matched_weight / weights.sum(), 9)
        if common_words < rules.least_words or overlap < rules.weak_overlap:
            return None
        answer_found = passage.answer.tobytes() in context_words.tobytes()
        if (
            overlap < rules.sure_overlap
            and not answer_found
            and common_words < rules.many_words
        ):
            return None
        return {
            "item_id": passage.item_id,
            "overlap": overlap,
            "common_words": common_words,
            "answer_found": answer_found,
        }


def _build_searchers(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules
) -> Iterator[_Searcher]:
    spark = documents_df.sparkSession
    texts_df = select_keyed_texts(documents_df)
    idf = latent.compute_idf(texts_df)
    sample_df, sample_bytes = stored_with_total(
        bounded_sample(texts_df, rules.sample_rows).select("text"),
        "sample",
        octet_length("text"),
    )
    num_sample_passages = 1 + sample_bytes / _BYTES_PER_STRIDE

    def build_index(block: tuple[_BenchmarkPassage, ...]) -> latent.LatentIndex:
        items = [
            (text, 1.0) for text in dict.fromkeys(passage.text for passage in block)
        ]
        sample_weight = lit(_CORPUS_WEIGHT * min(len(block) / num_sample_passages, 1.0))
        training_df = create_literal_df(
            spark, items, "text string, weight double"
        ).coalesce(1)
        training_df = training_df.union(sample_df.withColumn("weight", sample_weight))
        terms = np.array([passage.terms for passage in block])
        return latent.LatentIndex.fit(terms, training_df, idf, rules.rank)

    blocks = batched(
        _iter_benchmark_passages(benchmark_df, rules), rules.block_passages
    )
    for scan_blocks in batched(blocks, _BLOCKS_PER_SCAN):
        yield _Searcher(
            [(block, build_index(block)) for block in scan_blocks], idf, rules
        )


def _iter_benchmark_passages(
    benchmark_df: DataFrame, rules: LeakRules
) -> Iterator[_BenchmarkPassage]:
    """Yield benchmark passages in a deterministic order, fetching one partition at a time."""
    answer = col("answer") if "answer" in benchmark_df.columns else lit(None)
    items_df = benchmark_df.select(
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    )
    for item in items_df.sortWithinPartitions(*items_df.columns).toLocalIterator():
        words = hash_terms(pa.array([item.text]))
        if len(words.values) < rules.least_words:
            continue
        provided_answer = hash_terms(pa.array([item.answer])).values
        answer = (
            provided_answer if len(provided_answer) else words.values[-_TRAILING_WORDS:]
        )
        spans, terms = latent.extract_passage_terms(words)
        for start, stop, passage_terms in zip(
            spans.starts, spans.stops, terms, strict=True
        ):
            yield _BenchmarkPassage(
                item.item_id, item.text, words.values[start:stop], passage_terms, answer
            )
