"""Byte-pair encoding and decoding using lookup tables of distinct words and token pieces.

Tasks split texts into words, and each distinct word is tokenized once. Frequent words, up to a
fixed byte limit, are broadcast and resolved with a map-side join. Rare words leave indexed
placeholders, which are filled by a shuffle join with the rest of the table. As a result, a
frequent word is never a shuffle key, and the corpus is never shuffled word by word.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from offermill.functions.values import named
from offermill.llm.tables import (
    ROW_KEY_TYPE,
    Batches,
    select_keyed_texts,
    map_batches,
    stored,
)
from offermill.llm.words import (
    RaggedArray,
    lengths_to_offsets,
    positions_within_rows,
    slice_batch,
    utf8_bytes,
)

_TEXT_BATCH_BYTES = 4 << 20
_TOKEN_BATCH_BYTES = 1 << 20
_ENTRY_OVERHEAD_BYTES = 16
_IDS_PER_ROW = 16
# UTF-8 lead bytes of all non-ASCII Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer from the ``tokenizers`` library whose merges never cross a word boundary.

    Two types are known to qualify: tokenizers that drop whitespace and have no decoder, and
    byte-level tokenizers, where each word keeps its leading space.
    """

    definition: str
    size: int
    is_byte_level: bool

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file. Raises `ValueError` for unsupported tokenizer types."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            pre_tokenizer.get("type")
            == (config["decoder"] or {}).get("type")
            == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        )
        spaced, first, second = tokenizer.encode_batch(
            [" a \nb", "a", "b"], False, False
        )
        drops_whitespace = (
            config["decoder"] is None and spaced.ids == first.ids + second.ids
        )
        if config["model"]["type"] != "BPE" or not (is_byte_level or drops_whitespace):
            raise ValueError(f"{path} cannot be applied word by word")
        return cls(definition, max(tokenizer.get_vocab().values()) + 1, is_byte_level)

    @property
    def code_type(self) -> np.dtype:
        """The integer dtype of packed token ids. Its maximum value is reserved as a placeholder."""
        return np.dtype("<u2" if self.size < 1 << 16 else "<u4")

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return each token ``id`` with its decoded bytes as ``piece``, including any separator."""
        tokens = self.tokenizer().get_vocab()
        if self.is_byte_level:
            # Printable bytes map to themselves; the rest map to code points starting at U+0100.
            printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
            remapped = enumerate(sorted(set(range(256)) - set(printable)), 0x100)
            char_to_byte = {
                chr(code): byte
                for code, byte in [*zip(printable, printable), *remapped]
            }
            pieces = [
                (
                    bytes(map(char_to_byte.get, token))
                    if char_to_byte.keys() >= set(token)
                    else token.encode()
                )
                for token in tokens
            ]
        else:
            pieces = [f" {token}".encode() for token in tokens]
        ids = pa.array(tokens.values(), pa.int32())
        return stored(
            spark.createDataFrame(pa.table({"id": ids, "piece": pieces})), "pieces"
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = 20 << 20
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text. Null or empty text has no tokens.

    No special tokens are added, but those present in the text are recognised. ``broadcast_bytes``
    limits the broadcast portion of the word table and does not affect the result.
    """
    texts = select_keyed_texts(documents)
    if not vocabulary.is_byte_level:
        texts = texts.withColumn("text", replace("text", lit("\n"), lit(" ")))
    word_table = stored(
        map_batches(texts.select("text"), _count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .transform(
            map_batches,
            partial(_encode_words, vocabulary),
            "word string, count long, codes binary",
        ),
        "words",
    )
    is_frequent = _frequent_word_filter(word_table, broadcast_bytes)
    frequent_words = (
        word_table.where(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    frequent_words = frequent_words.drop_columns("count").combine_chunks()
    rare_words = texts.transform(
        map_batches,
        partial(_extract_rare_words, frequent_words.select(["word"])),
        f"key {ROW_KEY_TYPE}, gap int, word string",
    )
    # No key skew here: the words of a heavily duplicated row count as frequent.
    ordered_codes = sort_array(collect_set(struct("gap", "codes")))["codes"]
    rare_codes = (
        rare_words.join(word_table.where(~is_frequent), "word")
        .drop("word")
        .repartition("key")
    )
    rare_tokens = stored(
        rare_codes.groupBy("key").agg(ordered_codes.alias("fillings")), "rare-words"
    )
    code_type = vocabulary.code_type
    return (
        texts.transform(
            map_batches,
            partial(_pack_frequent_tokens, frequent_words, code_type),
            f"key {ROW_KEY_TYPE}, length long, packed binary",
        )
        .join(rare_tokens, "key", "left")
        .transform(
            map_batches,
            partial(_merge_rare_tokens, code_type),
            "doc_id long, ids array<int>",
        )
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the ``decoded`` text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. An existing
    ``decoded`` column is overwritten. There is no shuffle: broadcast joins keep each row's tokens
    adjacent, so they are concatenated in a streaming pass. One row per token would cost far more
    than the join itself, so each row holds a chunk of ids, with one join per chunk position.
    """
    passthrough_cols = [named(name) for name in encoded.drop("ids", "decoded").columns]
    last_index = greatest(array_size("ids") - 1, lit(0))
    starts = explode_outer(sequence(lit(0), last_index, lit(_IDS_PER_ROW)))
    chunks = encoded.select(
        struct(*passthrough_cols).alias("row"), "ids", starts.alias("start")
    )
    pieces = broadcast(vocabulary.pieces(encoded.sparkSession))
    offsets = range(_IDS_PER_ROW)
    for offset in offsets:
        join_condition = get("ids", col("start") + offset) == col(f"id_{offset}")
        chunks = chunks.join(
            pieces.toDF(f"id_{offset}", f"piece_{offset}"), join_condition, "left"
        )
    text_chunks = chunks.select(
        when(col("start") == 0, col("row")).alias("row"),
        concat(*(coalesce(f"piece_{offset}", lit(b"")) for offset in offsets)).alias(
            "piece"
        ),
    )
    schema = StructType(
        [text_chunks.schema["row"], StructField("decoded", StringType())]
    )
    separator_bytes = 0 if vocabulary.is_byte_level else 1
    decoded = text_chunks.transform(
        map_batches, partial(_concat_text_chunks, separator_bytes), schema
    )
    return decoded.select("row.*", "decoded")


def _frequent_word_filter(word_table: DataFrame, max_bytes: int) -> Column:
    """Build a predicate that selects the most frequent words that fit within ``max_bytes``."""
    bucket = floor(8 * log2("count"))
    size = (
        octet_length("word").cast("long")
        + octet_length("codes")
        + _ENTRY_OVERHEAD_BYTES
    )
    histogram = sorted(
        word_table.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    )
    totals = np.cumsum([size for _, size in histogram])
    over_limit = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, totals)
        if total > max_bytes
    ]
    return bucket > max(over_limit, default=-1)


def _pretokenize(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield each batch slice with its flattened words and per-document word offsets.

    A word starts at a space followed by a non-whitespace character. Both supported tokenizer types
    split there, so concatenating the word encodings gives the encoding of the full text.
    """
    is_word_start = np.arange(256) > ord(" ")
    is_word_start[_WHITESPACE_LEAD_BYTES] = False
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for chunk in slice_batch(batch, sizes, _TEXT_BATCH_BYTES):
            data, offsets = utf8_bytes(chunk["text"])
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[data[1:]]
            is_boundary[offsets] = True
            bounds = np.flatnonzero(is_boundary).astype(np.int32)
            words = pa.StringArray.from_buffers(
                len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
            )
            yield chunk, words, np.searchsorted(bounds, offsets)


def _count_words(batches: Batches) -> Batches:
    for _, words, _ in _pretokenize(batches):
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _encode_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    # Each task is allocated one core, regardless of how many the machine has.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, code_type = None, vocabulary.code_type
    for batch in batches:
        tokenizer = tokenizer or vocabulary.tokenizer()
        encodings = tokenizer.encode_batch_fast(
            batch["word"].to_pylist(), add_special_tokens=False
        )
        codes = [np.array(encoding.ids, code_type).tobytes() for encoding in encodings]
        yield batch.append_column("codes", pa.array(codes, pa.binary()))


def _lookup_word_indices(frequent_words: pa.Table, words: pa.Array) -> np.ndarray:
    """Return each word's index in ``frequent_words``, or ``len(frequent_words)`` if absent.

    The hash table is built on the smaller side of the lookup.
    """
    encoded = words.dictionary_encode()
    matches = (
        pc.index_in(frequent_words["word"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    row_indices = np.full(len(encoded.dictionary), len(frequent_words), np.int32)
    row_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return row_indices[encoded.indices.to_numpy()]


def _extract_rare_words(frequent_words: pa.Table, batches: Batches) -> Batches:
    for batch, words, doc_offsets in _pretokenize(batches):
        rare_indices = np.flatnonzero(
            _lookup_word_indices(frequent_words, words) == len(frequent_words)
        )
        counts = np.diff(np.searchsorted(rare_indices, doc_offsets))
        yield pa.record_batch(
            {
                "key": batch["key"].take(np.repeat(np.arange(len(counts)), counts)),
                "gap": positions_within_rows(counts).astype(np.int32),
                "word": words.take(rare_indices),
            }
        )


def _pack_frequent_tokens(
    frequent_words: pa.Table, code_type: np.dtype, batches: Batches
) -> Batches:
    placeholder = pa.array([b"\xff" * code_type.itemsize], frequent_words["codes"].type)
    codes = pa.concat_arrays([*frequent_words["codes"].chunks, placeholder])
    compressor = zstandard.ZstdCompressor(level=1)
    for batch, words, doc_offsets in _pretokenize(batches):
        word_codes = utf8_bytes(codes.take(_lookup_word_indices(frequent_words, words)))
        doc_codes = RaggedArray(word_codes.values, word_codes.offsets[doc_offsets])
        packed = [compressor.compress(row) for row in doc_codes.rows()]
        yield pa.record_batch(
            {"key": batch["key"], "length": doc_codes.lengths, "packed": packed}
        )


def _merge_rare_tokens(code_type: np.dtype, batches: Batches) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    placeholder = np.iinfo(code_type).max
    for batch in batches:
        for chunk in slice_batch(batch, batch["length"].to_numpy(), _TOKEN_BATCH_BYTES):
            unpacked = b"".join(
                map(decompressor.decompress, chunk["packed"].to_pylist())
            )
            partial_ids = np.frombuffer(unpacked, code_type)
            rare_codes = utf8_bytes(chunk["fillings"].flatten())
            token_counts = np.ones(len(partial_ids), np.int64)
            token_counts[partial_ids == placeholder] = (
                rare_codes.lengths // code_type.itemsize
            )
            ids = np.repeat(partial_ids, token_counts)
            ids[ids == placeholder] = rare_codes.values.view(code_type)
            starts = (
                lengths_to_offsets(chunk["length"].to_numpy()) // code_type.itemsize
            )
            offsets = lengths_to_offsets(token_counts)[starts].astype(np.int32)
            id_lists = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield pa.record_batch(
                {"doc_id": chunk["key"].field("doc_id"), "ids": id_lists}
            )


def _concat_text_chunks(separator_bytes: int, batches: Batches) -> Batches:
    """Concatenate pieces into texts. Each non-null ``row`` starts a text that may span batches."""

    def build_batch(rows: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        decoded = [text[separator_bytes:].decode(errors="replace") for text in texts]
        return pa.record_batch({"row": rows, "decoded": pa.array(decoded, pa.string())})

    pending_row, pending_text = None, bytearray()
    for batch in batches:
        pieces = utf8_bytes(batch["piece"].fill_null(b""))
        row_starts = pc.indices_nonzero(batch["row"].is_valid()).to_numpy()
        continuation, *new_texts = map(
            bytes, np.split(pieces.values, pieces.offsets[row_starts])
        )
        pending_text += continuation
        if new_texts:
            rows = batch["row"].take(row_starts)
            if pending_row is not None:
                yield build_batch(pending_row, [pending_text])
            yield build_batch(rows[:-1], new_texts[:-1])
            pending_row = rows[-1:]
            pending_text = bytearray(new_texts[-1])
    if pending_row is not None:
        yield build_batch(pending_row, [pending_text])
