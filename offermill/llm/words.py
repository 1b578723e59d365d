"""Vectorised word handling inside tasks: a batch of texts becomes flat arrays of word hashes."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20
_MIN_ROW_BYTES = 1 << 10
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "‘’‚“”„«»‹›–—…¡¿•©®™"


class RaggedArray(NamedTuple):
    """One sequence per row, end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """How many values each row has."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """A view of each row."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]


class Passages(NamedTuple):
    """Stretches ``[start, stop)`` of the values of a `Ragged`, and the row that holds each."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def matrix(self, values: np.ndarray, width: int, padding: int) -> np.ndarray:
        """The values of each passage as a row of ``width`` columns, filled up with ``padding``."""
        padded = np.concatenate([values, np.full(width, padding, values.dtype)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[self.starts]
        rows[np.arange(width) >= (self.stops - self.starts)[:, None]] = padding
        return rows


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The offsets of rows that have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """``0, 1, ...`` counted afresh for each row of the given length."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose ``sizes`` add up to about ``limit``."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
        yield batch.slice(start, stop - start)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with a few megabytes of ``text`` at a time, which bounds working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from slice_batch(batch, np.maximum(sizes, _MIN_ROW_BYTES), _SLICE_BYTES)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of each text."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_binary())]).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return RaggedArray(np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets)


def hash_words(texts: pa.Array) -> RaggedArray:
    """64-bit hashes of the runs between ASCII white space, with A-Z taken as a-z."""
    words, offsets = _split_words(texts)
    return RaggedArray(
        _hash_strings(pc.ascii_lower(words.dictionary))[words.indices.to_numpy()],
        offsets,
    )


def hash_terms(texts: pa.Array) -> RaggedArray:
    """64-bit hashes of the words without their case and punctuation."""
    data, offsets = utf8_bytes(texts)
    spaced = data.tobytes().translate(_PUNCTUATION_TO_SPACE)
    buffers = pa.py_buffer(offsets), pa.py_buffer(spaced)
    words, offsets = _split_words(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    terms = pc.utf8_trim(pc.utf8_lower(words.dictionary), _TYPOGRAPHIC_MARKS)
    return RaggedArray(_hash_strings(terms)[words.indices.to_numpy()], offsets)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """A hash of each run of ``size`` words. A shorter row is one shingle, an empty one none."""
    runs = split_into_passages(words, size, 1)
    hashes = np.zeros(len(runs.starts), np.uint64)
    for step in range(size):
        word = words.values.take(runs.starts + step, mode="clip")
        hashes = np.where(
            runs.starts + step < runs.stops, mix_hashes(hashes + word), hashes
        )
    return RaggedArray(
        hashes,
        lengths_to_offsets(np.bincount(runs.owners, minlength=len(words.lengths))),
    )


def split_into_passages(rows: RaggedArray, width: int, stride: int) -> Passages:
    """Overlapping stretches of ``width`` values that cover each row; the last ends with the row."""
    lengths = rows.lengths
    counts = np.where(lengths > 0, -(-np.maximum(lengths - width, 0) // stride) + 1, 0)
    firsts = np.repeat(rows.offsets[:-1], counts)
    ends = np.repeat(rows.offsets[1:], counts)
    stops = np.minimum(firsts + positions_within_rows(counts) * stride + width, ends)
    owners = np.repeat(np.arange(len(counts)), counts)
    return Passages(owners, np.maximum(stops - width, firsts), stops)


def deduplicate_within_rows(matrix: np.ndarray, padding: int) -> np.ndarray:
    """Each row with its repeated values replaced by ``padding``, in no particular order."""
    ordered = np.sort(matrix, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = padding
    return ordered


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one. The constants are those of SplitMix64."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(pieces).to_numpy() > 0
    offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    return pieces.dictionary_encode().filter(is_word), offsets


def _hash_strings(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
