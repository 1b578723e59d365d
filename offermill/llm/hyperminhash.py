"""HyperMinHash (Yu and Weber, 2017): MinHash in floating-point notation, 16 bits per bucket.

The top bits of a hash select its bucket. Each register encodes its bucket's minimum hash as a 6-bit
leading-zero count plus the 10 bits after the first set bit. A value of 0 marks an empty bucket.
"""

import numpy as np

from offermill.llm.words import RaggedArray, mix_hashes

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_FRACTION_BITS = 52
BUCKETS = 1 << _BUCKET_BITS

# Maximum probability that LSH banding misses a pair whose similarity equals the threshold.
_MAX_FALSE_NEGATIVE_RATE = 1e-5


def sketch(hash_sets: RaggedArray) -> np.ndarray:
    """Compute a row of `BUCKETS` registers for each set of 64-bit hashes."""
    buckets = (hash_sets.values >> (64 - _BUCKET_BITS)).astype(np.int64)
    fractions = (
        (hash_sets.values & ((1 << _FRACTION_BITS) - 1)) | 1
    ) / 2.0**_FRACTION_BITS
    bucket_minima = np.ones(len(hash_sets.lengths) * BUCKETS)
    np.minimum.at(bucket_minima, hash_sets.owners * BUCKETS + buckets, fractions)
    significand, exponent = np.frexp(bucket_minima)
    mantissa = ((2 * significand - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    return (
        ((1 - exponent) << _MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def choose_band_width(threshold: float) -> int:
    """Return the widest band, in registers, within the false negative limit at ``threshold``."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` registers to a 64-bit key, returning one row per sketch."""
    num_bands = BUCKETS // band_width
    bands = _densify(registers)[:, : num_bands * band_width].reshape(
        -1, num_bands, band_width
    )
    keys = np.broadcast_to(
        mix_hashes(np.arange(1, num_bands + 1, dtype=np.uint64)), bands.shape[:2]
    )
    for position in range(band_width):
        keys = mix_hashes(keys + bands[:, :, position])
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between a query sketch and each candidate sketch.

    Returns the estimates and the number of buckets each is based on. Estimates are corrected for
    chance collisions, which occur because registers store only a few bits.
    """
    num_nonempty = np.maximum(np.count_nonzero(query | candidates, axis=1), 1)
    num_matches = np.count_nonzero((candidates == query) & (query != 0), axis=1)
    collisions = expected_collisions(query_size, candidate_sizes)
    return (
        np.maximum(num_matches - collisions, 0) / (num_nonempty - collisions),
        num_nonempty,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers a
    range ``[low, 2 * low)``, which the mantissa divides into equal cells.
    """
    low = 0.5 ** np.arange(1, int(size).bit_length() + 8)
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    joint_rates = np.maximum(rate + other_rates, 1 / BUCKETS)
    tail_probabilities = np.exp(-np.outer(joint_rates, low))
    same_cell = (
        (tail_probabilities - tail_probabilities**2) @ low / (1 << _MANTISSA_BITS)
    )
    return BUCKETS * rate * other_rates / joint_rates * same_cell


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe sequence.

    Short texts would otherwise all collide on their empty bands (Shrivastava, 2017).
    """
    probe_hashes = mix_hashes(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in np.argsort(probe_hashes, axis=0):
        if not len(rows):
            break
        fill_values = registers[rows, source_buckets[buckets]]
        densified[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified
