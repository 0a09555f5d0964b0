"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2020).

A sketch partitions a set's hashes into buckets and stores the minimum of each in a 16-bit register,
encoded like a floating-point number: the leading zero count, then the bits after the first set bit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import changes, mix64, lengths_to_offsets, concat_ranges
from martwright.llm.words import Words, hash_ngrams

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# LSH bands are sized so that a pair exactly at the threshold is missed at most at this rate.
MAX_FALSE_NEGATIVE_RATE = 1e-8

# An estimate must be this many standard deviations below the threshold to skip the exact check.
MARGIN_STD_DEVS = 6

# For each bucket, the order in which densification probes the others when it is empty.
_PROBE_ORDER = np.argsort(
    mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(NUM_BUCKETS, NUM_BUCKETS)
)
_OCTAVE_BOUNDARIES = 0.5 ** np.arange(28)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes for a batch of texts, with offsets delimiting each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Shingle ASCII-lowercased texts. A text with some but too few words yields one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        padded_offsets = lengths_to_offsets(words.counts + shingle_words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        hashes = hash_ngrams(padded, shingle_words)[
            concat_ranges(padded_offsets[:-1], counts)
        ]

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_distinct = changes(hashes, np.repeat(np.arange(len(counts)), counts))
        return cls(hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        prefix_sums = [
            np.cumsum(np.pad(mix64(self.hashes, seed), (1, 0))) for seed in (1, 2)
        ]
        return np.stack([np.diff(sums[self.offsets]) for sums in prefix_sums], axis=1)

    def sketches(self) -> np.ndarray:
        """Return one row of registers per set, with 0 for empty buckets."""
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        buckets = (self.hashes >> (64 - BUCKET_BITS)).astype(np.intp)
        is_min = changes(buckets, set_ids)
        scaled_hashes = ((self.hashes[is_min] << BUCKET_BITS >> 11) | 1) / 2.0**53
        fraction, exponent = np.frexp(scaled_hashes)
        leading_zeros = -exponent
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
        registers = np.zeros((len(self.sizes), NUM_BUCKETS), "<u2")
        compressed = (leading_zeros + 1) << MANTISSA_BITS | mantissa
        registers[set_ids[is_min], buckets[is_min]] = compressed
        return registers

    def similar(self, i: int, j: int, threshold_pct: int) -> bool:
        """Return whether the exact Jaccard similarity of two sets is at least ``threshold_pct``."""
        left, right = (
            self.hashes[self.offsets[n] : self.offsets[n + 1]] for n in (i, j)
        )
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared)


def band_length(threshold: float) -> int:
    """Return the maximum registers per band that satisfies :data:`MAX_FALSE_NEGATIVE_RATE`."""
    lengths = range(1, NUM_BUCKETS // 8 + 1)
    valid = [
        n
        for n in lengths
        if (1 - threshold**n) ** (NUM_BUCKETS // n) <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid, default=1)


def band_keys(registers: np.ndarray, length: int) -> np.ndarray:
    """Hash each LSH band of each sketch. The lowest byte of a key holds the band index."""
    n_bands = NUM_BUCKETS // length
    bands = _densify(registers)[:, : n_bands * length].reshape(-1, n_bands, length)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for i in range(length):
        keys = mix64(keys + bands[:, :, i])
    return (keys << 8 | np.arange(n_bands, dtype=np.uint64)).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of sketch pairs, correcting for register collisions."""
    n_occupied = np.count_nonzero(left | right, axis=1)
    n_matching = np.count_nonzero(left == right, axis=1) - (NUM_BUCKETS - n_occupied)
    collisions = expected_collisions(left_size, right_size)
    return (n_matching - collisions) / (n_occupied - collisions)


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Within an octave (a power-of-two
    interval), two minima collide if they fall into the same equal-width mantissa step.
    """
    left_rate = left_size / NUM_BUCKETS
    right_rate = right_size / NUM_BUCKETS
    tail_probs = np.exp(-np.outer(left_rate + right_rate, _OCTAVE_BOUNDARIES))
    mean_step = (np.diff(tail_probs) * _OCTAVE_BOUNDARIES[1:]).sum(
        axis=1
    ) / 2**MANTISSA_BITS
    return NUM_BUCKETS * mean_step * left_rate * right_rate / (left_rate + right_rate)


def may_be_similar(
    registers: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the row pairs that pass both the size-ratio and Jaccard-estimate filters.

    The occupied buckets are a sample of the union drawn without replacement, so the error margin
    is based on the hypergeometric distribution, plus two registers for very small sets.
    """
    left_sketches = registers[left]
    right_sketches = registers[right]
    n_occupied = np.count_nonzero(left_sketches | right_sketches, axis=1)
    union_size = np.maximum((sizes[left] + sizes[right]) / (1 + threshold), n_occupied)
    std_dev = np.sqrt(threshold * (1 - threshold) * (1 / n_occupied - 1 / union_size))
    estimate = estimate_jaccard(
        left_sketches, right_sketches, sizes[left], sizes[right]
    )
    size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
        sizes[left], sizes[right]
    )
    return (size_ratio >= threshold) & (
        estimate + MARGIN_STD_DEVS * std_dev + 2 / n_occupied >= threshold
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets (Shrivastava, 2017) so short texts do not all collide on empty bands.

    Each copied value is tagged with its source bucket, since a very short text has little else to
    distinguish it from others.
    """
    dense = registers.astype(np.uint32)
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in _PROBE_ORDER.T:
        if not len(rows):
            break
        values = registers[rows, source_buckets[buckets]]
        dense[rows, buckets] = (source_buckets[buckets] + 1) << 16 | values
        rows = rows[values == 0]
        buckets = buckets[values == 0]
    return dense
