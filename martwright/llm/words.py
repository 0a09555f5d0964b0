"""Vectorized whitespace tokenization and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from martwright.llm.arrays import flatten_to_bytes, mix64

# Hashing is vectorized, eight bytes at a time, for words up to this length. Longer words are rare
# and are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace.

    Attributes:
        data: the concatenated bytes of all texts.
        text_offsets: the text boundaries, as byte offsets into ``data``.
        starts: the start offset of each word in ``data``.
        ends: the exclusive end offset of each word in ``data``.
        offsets: the text boundaries, as word indices.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, treating nulls as empty."""
        data, text_offsets = flatten_to_bytes(texts)
        is_space = np.concatenate(
            ([True], (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), [True])
        )
        space_before = is_space[:-1]
        space_after = is_space[1:]
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        starts = np.flatnonzero(~space_after & (space_before | is_text_boundary))
        ends = np.flatnonzero(~space_before & (space_after | is_text_boundary))
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(lengths.astype(np.uint64))
        for pos in range(0, _SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > pos) if pos else slice(None)
            masks = _PREFIX_BYTE_MASKS[np.minimum(lengths[active] - pos, 8)]
            hashes[active] = mix64(
                hashes[active] ^ uint64_view[self.starts[active] + pos] & masks
            )
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def hash_ngrams(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash each window of ``n`` consecutive values by repeatedly doubling the window size."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = mix64(
            hashes[:-step] * np.uint64(0xD1342543DE82EF95) + hashes[step:], seed
        )
        window_size += step
    return hashes
