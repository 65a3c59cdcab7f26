"""A fixed-memory Bloom filter over word windows (n-grams), used to rule out texts that contain none of them."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_NUM_PROBES = 12
_EMPTY_HASHES = np.empty(0, np.uint64)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class WindowBloomFilter:
    """Bloom filter over windows of ``window_size`` consecutive words. A shorter item counts as a single window.

    There are no false negatives. The false positive rate increases as the filter fills up.
    """

    def __init__(self, size_bytes: int, window_size: int) -> None:
        self.bits = np.zeros(size_bytes, np.uint8)
        self.lengths: set[int] = set()
        self._window = window_size

    def add(self, words: Sequence[bytes]) -> None:
        self.lengths.add(min(self._window, len(words)))
        probes = hash_windows(words, self._window)[:, None] + np.arange(
            _NUM_PROBES, dtype=np.uint64
        )
        np.bitwise_or.at(self.bits, *self._cells(probes))

    def suspected(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the hashes of the text's n-grams that may be in the filter."""
        candidates = np.concatenate([_EMPTY_HASHES, *_hash_ngrams(words, self.lengths)])
        for probe in range(_NUM_PROBES):
            if len(candidates):
                byte_indices, masks = self._cells(candidates + probe)
                candidates = candidates[self.bits[byte_indices] & masks != 0]
        return candidates

    def _cells(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask for each probe."""
        hashes = _mix_hashes(probes)
        return (hashes >> 3) % len(self.bits), (1 << (hashes & 7)).astype(np.uint8)


def hash_windows(words: Sequence[bytes], window_size: int) -> np.ndarray:
    return next(_hash_ngrams(words, {min(window_size, len(words))}), _EMPTY_HASHES)


def _hash_ngrams(
    words: Sequence[bytes], lengths: Collection[int]
) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n in ``lengths``."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, min(max(lengths, default=0), len(words)) + 1):
        ngram_hashes = _mix_hashes(ngram_hashes[:-1] ^ word_hashes[length - 1 :])
        if length in lengths:
            yield ngram_hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    products = values * _HASH_MULTIPLIER
    return products ^ (products >> 32)
