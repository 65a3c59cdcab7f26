"""Select the text positions to index in a sparse suffix array.

Each window has an anchor: the position in its first half whose next 8 bytes have the smallest hash (a minimizer;
Roberts et al., 2004). Identical windows have their anchors at the same offset. An anchor's symbol is the half
window that follows it. The symbol also determines the next anchor's position, so sorting symbol sequences
sorts the anchored suffixes in byte order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_HASHED_BYTES = 8
_WINDOWS_PER_STEP = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchors and symbols for a given window length. The same anchors cover all lengths down to ``shortest``."""

    window: int
    shortest: int

    def __post_init__(self) -> None:
        if self.window < 2 * _HASHED_BYTES:
            raise ValueError(f"a window must have at least {2 * _HASHED_BYTES} bytes")
        if not self.symbol_bytes <= self.shortest <= self.window:
            raise ValueError(
                f"the shortest window must have {self.symbol_bytes} to {self.window} bytes"
            )

    @property
    def lengths(self) -> list[int]:
        """The window lengths to search for, in descending order."""
        return sorted({self.window, self.shortest}, reverse=True)

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions at the start of a window."""
        return (self.window + 1 - _HASHED_BYTES) // 2

    @property
    def symbol_bytes(self) -> int:
        return self.reach + _HASHED_BYTES

    @property
    def sure_bytes(self) -> int:
        """The minimum number of bytes from an anchor to the end of its window."""
        return self.shortest - self.reach + 1

    def anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return all anchors and the start of each one's first window, including truncated trailing windows."""
        anchors = []
        window_starts = []
        previous_anchor = np.array([-1])
        for start in range(0, len(data) - _HASHED_BYTES + 1, _WINDOWS_PER_STEP):
            minimizers = (
                start
                + self._lowest(data[start : start + _WINDOWS_PER_STEP + self.window])[
                    :_WINDOWS_PER_STEP
                ]
            )
            change_indices = np.flatnonzero(
                minimizers != np.concatenate((previous_anchor, minimizers[:-1]))
            )
            anchors.append(minimizers[change_indices])
            window_starts.append(start + change_indices)
            previous_anchor = minimizers[-1:]
        return np.concatenate(anchors), np.concatenate(window_starts)

    def _lowest(self, data: bytes) -> np.ndarray:
        """Return the position of the leftmost minimum hash in each sliding window of ``reach`` positions."""
        hash_count = len(data) - _HASHED_BYTES + 1
        keys = np.full(hash_count + self.reach - 1, ~np.uint64(0))
        hashes = np.ndarray(hash_count, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
        keys[:hash_count] = hashes & ~_LOW_32_BITS_MASK | np.arange(
            hash_count, dtype=np.uint64
        )
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return (keys & _LOW_32_BITS_MASK).view(np.int64)

    def served(self, data: bytes) -> list[tuple[int, int, int]]:
        """Return each anchor with the start offsets of its first and last windows, for complete windows only."""
        window_count = len(data) - self.shortest + 1
        if window_count <= 0:
            return []
        anchors, window_starts = self.anchors(data)
        window_starts = window_starts[window_starts < window_count]
        return list(
            zip(
                anchors.tolist(),
                window_starts.tolist(),
                [*(window_starts[1:] - 1).tolist(), window_count - 1],
            )
        )

    def sequence(self, data: bytes) -> np.ndarray:
        """Return the anchors of complete windows, extended through the first anchor with a truncated symbol."""
        anchors, window_starts = self.anchors(data)
        full_window_anchor_count = np.searchsorted(
            window_starts, len(data) - self.shortest, "right"
        )
        return anchors[
            : max(
                full_window_anchor_count,
                np.searchsorted(anchors, len(data) - self.symbol_bytes, "right") + 1,
            )
        ]

    def depth(self, data: bytes) -> int:
        """Return the maximum number of symbols needed to span one window length."""
        anchors = self.sequence(data)
        end_indices = np.searchsorted(
            anchors, anchors + self.window - self.symbol_bytes
        ).clip(max=len(anchors) - 1)
        return int((end_indices - np.arange(len(anchors))).max()) + 1

    def symbols(self, sequence_id: int, data: bytes) -> Iterator[tuple]:
        for position, anchor in enumerate(self.sequence(data).tolist()):
            yield sequence_id, position, data[anchor : anchor + self.symbol_bytes]
