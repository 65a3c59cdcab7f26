"""A spanning tree over anchors that propagates score bounds from parent to child.

For a candidate x, an anchor a and its parent b, the Cauchy-Schwarz inequality gives
``|a.x - b.x| <= |a - b| |x|``. For each candidate, a child inherits its parent's score or bounds widened by
that margin, and needs an exact score only when the bounds overlap one of its score windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Edge lengths are padded by this fraction of the largest anchor norm, which exceeds float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9


class LabelledVectors(NamedTuple):
    """Labelled integer vectors of equal dimension, one per row of ``values``."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def rows(self, selection: np.ndarray | slice) -> LabelledVectors:
        return LabelledVectors(*(column[selection] for column in self))


@dataclass
class ScoreWindow:
    """Running top-k candidates with scores in ``[floor, ceiling]``. The floor rises once ``wanted`` are found."""

    floor: int
    ceiling: int
    wanted: int
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        in_range = (scores >= self.floor) & (scores <= self.ceiling)
        if in_range.any():
            ids = np.concatenate((self.ids, ids[in_range]))
            scores = np.concatenate((self.scores, scores[in_range]))
            top_indices = np.lexsort((ids, -scores))[: self.wanted]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.wanted:
                self.floor = int(self.scores[-1])


def build_spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a minimum spanning tree with Prim's algorithm.

    Returns the row indices in insertion order and the position of each row's parent in that order.
    The root comes first and is its own parent.
    """
    points = vectors.astype(np.float64)
    squared_norms = (points**2).sum(axis=1)
    distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    order = np.zeros(len(points), np.int64)
    parents = np.zeros(len(points), np.int64)
    min_distances = np.full(len(points), np.inf)
    is_unvisited = np.ones(len(points), bool)
    for position in range(len(points)):
        order[position] = row = np.where(is_unvisited, min_distances, np.inf).argmin()
        is_unvisited[row] = False
        is_closer = is_unvisited & (distances[row] < min_distances)
        min_distances[is_closer], parents[is_closer] = (
            distances[row, is_closer],
            position,
        )
    return order, parents[order]


class AnchorTree:
    """Anchors in ``build_spanning_tree`` order, each with its own score windows."""

    def __init__(
        self,
        anchors: LabelledVectors,
        parents: np.ndarray,
        windows: list[list[ScoreWindow]],
    ) -> None:
        self.anchors = anchors
        self.windows = windows
        self._parents = parents
        points = anchors.values.astype(np.float64)
        self._lengths = np.linalg.norm(points, axis=1)
        self._edges = (
            np.linalg.norm(points - points[parents], axis=1)
            + _ROUNDING_TOLERANCE * self._lengths.max()
        )

    def offer(
        self, candidates: LabelledVectors, norms: np.ndarray, same_label: bool
    ) -> int:
        """Update the score windows from ``candidates`` and return the number of exact scores computed.

        ``same_label`` selects candidates with the anchor's label or a different one. Self-matches are excluded.
        """
        dim = min(self.anchors.values.shape[1], candidates.values.shape[1])
        lower, upper = np.empty((2, len(self._parents), len(norms)))
        lower[0], upper[0] = -self._lengths[0] * norms, self._lengths[0] * norms
        exact_score_count = 0
        for node, (anchor_id, label, vector) in enumerate(zip(*self.anchors)):
            parent = self._parents[node]
            margin = self._edges[node] * norms
            lower[node], upper[node] = lower[parent] - margin, upper[parent] + margin
            overlaps = np.zeros(len(norms), bool)
            for window in self.windows[node]:
                overlaps |= (upper[node] >= window.floor) & (
                    lower[node] <= window.ceiling
                )
            is_eligible = ((candidates.labels == label) == same_label) & (
                candidates.ids != anchor_id
            )
            rows = np.flatnonzero(overlaps & is_eligible)
            ids = candidates.ids[rows]
            scores = candidates.values[rows, :dim] @ vector[:dim]
            lower[node, rows] = upper[node, rows] = scores
            for window in self.windows[node]:
                window.offer(ids, scores)
            exact_score_count += len(rows)
        return exact_score_count
