"""Groups of similar texts, and a token-group matrix for finding candidate groups in a similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np


class DisjointSet:
    """Union-find over integer labels, with path compression."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root_of(self, label: int) -> int:
        root = label
        while root in self._parents:
            root = self._parents[root]
        while label != root:
            self._parents[label], label = root, self._parents[label]
        return root

    def connect(self, left: int, right: int) -> None:
        min_root, max_root = sorted(map(self.root_of, (left, right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> list[tuple[int, int]]:
        """Return the (child, parent) edges of a spanning forest of the components."""
        return list(self._parents.items())


@dataclass(frozen=True)
class TokenGroup:
    """Texts stored as an incidence matrix, ``holds[text, shingle]``, over the union of their shared ``shingles``.

    Texts in the same connected component may share a label.
    """

    labels: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(
        cls, labels: Sequence[int], sizes: Sequence[int], shingle_sets: list[np.ndarray]
    ) -> TokenGroup:
        shingles, columns = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        incidence = np.zeros((len(labels), len(shingles)), np.uint8)
        incidence[
            np.repeat(
                np.arange(len(labels)),
                [len(shingle_set) for shingle_set in shingle_sets],
            ),
            columns,
        ] = 1
        return cls(np.array(labels), np.array(sizes), shingles, incidence)

    @classmethod
    def unpacked(
        cls, labels: list[int], sizes: list[int], shingles: bytes, bits: bytes
    ) -> TokenGroup:
        incidence = np.unpackbits(
            np.frombuffer(bits, np.uint8).reshape(len(labels), -1), axis=1
        )
        return cls(
            np.array(labels),
            np.array(sizes),
            np.frombuffer(shingles, np.int64),
            incidence,
        )

    def packed(self) -> tuple:
        return (
            self.sizes,
            self.shingles.tobytes(),
            np.packbits(self.holds, axis=1).tobytes(),
        )

    @cached_property
    def _different_labels(self) -> list[int]:
        return np.unique(self.labels).tolist()

    def connect(
        self, other: TokenGroup, threshold_pct: int, components: DisjointSet
    ) -> bool:
        """Connect this group's texts (the queries) to the texts in ``other`` that meet the Jaccard threshold.

        Return whether the pairwise comparison ran. It is skipped if all texts are already connected,
        or if no query overlaps enough with the union of the other group's shingles.
        """
        roots = map(
            components.root_of, self._different_labels + other._different_labels
        )
        first_root = next(roots)
        if all(root == first_root for root in roots):
            return False
        _, self_indices, other_indices = np.intersect1d(
            self.shingles, other.shingles, assume_unique=True, return_indices=True
        )
        shared_incidence = self.holds.take(self_indices, axis=1)
        query_indices = np.flatnonzero(
            100 * shared_incidence.sum(axis=1) >= threshold_pct * self.sizes
        )
        if not len(query_indices):
            return False
        overlap = (
            shared_incidence[query_indices].astype(np.float64)
            @ other.holds.take(other_indices, axis=1).astype(np.float64).T
        )
        rows, columns = np.nonzero(
            100 * overlap
            >= threshold_pct * (self.sizes[query_indices, None] + other.sizes - overlap)
        )
        for pair in set(
            zip(
                self.labels[query_indices[rows]].tolist(),
                other.labels[columns].tolist(),
            )
        ):
            components.connect(*pair)
        return True


class TokenGroupMatrix:
    """Inverted index from shingles to the groups containing them, stored as a sparse matrix sorted by shingle."""

    def __init__(self, groups: dict[int, TokenGroup]) -> None:
        self._groups = list(groups.items())
        shingle_sets = [group.shingles for group in groups.values()]
        shingles = np.concatenate(shingle_sets)
        order = shingles.argsort(kind="stable")
        self._shingles = shingles[order]
        self._holders = np.arange(len(shingle_sets)).repeat(
            list(map(len, shingle_sets))
        )[order]

    def candidates(
        self, group_id: int, queries: TokenGroup, threshold_pct: int
    ) -> Iterator[TokenGroup]:
        """Yield the other groups whose shingle overlap with ``queries`` meets the threshold for the smallest query.

        The larger text of a similar pair acts as the query. Ties go to the group with the larger id.
        """
        starts, ends = (
            self._shingles.searchsorted(queries.shingles, side)
            for side in ("left", "right")
        )
        counts = ends - starts
        overlap = np.bincount(
            self._holders[
                np.arange(counts.sum()) + (ends - counts.cumsum()).repeat(counts)
            ]
        )
        for group_index in np.flatnonzero(
            100 * overlap >= threshold_pct * queries.sizes.min()
        ):
            other_id, other = self._groups[group_index]
            if other_id != group_id and (queries.sizes.max(), group_id) > (
                other.sizes.min(),
                other_id,
            ):
                yield other
