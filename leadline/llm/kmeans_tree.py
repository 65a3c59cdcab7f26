"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree of cluster centroids. Node 0 is the root, and nodes without children are leaves."""

    centroids: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        seed: int,
        max_nodes: float = math.inf,
    ) -> KMeansTree:
        """Fit a tree by recursively clustering the sample.

        Splitting stops when a cluster has at most ``leaf_size`` vectors, its vectors cannot be separated, or the
        tree reaches ``max_nodes``.
        """
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([np.arange(len(sample))])
        while queue:
            members = queue.popleft()
            k = min(
                branching,
                math.ceil(len(members) / leaf_size),
                max_nodes - len(centroids),
            )
            child_centroids, labels = (
                _fit_k_means(sample[members], k, rng) if k > 1 else ([], None)
            )
            num_children = len(child_centroids) if len(child_centroids) > 1 else 0
            children.append(range(len(centroids), len(centroids) + num_children))
            centroids.extend(child_centroids[:num_children])
            queue.extend(members[labels == cluster] for cluster in range(num_children))
        return cls(np.array(centroids), children)

    def grafted(self, subtrees: Iterable[tuple[int, KMeansTree]]) -> KMeansTree:
        """Return a new tree with the given leaves replaced by subtrees, preserving existing node ids."""
        centroids = [self.centroids]
        children = list(self.children)
        for leaf, subtree in subtrees:
            offset = len(children) - 1
            children[leaf], *descendant_ranges = (
                range(child_ids.start + offset, child_ids.stop + offset)
                for child_ids in subtree.children
            )
            children.extend(descendant_ranges)
            centroids.append(subtree.centroids[1:])
        return KMeansTree(np.concatenate(centroids), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            leaves[members] = node
            if len(members) and (child_ids := self.children[node]):
                nearest = child_ids.start + (
                    vectors[members] @ self.centroids[child_ids].T
                ).argmax(axis=1)
                stack.extend((child, members[nearest == child]) for child in child_ids)
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and queues its siblings. The next starts from the nearest queued node.
        """
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while child_ids := self.children[node]:
                (_, node), *siblings = sorted(
                    zip((-self.centroids[child_ids] @ query).tolist(), child_ids)
                )
                for sibling in siblings:
                    heapq.heappush(heap, sibling)
            yield node


def _fit_k_means(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means, returning unit centroids for up to ``k`` non-empty clusters and each vector's label."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_ITERATIONS):
        nonempty_clusters, labels = np.unique(
            (vectors @ centroids.T).argmax(axis=1), return_inverse=True
        )
        sums = (labels == np.arange(len(nonempty_clusters))[:, None]) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
    return centroids, labels
