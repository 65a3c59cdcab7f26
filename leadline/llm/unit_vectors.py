"""Unit vectors as a dense matrix, with extra dimensions stored separately so oversized vectors do not widen it."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class UnitVectors(NamedTuple):
    """``heads`` holds each vector's leading components, zero-padded to a fixed width; ``tails`` holds any overflow."""

    heads: np.ndarray
    tails: pa.ListArray

    @classmethod
    def of(cls, vectors: pa.ListArray, width: int) -> UnitVectors:
        """L2-normalize the vectors, which must all be nonzero.

        Each is first scaled by its largest absolute component to avoid overflow when squaring.
        """
        values = vectors.flatten().to_numpy()
        lengths = vectors.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        values = values / np.maximum.reduceat(np.abs(values), starts).repeat(lengths)
        values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(lengths)

        tail_lengths = np.maximum(lengths - width, 0)
        head_mask = np.tile([True, False], len(lengths)).repeat(
            np.column_stack((lengths - tail_lengths, tail_lengths)).ravel()
        )
        heads = np.zeros((len(lengths), width))
        heads[np.arange(width) < lengths[:, None]] = values[head_mask]
        return cls(
            heads,
            pa.ListArray.from_arrays(
                np.r_[0, tail_lengths.cumsum()].astype(np.int32), values[~head_mask]
            ),
        )

    def rows(self, indices: np.ndarray) -> UnitVectors:
        return UnitVectors(self.heads[indices], self.tails.take(indices))

    def tail_products(self, other: UnitVectors) -> np.ndarray:
        """Return the tails' contribution to each pairwise dot product, which is zero unless both vectors have a tail."""
        products = np.zeros((len(self.heads), len(other.heads)))
        for row, column in product(
            *(
                np.flatnonzero(vectors.tails.value_lengths())
                for vectors in (self, other)
            )
        ):
            left_tail = self.tails[row].values.to_numpy()
            right_tail = other.tails[column].values.to_numpy()
            products[row, column] = (
                left_tail[: len(right_tail)] * right_tail[: len(left_tail)]
            ).sum()
        return products
