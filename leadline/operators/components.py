"""Distributed connected components for graphs too large for one machine.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), turn every component into a star rooted at its smallest node. The number of
iterations is logarithmic in the component size, even for long chains. Each step is a partial
aggregation and a lookup join, so high-degree nodes do not cause task skew. Between iterations,
each task contracts its own partition's edges locally, which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.operators.lookups import Lookup, join_lookups
from leadline.sources.scratch import materialize

# Maximum number of edges a task contracts at once, which bounds its memory use.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    edges = materialize(
        _contract_edge_chunks(_canonicalize_edges(edges), edges_per_chunk), "components"
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _contract_edge_chunks(_small_star(_large_star(edges)), edges_per_chunk),
            "components",
        )
    return edges.distinct().toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return oriented_edges.where("node > parent").distinct()


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return join_lookups(edges, Lookup([join_key], min_parents), spread_by=["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    return _canonicalize_edges(
        _with_min_parent(edges, "parent").selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _canonicalize_edges(
        _with_min_parent(edges, "node").selectExpr(
            "explode(array(node, parent)) AS node", "lowest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node has exactly one parent and every parent is a root."""
    assignments = edges.selectExpr("explode(array(node, parent)) AS node", "parent")
    return (
        assignments.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("is_split"))
        .where("is_split")
        .isEmpty()
    )


def _contract_edge_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connected components.

    The helpers are nested so that Spark serializes them by value and executors need not import this package.
    """

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in chunk.columns]
        )
        roots = np.arange(len(nodes))
        while not np.array_equal(*(endpoint_roots := roots[endpoints])):
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
        non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(non_root_indices), nodes.take(roots[non_root_indices])],
            schema=chunk.schema,
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining_capacity = [], edges_per_chunk
        for batch in batches:
            while len(batch) >= remaining_capacity:
                yield contract_chunk(
                    pa.Table.from_batches([*buffer, batch[:remaining_capacity]])
                )
                batch = batch[remaining_capacity:]
                buffer = []
                remaining_capacity = edges_per_chunk
            buffer.append(batch)
            remaining_capacity -= len(batch)
        if remaining_capacity < edges_per_chunk:
            yield contract_chunk(pa.Table.from_batches(buffer))

    return edges.hint("rebalance", "parent").mapInArrow(
        contract_partition, edges.schema
    )
