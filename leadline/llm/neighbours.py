"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with a calibrated probe count.

The top of the tree is fitted on a bounded sample, and every row is assigned to a leaf. Oversized leaves are
split repeatedly on the executors, each using its own sample. A brute-force search on a sample of the queries
determines how many leaves must be probed to reach the target recall. Each query then probes that many leaves
in best-bin-first order and is scored exactly against their rows.

A leaf that cannot be split is stored as multiple blocks, and adjacent blocks share a bucket (the ``shelf``
column). A query is shuffled to a bucket once, with a bitmask of the blocks to probe there. Hot buckets are
salted (the ``lane`` key), so each task's input is bounded on both the index side and the probe side.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.kmeans_tree import KMeansTree
from leadline.llm.tasks import map_groups, map_partitions, split_batches, store
from leadline.llm.unit_vectors import UnitVectors
from leadline.operators.lookups import Lookup, join_lookups
from leadline.sources.scratch import release
from leadline.sources.tables import create_settings_table

log = logging.getLogger(__name__)

# Approximate per-task memory budget, applied separately to indexed vectors and to queries.
BUCKET_BYTES = 16 << 20
# Size limits for a vector sample (on the driver or in a task) and for the centroids of the broadcast tree.
SAMPLE_BYTES = 32 << 20
TREE_BYTES = 128 << 20

_BRANCHING_FACTOR = 16
_MIN_SAMPLES_PER_LEAF = 16
# Memory overhead per tree node, excluding its centroid.
_NODE_BYTES = 200
_QUERIES_PER_BATCH = 1024
_PAIRS_PER_STEP = 8192
# Upper bound on the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9
_LEAF_ASSIGNMENT_SCHEMA = "vec_id bigint, embedding array<double>, leaf int"
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SCHEMA = "shelf bigint, query_ids array<bigint>, queries array<array<double>>, blocks array<bigint>, visits binary"


class Leaf(NamedTuple):
    rows: int
    blocks: range


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index whose ``blocks`` table has the columns ``leaf``, ``block``, ``ids`` and ``vectors``.

    Each block holds up to roughly ``block_rows`` rows. The tree uses only a vector's first ``dimensions`` components.
    """

    tree: Broadcast
    leaves: dict[int, Leaf]
    blocks: DataFrame
    block_rows: int
    dimensions: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    leaf_rows: int = 256,
    sample_rows: int = 50_000,
    calibration_queries: int = 256,
    shelf_bytes: int = BUCKET_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
    tree_bytes: int = TREE_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Self-matches are excluded, the score is the cosine similarity in
    double precision, and ties go to the smaller id. The tree is fitted on samples capped at ``sample_rows`` and
    ``sample_bytes``, and grows until its leaves have about ``leaf_rows`` rows or its size reaches ``tree_bytes``.
    The probe count is calibrated to reach ``recall`` on a sample of up to ``calibration_queries`` queries.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Oversized vectors are scored in full, but are excluded from samples
    and do not increase the padding of others. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    if vectors.isEmpty() or queries.isEmpty():
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _SCORE_SCHEMA), k)
    dimensions_sql = (
        "int(least(approx_percentile(size(embedding), 0.99), 4 * avg(size(embedding))))"
    )
    dimensions = vectors.selectExpr(dimensions_sql).first()[0]
    max_sample_rows = math.ceil(sample_bytes / (8 * dimensions))
    index = build_index(
        vectors, dimensions, leaf_rows, min(sample_rows, max_sample_rows), tree_bytes
    )
    probe_count = calibrate_probe_count(
        index, queries, k, recall, min(calibration_queries, max_sample_rows)
    )
    return search(index, queries, k, probe_count, shelf_bytes)


def build_index(
    vectors: DataFrame,
    dimensions: int,
    leaf_rows: int,
    sample_rows: int,
    tree_bytes: int = TREE_BYTES,
) -> VectorIndex:
    """Index all vectors into leaves of about ``leaf_rows`` rows, or into as many leaves as ``tree_bytes`` allows."""
    sc = vectors.sparkSession.sparkContext
    row_count = vectors.count()
    max_nodes = tree_bytes // (8 * dimensions + _NODE_BYTES)
    _, sample = _sample_vectors(vectors, row_count, sample_rows, dimensions)
    tree = sc.broadcast(_fit_tree(sample, row_count, leaf_rows, max_nodes))
    attempted_leaves = set()
    while True:
        assignments = store(
            map_partitions(
                vectors,
                partial(_assign_leaves, tree, dimensions),
                _LEAF_ASSIGNMENT_SCHEMA,
            ),
            "filed",
        )
        counts = dict(assignments.groupBy("leaf").count().collect())
        oversized_leaves = {
            leaf: size
            for leaf, size in counts.items()
            if size > 2 * leaf_rows and leaf not in attempted_leaves
        }
        node_budget = max_nodes - len(tree.value.children)
        subtrees = oversized_leaves and _fit_subtrees(
            assignments,
            oversized_leaves,
            node_budget,
            dimensions,
            leaf_rows,
            sample_rows,
        )
        if not subtrees:
            break
        attempted_leaves.update(oversized_leaves)
        expanded_tree = sc.broadcast(tree.value.grafted(subtrees))
        tree.destroy()
        release(assignments)
        tree = expanded_tree

    leaf_ids, sizes = zip(*sorted(counts.items()))
    block_counts = [math.ceil(size / leaf_rows) for size in sizes]
    offsets = list(accumulate(block_counts[:-1], initial=0))
    layout = vectors.sparkSession.createDataFrame(
        pa.table({"leaf": leaf_ids, "first": offsets, "parts": block_counts})
    )
    blocks = (
        assignments.join(F.broadcast(layout), "leaf")
        .groupBy("leaf", F.expr("first + pmod(xxhash64(vec_id), parts) AS block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("members"))
        .selectExpr(
            "leaf", "block", "members.vec_id AS ids", "members.embedding AS vectors"
        )
    )
    leaves = {
        leaf_id: Leaf(size, range(offset, offset + n))
        for leaf_id, size, offset, n in zip(leaf_ids, sizes, offsets, block_counts)
    }
    return VectorIndex(tree, leaves, store(blocks, "blocks"), leaf_rows, dimensions)


def _fit_tree(
    sample: UnitVectors, row_count: int, leaf_rows: int, max_nodes: int
) -> KMeansTree:
    """Fit a tree sized for ``row_count`` rows, with the number of leaves limited by the sample size."""
    leaf_size = max(
        math.ceil(leaf_rows * len(sample.heads) / row_count), _MIN_SAMPLES_PER_LEAF
    )
    return KMeansTree.fit(
        sample.heads, _BRANCHING_FACTOR, leaf_size, seed=0, max_nodes=max_nodes
    )


def _assign_leaves(
    tree: Broadcast, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in split_batches(batches):
        yield *batch.columns, tree.value.leaves_of(
            UnitVectors.of(batch["embedding"], dimensions).heads
        )


def _fit_subtrees(
    assignments: DataFrame,
    oversized_leaves: dict[int, int],
    node_budget: int,
    dimensions: int,
    leaf_rows: int,
    sample_rows: int,
) -> list[tuple[int, KMeansTree]]:
    """Fit a subtree on the executors for each splittable oversized leaf, adding at most ``node_budget`` nodes in total."""

    def fit_subtree(sample: pa.Table) -> Sequence:
        leaf, row_count, max_new_nodes = (
            sample[name][0].as_py() for name in ("leaf", "rows", "nodes")
        )
        vectors = UnitVectors.of(
            sample.sort_by("vec_id")["embedding"].combine_chunks(), dimensions
        )
        tree = _fit_tree(vectors, row_count, leaf_rows, max_new_nodes + 1)
        return (
            [leaf],
            [tree.centroids.tobytes()],
            [[(child_range.start, child_range.stop) for child_range in tree.children]],
        )

    total_rows = sum(oversized_leaves.values())
    leaf_budgets = (
        (leaf, row_count, node_budget * row_count // total_rows)
        for leaf, row_count in oversized_leaves.items()
    )
    leaf_budgets = create_settings_table(
        assignments.sparkSession, leaf_budgets, "leaf int, rows bigint, nodes bigint"
    ).where("nodes > 1")
    sample_filter_sql = f"size(embedding) <= {dimensions} AND pmod(xxhash64(leaf, vec_id), rows) < {sample_rows}"
    samples = assignments.join(F.broadcast(leaf_budgets), "leaf").where(
        sample_filter_sql
    )
    subtrees = map_groups(
        [samples],
        "leaf",
        fit_subtree,
        "leaf int, centroids binary, children array<array<int>>",
    )
    return [
        (
            leaf,
            KMeansTree(
                np.frombuffer(centroids).reshape(-1, dimensions),
                [range(*bounds) for bounds in children],
            ),
        )
        for leaf, centroids, children in sorted(
            subtrees.where("size(children) > 1").collect()
        )
    ]


def calibrate_probe_count(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, max_queries: int
) -> int:
    """Return the minimum number of leaves to probe for a sample of the queries to reach the target ``recall``."""
    query_ids, query_vectors = _sample_vectors(
        queries, queries.count(), max_queries, index.dimensions
    )
    dimensions = index.dimensions
    if not len(query_ids):
        return len(index.leaves)

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches):
            ids = batch["ids"]
            top_k = _merge_top_k(
                [
                    _search_block(query_ids, query_vectors, *block, k)
                    for block in _opened(batch, dimensions)
                ],
                k,
            )
            leaf_by_id = dict(
                zip(
                    ids.flatten().to_pylist(),
                    np.repeat(batch["leaf"], ids.value_lengths()).tolist(),
                )
            )
            yield *top_k, [leaf_by_id[vec_id] for vec_id in top_k[1].tolist()]

    ground_truth = _rank_top_k(
        map_partitions(index.blocks, search_brute_force, f"{_SCORE_SCHEMA}, leaf int"),
        k,
        "leaf",
    )
    neighbour_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    required_probes = []
    for query_id, query in zip(query_ids.tolist(), query_vectors.heads):
        remaining = Counter(neighbour_leaves.get(query_id, ()))
        for probe_number, leaf in enumerate(
            filter(index.leaves.get, index.tree.value.best_bins_first(query)), 1
        ):
            required_probes += [probe_number] * remaining.pop(leaf, 0)
            if not remaining:
                break
    probe_count = (
        sorted(required_probes)[math.ceil(recall * len(required_probes)) - 1]
        if required_probes
        else 1
    )
    log.info(
        "%d of %d leaves give a recall of %s", probe_count, len(index.leaves), recall
    )
    return probe_count


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    shelf_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the ``k`` nearest rows in each query's first ``visits`` leaves, probing more if those have too few rows."""
    bucket_rows = math.ceil(shelf_bytes / (8 * index.dimensions))
    blocks_per_bucket = math.ceil(bucket_rows / index.block_rows)
    route = partial(
        _route_queries,
        index.tree,
        index.leaves,
        index.dimensions,
        blocks_per_bucket,
        visits,
        k,
    )
    query_batches = store(
        map_partitions(queries, route, _QUERY_BATCH_SCHEMA), "packets"
    )
    salt_counts = query_batches.groupBy("shelf").agg(
        F.ceil(F.sum(F.size("query_ids")) / bucket_rows).alias("lanes")
    )
    probe_side = join_lookups(
        query_batches, Lookup(["shelf"], salt_counts), spread_by=["query_ids"]
    ).selectExpr(
        "array(shelf, pmod(xxhash64(query_ids), lanes)) AS lane",
        "query_ids",
        "queries",
        "blocks",
        "visits",
    )
    index_side = (
        index.blocks.withColumn("shelf", F.expr(f"block DIV {blocks_per_bucket}"))
        .join(salt_counts, "shelf")
        .selectExpr("*", "explode(sequence(0, lanes - 1)) AS number")
        .selectExpr("array(shelf, number) AS lane", "block", "ids", "vectors")
    )
    return _rank_top_k(
        map_groups(
            [index_side, probe_side],
            "lane",
            partial(_scan_bucket, index.dimensions, k),
            _SCORE_SCHEMA,
        ),
        k,
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    valid = typed.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    )
    return store(
        valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors"
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, max_rows: int, dimensions: int
) -> tuple[np.ndarray, UnitVectors]:
    """Collect the ids and unit vectors of the rows with the lowest id hashes, excluding oversized vectors.

    Pre-filtering on the hash avoids every task sending ``max_rows`` candidate rows.
    """
    normalized_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
    candidates = vectors.where(
        (normalized_hash <= (1.1 * max_rows + 100) / row_count)
        & (F.size("embedding") <= dimensions)
    )
    sample = candidates.orderBy(normalized_hash, "vec_id").limit(max_rows).toArrow()
    return sample["vec_id"].to_numpy(), UnitVectors.of(
        sample["embedding"].combine_chunks(), dimensions
    )


def _opened(
    blocks: pa.RecordBatch | pa.Table, dimensions: int
) -> Iterator[tuple[np.ndarray, UnitVectors]]:
    for ids, vectors in zip(blocks["ids"], blocks["vectors"]):
        yield ids.values.to_numpy(), UnitVectors.of(vectors.values, dimensions)


def _route_queries(
    tree: Broadcast,
    leaves: dict[int, Leaf],
    dimensions: int,
    shelf_blocks: int,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            query_batch = batch[start : start + _QUERIES_PER_BATCH]
            ids = query_batch["vec_id"].to_numpy()
            queries = query_batch["embedding"]
            query_matrix = UnitVectors.of(queries, dimensions).heads
            leaf_masks = sorted(
                _build_probe_masks(tree.value, leaves, query_matrix, visits, k).items()
            )
            block_probes = (
                (block, mask)
                for leaf, mask in leaf_masks
                for block in leaves[leaf].blocks
            )
            for bucket, bucket_probes in groupby(
                block_probes, lambda probe: probe[0] // shelf_blocks
            ):
                blocks, masks = map(np.array, zip(*bucket_probes))
                is_routed = masks.any(axis=0)
                bitmask = np.packbits(masks[:, is_routed], axis=1).tobytes()
                routed_queries = pa.ListArray.from_arrays(
                    [0, is_routed.sum()], queries.filter(is_routed)
                )
                yield [bucket], [ids[is_routed]], routed_queries, [blocks], [bitmask]


def _build_probe_masks(
    tree: KMeansTree, leaves: dict[int, Leaf], queries: np.ndarray, visits: int, k: int
) -> dict[int, np.ndarray]:
    """Map each probed leaf to a boolean mask of the queries that probe it."""
    masks = defaultdict(lambda: np.zeros(len(queries), bool))
    for row, query in enumerate(queries):
        candidate_count = 0
        for probe_number, leaf in enumerate(
            filter(leaves.get, tree.best_bins_first(query)), 1
        ):
            masks[leaf][row] = True
            candidate_count += leaves[leaf].rows
            if probe_number >= visits and candidate_count > k:
                break
    return masks


def _scan_bucket(
    dimensions: int, k: int, shelf: pa.Table, packets: pa.Table
) -> Sequence:
    blocks_by_id = dict(zip(shelf["block"].to_pylist(), _opened(shelf, dimensions)))
    results = []
    for ids, embeddings, blocks, mask_bytes in zip(
        *packets.select(["query_ids", "queries", "blocks", "visits"]).columns
    ):
        query_ids, queries = ids.values.to_numpy(), UnitVectors.of(
            embeddings.values, dimensions
        )
        bitmask = np.frombuffer(mask_bytes.as_py(), np.uint8).reshape(len(blocks), -1)
        block_probes = zip(
            blocks.as_py(), map(np.flatnonzero, np.unpackbits(bitmask, axis=1))
        )
        block_results = [
            _search_block(query_ids[rows], queries.rows(rows), *blocks_by_id[block], k)
            for block, rows in block_probes
        ]
        results.append(_merge_top_k(block_results, k))
    return _merge_top_k(results, k) if results else ()


def _search_block(
    query_ids: np.ndarray,
    queries: UnitVectors,
    ids: np.ndarray,
    block: UnitVectors,
    k: int,
) -> Sequence:
    """Return each query's ``k`` nearest neighbours within a block.

    Candidates are selected with a matrix product. Its rounding error depends on a vector's position in the
    block, so candidates are rescored pairwise to give identical vectors identical scores.
    """
    tail_scores = queries.tail_products(block)
    approx_scores = np.where(
        query_ids[:, None] == ids, -np.inf, queries.heads @ block.heads.T + tail_scores
    )
    threshold = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids)), None
    ]
    rows, columns = np.nonzero(
        (approx_scores >= threshold - _ROUNDING_TOLERANCE) & np.isfinite(approx_scores)
    )
    chunks = (
        slice(start, start + _PAIRS_PER_STEP)
        for start in range(0, len(rows) + 1, _PAIRS_PER_STEP)
    )
    scores = np.concatenate(
        [
            (queries.heads[rows[chunk]] * block.heads[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    return _merge_top_k(
        [(query_ids[rows], ids[columns], scores + tail_scores[rows, columns])], k
    )


def _merge_top_k(results: list[Sequence], k: int) -> Sequence:
    query_ids, ids, scores = map(np.concatenate, zip(*results))
    order = np.lexsort((ids, -scores, query_ids))
    top_k_indices = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return query_ids[top_k_indices], ids[top_k_indices], scores[top_k_indices]


def _rank_top_k(scores: DataFrame, k: int, *extra_columns: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select(
        "query_id", rank.alias("rank"), "vec_id", "score", *extra_columns
    ).where(F.col("rank") <= k)
