"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

The search is exact. Similar anchors are grouped into small spanning trees and rows are hashed into buckets. Each task
searches one bucket with a bounded number of trees, scoring only the rows that ``anchor_tree`` cannot prune. The search
runs twice: within each label for positives, then over all rows for negatives in the resulting score windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.anchor_tree import (
    AnchorTree,
    LabelledVectors,
    ScoreWindow,
    build_spanning_tree,
)
from leadline.llm.tasks import map_groups, map_partitions, split_batches, store
from leadline.operators.lookups import Lookup, inner_join_lookup
from leadline.operators.picking import first_per_key, top_n_per_key

# Approximate bytes a task holds at a time, applied separately to rows and to anchors.
BUCKET_BYTES = 8 << 20
ANCHORS_PER_TREE = 256

# Limits memory use, since a tree keeps two bounds per anchor for each row in a traversal.
_ROWS_PER_TRAVERSAL = 4096
_MAX_SCORE = 2**63 - 1
_WINDOWS_TYPE = "array<struct<name: bigint, floor: bigint, ceiling: bigint>>"
_TREE_SCHEMA = (
    "pool bigint, ids array<bigint>, labels array<bigint>, values array<bigint>, parents array<bigint>, "
    f"windows array<{_WINDOWS_TYPE}>"
)
_CANDIDATE_SCHEMA = (
    "anchor_id bigint, window bigint, ids array<bigint>, scores array<bigint>"
)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
    scale: int = 256,
    shelf_bytes: int = BUCKET_BYTES,
    tree_anchors: int = ANCHORS_PER_TREE,
) -> DataFrame:
    """Return the top ``negatives`` hard negatives for each of an anchor's top ``positives`` positives.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor`` is a predicate on its rows.
    Each component x is quantised to ``floor(scale * x)``. Scores are inner products, and ties go to the smaller id.
    Positives are other rows with the anchor's label. Negatives have a different label and score ``min_percent`` to
    ``max_percent`` of the positive's score, so a positive that scores below 0 has none. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label or vector is null, a component is null or non-finite, or its squared norm would
    overflow 64 bits. Shorter vectors, including empty ones, are treated as zero-padded. Rows are deduplicated by id,
    keeping the smallest label and vector. Other columns are ignored, and empty input gives empty output.
    """
    if (
        min(positives, negatives, tree_anchors) < 1
        or not 0 <= min_percent <= max_percent <= 100
    ):
        raise ValueError(
            "the counts must be at least 1, and the percentages in order and from 0 to 100"
        )
    rows = _quantise_vectors(vectors, is_anchor, scale)
    anchors = rows.where("is_anchor")
    search = partial(
        _find_top_k_per_window, rows, shelf_bytes=shelf_bytes, tree_anchors=tree_anchors
    )

    unbounded_window_sql = (
        f"array(struct(0L AS name, {-_MAX_SCORE}L AS floor, {_MAX_SCORE}L AS ceiling))"
    )
    top_positives = search(
        anchors.withColumn("windows", F.expr(unbounded_window_sql)),
        positives,
        same_label=True,
    )
    positive_pairs = store(
        top_positives.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        ),
        "positives",
    )

    decimal_score = "CAST(positive_score AS DECIMAL(19))"
    window = F.expr(
        f"""struct(positive_id AS name, bigint(ceil({decimal_score} * {min_percent} / 100)) AS floor,
                               bigint(floor({decimal_score} * {max_percent} / 100)) AS ceiling)"""
    )
    is_valid_window = window["floor"] <= window["ceiling"]
    by_anchor = positive_pairs.where(is_valid_window).groupBy(
        F.col("anchor_id").alias("vec_id")
    )
    windows = by_anchor.agg(F.collect_list(window).alias("windows"))
    top_negatives = search(anchors.join(windows, "vec_id"), negatives, same_label=False)
    return (
        top_negatives.withColumnRenamed("window", "positive_id")
        .join(positive_pairs, ["anchor_id", "positive_id"])
        .selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled_vectors = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        F.transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # Null, infinite and NaN components propagate to the sum and fail this check (Spark orders NaN above all numbers).
    no_overflow_sql = f"aggregate(scaled, 0D, (total, x) -> total + (abs(x) + 1) * (abs(x) + 1)) < {_MAX_SCORE}D"
    valid_vectors = scaled_vectors.where(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {no_overflow_sql}"
    )
    quantised = valid_vectors.selectExpr(
        "vec_id", "label", "transform(scaled, x -> floor(x)) AS values", "is_anchor"
    )
    return store(
        first_per_key(quantised, ["vec_id"], "label", "values", F.desc("is_anchor")),
        "quantised",
    )


def _find_top_k_per_window(
    rows: DataFrame,
    anchors: DataFrame,
    wanted: int,
    same_label: bool,
    shelf_bytes: int,
    tree_anchors: int,
) -> DataFrame:
    """Return the top rows per anchor and score window: ``anchor_id``, ``window``, ``vec_id``, ``score``, ``rank``.

    Anchors are compared with the rows in their pool: either their label or the whole dataset. The numbers of row
    buckets (``shelves``) and tree buckets (``lanes``) scale with pool size, so a dominant label does not cause skew.
    """
    # Catalyst would constant-fold a literal pool, eliminating the join key for the layout.
    pool = F.expr("label" if same_label else "label % 1")
    rows = rows.select(pool.alias("pool"), "vec_id", "label", "values")
    trees = _build_anchor_trees(anchors.withColumn("pool", pool), tree_anchors)

    def count_buckets(df: DataFrame, element_count_sql: str, alias: str) -> DataFrame:
        return df.groupBy("pool").agg(
            F.expr(f"ceil(8 * sum({element_count_sql}) / {shelf_bytes}) AS {alias}")
        )

    layout = count_buckets(rows, "size(values) + 2", "shelves").join(
        count_buckets(
            trees, f"size(values) + {2 * wanted} * size(flatten(windows))", "lanes"
        ),
        "pool",
    )
    layout = Lookup(["pool"], store(layout, "layout"))
    tiled_rows = (
        inner_join_lookup(rows, layout, spread_by=["vec_id"])
        .selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
        .selectExpr(
            "array(pool, pmod(xxhash64(vec_id), shelves), lane) AS tile", *rows.columns
        )
    )
    tiled_trees = (
        inner_join_lookup(trees, layout, spread_by=["ids"])
        .selectExpr("*", "explode(sequence(0, shelves - 1)) AS shelf")
        .selectExpr(
            "array(pool, shelf, pmod(xxhash64(ids), lanes)) AS tile", *trees.columns
        )
    )
    candidates = map_groups(
        [tiled_rows, tiled_trees],
        "tile",
        partial(_search_trees, wanted, same_label),
        _CANDIDATE_SCHEMA,
    )
    scores = candidates.selectExpr(
        "anchor_id", "window", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
    )
    return top_n_per_key(
        scores, ["anchor_id", "window"], [F.desc("score"), "vec_id"], wanted, "rank"
    )


def _build_anchor_trees(anchors: DataFrame, tree_anchors: int) -> DataFrame:
    """Build spanning trees over anchors sorted by label and leading component signs, a proxy for similarity."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches):
            for chunk, vectors in _iter_vector_batches(batch, tree_anchors):
                order, parents = build_spanning_tree(vectors.values)
                ids, labels, values = vectors.rows(order)
                windows = chunk["windows"].take(order).to_pylist()
                yield [chunk["pool"][0].as_py()], [ids], [labels], [values.ravel()], [
                    parents
                ], [windows]

    sort_keys = ("pool", F.size("values"), "label", "signs", "vec_id")
    with_signs = anchors.withColumn(
        "signs", F.expr("transform(slice(values, 1, 32), x -> x < 0)")
    )
    sorted_anchors = with_signs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return store(
        map_partitions(
            sorted_anchors.select("pool", "vec_id", "label", "values", "windows"),
            build_trees,
            _TREE_SCHEMA,
        ),
        "trees",
    )


def _iter_vector_batches(
    rows: pa.RecordBatch, max_rows: int
) -> Iterator[tuple[pa.RecordBatch, LabelledVectors]]:
    """Yield chunks of consecutive rows with the same pool and dimension, to avoid padding to an oversized vector."""
    pools = rows["pool"].to_numpy()
    lengths = rows["values"].value_lengths().to_numpy()
    boundaries = np.flatnonzero(
        np.r_[True, (pools[1:] != pools[:-1]) | (lengths[1:] != lengths[:-1]), True]
    )
    for group_start, group_end in pairwise(boundaries.tolist()):
        for start in range(group_start, group_end, max_rows):
            chunk = rows[start : min(start + max_rows, group_end)]
            values = (
                chunk["values"].flatten().to_numpy().reshape(len(chunk), lengths[start])
            )
            yield chunk, LabelledVectors(
                chunk["vec_id"].to_numpy(), chunk["label"].to_numpy(), values
            )


def _search_trees(
    wanted: int, same_label: bool, shelf: pa.Table, trees: pa.Table
) -> Sequence:
    if not len(shelf):
        return ()
    (rows,) = shelf.combine_chunks().to_batches()
    rows = rows.take(rows["values"].value_lengths().to_numpy().argsort(kind="stable"))
    blocks = [
        (block, np.linalg.norm(block.values, axis=1))
        for _, block in _iter_vector_batches(rows, _ROWS_PER_TRAVERSAL)
    ]
    candidates = []
    for *arrays, arrow_bounds in zip(
        *trees.select(["ids", "labels", "values", "parents", "windows"]).columns
    ):
        ids, labels, values, parents = (array.values.to_numpy() for array in arrays)
        tree_bounds = arrow_bounds.as_py()
        windows = [
            [
                ScoreWindow(bounds["floor"], bounds["ceiling"], wanted)
                for bounds in anchor_bounds
            ]
            for anchor_bounds in tree_bounds
        ]
        tree = AnchorTree(
            LabelledVectors(
                ids, labels, values.reshape(len(ids), len(values) // len(ids))
            ),
            parents,
            windows,
        )
        for block, norms in blocks:
            tree.offer(block, norms, same_label)
        for anchor_id, anchor_bounds, anchor_windows in zip(
            ids.tolist(), tree_bounds, windows
        ):
            candidates += [
                (anchor_id, bounds["name"], window.ids, window.scores)
                for bounds, window in zip(anchor_bounds, anchor_windows)
            ]
    return list(zip(*candidates))
