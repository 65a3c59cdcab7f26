from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadline.llm.anchor_tree import (
    AnchorTree,
    LabelledVectors,
    ScoreWindow,
    build_spanning_tree,
)
from leadline.llm.hard_negatives import mine_hard_negatives
from leadline.llm.queries import mined_negatives, read_corpus_table
from tests.llm.corpus import sorted_rows, with_clashing_columns


def reference_hard_negatives(
    rows, stride, positives=5, negatives=10, min_percent=30, max_percent=90
):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = (label, [math.floor(256 * x) for x in vector])
            if sum(x * x for x in row[1]) < 2**63:
                valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor_id, (anchor_label, anchor_vector) in valid_rows.items():
        if anchor_id % stride:
            continue
        scored = [
            (sum(map(math.prod, zip(anchor_vector, values))), n, label)
            for n, (label, values) in valid_rows.items()
            if n != anchor_id
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for pos_score, pos_id, _ in [
            entry for entry in scored if entry[2] == anchor_label
        ][:positives]:
            candidates = [
                e
                for e in scored
                if e[2] != anchor_label
                and min_percent * pos_score <= 100 * e[0] <= max_percent * pos_score
            ]
            yield from (
                (anchor_id, pos_id, rank, n, pos_score, score)
                for rank, (score, n, _) in enumerate(candidates[:negatives], 1)
            )


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "vec_id bigint, embedding array<double>, label int"
        ).coalesce(3)
    )


def make_edge_case_rows():
    """Build synthetic data with one label on half the rows, many duplicate vectors and every kind of invalid row."""
    rng = random.Random(3)
    rows = [
        (n, [rng.randint(-2, 2) / 3 for _ in range(4)], max(0, rng.randint(-3, 4)))
        for n in range(-20, 400)
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [1e300], [2e7]]
    edge_case_vectors = [
        [],
        [0.0] * 4,
        [0.5],
        [0.01] * 20_000,
        [9e6, 1.0],
        [9e6, 0.99],
        [-1e-9] * 4,
    ]
    rows += [
        (1000 + 5 * n, vector, 1)
        for n, vector in enumerate(invalid_vectors + edge_case_vectors)
    ]
    rows += [
        (2001, [7e6, 1.0], 2),
        (2002, [7e6, 1.01], 2),
        (None, [1.0], 1),
        (2005, [1.0], None),
        (2010, [1.0], 77),
    ]
    return [*rows, (2015, [1.0], 78), (2020, [-1.0], 78), *rows[:30], (5, [9.0], 9)]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("rules", "work"),
    [
        ({}, {}),
        (
            {"positives": 2, "negatives": 3, "min_percent": 85, "max_percent": 100},
            {"shelf_bytes": 20_000, "tree_anchors": 7},
        ),
    ],
)
def test_mining_matches_brute_force(spark, rules, work):
    actual = mine_hard_negatives(
        table(spark, make_edge_case_rows()), F.col("vec_id") % 5 == 0, **rules, **work
    )
    assert sorted_rows(actual.collect()) == sorted_rows(
        reference_hard_negatives(make_edge_case_rows(), 5, **rules)
    )


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(table(spark, []), F.lit(True)).isEmpty()


def test_builds_minimum_spanning_tree_in_topological_order():
    points = np.array([[0], [100], [3], [101], [1], [3]])
    order, parents = build_spanning_tree(points)
    assert sorted(order) == list(range(6)) and all(parents[1:] < np.arange(1, 6))
    assert np.abs(points[order] - points[order][parents]).sum() == 101


def test_nearby_anchors_prune_candidates_without_losing_recall():
    rng = np.random.default_rng(4)
    anchors = rng.integers(-200, 200, (2, 16)).repeat(50, axis=0) + rng.integers(
        -2, 3, (100, 16)
    )
    candidates = LabelledVectors(
        np.arange(100, 8100), np.ones(8000, int), rng.integers(-200, 200, (8000, 16))
    )
    order, parents = build_spanning_tree(anchors)
    tree = AnchorTree(
        LabelledVectors(order, np.zeros(100, int), anchors[order]),
        parents,
        [[ScoreWindow(0, 90_000, 10)] for _ in order],
    )
    blocks = [
        candidates.rows(slice(start, start + 1000)) for start in range(0, 8000, 1000)
    ]
    n_rescored = sum(
        tree.offer(block, np.linalg.norm(block.values, axis=1), same_label=False)
        for block in blocks
    )
    assert n_rescored < 0.2 * 100 * 8000
    for scores, (window,) in zip(anchors[order] @ candidates.values.T, tree.windows):
        assert (
            window.scores.tolist()
            == sorted(scores[scores <= 90_000], reverse=True)[:10]
        )


def test_query_uses_every_hundredth_id_as_anchor(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert sorted_rows(mined_negatives(spark, small_dir).collect()) == sorted_rows(
        reference_hard_negatives(rows, 100)
    )
