from __future__ import annotations

import numpy as np
import pytest

from leadline.llm.kmeans_tree import KMeansTree
from leadline.llm.neighbours import (
    build_index,
    calibrate_probe_count,
    find_nearest_neighbours,
    search,
)
from leadline.llm.queries import embedding_neighbours, read_corpus_table
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_best_bin_first_starts_at_query_leaf_and_visits_all_leaves():
    sample = l2_normalize(np.random.default_rng(1).normal(size=(500, 8)))
    tree = KMeansTree.fit(sample, branching=4, leaf_size=10, seed=0)
    visited = list(tree.best_bins_first(sample[0]))
    assert visited[0] == tree.leaves_of(sample)[0]
    assert (
        sorted(visited)
        == [node for node, children in enumerate(tree.children) if not children]
        and len(visited) >= 50
    )


def test_recall_against_brute_force_with_exact_scores(spark, many_tasks):
    data = np.random.default_rng(2).normal(size=(4000, 24))
    vectors = embeddings(spark, enumerate(data.tolist()))
    neighbours = find_nearest_neighbours(
        vectors,
        vectors.where("vec_id % 20 = 0"),
        leaf_rows=64,
        sample_rows=2000,
        calibration_queries=80,
    )
    cosines = l2_normalize(data) @ l2_normalize(data).T
    np.fill_diagonal(cosines, -2)
    rows = neighbours.collect()
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 20)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert len(rows) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(expected)
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(3)
    data = (
        np.repeat(rng.normal(size=(40, 16)), 50, axis=0)
        + rng.normal(size=(2000, 16)) / 20
    )
    vectors = embeddings(spark, enumerate(data.tolist())).select("vec_id", "embedding")
    index = build_index(vectors, 16, leaf_rows=64, sample_rows=2000)
    assert calibrate_probe_count(index, vectors, 5, 0.95, 100) <= len(index.leaves) / 10


def test_tree_grows_beyond_sample_within_byte_limit(spark):
    data = np.random.default_rng(6).normal(size=(12_000, 5))
    vectors = embeddings(spark, enumerate(data.tolist())).select("vec_id", "embedding")
    index = build_index(vectors, 5, leaf_rows=40, sample_rows=200)
    assert max(leaf.rows for leaf in index.leaves.values()) <= 2 * 40

    queries = vectors.where("vec_id < 100")
    probe_count = calibrate_probe_count(index, queries, 5, 0.95, 50)
    nearest = np.argsort(-l2_normalize(data[:100]) @ l2_normalize(data).T)[:, 1:6]
    neighbours = search(index, queries, 5, probe_count).collect()
    assert (
        sum(row.vec_id in nearest[row.query_id] for row in neighbours) >= 0.9 * 500
        and probe_count < len(index.leaves) / 10
    )
    assert (
        13
        < len(build_index(vectors, 5, 40, 200, tree_bytes=12_000).tree.value.children)
        <= 50
    )


def test_oversized_vectors_are_scored_in_full_without_collecting_to_driver(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    collected = []
    to_arrow = type(spark.range(0)).toArrow
    long_vector = rng.normal(size=20_000)
    data = [
        long_vector.tolist(),
        long_vector[:15_000].tolist(),
        *rng.normal(size=(1000, 8)).tolist(),
    ]
    monkeypatch.setattr(
        type(spark.range(0)),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    vectors = embeddings(spark, enumerate(data))
    neighbours = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0"), sample_bytes=32_000
    )
    cosine = np.linalg.norm(long_vector[:15_000]) / np.linalg.norm(long_vector)
    assert tuple(neighbours.sort("query_id", "rank").first()) == (
        0,
        1,
        1,
        pytest.approx(cosine, abs=1e-12),
    )
    assert max(8 * sum(map(len, table["embedding"])) for table in collected) <= 32_000


def test_embedding_neighbours_queries_every_fiftieth_id(spark, small_dir):
    ids = [
        row.vec_id
        for row in read_corpus_table(spark, small_dir, "embeddings").collect()
    ]
    neighbours = (
        embedding_neighbours(spark, small_dir).select("query_id", "rank").collect()
    )
    assert sorted(neighbours) == sorted(
        (n, rank) for n in ids if n % 50 == 0 for rank in range(1, 6)
    )


def test_search_results_are_independent_of_partition_size(spark, many_tasks):
    data = [[0.5] * 6] * 300 + np.random.default_rng(5).normal(size=(600, 6)).tolist()
    vectors = embeddings(spark, enumerate(data)).select("vec_id", "embedding")
    index = build_index(vectors, 6, leaf_rows=20, sample_rows=900)
    single_partition, multi_partition = (
        sorted(search(index, vectors, 5, 4, size).collect()) for size in (1 << 20, 2400)
    )
    assert multi_partition == single_partition and len(single_partition) == 5 * 900


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    data = [[0.1, 0.7, -0.3]] * 600 + np.random.default_rng(4).normal(
        size=(600, 3)
    ).tolist()
    vectors = embeddings(spark, enumerate(data))
    neighbours = find_nearest_neighbours(
        vectors, vectors.where("vec_id = 2"), leaf_rows=32
    ).sort("rank")
    assert [row.vec_id for row in neighbours.collect()] == [0, 1, 3, 4, 5]


def test_invalid_rows_are_excluded(spark):
    valid_rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1e300, 1e300]), (2, [-2.0])]
    invalid_rows = [
        (3, None),
        (4, []),
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("inf"), 1.0]),
    ]
    vectors = embeddings(spark, [*valid_rows, *invalid_rows, (None, [1.0, 0.0])])
    neighbours = (
        find_nearest_neighbours(vectors, vectors.where("vec_id NOT IN (1, 2)"))
        .sort("rank")
        .collect()
    )
    assert [tuple(row) for row in neighbours] == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).collect()
        == []
    )
