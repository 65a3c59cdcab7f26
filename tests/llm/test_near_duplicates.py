from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from leadline.llm import near_duplicates
from leadline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from leadline.llm.tasks import store
from leadline.llm.token_groups import DisjointSet, TokenGroup, TokenGroupMatrix
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_templated_texts,
    sorted_rows,
    random_text,
)


def brute_force(rows, shingle_size=5, threshold_pct=80):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def assert_matches_brute_force(
    spark, rows, shingle_size=5, threshold_pct=80, **options
):
    clusters = cluster_near_duplicates(
        documents(spark, rows), shingle_size, threshold_pct, **options
    )
    actual = clusters.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted_rows(actual) == sorted_rows(
        brute_force(rows, shingle_size, threshold_pct)
    )


def test_clustering_handles_duplicates_chains_thresholds_and_edge_cases(spark):
    rng = random.Random(1)
    chain = [random_text(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    words = random_text(rng, 104).split()
    long_text = random_text(rng, 150_000)
    texts = [
        *chain,
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Two words",
        "two\nWORDS",
        "É",
        "é",
        "a b",
        "a b",
        "la " * 900,
        "la " * 5,
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (None, chain[0]),
            (None, "alone"),
            (0, chain[0]),
            (0, random_text(rng, 20)),
        ],
    )


def test_clustering_handles_large_clusters_and_shared_passages(spark, many_tasks):
    rng = random.Random(2)
    base = random_text(rng, 120)
    passage = random_text(rng, 100)
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)] + [
        base
    ] * 40
    texts += [f"{random_text(rng, rng.randint(5, 30))} {passage}" for _ in range(80)]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark,
        list(enumerate(texts)),
        texts_per_group=4,
        chunk_bytes=5000,
        shelf_bytes=4000,
    )


@pytest.mark.parametrize(("percent", "texts_per_group"), [(60, 1), (70, 3)])
def test_dense_random_sets_match_brute_force(spark, percent, texts_per_group):
    rng = random.Random(percent)
    vocabulary = random_text(rng, 22).split()
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 12)))) for n in range(250)
    ]
    assert_matches_brute_force(
        spark, rows, 1, percent, texts_per_group=texts_per_group, shelf_bytes=500
    )


def test_templated_texts_match_brute_force_and_shuffle_each_group_at_most_once_per_pass(
    spark, monkeypatch
):
    stored = []
    monkeypatch.setattr(
        near_duplicates,
        "store",
        lambda df, name: stored.append((name, store(df, name))) or stored[-1][1],
    )
    assert_matches_brute_force(
        spark,
        list(
            enumerate(make_templated_texts(random.Random(4), 500, slots=12, choices=3))
        ),
        texts_per_group=8,
    )
    (n_groups,), visit_counts = (
        [df.count() for name, df in stored if name == target]
        for target in ("groups", "visits")
    )
    assert (
        n_groups > 60 and len(visit_counts) == 2 and 0 < max(visit_counts) <= n_groups
    )


def test_group_is_candidate_only_if_query_sufficiently_overlaps_its_token_union():
    def make_group(first_label, *sets):
        return TokenGroup.of(
            range(first_label, first_label + len(sets)),
            list(map(len, sets)),
            list(map(np.array, sets)),
        )

    queries = make_group(0, range(10), range(10, 20))
    components = DisjointSet()
    dissimilar = make_group(10, range(18, 28))
    split_overlap = make_group(20, range(5, 15))
    similar = make_group(30, range(1, 11), range(50, 60))
    candidates = list(
        TokenGroupMatrix({1: dissimilar, 2: split_overlap, 3: similar}).candidates(
            9, queries, 80
        )
    )
    assert [
        (candidate.labels[0], queries.connect(candidate, 80, components))
        for candidate in candidates
    ] == [(20, False), (30, True)]
    assert components.links() == [(30, 0)]


def test_keeps_one_document_per_cluster(spark):
    rng = random.Random(3)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    docs = documents(
        spark,
        [
            (7, text),
            (4, apply_random_edits(rng, text, 1)),
            (9, other_text),
            (9, other_text),
            (1, None),
            (2, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2, 4, 9]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
