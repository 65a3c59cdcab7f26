from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from leadline.definitions import get_definition_sql
from leadline.llm import term_counts
from leadline.llm.divergence import (
    FIXED_POINT_SCALE,
    _smoothed_share_sql,
    compute_source_divergence,
)
from leadline.llm.queries import source_divergence_audit
from leadline.llm.tasks import store
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    sorted_rows,
    physical_plan,
    random_text,
    with_clashing_columns,
)


def reference_divergence(rows, min_documents=3, smoothing=1, top_terms=200):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counts, vocab):
        total = sum(counts[term] + smoothing for term in vocab)
        return {
            term: 1 + FIXED_POINT_SCALE * (counts[term] + smoothing) // total
            for term in vocab
        }

    for lang, sources in term_freqs.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        overall = compute_shares(sum(sources.values(), Counter()), vocab)
        by_source = {
            source: compute_shares(counts, vocab) for source, counts in sources.items()
        }
        for source, p in by_source.items():
            pairs = {
                s: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for s, q in by_source.items()
                if s != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in overall.items()
                if sources[source][t] and p[t] > q
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                )


def corpus(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, source string, text string").coalesce(
            3
        )
    )


def make_edge_case_rows():
    """Build synthetic rows with source skew, empty sources, an empty vocabulary, ties, duplicates and long texts."""
    rng = random.Random(2)
    sources = ["hot"] * 4 + ["", None, "a", "b", "ｚ", "😀"]
    rows = [
        (
            rng.choice(["en", None, ""]),
            rng.choice(sources),
            random_text(rng, 30, "abAÉé"),
        )
        for _ in range(200)
    ]
    rows += [
        ("en", "silent", None),
        ("en", "digits", "12 _ 3"),
        ("rare", "a", "once"),
        ("rare", "b", ""),
        ("x", "a", "a"),
    ]
    rows += [("en", "tied", "ｚ 😀 zz z[z`z{z@Z " + "long" * 50_000)] * 3
    return [*rows, ("en", "a", random_text(rng, 60_000, "abc"))]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("rules", "work"),
    [
        ({}, {}),
        (
            {"min_documents": 2, "smoothing": 3, "top_terms": 3},
            {"digest_bits": 9, "panel_sources": 3, "tile_shares": 4000},
        ),
    ],
)
def test_divergence_matches_brute_force_including_hash_collisions_and_many_tiles(
    spark, rules, work
):
    actual = compute_source_divergence(
        corpus(spark, make_edge_case_rows()), **rules, **work
    )
    assert sorted_rows(actual.collect()) == sorted_rows(
        reference_divergence(make_edge_case_rows(), **rules)
    )


def test_empty_input_returns_no_rows(spark):
    actual = compute_source_divergence(corpus(spark, []))
    assert actual.isEmpty() and actual.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]


def test_shares_are_exact_when_products_exceed_64_bits(spark):
    cases = [
        (count, 3 * count + 7)
        for count in (
            0,
            2**63 // FIXED_POINT_SCALE - 2,
            2**63 // FIXED_POINT_SCALE,
            10**17,
        )
    ]
    shares = spark.createDataFrame(cases, "count bigint, mass bigint").selectExpr(
        _smoothed_share_sql("count", "mass", 1)
    )
    assert [row[0] for row in shares.collect()] == [
        1 + FIXED_POINT_SCALE * (count + 1) // total for count, total in cases
    ]


def test_term_counts_shuffle_on_digest_instead_of_term(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr(
        term_counts,
        "store",
        lambda df, name: plans.update({name: physical_plan(df)}) or store(df, name),
    )
    term_counts.count_terms(
        spark.range(9).selectExpr("0L AS lang_key", "id AS group_key", "'a b' AS text"),
        3,
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\D+)#\w+, (\D+)#\w+, (\D+)#", plans["term-counts"]
    ) == [("lang_key", "digest", "group_key")]
    assert not re.findall(r"Aggregate.*term#", plans["term-counts"])


def test_query_matches_sql_definition(spark, small_dir):
    assert_same_rows(
        source_divergence_audit(spark, small_dir),
        run_sql(get_definition_sql("source_divergence_audit"), small_dir),
    )
