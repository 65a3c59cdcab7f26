from __future__ import annotations

import random
from collections import Counter

import pytest

from leadline.llm.repeats import remove_repeated_substrings
from leadline.llm.spans import split_around_spans
from leadline.llm.suffix_array import rank_suffixes
from tests.llm.corpus import documents, apply_random_edits, sorted_rows, random_text


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[pos : pos + length]
        for _, data in texts
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        span_count = (b"\0" + removal_mask).count(b"\0\1")
        yield doc_id, len(data), span_count, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    report_length = length * 5 // 8 + 4
    result = remove_repeated_substrings(
        documents(spark, rows), length, report_length, **options
    ).collect()
    reported = [
        (
            row.doc_id,
            len(row.repeated),
            sum(map(len, split_around_spans(bytes(row.n_bytes), row.repeated))),
        )
        for row in result
    ]
    assert sorted_rows(reported) == sorted_rows(
        (doc_id, span_count, len(retained))
        for doc_id, _, span_count, retained in brute_force(rows, report_length)
    )
    actual = [
        (row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept)) for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, length))


def test_suffix_ranks_match_lexicographic_order(spark, many_tasks):
    rng = random.Random(1)
    sequences = [
        "".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(12)
    ] + ["a" * 40, "a" * 40, "abc" * 15]
    symbols = [
        (sequence_id, pos, symbol)
        for sequence_id, text in enumerate(sequences)
        for pos, symbol in enumerate(text)
    ]
    depths = spark.createDataFrame(
        list(enumerate(map(len, sequences))), "sequence bigint, depth int"
    )
    ranks = rank_suffixes(
        spark.createDataFrame(symbols, "sequence bigint, position int, symbol string"),
        depths,
    )
    ranked = [
        (row.rank, sequences[row.sequence][row.position :]) for row in ranks.collect()
    ]
    assert [suffix for _, suffix in sorted(ranked)] == sorted(
        text[pos:] for text in sequences for pos in range(len(text))
    )
    assert len(set(ranked)) == len({rank for rank, _ in ranked})


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    base = random_text(rng, 900)
    passage = random_text(rng, 120)
    at_threshold, below_threshold = (
        random_text(rng, 200, "abcdefgh")[:size] for size in (400, 399)
    )
    texts = [
        base,
        base,
        apply_random_edits(rng, base, 9),
        None,
        "",
        "short",
        "short",
        passage + " and again " + passage,
    ]
    texts += [
        random_text(rng, rng.randint(0, 90))
        + passage[rng.randint(0, 150) :]
        + random_text(rng, 50)
        for _ in range(25)
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "x" * 400,
        "y" * 401,
    ]
    texts += ["ab" * 100_000, "\0" * 500, random_text(rng, 40_000)]
    texts += [
        f"{random_text(rng, word_count)}|{passage[:size]}"
        for word_count in (0, 70)
        for size in (230, 260, 300)
    ] + ["z" * 300]
    duplicate = random_text(rng, 100)
    id_edge_cases = [
        (None, random_text(rng, 100)),
        (None, base[:700]),
        (3, random_text(rng, 100)),
        (99, duplicate),
        (99, duplicate),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *id_edge_cases], 400)


@pytest.mark.parametrize(("length", "suffixes_per_block"), [(16, 5), (41, 64)])
def test_dense_repeats_across_blocks_and_tasks(
    spark, many_tasks, length, suffixes_per_block
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab\0", k=rng.randint(1, length // 3))) for _ in range(6)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), length, suffixes_per_block=suffixes_per_block
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing repeats here")]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows, 400)
