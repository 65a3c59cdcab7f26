from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm.decontamination import decontaminate, find_overlap, words_of
from leadline.llm.suffix_automaton import SuffixAutomaton
from leadline.llm.window_filter import WindowBloomFilter
from tests.llm.corpus import documents, sorted_rows, random_text, with_clashing_columns

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def occurrences(words, items, window_size):
    for item_id, item in items:
        length = min(window_size, len(item))
        windows = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
            if item
        }
        for start in range(len(words) - length + 1):
            if tuple(words[start : start + length]) in windows:
                yield item_id, start, start + length


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 6))
def test_automaton_finds_all_matching_windows(items, words, window_size):
    expected = list(occurrences(words, enumerate(items), window_size))
    spans, ids = SuffixAutomaton(enumerate(items), window_size).find(words)
    assert (set(spans), ids) == (
        {(start, end) for _, start, end in expected},
        {item_id for item_id, _, _ in expected},
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 6))
def test_bloom_filter_is_exact_when_sparse_and_has_no_false_negatives_when_saturated(
    items, words, window_size
):
    sparse = WindowBloomFilter(10_000, window_size)
    saturated = WindowBloomFilter(8, window_size)
    for item in items:
        sparse.add(item)
        saturated.add(item)
    has_match = any(occurrences(words, enumerate(items), window_size))
    assert (
        bool(len(sparse.suspected(words))) == has_match
        and len(saturated.suspected(words)) >= has_match
    )


def test_sharded_benchmark_materializes_only_candidate_documents(spark):
    rng = random.Random(3)
    items = [(item_id, random_text(rng, 40)) for item_id in range(30)]
    texts = [items[7][1], *(random_text(rng, 100) for _ in range(200))]
    docs = documents(spark, enumerate(texts))
    result = find_overlap(docs, benchmark(spark, items), automaton_bytes=5000)
    assert [
        row.doc_id for row in spark.read.parquet(*result.inputFiles()).collect()
    ] == [0]
    actual = sorted(
        result.select("doc_id", "overlap.n_words", "overlap.items").collect()
    )
    assert actual == [
        (n, len(words_of(text)), [] if n else ["7"]) for n, text in enumerate(texts)
    ]


def test_more_shards_add_no_collect_calls_and_items_are_not_collected_to_driver(
    spark, many_tasks, monkeypatch
):
    rng = random.Random(4)
    collect = type(spark.range(0)).collect
    collect_calls = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "collect",
        lambda df: collect_calls.append(df.columns) or collect(df),
    )
    items = [
        (0, random_text(rng, 2500)),
        *((item_id, random_text(rng, 40)) for item_id in range(1, 200)),
    ]
    docs = documents(
        spark,
        [
            (1, f"{items[0][1]} and {items[150][1]}"),
            *((n, items[9][1]) for n in range(2, 99)),
        ],
    )
    calls_per_run = []
    for automaton_bytes in (60_000, 1200):
        result = find_overlap(
            docs, benchmark(spark, items), automaton_bytes=automaton_bytes
        )
        calls_per_run.append(collect_calls[:])
        assert sorted(
            result.groupBy("overlap.n_hit", "overlap.items").count().collect()
        ) == [
            (40, ["9"], 97),
            (2540, ["0", "150"], 1),
        ]
        collect_calls.clear()
    assert calls_per_run[0] == calls_per_run[1] and not any(
        "item_id" in columns for columns in calls_per_run[0]
    )


def test_overlap_is_exact_with_single_or_multiple_automata(spark):
    rng = random.Random(1)
    first, second, null_id_text = (random_text(rng, 30) for _ in range(3))
    items = [
        (2, first),
        (10, first[:150]),
        (10, second),
        (10, second),
        (3, "Two_words"),
        (4, "?!"),
        (5, None),
        (None, null_id_text),
    ]
    texts = [
        None,
        "",
        "two; WORDS!",
        " ".join(first.split()[:9]),
        first.replace(" ", ",\n"),
        second.upper(),
        null_id_text,
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (None, f"{random_text(rng, 100_000)} {second} {first}"),
    ]
    expected = []
    for doc_id, text in rows:
        overlaps = list(
            occurrences(
                reference_tokenize(text),
                [(item_id, reference_tokenize(item)) for item_id, item in items],
                10,
            )
        )
        hit_positions = {
            position for _, start, end in overlaps for position in range(start, end)
        }
        expected.append(
            (
                doc_id,
                len(reference_tokenize(text)),
                len(hit_positions),
                sorted({str(item_id) for item_id, _, _ in overlaps if item_id}),
            )
        )
    for automaton_bytes in (10_000, 400):
        result = find_overlap(
            documents(spark, rows),
            benchmark(spark, items),
            automaton_bytes=automaton_bytes,
        )
        overlaps = result.select(
            "doc_id", "overlap.n_words", "overlap.n_hit", "overlap.items"
        ).collect()
        assert sorted_rows(overlaps) == sorted_rows(expected)


def test_redacts_contaminated_spans_and_drops_benchmark_duplicates(spark):
    rng = random.Random(2)
    item, prefix, suffix = (random_text(rng, 20) for _ in range(3))
    docs = documents(
        spark,
        [
            (1, f"{prefix}: {item}. {suffix}"),
            (2, f"Task: {item}"),
            (3, prefix),
            (4, None),
            (5, ""),
        ],
    )
    cleaned = decontaminate(docs, benchmark(spark, [(1, item)]))
    assert cleaned.columns == docs.columns
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        1: f"{prefix}: […]. {suffix}",
        3: prefix,
        4: None,
        5: "",
    }


def test_empty_tables(spark):
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "item")])).collect()
        == []
    )
    assert (
        decontaminate(documents(spark, [(1, "text")]), benchmark(spark, []))
        .first()
        .text
        == "text"
    )
