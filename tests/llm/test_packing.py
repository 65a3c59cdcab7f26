from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadline.llm.packing import pack_best_fit, tokenize_and_chunk
from leadline.llm.tokens import encoder_for, resolve_vocabulary_file
from tests.llm.corpus import documents, sorted_rows, random_text, with_clashing_columns

WHITE_SPACE = [" ", " ", "  ", "\n", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}", "\x1c"]
FRAGMENTS = [*WHITE_SPACE, "'s", "the", "à", "日本", "🙂", "12", "?!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_vocabulary_file())


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder_for(resolve_vocabulary_file())
        .encode(pa.array(texts, pa.string()))
        .to_pylist()
        == expected
    )


def test_chunks_cover_all_tokens_and_only_first_is_partial(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (4, " a" * 64),
        (None, random_text(random.Random(1), 30_000)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        bounds = [0, *range(len(ids), 0, -64)[::-1]]
        expected += [
            (doc_id, n, a, b - a, np.array(ids[a:b], "<u4").tobytes())
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert sorted_rows(
        tokenize_and_chunk(documents(spark, rows), capacity=64).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 128),
        lambda rng: min(int(rng.lognormvariate(3, 0.8)) + 1, 128),
        lambda rng: 1,
    ],
    ids=["uniform", "mostly short", "all alike"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, many_tasks, draw):
    rng = random.Random(2)
    lengths = [draw(rng) for _ in range(3000)]
    packed = pack_best_fit(
        spark.createDataFrame(list(enumerate(lengths)), "piece int, length int"), 128
    ).collect()
    assert sorted((row.piece, row.length) for row in packed) == list(enumerate(lengths))
    assert validate_and_count_sequences(packed, 128) <= 1.01 * sequential_best_fit(
        lengths, 128
    )


def test_invalid_lengths_get_null_offsets_and_other_columns_are_preserved(spark):
    chunks = with_clashing_columns(
        spark.createDataFrame(
            [(n, "old") for n in (None, 0, 11, 10, 10)], "length int, offset string"
        )
    )
    packed = pack_best_fit(chunks, 10).select("length", "offset", "id").collect()
    assert sorted_rows(packed) == sorted_rows(
        (n, 0 if n == 10 else None, "extra") for n in (None, 0, 11, 10, 10)
    )


def test_empty_input(spark):
    assert pack_best_fit(tokenize_and_chunk(documents(spark, []))).collect() == []
