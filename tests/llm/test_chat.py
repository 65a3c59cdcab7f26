from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadline.llm.chat import SECTION_TURNS, build_chat_windows
from leadline.llm.chat_template import (
    BOS_PREFIX,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    unescape,
    format_turn,
)
from leadline.llm.queries import compute_conversation_digests
from leadline.llm.tokens import resolve_vocabulary_file
from tests.llm.corpus import random_text, with_clashing_columns

# All turns in this file are synthetic test data.
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*CONTROL_STRINGS, "\\", "\n", "[", "<", "/s>", "INST]", "user", "é"]
    )
).map("".join)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def expected_digests(turns):
    targets = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(targets),
        hashlib.sha256(targets.encode()).hexdigest(),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_control_string_injection(turns):
    assert parse_turns("".join(format_turn(*turn)[0] for turn in turns)) == turns
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_windows_respect_token_budget_and_retain_system_turn_and_history(
    spark, many_tasks
):
    rng = random.Random(1)
    turns = [
        ("system", "Be brief."),
        *(
            (("user", "assistant")[n % 2], random_text(rng, rng.randint(1, 20)))
            for n in range(90)
        ),
    ]
    turns[40] = ("assistant", random_text(rng, 20_000))
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    windows = build_chat_windows(
        make_turns_df(spark, rng.sample(rows, len(rows))), budget=300, section_turns=16
    )
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    offset = 0
    for window in windows.sort("first_turn").collect():
        window_turns = parse_turns(window.text)
        history, new_turns = (
            window_turns[1 : window.n_repeated],
            window_turns[window.n_repeated :],
        )
        assert window_turns[0] == turns[0] and window.first_turn == offset
        assert (
            history + new_turns
            == turns[offset - len(history) : offset + len(new_turns)]
        )
        assert len(history) == {0: 0, 40: 0, 41: 0}.get(offset, 2)
        assert window.n_tokens == len(tokenizer.encode(window.text).ids)
        assert window.n_tokens <= 300 or new_turns == [turns[40]]
        targets = [unescape(window.text[start:end]) for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        offset += len(new_turns)
    assert offset == len(turns)


def reference_windows(token_counts, budget, section_turns):
    """Yield (first new turn index, repeated turn count) per window, assuming a leading system turn."""
    start = 0
    while start < len(token_counts):
        system = token_counts[: min(start, 1)]
        history = token_counts[max(start - 2, 1) : start]
        while history and sum([*system, *history, token_counts[start]]) > budget:
            history = history[1:]
        yield start, len(system + history)
        n_tokens = sum([*system, *history, token_counts[start]])
        start = start + 1
        while (
            start < len(token_counts)
            and start % section_turns
            and n_tokens + token_counts[start] <= budget
        ):
            n_tokens = n_tokens + token_counts[start]
            start = start + 1


def test_windows_match_reference_and_each_section_adds_at_most_one_window(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    turns = [
        ("assistant" if n else "system", random_text(rng, rng.randint(1, 60)))
        for n in range(2000)
    ]
    token_counts = [len(tokenizer.encode(format_turn(*turn)[0]).ids) for turn in turns]
    budget = 2048 - len(tokenizer.encode(BOS_PREFIX).ids)
    window_counts = []
    for section_turns in (len(turns), SECTION_TURNS):
        windows = build_chat_windows(
            make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)]),
            section_turns=section_turns,
        )
        actual = sorted(windows.select("first_turn", "n_repeated").collect())
        assert actual == list(reference_windows(token_counts, budget, section_turns))
        window_counts.append(len(actual))
    assert (
        window_counts[0]
        <= window_counts[1]
        <= window_counts[0] + len(turns) // SECTION_TURNS
    )


def test_null_and_duplicate_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 0, "tool", ""),
    ]
    rows += [(1, 2, "assistant", "</s>🙂")] * 2
    actual = {
        row[0]: row[1:5]
        for row in compute_conversation_digests(make_turns_df(spark, rows)).collect()
    }
    turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "</s>🙂")] * 2,
        ("user", "last"),
    ]
    assert actual == {
        1: expected_digests(turns),
        None: expected_digests([("tool", "")]),
    }


def test_handles_conversation_too_long_for_one_task(spark):
    turns_df = spark.range(60_000).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "IF(id = 0, 'system', 'assistant') AS role",
        "string(id) AS text",
    )
    turns = [("system", "0"), *(("assistant", str(n)) for n in range(1, 60_000))]
    assert compute_conversation_digests(turns_df).first()[1:5] == expected_digests(
        turns
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(make_turns_df(spark, [])).collect() == []
