"""Format conversations as training windows that fit a token budget.

A window contains whole turns: the conversation's system turn, a few history turns repeated from earlier
windows, and as many new turns as fit, based on prefix sums of their token counts. The loss mask covers
only new assistant turns, so each is a training target exactly once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.chat_template import BOS_PREFIX, format_turn
from leadline.llm.spans import SPANS_TYPE
from leadline.llm.tasks import columns_of, map_partitions, split_batches, rows_of
from leadline.llm.tokens import encoder_for, resolve_vocabulary_file
from leadline.operators.sequences import with_sequence_columns, slice_if_skewed

# Windows break at multiples of this many turns, so a very long conversation can be split across tasks.
SECTION_TURNS = 256

_WINDOW_SCHEMA = f"first_turn bigint, text string, n_tokens bigint, n_repeated int, loss_spans {SPANS_TYPE}"
_WINDOWS_PER_BATCH = 256


class _Turn(NamedTuple):
    index: int
    role: str
    line: str
    text_start: int
    text_end: int
    tokens: int


def build_chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    tokenizer_file: str | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of at most ``budget`` tokens.

    Returns ``conv_id``, ``first_turn`` (zero-based index of the first new turn), ``text``, ``n_tokens``,
    ``n_repeated`` (leading turns repeated from an earlier window) and ``loss_spans`` (code point offsets in ``text``).
    New turns take priority over history. A turn that does not fit even with only the system turn is not truncated:
    it gets its own window, whose ``n_tokens`` exceeds the budget. Windows also end at every multiple of
    ``section_turns``, so a conversation can be split across tasks; this adds at most one window per section.

    A null text or role is treated as empty. Unnumbered turns sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    vocab_path = resolve_vocabulary_file(tokenizer_file)

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        build_windows = partial(
            _windows, budget, _count_tokens([BOS_PREFIX], vocab_path)[0], history_turns
        )
        windows = (
            (conv_id, *window)
            for (conv_id, section), formatted_turns in groupby(
                _format_turns(batches, vocab_path), itemgetter(0)
            )
            for window in build_windows(
                [turn for _, turn in formatted_turns], section * section_turns
            )
        )
        return map(columns_of, batched(windows, _WINDOWS_PER_BATCH))

    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_WINDOW_SCHEMA}"
    )
    return map_partitions(
        _assign_sections(turns, history_turns, section_turns), format_sections, schema
    )


def _assign_sections(
    turns: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Assign each turn to its section and any later sections that need it as context, sorted within partitions."""
    rows = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "monotonically_increasing_id() AS copy",
    )
    keys = rows.columns[:1]
    order_columns = rows.columns[1:]
    indexed_turns = with_sequence_columns(
        slice_if_skewed(rows, keys, order_columns), keys, order_columns
    ).withColumn("index", F.col("position") - 1)
    context_end_sql = f"least(IF(index = 0 AND role = 'system', NULL, index + {history_turns}), group_size - 1)"
    section_sql = f"explode(sequence(index DIV {section_turns}, {context_end_sql} DIV {section_turns})) AS section"
    sections = indexed_turns.selectExpr("conv_id", section_sql, "index", "role", "text")
    return sections.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", "index"
    )


def _count_tokens(lines: list[str], vocab_path: str) -> list[int]:
    return (
        encoder_for(vocab_path)
        .encode(pa.array(lines, pa.large_string()))
        .value_lengths()
        .to_pylist()
    )


def _format_turns(
    batches: Iterator[pa.RecordBatch], vocab_path: str
) -> Iterator[tuple[tuple, _Turn]]:
    """Format each turn and count its tokens.

    Every line ends with a newline, which is a separate token, so per-line counts sum to the window's count.
    """
    for chunk in split_batches(batches):
        rows = list(rows_of(chunk))
        formatted_turns = [format_turn(role, text) for *_, role, text in rows]
        token_counts = _count_tokens(
            [line for line, _, _ in formatted_turns], vocab_path
        )
        for (conv_id, section, index, role, _), line, token_count in zip(
            rows, formatted_turns, token_counts
        ):
            yield (conv_id, section), _Turn(index, role, *line, token_count)


def _windows(
    budget: int, overhead: int, history_turns: int, turns: list[_Turn], first_new: int
) -> Iterator[tuple]:
    system_turns = turns[:1] if (turns[0].index, turns[0].role) == (0, "system") else []
    prefix_sums = list(accumulate((turn.tokens for turn in turns), initial=0))
    start = bisect_left(turns, first_new, key=itemgetter(0))
    while start < len(turns):
        system_context = system_turns if start else []
        available_tokens = budget - overhead - prefix_sums[len(system_context)]
        history_start = min(
            max(
                start - history_turns,
                len(system_context),
                bisect_left(prefix_sums, prefix_sums[start + 1] - available_tokens),
            ),
            start,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        yield _window(
            system_context + turns[history_start:start], turns[start:end], overhead
        )
        start = end


def _window(context_turns: list[_Turn], new_turns: list[_Turn], overhead: int) -> tuple:
    lines = [BOS_PREFIX, *(turn.line for turn in context_turns + new_turns)]
    offsets = list(accumulate(map(len, lines)))[len(context_turns) :]
    loss_spans = [
        (offset + turn.text_start, offset + turn.text_end)
        for turn, offset in zip(new_turns, offsets)
        if turn.role == "assistant"
    ]
    return (
        new_turns[0].index,
        "".join(lines),
        overhead + sum(turn.tokens for turn in context_turns + new_turns),
        len(context_turns),
        loss_spans,
    )
