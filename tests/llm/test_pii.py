from __future__ import annotations

import random
import re

import pytest

from leadline.llm.pii import (
    detect_pii,
    train_pii_model,
    redact_pii,
    train_baseline_model,
)
from leadline.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import documents, physical_plan

# All addresses and numbers in this file are synthetic test data.
CARD = "4111 1111 1111 1111"
FRAGMENTS = [*"a_@..1 -+()🙂\n", "b.c", "x@y.z", "25", "256", "007", "1.2", CARD]


@pytest.fixture(scope="module")
def model(spark):
    return train_baseline_model(spark)


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card(value):
        luhn_digits = [
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(extract_digits(value)))
        ]
        return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_well_formed_pii_is_detected_at_correct_offsets(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(600)]
    docs = documents(
        spark, [(None, text) for text in [*texts, None]]
    ).withColumnRenamed("bucket", "personal")
    for row in detect_pii(docs, model).collect():
        assert [
            span[:3] for span in row.personal if span.certain
        ] == reference_pii_spans(row.text or "")


def test_handles_long_character_runs_and_many_spans(spark, model):
    expected = {
        "7" * 200_000: [],
        "a" * 200_000 + "@": [],
        "1 " * 100_000: [],
        "a@b" + ".c" * 50_000: [(0, 100_003)],
    }
    expected["é x@y.org " * 20_000] = [
        (pos + 2, pos + 9) for pos in range(0, 200_000, 10)
    ]
    rows = (
        detect_pii(documents(spark, enumerate(expected)), model)
        .select("personal")
        .collect()
    )
    assert [
        [span[1:3] for span in row.personal if span.certain] for row in rows
    ] == list(expected.values())


def test_context_resolves_ambiguous_candidates(spark, model):
    redacted = {
        "Please phone 212-555-0147 today.": "Please phone [PHONE] today.",
        "It is 4845168114407328, I think": "It is [CARD], I think",
        "Write to jane [at] example [dot] org!": "Write to [EMAIL]!",
        "SSN 123-45-6789 from 2001:db8::ff00:42:8329": "SSN [SSN] from [IP]",
        "Use DE02 1203 0000 0000 2020 52.": "Use [IBAN].",
        f"🙂 {CARD}, a@b.cd, +1 (017) 555-7713 or version 10.0.0.1": "🙂 [CARD], [EMAIL], [PHONE] or version [IP]",
        "é" * 1020
        + " x@y.org\n"
        + "z " * 3000
        + "x@y.org": "é" * 1020
        + " [EMAIL]\n"
        + "z " * 3000
        + "[EMAIL]",
    }
    clean = [
        "Your order no. 212-555-0147 is on its way.",
        "Tracking number: 4845168114407328",
        "On 2024-03-15 at 12:30:45.",
    ]
    expected = [*redacted.items(), *((text, text) for text in [*clean, "", None, None])]
    docs = documents(spark, [(1, text) for text, _ in expected])
    result = redact_pii(docs, model)
    assert result.columns == docs.columns
    assert [row.text for row in result.collect()] == [text for _, text in expected]
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result))


def test_precision_and_recall_on_holdout_set(spark, model):
    holdout = (
        generate_synthetic_examples(spark, 14_000)
        .offset(12_000)
        .withColumnRenamed("personal", "truth")
    )
    rows = list(enumerate(detect_pii(holdout, model).collect()))
    expected, predicted = (
        {(n, *span[:3]) for n, row in rows for span in row[name]}
        for name in ("truth", "personal")
    )
    assert len(expected & predicted) >= 0.97 * len(expected) and len(
        expected & predicted
    ) >= 0.9 * len(predicted)


def test_empty_tables(spark, model):
    assert redact_pii(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="true and false labels"):
        train_pii_model(generate_synthetic_examples(spark, 0))
