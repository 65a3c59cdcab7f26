from __future__ import annotations

import random

import numpy as np
import pytest

from leadline.llm.language import (
    sum_text_profiles,
    calibrate_score_ratios,
    identify_language,
    filter_known_languages,
    fit_language_profiles,
    letter_vector,
)
from leadline.llm.queries import document_languages
from tests.llm.corpus import documents, random_text, with_clashing_columns

# Two synthetic languages with distinct letter distributions.
LETTERS = {"north": "aaeeknrstt", "south": "aiioolmpuñ"}


def labelled(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 300, letters))
        for lang, letters in LETTERS.items()
        for _ in range(10)
    ]
    return fit_language_profiles(
        labelled(
            spark,
            [*rows, rows[0], (None, "no label"), ("north", None), ("digits", "123")],
        )
    )


def test_profile_is_sum_of_bound_rotated_letter_vectors():
    vectors = [letter_vector(ord(letter), 64, 0).astype(int) for letter in " añb añb "]
    expected = sum(
        np.roll(a, 2) * np.roll(b, 1) * c
        for a, b, c in zip(vectors, vectors[1:], vectors[2:])
    )
    profiles, trigram_counts = sum_text_profiles(["AÑb, 12 añB!"], [0], 64, 0)
    assert (profiles.tolist(), trigram_counts.tolist()) == ([expected.tolist()], [7])


def test_predictions_and_scores_match_brute_force(spark, many_tasks):
    def compute_profile(text):
        words = "".join(
            letter if letter.isalpha() else " " for letter in text.lower()
        ).split()
        vectors = [
            letter_vector(ord(letter), 128, 0).astype(int)
            for letter in f" {' '.join(words)} "
        ]
        return sum(
            np.roll(a, 2) * np.roll(b, 1) * c
            for a, b, c in zip(vectors, vectors[1:], vectors[2:])
        )

    rng = random.Random(6)
    rows = [
        (lang, random_text(rng, rng.randint(3, 30), letters + "AÑ1,"))
        for lang, letters in LETTERS.items()
        for _ in range(40)
    ]
    prototypes = {
        lang: sum(compute_profile(text) for label, text in rows if label == lang)
        for lang in LETTERS
    }
    docs = labelled(spark, [*rows, (None, rows[0][1] + rows[-1][1]), (None, "xyz")])
    for row in identify_language(
        docs, fit_language_profiles(docs, dimensions=128)
    ).collect():
        profile = compute_profile(row.text)
        cosines = {
            lang: profile
            @ prototype
            / np.linalg.norm(profile)
            / np.linalg.norm(prototype)
            for lang, prototype in prototypes.items()
        }
        assert (row.lang_pred, row.score) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(*cosines.values(), 0)),
        )


def test_scores_full_text_and_handles_edge_case_rows(spark, profiles):
    rng = random.Random(2)
    mostly_south = (
        random_text(rng, 20_000, LETTERS["north"])
        + " "
        + random_text(rng, 200_000, LETTERS["south"])
    )
    rows = [
        (1, random_text(rng, 30, LETTERS["north"])),
        (None, mostly_south),
        (3, None),
        (3, None),
        (4, ""),
        (5, "12 + ½ = ?"),
    ]
    predictions = (
        identify_language(documents(spark, rows), profiles)
        .select("lang_pred", "score")
        .collect()
    )
    assert profiles.languages == ["north", "south"]
    assert [row.lang_pred for row in predictions] == [
        "north",
        "south",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(0.3 < row.score <= 1 for row in predictions[:2]) and all(
        row.score == 0 for row in predictions[2:]
    )


def test_unknown_scripts_are_rejected_and_missing_labels_filled(spark, profiles):
    rng = random.Random(3)
    south_text = random_text(rng, 40, LETTERS["south"])
    docs = labelled(
        spark,
        [
            (None, south_text),
            ("north", random_text(rng, 40, "αβγδεζηθ")),
            ("north", None),
        ],
    )
    filtered = filter_known_languages(docs, profiles)
    assert filtered.columns == docs.columns
    assert [(row.lang, row.text, row.score) for row in filtered.collect()] == [
        ("south", south_text, "extra")
    ]


def test_filter_retains_short_repetitive_and_mixed_language_texts(spark, profiles):
    rng = random.Random(4)
    north, south = (random_text(rng, 500, letters) for letters in LETTERS.values())
    texts = [north, f"{north} {south}", f"{north[:60]}\n" * 200, "Kr.", "A."]
    docs = labelled(spark, [("north", text) for text in texts])
    assert [
        row.text for row in filter_known_languages(docs, profiles).collect()
    ] == texts


def test_filter_rejects_unseen_language_with_same_alphabet(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    known = docs.where("lang != 'fr'")
    unknown = docs.where("lang = 'fr' AND n_chars >= 500")
    profiles = fit_language_profiles(known)
    score_ratios = calibrate_score_ratios(known, profiles)
    assert (
        filter_known_languages(known, profiles, score_ratios).count() == known.count()
    )
    assert (
        filter_known_languages(unknown, profiles, score_ratios).count()
        < 0.1 * unknown.count()
    )


def test_filter_retains_all_texts_when_duplicates_dominate_a_language(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 200, LETTERS["north"]) for _ in range(40)] + [
        "kets arn " * 200
    ] * 160
    docs = labelled(spark, [("north", text) for text in texts])
    profiles = fit_language_profiles(docs)
    assert filter_known_languages(
        docs, profiles, calibrate_score_ratios(docs, profiles)
    ).count() == len(texts)


def test_language_ties_are_broken_alphabetically(spark):
    docs = labelled(spark, [("b", "same text"), ("a", "same text")])
    assert {
        row.lang_pred
        for row in identify_language(docs, fit_language_profiles(docs)).collect()
    } == {"a"}


def test_empty_tables(spark, profiles):
    assert identify_language(documents(spark, []), profiles).collect() == []
    empty_profiles = fit_language_profiles(labelled(spark, []))
    assert (
        identify_language(documents(spark, [(1, "word")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, medium_dir):
    ground_truth = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions = (
        document_languages(spark, medium_dir)
        .where("held_out")
        .join(ground_truth, "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
