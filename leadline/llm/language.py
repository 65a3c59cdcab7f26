"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps to a
random vector of +1 and -1. A trigram vector is the element-wise product of its letter vectors, each rotated
by its position. A text's profile is the sum of its trigram vectors, and a language's prototype is the sum of
its texts' profiles. The predicted language is the one whose prototype has the highest cosine similarity.

The similarity to expect depends on the text: short or repetitive texts cover few of their language's
trigrams. This is measured by concentration, the L2 norm of a profile divided by its trigram count. A text's
expected score is the language's concentration divided by the text's concentration.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.tasks import map_partitions, split_batches, make_struct_udf
from leadline.sources.tables import collect_settings

UNDETERMINED = "und"
# Minimum ratio of actual to expected score for a long text, used for uncalibrated languages.
DEFAULT_MIN_SCORE_RATIO = 0.5

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# Batch sizes that bound the intermediate arrays. Longer texts and larger vocabularies take more steps.
_TEXTS_PER_STEP = 256
_LETTERS_PER_STEP = 1 << 20
_GRAMS_PER_STEP = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model holding a unit-norm prototype and a concentration for each language."""

    languages: list[str]
    prototypes: np.ndarray
    concentrations: np.ndarray
    seed: int

    @property
    def chance_score(self) -> float:
        """Noise margin: three standard deviations of the cosine similarity between a prototype and unrelated text."""
        return 3 / self.prototypes.shape[1] ** 0.5

    def predict(
        self, texts: Sequence[str | None]
    ) -> Iterator[tuple[str, float, float]]:
        """Yield the predicted language, score and expected score for each text."""
        for batch in batched(texts, _TEXTS_PER_STEP):
            profiles, trigram_counts = sum_text_profiles(
                batch, range(len(batch)), self.prototypes.shape[1], self.seed
            )
            for dot_products, norm, count in zip(
                profiles @ self.prototypes.T,
                np.linalg.norm(profiles, axis=1),
                trigram_counts,
            ):
                if norm and self.languages:
                    best = dot_products.argmax()
                    score = dot_products[best] / norm
                    expected = self.concentrations[best] * count / norm
                    yield self.languages[best], min(max(score, 0.0), 1.0), min(
                        expected, 1.0
                    )
                else:
                    yield UNDETERMINED, 0.0, 0.0


def fit_language_profiles(
    docs: DataFrame, dimensions: int = 2048, seed: int = 0, max_languages: int = 2000
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows.

    Rows with a null language or no letters are ignored; duplicate rows count once per occurrence.
    Prototypes are collected to the driver, so input with more than ``max_languages`` labels is rejected.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        profile_sums = defaultdict(int)
        trigram_totals = defaultdict(int)
        for batch in split_batches(batches):
            labels = batch["lang"].dictionary_encode()
            profiles, counts = sum_text_profiles(
                batch["text"].to_pylist(), labels.indices.to_pylist(), dimensions, seed
            )
            for language, profile, count in zip(
                labels.dictionary.to_pylist(), profiles.astype(np.int64), counts
            ):
                profile_sums[language] += profile
                trigram_totals[language] += int(count)
        yield list(profile_sums), list(profile_sums.values()), list(
            trigram_totals.values()
        )

    labelled = docs.select("lang", "text").where("lang IS NOT NULL")
    totals = (
        map_partitions(
            labelled,
            compute_partial_sums,
            "lang string, profile array<bigint>, grams bigint",
        )
        .selectExpr("lang", "grams", "posexplode(profile) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"), F.sum("grams").alias("grams"))
        .groupBy("lang", "grams")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "profile"
            )
        )
    )
    collected = collect_settings("the list of languages", totals, max_languages)
    nonzero_rows = sorted(row for row in collected if any(row.profile))
    sums = np.array([row.profile for row in nonzero_rows], np.float64).reshape(
        -1, dimensions
    )
    norms = np.linalg.norm(sums, axis=1)
    concentrations = norms / [row.grams for row in nonzero_rows]
    return LanguageProfiles(
        [row.lang for row in nonzero_rows], sums / norms[:, None], concentrations, seed
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``expected_score``, based only on ``text``.

    Null texts and texts without letters get 'und' with scores of 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Each row is scored independently and without truncation, and
    empty input returns an empty result. Existing columns with these three names are overwritten.
    """
    prediction_schema = "lang_pred string, score double, expected_score double"
    scored = docs.withColumn(
        "score",
        make_struct_udf(docs.sparkSession, profiles.predict, prediction_schema)("text"),
    )
    return scored.withColumns(
        {
            name: scored["score"][name]
            for name in ("lang_pred", "score", "expected_score")
        }
    )


def calibrate_score_ratios(
    docs: DataFrame, profiles: LanguageProfiles, quantile: float = 0.02
) -> dict[str, float]:
    """Return ``DEFAULT_MIN_SCORE_RATIO`` per language, scaled by the given ``quantile`` of its observed score ratios.

    Only rows whose prediction matches ``lang`` are used. If heavy duplication has biased a prototype, the
    language's other texts score lower, so its threshold is lowered to match.
    """
    correct = identify_language(docs.select("lang", "text"), profiles).where(
        "lang = lang_pred AND expected_score > 0"
    )
    # Round so that the exact percentile only has to count about 100 distinct values.
    score_ratio = F.expr("round(least(score / pow(expected_score, 2), 1), 2)")
    return dict(
        correct.groupBy("lang")
        .agg(DEFAULT_MIN_SCORE_RATIO * F.percentile(score_ratio, quantile))
        .collect()
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score_ratios: Mapping[str, float] | None = None,
) -> DataFrame:
    """Drop texts that are 'und' or score below their language's threshold by more than the noise margin.

    The threshold is the language's minimum ratio times the squared expected score. Squaring relaxes it for short
    and repetitive texts, whose few words may all be rare, while long texts in a related but unknown language are
    still dropped. Remaining rows keep their columns, and a null ``lang`` is filled with the prediction.
    """
    ratio_by_language = F.create_map(
        *(F.lit(value) for entry in (min_score_ratios or {}).items() for value in entry)
    )
    min_ratio = F.coalesce(
        ratio_by_language.cast("map<string, double>")[F.col("lang_pred")],
        F.lit(DEFAULT_MIN_SCORE_RATIO),
    )
    min_score = min_ratio * F.col("expected_score") ** 2 - profiles.chance_score
    scored = identify_language(
        docs.select("text", F.struct("*").alias("row")), profiles
    )
    filtered = scored.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return filtered.select(
        F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


def sum_text_profiles(
    texts: Sequence[str | None], group_ids: Sequence[int], dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed text profiles and the total trigram count for each zero-based group id.

    Trigrams are counted first so that each distinct trigram is embedded only once across all texts.
    """
    profiles = np.zeros((max(group_ids) + 1, dimensions))
    chunks = [
        (group_id, *chunk)
        for text, group_id in zip(texts, group_ids)
        for chunk in _count_trigrams(text or "")
    ]
    if not chunks:
        return profiles, np.zeros(len(profiles))
    chunk_group_ids, trigrams, counts = zip(*chunks)
    rows = np.repeat(
        chunk_group_ids, [len(chunk_trigrams) for chunk_trigrams in trigrams]
    )
    trigrams, counts = np.concatenate(trigrams), np.concatenate(counts)
    order = trigrams.argsort(kind="stable")
    rows, trigrams, counts = rows[order], trigrams[order], counts[order]
    is_first = np.r_[True, trigrams[1:] != trigrams[:-1]]
    vocabulary = trigrams[is_first]
    columns = is_first.cumsum() - 1
    for start in range(0, len(vocabulary), _GRAMS_PER_STEP):
        vectors = _embed_trigrams(
            vocabulary[start : start + _GRAMS_PER_STEP], dimensions, seed
        )
        batch_slice = slice(*columns.searchsorted([start, start + len(vectors)]))
        flat_indices = rows[batch_slice] * len(vectors) + columns[batch_slice] - start
        weights = np.bincount(
            flat_indices, counts[batch_slice], len(profiles) * len(vectors)
        ).reshape(len(profiles), -1)
        profiles += weights.astype(np.float32) @ vectors.astype(np.float32)
    return profiles, np.bincount(rows, counts, len(profiles))


def _count_trigrams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct trigrams and their counts per chunk, after lowercasing and collapsing non-letters to one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _get_letter_mask()[codes]
    codes = np.where(is_letter, codes, _SPACE)[
        np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
    ]
    for start in range(0, len(codes) - _NGRAM_SIZE + 1, _LETTERS_PER_STEP):
        chunk = codes[start : start + _LETTERS_PER_STEP + _NGRAM_SIZE - 1].astype(
            np.int64
        )
        yield np.unique(
            chunk[:-2] << 2 * _CODE_POINT_BITS
            | chunk[1:-1] << _CODE_POINT_BITS
            | chunk[2:],
            return_counts=True,
        )


def _embed_trigrams(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    vectors = np.ones((len(trigrams), dimensions), np.int8)
    for rotation in range(_NGRAM_SIZE):
        codes, inverse = np.unique(
            trigrams >> rotation * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1,
            return_inverse=True,
        )
        letter_vectors = np.stack(
            [letter_vector(code, dimensions, seed) for code in codes.tolist()]
        )
        vectors *= np.roll(letter_vectors, rotation, axis=1)[inverse]
    return vectors


@lru_cache(maxsize=8192)
def letter_vector(code: int, dimensions: int, seed: int) -> np.ndarray:
    """Return the +1/-1 vector for any Unicode code point, derived from a hash so it is identical on every executor."""
    hash_bytes = np.frombuffer(
        hashlib.shake_128(f"{seed}:{code}".encode()).digest(dimensions), np.int8
    )
    return np.where(hash_bytes < 0, -1, 1).astype(np.int8)


@cache
def _get_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
