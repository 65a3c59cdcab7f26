"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column and variable names that the operators use internally.
CLASHING_NAMES = """
    row key id data digest size found start end value n span kind score overlap index slice bucket
""".split()


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Build a partitioned DataFrame of IDs and texts, with extra columns to expose name collisions in operators."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
            partitions
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéü"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_templated_texts(
    rng: random.Random, count: int, slots: int = 30, choices: int = 8
) -> list[str]:
    """Generate texts from one template with a few word choices per slot, so that no shingle is rare."""
    template = [
        (random_text(rng, 9), random_text(rng, choices).split()) for _ in range(slots)
    ]
    return [
        " ".join(f"{prefix} {rng.choice(words)}" for prefix, words in template)
        for _ in range(count)
    ]


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
