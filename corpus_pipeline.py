"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All but the last return the ``documents`` schema. Handling of null or empty text, null or duplicate IDs and empty
tables is defined by each stage's operator. Every stage accepts text of any length without truncation, and all but
the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm.decontamination import decontaminate
from leadline.llm.language import (
    calibrate_score_ratios,
    filter_known_languages,
    fit_language_profiles,
)
from leadline.llm.near_duplicates import drop_near_duplicates
from leadline.llm.pii import redact_pii, train_baseline_model
from leadline.llm.queries import is_held_out, build_packing_plan, read_corpus_table
from leadline.llm.tasks import store
from leadline.sources.scratch import release, working_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's language profiles."""
    train_df = docs.where(~is_held_out())
    profiles = fit_language_profiles(train_df)
    return filter_known_languages(
        docs, profiles, calibrate_score_ratios(train_df, profiles)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that mostly consist of them."""
    return _recompute_n_chars(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. Credentials are not considered PII and are not redacted."""
    return _recompute_n_chars(redact_pii(docs, train_baseline_model(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1024-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", remove_benchmark_passages),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory as Parquet and reading it back.

    A stage's input and intermediate tables are released once it has finished.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with working_tables() as retain:
            result = retain(store(stage(spark, docs, sf_dir), name))
        release(docs)
        docs = result
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
