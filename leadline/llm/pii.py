"""Detect and redact PII by classifying candidate spans with boosted trees.

Candidates from ``pii_candidates`` are scored on format and context features, then filtered by a
calibrated threshold. Well-formed addresses and numbers are selected regardless of their score.
Detection is a single Spark SQL expression per text, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm.boosting import BoostedTrees, fit_boosted_trees
from leadline.llm.pii_candidates import candidates_sql, let, running
from leadline.llm.pii_examples import generate_synthetic_examples
from leadline.session import get_shuffle_partitions

MAX_TRAINING_ROWS = 12_000

# Spark scans from the start of a string to find a character offset, so substrings are read from blocks of this size.
_BLOCK_CHARS = 1024


def train_pii_model(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    min_precision: float = 0.98,
) -> BoostedTrees:
    """Fit boosted trees on a hash-based sample of up to ``max_rows`` rows with ``text`` and ``personal`` spans.

    Each span is a struct of ``kind``, ``start`` and ``end``; null means no spans. A candidate is labelled positive
    if it matches a span exactly. The threshold must reach ``min_precision`` on a 25% holdout of the texts.
    """
    sample_df = (
        labelled_df.select("text", "personal")
        .orderBy(F.xxhash64("text"))
        .limit(max_rows)
    )
    repartitioned_df = sample_df.repartition(
        get_shuffle_partitions(labelled_df.sparkSession)
    )
    is_exact_match = (
        "span.kind = found.kind AND span.start = found.start AND span.end = found.end"
    )
    examples_df = repartitioned_df.selectExpr(
        "*", f"explode({candidates_sql('text')}) AS found"
    ).selectExpr(
        "found.features",
        f"exists(personal, span -> {is_exact_match}) <=> true AS label",
        "crc32(text) % 4 = 0 AS held_out",
    )
    return fit_boosted_trees(examples_df, min_precision)


def train_baseline_model(spark: SparkSession) -> BoostedTrees:
    """Train a model on synthetic sentences. Labelled data from the target corpus will give better results."""
    return train_pii_model(generate_synthetic_examples(spark, MAX_TRAINING_ROWS))


def detect_pii(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``personal`` column with the PII spans in each ``text``, ordered by start, kind and end.

    Each span has ``kind``, ``start`` and ``end`` (in code points), the model's ``probability``, and a ``certain``
    flag that is set if its format alone qualifies it. Spans may overlap, but an uncertain span contained in a
    certain one is dropped. Null and empty texts have no spans. Rows are processed independently and without
    truncation. Empty input returns an empty DataFrame, and an existing ``personal`` column is overwritten.
    """
    return docs.withColumn("personal", F.expr(_selected_spans_sql(model)))


def redact_pii(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace the spans found by ``detect_pii`` with tags such as [EMAIL]; overlapping spans use the first one's tag.

    Null texts, texts without PII and all other columns are left unchanged.
    """
    segments_sql = f"""transform(found, (span, n) -> IF(span.start < resumes[n], '',
                 concat({_substring_sql('resumes[n]', 'span.start')}, '[', upper(span.kind), ']')))"""
    redacted_sql = let(
        f"array_join({segments_sql}, '') || {_substring_sql('element_at(resumes, -1)', 'length(text)')}",
        blocks=f"regexp_extract_all(text, '(?s).{{1,{_BLOCK_CHARS}}}', 0)",
        ends="concat(array(0), found.end)",
        resumes=running("ends", "greatest({}, {})"),
    )
    return docs.withColumn(
        "text",
        F.expr(
            let(
                f"IF(size(found) = 0, text, {redacted_sql})",
                found=_selected_spans_sql(model),
            )
        ),
    )


def _selected_spans_sql(model: BoostedTrees) -> str:
    scored_sql = f"""transform(candidates, span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end,
                 'probability', {model.probability_sql("span.features")}, 'certain', span.features.certain = 1))"""
    is_model_selected = (
        f"span.probability >= {model.threshold}D AND span.end > covered[n]"
    )
    return let(
        f"filter({scored_sql}, (span, n) -> span.certain OR {is_model_selected})",
        candidates=candidates_sql("text"),
        certain_ends="transform(candidates, span -> span.end * span.features.certain)",
        covered=running("certain_ends", "greatest({}, {})"),
    )


def _substring_sql(start: str, end: str) -> str:
    first_block, last_block = (
        f"int({position} DIV {_BLOCK_CHARS})" for position in (start, end)
    )
    joined_blocks_sql = f"array_join(slice(blocks, {first_block} + 1, {last_block} - {first_block} + 1), '')"
    return f"substr({joined_blocks_sql}, {start} % {_BLOCK_CHARS} + 1, {end} - {start})"
