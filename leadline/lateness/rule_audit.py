"""Audit the effect of each user-maintained rule on the day's order lines.

A misconfigured rule never fails the run; it just never matches. An overly broad rule hides the days late
of lines that need follow-up. Neither problem is visible in the report.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.sql import array_of, case_when, literal
from leadline.lateness.editing import Editor
from leadline.report.steps import STEPS


def audit_rules(
    rules: DataFrame,
    editor: Editor,
    lines: DataFrame,
    new_columns: Collection[str] = (),
) -> DataFrame:
    """Return one row per rule in ``editor``'s table: ``place``, ``status_code``, ``target``, ``text`` and its effect.

    ``matched_lines`` counts the lines a rule matches after earlier rules are applied. ``overdue_lines`` counts
    those with ``overdue_days`` above 0, and ``most_overdue_days`` is their maximum, or null if there are none.
    Rules with the same ``place`` are evaluated together. ``verdict`` is the first of these that applies:

    ``skipped``               the status, target or text is blank
    ``unknown_status``        the status code is not a workflow step
    ``unknown_column``        a condition references a column that is not available to the rule
    ``unreadable_condition``  an operator is unknown, or a value is invalid for its column
    ``idle``                  the rule is valid but matches no lines
    ``applies``               the rule matches at least one line
    """
    match_stats = (
        editor.matches(lines, new_columns)
        .groupBy(F.col("_place").alias("place"))
        .agg(
            F.count("*").alias("matched_lines"),
            F.expr("count_if(overdue_days > 0) AS overdue_lines"),
            F.expr(
                "bigint(max(IF(overdue_days > 0, overdue_days, NULL))) AS most_overdue_days"
            ),
        )
    )
    parseable_rules = (
        editor.readable_rules().selectExpr("place", "true AS is_readable").distinct()
    )
    rules_with_stats = rules.join(parseable_rules, "place", "left").join(
        match_stats, "place", "left"
    )
    return rules_with_stats.selectExpr(
        "place",
        "status_code",
        "target",
        "text",
        f"{_verdict_sql(editor)} AS verdict",
        "coalesce(matched_lines, 0) AS matched_lines",
        "coalesce(overdue_lines, 0) AS overdue_lines",
        "most_overdue_days",
    )


def _verdict_sql(editor: Editor) -> str:
    condition_columns, target_columns = (
        array_of(map(literal, names)) for names in (editor.tested, editor.targets)
    )
    is_column_available = f"array_contains({condition_columns}, c.col) OR sees_edits AND array_contains({target_columns}, c.col)"
    verdict_conditions = {
        "skipped": "NOT (status_code <> '' AND target <> '' AND text <> '') <=> true",
        "unknown_status": f"status_code NOT IN ({', '.join(literal(step.code) for step in STEPS)})",
        "unknown_column": f"exists(conditions, c -> NOT ({is_column_available}) <=> true)",
        "unreadable_condition": "is_readable IS NULL",
        "idle": "matched_lines IS NULL",
    }
    return case_when(
        (
            (condition, literal(verdict))
            for verdict, condition in verdict_conditions.items()
        ),
        "'applies'",
    )
