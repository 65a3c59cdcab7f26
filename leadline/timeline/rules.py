"""Rule sets for computing stage dates: the current rules, their stage file variant and three earlier versions.

Each rule set defines two groups of Spark SQL expressions:

``facts``    a stage's dates and flags, derived from its order line and the facts of upstream stages;
``outcome``  the output columns, derived only from those facts.

In every rule set, the final date is the actual date if there is one and the target date otherwise.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from leadline.functions.sql import (
    any_of,
    days_between,
    case_when,
    latest_timestamp,
    midnight,
    add_days,
)
from leadline.timeline.cells import StageAccessor


class RuleSet(ABC):
    def __init__(self, run_date: date) -> None:
        self.now = midnight(run_date)

    def facts(self, accessor: StageAccessor) -> dict[str, str]:
        return {
            "stage_id": accessor.stage_id,
            "own": accessor.own,
            "target": self.target(accessor),
            "actual": f"IF({accessor.own} IS NULL, NULL, {latest_timestamp([accessor.own, *self.not_done_before(accessor)])})",
        }

    @abstractmethod
    def target(self, accessor: StageAccessor) -> str:
        """Return the SQL expression for the stage's target completion date."""

    @abstractmethod
    def not_done_before(self, accessor: StageAccessor) -> list[str]:
        """Return lower bounds on the actual date, which override the stage's recorded date if they are later."""

    @abstractmethod
    def outcome(self, stage: str) -> dict[str, str]:
        """Return the output column expressions, given the name of a ``facts`` struct."""


class CurrentRules(RuleSet):
    """The target is the latest dependency date plus the lead time, and a stage cannot end before a predecessor."""

    def target(self, accessor: StageAccessor) -> str:
        return add_days(accessor.start, accessor.lead_days)

    def not_done_before(self, accessor: StageAccessor) -> list[str]:
        return accessor.of_predecessors(lambda predecessor: predecessor.actual)

    def facts(self, accessor: StageAccessor) -> dict[str, str]:
        dependency_conditions = [
            condition for condition, _ in accessor.predecessors
        ] + [f"{a} IS NOT NULL" for a in accessor.anchors]
        return {
            **super().facts(accessor),
            "is_virtual": str(accessor.stage.own_date is None),
            "is_held_up": accessor.has_unfinished_predecessor(),
            "has_start": any_of(dependency_conditions),
        }

    def outcome(self, stage: str) -> dict[str, str]:
        status = f"""CASE WHEN {stage}.actual IS NOT NULL AND {stage}.target IS NOT NULL THEN 'Historic'
                          WHEN {stage}.is_virtual AND {stage}.target < {self.now} THEN 'Historic_Virtual'
                          WHEN {stage}.is_held_up THEN 'Future'
                          WHEN {stage}.has_start THEN 'Active'
                          ELSE 'Result_None_None' END"""
        projected_source = f"IF({stage}.target IS NULL, 'no_precedence_target', 'precedence_based_target')"
        return {
            "stage_id": f"{stage}.stage_id",
            "method": method_sql(stage),
            "status": status,
            **_date_and_delay_columns(stage),
            "source": _source(stage, projected_source),
        }


class StageFileRules(CurrentRules):
    """Same as ``CurrentRules``, except that a stage with no dependency date starts at its fallback date."""

    def target(self, accessor: StageAccessor) -> str:
        return add_days(
            f"coalesce({accessor.start}, {accessor.fallback})", accessor.lead_days
        )

    def facts(self, accessor: StageAccessor) -> dict[str, str]:
        return {
            **super().facts(accessor),
            "lead_time": f"double({accessor.lead_days})",
            "used_fallback": f"({accessor.start} IS NULL AND {accessor.fallback} IS NOT NULL)",
        }

    def outcome(self, stage: str) -> dict[str, str]:
        base_columns = super().outcome(stage)
        is_fallback_based = f"{stage}.own IS NULL AND {stage}.used_fallback"
        return {
            **base_columns,
            "source": f"IF({is_fallback_based}, 'fallback_based_target', {base_columns['source']})",
            "own_ts": f"{stage}.own",
            "lead_time": f"{stage}.lead_time",
            "used_fallback": f"{stage}.used_fallback",
        }


class FallbackRules(RuleSet):
    """Stages with no dependency date start at a fallback date, past anchors count as completed,
    and an incomplete stage that could have started accrues delay up to the run date."""

    def target(self, accessor: StageAccessor) -> str:
        return add_days(
            f"coalesce({accessor.start}, {accessor.fallback})", accessor.lead_days
        )

    def not_done_before(self, accessor: StageAccessor) -> list[str]:
        past_anchors = [
            f"IF({anchor} <= {self.now}, {anchor}, NULL)" for anchor in accessor.anchors
        ]
        return (
            accessor.of_predecessors(lambda predecessor: predecessor.actual)
            + past_anchors
        )

    def facts(self, accessor: StageAccessor) -> dict[str, str]:
        return {
            **super().facts(accessor),
            "used_fallback": f"({accessor.start} IS NULL AND {accessor.fallback} IS NOT NULL)",
            "has_entries": any_of(map(accessor.condition, accessor.stage.dependencies)),
            "is_held_up": any_of(self._holdups(accessor)),
        }

    def outcome(self, stage: str) -> dict[str, str]:
        accrual_end = (
            f"IF({stage}.has_entries AND NOT {stage}.is_held_up, {self.now}, NULL)"
        )
        return {
            "stage_id": f"{stage}.stage_id",
            "method": method_sql(stage),
            "precedence": _precedence_sql(stage),
            "used_fallback": f"{stage}.used_fallback",
            **_date_and_delay_columns(stage),
            "delay_days": days_between(
                f"coalesce({stage}.actual, {accrual_end})", f"{stage}.target"
            ),
        }

    def _holdups(self, accessor: StageAccessor) -> list[str]:
        return [accessor.has_unfinished_predecessor(), *self._future_anchors(accessor)]

    def _future_anchors(self, accessor: StageAccessor) -> list[str]:
        return [f"{anchor} > {self.now}" for anchor in accessor.anchors]


class CompletedDelayRules(FallbackRules):
    """Same dates as ``FallbackRules``, but only completed stages have a delay and only anchors block a stage."""

    def outcome(self, stage: str) -> dict[str, str]:
        projected_source = f"""CASE WHEN {stage}.used_fallback THEN 'fallback_based_target'
                              WHEN {stage}.target IS NOT NULL THEN 'precedence_based_target'
                              ELSE '_target' END"""
        return {
            "stage_id": f"{stage}.stage_id",
            "method": method_sql(stage),
            "precedence": _precedence_sql(stage),
            **_date_and_delay_columns(stage),
            "source": _source(stage, projected_source),
        }

    def _holdups(self, accessor: StageAccessor) -> list[str]:
        return self._future_anchors(accessor)


class LegacyRules(RuleSet):
    """The original rules: ignore anchors and use the latest of the recorded date and the predecessors' final dates."""

    def target(self, accessor: StageAccessor) -> str:
        return add_days(
            latest_timestamp(self.not_done_before(accessor)), accessor.lead_days
        )

    def not_done_before(self, accessor: StageAccessor) -> list[str]:
        return accessor.of_predecessors(lambda predecessor: predecessor.final)

    def facts(self, accessor: StageAccessor) -> dict[str, str]:
        return {
            **super().facts(accessor),
            "preceding": latest_timestamp(self.not_done_before(accessor)),
            "fallback": accessor.fallback,
        }

    def outcome(self, stage: str) -> dict[str, str]:
        recorded_ts = f"{stage}.own"
        predecessor_ts = f"{stage}.preceding"
        conditions = (
            f"{recorded_ts} >= {predecessor_ts}",
            f"{recorded_ts} < {predecessor_ts}",
            f"{recorded_ts} IS NOT NULL",
            f"{predecessor_ts} IS NOT NULL",
            f"{stage}.fallback IS NOT NULL",
        )

        def build_case_expr(*values: str) -> str:
            """Build a CASE expression from one value per condition, followed by a default for stages with no date."""
            return case_when(zip(conditions, values), otherwise=values[-1])

        recorded_date, predecessor_date = (
            f"CAST(CAST({ts} AS DATE) AS STRING)"
            for ts in (recorded_ts, predecessor_ts)
        )
        return {
            "stage_id": f"{stage}.stage_id",
            "method": build_case_expr(
                "'actual_over_precedence'",
                "'precedence_over_actual'",
                "'actual_only'",
                "'precedence_only'",
                "NULL",
                "'failed'",
            ),
            "choice": build_case_expr(
                "'actual'",
                "'precedence'",
                "'actual'",
                "'precedence'",
                "'fallback'",
                "NULL",
            ),
            "own_ts": recorded_ts,
            "precedence_ts": predecessor_ts,
            "target_ts": f"coalesce({stage}.target, {stage}.fallback)",
            "final_ts": f"coalesce({stage}.actual, {stage}.target)",
            "explanation": build_case_expr(
                f"concat('Recorded on ', {recorded_date}, ', not before its predecessors ended on ', {predecessor_date}, '.')",
                f"concat('Recorded on ', {recorded_date}, ', but its predecessors only ended on ', {predecessor_date}, '.')",
                f"concat('Recorded on ', {recorded_date}, '; no predecessor has a date.')",
                f"concat('Not recorded; the lead time is added to ', {predecessor_date}, '.')",
                "'Not recorded and no predecessor has a date; the fallback date is the target.'",
                "'Not recorded, no predecessor has a date and there is no fallback date.'",
            ),
        }


RULE_SETS = {
    "current": CurrentRules,
    "stage-file": StageFileRules,
    "fallback": FallbackRules,
    "completed": CompletedDelayRules,
    "legacy": LegacyRules,
}


def _case_by_method(stage: str, projected: str, adjusted: str, actual: str) -> str:
    return f"""CASE WHEN {stage}.own IS NULL THEN {projected}
                    WHEN {stage}.actual > {stage}.own THEN {adjusted} ELSE {actual} END"""


def method_sql(stage: str) -> str:
    return _case_by_method(stage, "'Projected'", "'Adjusted'", "'Actual'")


def _source(stage: str, projected_source: str) -> str:
    return _case_by_method(
        stage, projected_source, "'actual_from_precedence'", "'actual_from_field'"
    )


def _precedence_sql(stage: str) -> str:
    return f"""CASE WHEN NOT {stage}.has_entries THEN 'no precedence'
                    WHEN {stage}.is_held_up THEN 'Projected' ELSE 'Actual/Adjusted' END"""


def _date_and_delay_columns(stage: str) -> dict[str, str]:
    return {
        "target_ts": f"{stage}.target",
        "actual_ts": f"{stage}.actual",
        "final_ts": f"coalesce({stage}.actual, {stage}.target)",
        "delay_days": days_between(f"{stage}.actual", f"{stage}.target"),
    }
