"""SQL expressions for accessing one stage of a line, used by the rule sets to build their formulas.

During date propagation each row has two columns: the ``line`` struct, which holds the value of every
line-level formula, and the ``stages`` array, which holds the stages computed so far.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property

from leadline.functions.sql import NULL_TIMESTAMP, any_of, latest_timestamp, literal
from leadline.timeline.graph import (
    ALWAYS,
    NEVER,
    STAGE_DATE_PATTERN,
    Dependency,
    Stage,
    StageGraph,
)


class RowLayout:
    """Maps a graph's formulas and stages to struct fields and array positions in a line's row."""

    def __init__(self, graph: StageGraph) -> None:
        formulas = dict.fromkeys(
            formula for stage in graph.stages for formula in stage.formulas()
        )
        self.line_fields = {
            formula: f"_{n}"
            for n, formula in enumerate(filter(_is_line_level_formula, formulas))
        }
        self.cells = {
            stage.stage_id: StageAccessor(self, stage, index)
            for index, stage in enumerate(graph.stages)
        }
        self.levels = [
            [self.cells[stage.stage_id] for stage in level] for level in graph.levels
        ]

    def value_of(self, formula: str) -> str:
        if formula in self.line_fields:
            return f"line.{self.line_fields[formula]}"
        return f"({STAGE_DATE_PATTERN.sub(lambda match: self.cells[match[1]].final, formula)})"


class StageAccessor:
    """Builds SQL expressions for one stage in a line's row."""

    def __init__(self, layout: RowLayout, stage: Stage, place: int) -> None:
        self.layout = layout
        self.stage = stage
        self.place = place
        self.stage_id = literal(stage.stage_id)
        self.target = self.fact("target")
        self.actual = self.fact("actual")
        self.final = f"coalesce({self.actual}, {self.target})"

    def fact(self, name: str) -> str:
        """Return SQL for a field of this stage, for use by stages in later levels."""
        return f"stages[{self.place}].{name}"

    @property
    def own(self) -> str:
        return self.layout.value_of(self.stage.own_date or NULL_TIMESTAMP)

    @property
    def fallback(self) -> str:
        return self.layout.value_of(self.stage.fallback_date)

    @property
    def lead_days(self) -> str:
        return self.layout.value_of(self.stage.lead_days)

    @cached_property
    def predecessors(self) -> list[tuple[str, StageAccessor]]:
        """Predecessor stages, each paired with the condition under which it applies."""
        stage_deps = (dep for dep in self.stage.dependencies if dep.is_predecessor)
        return [
            (self.condition(dep), self.layout.cells[dep.source]) for dep in stage_deps
        ]

    @cached_property
    def anchors(self) -> list[str]:
        """SQL for the line-level dates this stage depends on; null where one does not apply."""
        return [
            self.anchor(dep)
            for dep in self.stage.dependencies
            if not dep.is_predecessor
        ]

    @property
    def start(self) -> str:
        """SQL for the latest date among the stage's predecessors and anchors."""
        return latest_timestamp(
            self.of_predecessors(lambda predecessor: predecessor.final) + self.anchors
        )

    def condition(self, dep: Dependency) -> str:
        return (
            ALWAYS if dep.condition == ALWAYS else self.layout.value_of(dep.condition)
        )

    def anchor(self, dep: Dependency) -> str:
        return only_if(self.condition(dep), self.layout.value_of(dep.date))

    def of_predecessors(self, build_expr: Callable[[StageAccessor], str]) -> list[str]:
        """Build a SQL expression for each predecessor; null where the predecessor does not apply."""
        return [
            only_if(condition, build_expr(predecessor))
            for condition, predecessor in self.predecessors
        ]

    def has_unfinished_predecessor(self) -> str:
        return any_of(
            f"({condition} AND {predecessor.actual} IS NULL)"
            for condition, predecessor in self.predecessors
        )


def only_if(condition: str, value: str) -> str:
    return value if condition == ALWAYS else f"IF({condition}, {value}, NULL)"


def _is_line_level_formula(formula: str) -> bool:
    is_constant = formula in (ALWAYS, NEVER, NULL_TIMESTAMP) or re.fullmatch(
        r"-?[0-9.]+", formula
    )
    return not is_constant and not STAGE_DATE_PATTERN.search(formula)
