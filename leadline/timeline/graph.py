"""The workflow as a DAG of stages whose dates and conditions are Spark SQL expressions over an order line."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from leadline.functions.sql import NULL_TIMESTAMP

ALWAYS = "true"
NEVER = "false"

# In a formula, ``stage_date('08')`` refers to the final date of stage 08 on the same order line.
STAGE_DATE_PATTERN = re.compile(r"\bstage_date\(\s*'([^']*)'\s*\)")


class StageGraphError(ValueError):
    """Raised when the stages do not form a valid workflow."""


@dataclass(frozen=True)
class Dependency:
    """A stage dependency that applies to the order lines where ``condition`` is true.

    Without a ``date`` it is a predecessor, and ``source`` is the upstream stage ID. With a ``date``
    it is an anchor (a date derived from the order line), and ``source`` is only a label.
    """

    source: str | None
    date: str | None = None
    condition: str = ALWAYS

    @property
    def is_predecessor(self) -> bool:
        return self.date is None


@dataclass(frozen=True)
class Stage:
    """A workflow step. A stage without ``own_date`` is virtual: no source system records its completion.

    ``faults`` holds (error condition, formula name) pairs that identify where a formula cannot be evaluated.
    ``mentions`` lists the stages its formulas reference, even if they do not appear in the compiled SQL.
    """

    stage_id: str
    name: str
    own_date: str | None = None
    lead_days: str = "0"
    dependencies: tuple[Dependency, ...] = ()
    fallback_date: str = NULL_TIMESTAMP
    team_owner: str = ""
    process_type: str = ""
    critical_path: bool = False
    handoff_points: tuple[str, ...] = ()
    faults: tuple[tuple[str, str], ...] = ()
    mentions: frozenset[str] = frozenset()

    def formulas(self) -> Iterator[str]:
        yield from filter(None, (self.own_date, self.lead_days, self.fallback_date))
        for dependency in self.dependencies:
            yield from filter(None, (dependency.date, dependency.condition))

    def needed_stages(self) -> set[str]:
        """Return the IDs of the stages to compute first: predecessors and stages referenced in formulas."""
        referenced_ids = {
            stage_id
            for formula in self.formulas()
            for stage_id in STAGE_DATE_PATTERN.findall(formula)
        }
        return (
            referenced_ids
            | self.mentions
            | {dep.source for dep in self.dependencies if dep.is_predecessor}
        )


class StageGraph:
    """Validated stages in topological order, grouped into ``levels`` that depend only on earlier levels."""

    def __init__(self, stages: Iterable[Stage]) -> None:
        self.levels = _topological_levels(_validate_stages(list(stages)))
        self.stages = tuple(stage for level in self.levels for stage in level)
        self.places = {stage.stage_id: index for index, stage in enumerate(self.stages)}

    def __contains__(self, stage_id: str) -> bool:
        return stage_id in self.places

    def __getitem__(self, stage_id: str) -> Stage:
        return self.stages[self.places[stage_id]]


def _validate_stages(stages: list[Stage]) -> dict[str, Stage]:
    if not stages:
        raise StageGraphError("the workflow has no stages")
    id_counts = Counter(stage.stage_id for stage in stages)
    for stage in stages:
        if not (stage.stage_id or "").strip():
            raise StageGraphError(f"stage {stage.name!r} has a blank id")
        if id_counts[stage.stage_id] > 1:
            raise StageGraphError(f"the stage id {stage.stage_id!r} is used twice")
        unknown_ids = stage.needed_stages() - id_counts.keys()
        if unknown_ids:
            raise StageGraphError(
                f"stage {stage.stage_id!r} waits for unknown stages: {sorted(map(str, unknown_ids))}"
            )
    return {stage.stage_id: stage for stage in stages}


def _topological_levels(stages: dict[str, Stage]) -> list[list[Stage]]:
    sorter = TopologicalSorter(
        {stage_id: stage.needed_stages() for stage_id, stage in stages.items()}
    )
    try:
        sorter.prepare()
    except CycleError as error:
        raise StageGraphError(
            f"stages wait for each other in a cycle: {' -> '.join(error.args[1])}"
        ) from None
    levels = []
    while sorter.is_active():
        ready_ids = sorted(sorter.get_ready())
        levels.append([stages[stage_id] for stage_id in ready_ids])
        sorter.done(*ready_ids)
    return levels
