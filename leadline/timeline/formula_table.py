"""Load the stage graph from a table of formulas that planners write in the ``notation`` DSL.

``actual_formula`` and ``fallback_formula`` return a date, ``lead_formula`` a number of days, and ``preceding_formula``
a list of strings, each a stage id or a date formula. A result of any other type is treated as null, and a null lead time as 0.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from leadline.timeline.config import collect_stage_rows
from leadline.timeline.formulas import MAX_DAYS
from leadline.timeline.graph import Stage, StageGraph
from leadline.timeline.notation import FormulaCompiler, parsed

logger = logging.getLogger(__name__)

# Expected result type for each of a stage's formulas.
FORMULA_RESULT_TYPES = {
    "actual": "date",
    "preceding": "list",
    "lead": "number",
    "fallback": "date",
}


class FormulaTable:
    """Validated stages from a table whose formulas reference columns of ``lines``. Duplicate rows are dropped.

    ``formulas`` holds every non-empty formula, keyed by stage id and formula field.
    """

    def __init__(self, stage_formulas: DataFrame, lines: DataFrame) -> None:
        rows = collect_stage_rows("stage_formulas", stage_formulas.distinct())
        self.notation = FormulaCompiler(lines, {row.stage_id for row in rows})
        self.graph = StageGraph(map(self._stage, rows))
        raw_formulas = {
            (row.stage_id, field): row[f"{field}_formula"]
            for row in rows
            for field in FORMULA_RESULT_TYPES
        }
        self.formulas = {
            key: formula for key, formula in raw_formulas.items() if formula
        }

    def _stage(self, row: Row) -> Stage:
        compiler = self.notation
        lead_days = f"coalesce({compiler.value(row.lead_formula).kinds.get('number', 'NULL')}, 0D)"
        is_out_of_range = f"abs({lead_days}) > {MAX_DAYS}"
        formulas = [
            *(row[f"{field}_formula"] for field in FORMULA_RESULT_TYPES),
            *compiler.anchor_formulas(row.preceding_formula),
        ]
        return Stage(
            stage_id=row.stage_id,
            name=row.stage_name,
            own_date=compiler.date(row.actual_formula) if row.actual_formula else None,
            lead_days=f"IF({is_out_of_range}, NULL, {lead_days})",
            dependencies=tuple(compiler.dependencies(row.preceding_formula)),
            fallback_date=compiler.date(row.fallback_formula),
            team_owner=row.team_owner,
            critical_path=bool(row.critical_path),
            faults=((is_out_of_range, "lead_formula"),),
            mentions=frozenset().union(*map(compiler.mentioned_stages, formulas)),
        )


def graph_from_formulas(stage_formulas: DataFrame, lines: DataFrame) -> StageGraph:
    """Load and validate the stage graph, warning about formulas that fail to parse or reference unknown names."""
    table = FormulaTable(stage_formulas, lines)
    for (stage_id, field), formula in sorted(table.formulas.items()):
        if not parsed(formula):
            logger.warning(
                "the %s formula of stage %s, %r, cannot be read, so it is null",
                field,
                stage_id,
                formula,
            )
        elif unknown_names := table.notation.unknown_names(formula):
            logger.warning(
                "the %s formula of stage %s names the unknown %s",
                field,
                stage_id,
                ", ".join(unknown_names),
            )
    return table.graph
