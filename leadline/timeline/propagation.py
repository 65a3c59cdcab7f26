"""Propagate dates through the stage graph.

A stage depends only on stages of the same order line, so the whole timeline is computed within
that row and needs no shuffle: each level of the graph is one projection that appends its stages
to an array. Limiting the row to one struct and one array makes Spark generate one small Java
method per level. A column per stage would produce a single method too large for the JIT compiler.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.sql import alias_expressions, array_of, quoted, struct_of
from leadline.timeline.cells import StageAccessor, RowLayout, only_if
from leadline.timeline.graph import ALWAYS, StageGraph
from leadline.timeline.rules import RuleSet

ExtraFactsFn = Callable[[StageAccessor], dict[str, str]]


@dataclass(frozen=True)
class Timeline:
    """Computes stage dates from ``lines``: one row per order line, with the columns the graph's formulas read."""

    lines: DataFrame
    graph: StageGraph
    rules: RuleSet

    @cached_property
    def layout(self) -> RowLayout:
        return RowLayout(self.graph)

    def rows(self, carry: Sequence[str] = LINE_KEY) -> DataFrame:
        """Return one row per order line and stage, with the passthrough (``carry``) and output columns."""
        return self.fact_rows(carry).selectExpr(
            *map(quoted, carry), *alias_expressions(self.rules.outcome("stage"))
        )

    def nested(
        self, carry: Sequence[str] = LINE_KEY, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per order line with the output fields in a ``stages`` array; ``only`` selects a subset."""
        output_exprs = self.rules.outcome("stage")
        struct_expr = struct_of(
            {name: output_exprs[name] for name in only or output_exprs}
        )
        return self.facts(carry).selectExpr(
            *unpack_passthrough_columns(carry),
            f"transform(stages, stage -> {struct_expr}) AS stages",
        )

    def fact_rows(
        self, carry: Sequence[str] = LINE_KEY, more: ExtraFactsFn | None = None
    ) -> DataFrame:
        """Return one row per order line and stage, with the stage's facts in the ``stage`` struct."""
        # The array is never empty; explode_outer prevents Spark from pushing a size filter down through every level.
        return self.facts(carry, more).selectExpr(
            *unpack_passthrough_columns(carry), "explode_outer(stages) AS stage"
        )

    def facts(
        self,
        carry: Sequence[str] = LINE_KEY,
        more: ExtraFactsFn | None = None,
        beside: Sequence[str] = (),
        join_key: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per order line with ``line`` and ``stages`` columns; ``more`` extends the rule set's facts.

        Columns in ``beside`` stay at the top level. So does ``join_key``, which preserves any bucketing
        on that key. A row with a null in the key never matches in a join, and its ``stages`` is null.
        """
        input_exprs = {name: quoted(name) for name in carry}
        input_exprs.update(
            {field: formula for formula, field in self.layout.line_fields.items()}
        )
        facts_df = self.lines.withColumn("line", F.expr(struct_of(input_exprs)))
        # Codegen emits a separate method for a level only if it uses each input twice, so every level checks the key.
        has_key = (
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in join_key) or ALWAYS
        )
        for depth, level in enumerate(self.layout.levels):
            level_expr = array_of(
                struct_of(
                    {**self.rules.facts(accessor), **(more(accessor) if more else {})}
                )
                for accessor in level
            )
            stages_expr = f"concat(stages, {level_expr})" if depth else level_expr
            facts_df = facts_df.withColumn(
                "stages", F.expr(only_if(has_key, stages_expr))
            )
        return facts_df.select(*map(quoted, [*join_key, *beside]), "line", "stages")


def unpack_passthrough_columns(carry: Sequence[str]) -> list[str]:
    """Build select expressions that extract passthrough columns from the ``line`` struct of ``Timeline.facts``."""
    return alias_expressions({name: f"line.{quoted(name)}" for name in carry})
