"""Stage dependency reports, root-cause tracing and slack calculation."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.sql import (
    NULL_TIMESTAMP,
    alias_expressions,
    any_of,
    array_of,
    days_between,
    earliest_timestamp,
    case_when,
    literal,
    add_days,
    struct_of,
    map_values_sql,
)
from leadline.timeline.cells import StageAccessor, only_if
from leadline.timeline.graph import Dependency, StageGraph
from leadline.timeline.propagation import Timeline, unpack_passthrough_columns
from leadline.timeline.rules import method_sql

_DEPENDENCY_TYPE = (
    "STRUCT<entry_no: INT, source: STRING, is_stage: BOOLEAN, applies: BOOLEAN,"
    " own: TIMESTAMP_NTZ, target: TIMESTAMP_NTZ, actual: TIMESTAMP_NTZ>"
)


def stage_team_sql(graph: StageGraph, stage_id_expr: str) -> str:
    """Return SQL that maps ``stage_id_expr`` to the team that owns the stage."""
    return map_values_sql(
        stage_id_expr,
        {stage.stage_id: literal(stage.team_owner) for stage in graph.stages},
    )


def evaluate_rule_inputs(timeline: Timeline) -> DataFrame:
    """Evaluate the graph's formulas and conditions for each line and stage."""

    def build_input_fields(cell: StageAccessor) -> dict[str, str]:
        condition_flags = [
            f"IF({cell.condition(dep)}, 1, 0)" for dep in cell.stage.dependencies
        ]
        return {
            "fallback": cell.fallback,
            "lead_time": cell.lead_days,
            "entries": " + ".join(condition_flags) or "0",
            "predecessors": array_of(
                cell.of_predecessors(lambda predecessor: predecessor.stage_id)
            ),
            "anchors": array_of(cell.anchors, "TIMESTAMP_NTZ"),
        }

    return timeline.fact_rows(more=build_input_fields).selectExpr(
        *LINE_KEY,
        "stage.stage_id",
        "stage.own AS own_ts",
        "stage.fallback AS fallback_ts",
        "stage.lead_time",
        "stage.entries",
        "filter(stage.predecessors, id -> id IS NOT NULL) AS predecessors",
        "filter(stage.anchors, anchor -> anchor IS NOT NULL) AS anchors",
    )


def entry_facts(cell: StageAccessor) -> dict[str, str]:
    """Build the ``waits_for`` field: one struct per dependency, whether or not it applies to the line."""
    structs = (
        _dependency_struct_sql(cell, dep, entry_no)
        for entry_no, dep in enumerate(cell.stage.dependencies, 1)
    )
    return {"waits_for": array_of(structs, _DEPENDENCY_TYPE)}


def dependency_output_columns(graph: StageGraph, dep_expr: str) -> dict[str, str]:
    """Return the output column expressions for one element of ``waits_for``."""
    stage_names = {stage.stage_id: literal(stage.name) for stage in graph.stages}
    return {
        "entry_no": f"{dep_expr}.entry_no",
        "source": f"{dep_expr}.source",
        "kind": f"IF({dep_expr}.is_stage, 'actual', 'virtual')",
        "source_name": only_if(
            f"{dep_expr}.is_stage", map_values_sql(f"{dep_expr}.source", stage_names)
        ),
        "method": only_if(f"{dep_expr}.is_stage", method_sql(dep_expr)),
        "target_ts": only_if(f"{dep_expr}.is_stage", f"{dep_expr}.target"),
        "actual_ts": f"{dep_expr}.actual",
        "final_ts": f"coalesce({dep_expr}.actual, {dep_expr}.target)",
    }


def explode_dependencies(timeline: Timeline) -> DataFrame:
    """Return one row per line, stage and applicable dependency (predecessor or anchor)."""
    stages = timeline.fact_rows(more=entry_facts)
    deps_df = stages.selectExpr(
        *LINE_KEY, "stage.stage_id", "explode(stage.waits_for) AS entry"
    ).where("entry.applies")
    return deps_df.selectExpr(
        *LINE_KEY,
        "stage_id",
        *alias_expressions(dependency_output_columns(timeline.graph, "entry")),
    )


def trace_root_causes(timeline: Timeline) -> DataFrame:
    """Trace each projected stage back through its driving predecessors to the first incomplete stage.

    A stage's chain is its id prepended to the chain of the predecessor that determines its date, so
    chains of any length are built in the same pass that computes the stage dates.
    """

    def build_root_cause_fields(cell: StageAccessor) -> dict[str, str]:
        candidates = sorted(cell.predecessors, key=lambda pair: pair[1].stage.stage_id)

        def inherit_field(field: str) -> str:
            driving_conditions = (
                f"{condition} AND {upstream.final} = {cell.start}"
                for condition, upstream in candidates
            )
            inherited_values = (
                only_if(f"{upstream.actual} IS NULL", upstream.fact(field))
                for _, upstream in candidates
            )
            return case_when(zip(driving_conditions, inherited_values), "NULL")

        return {
            "chain": f"concat(array({cell.stage_id}), coalesce({inherit_field('chain')}, {array_of([])}))",
            "root_target": f"coalesce({inherit_field('root_target')}, {timeline.rules.target(cell)})",
        }

    projected_df = timeline.fact_rows(more=build_root_cause_fields).where(
        "stage.actual IS NULL AND stage.target IS NOT NULL"
    )
    return projected_df.selectExpr(
        *LINE_KEY,
        "stage.stage_id",
        "element_at(stage.chain, -1) AS root_stage",
        f"{stage_team_sql(timeline.graph, 'root_stage')} AS root_team",
        "stage.root_target AS root_target_ts",
        "size(stage.chain) - 1 AS hops",
        "stage.chain",
    )


def compute_slack(timeline: Timeline) -> DataFrame:
    """Compute how far each projected stage can slip without delaying its last downstream stage.

    This is the backward pass of the critical-path method. Like the forward pass, it runs level by level within each row.
    """
    layout = timeline.layout
    last_index = len(layout.cells) - 1
    successor_starts = defaultdict(list)
    for successor in layout.cells.values():
        latest_start = add_days(
            f"backwards[{last_index - successor.place}]", f"-{successor.lead_days}"
        )
        for condition, predecessor in successor.predecessors:
            successor_starts[predecessor].append(only_if(condition, latest_start))

    def latest_finish_sql(cell: StageAccessor) -> str:
        return only_if(
            f"{cell.actual} IS NULL",
            f"coalesce({earliest_timestamp(successor_starts[cell])}, {cell.target})",
        )

    timeline_df = timeline.facts()
    for depth, level in enumerate(reversed(layout.levels)):
        finish_dates = array_of(map(latest_finish_sql, reversed(level)))
        timeline_df = timeline_df.withColumn(
            "backwards",
            F.expr(f"concat(backwards, {finish_dates})" if depth else finish_dates),
        )

    stages = timeline_df.selectExpr(
        *unpack_passthrough_columns(LINE_KEY),
        "backwards",
        "posexplode_outer(stages) AS (place, stage)",
    )
    return stages.where("stage.actual IS NULL AND stage.target IS NOT NULL").selectExpr(
        *LINE_KEY,
        "stage.stage_id",
        "stage.target AS target_ts",
        f"backwards[{last_index} - place] AS latest_ts",
        f"{days_between('latest_ts', 'target_ts')} AS slack_days",
        "latest_ts = target_ts AS is_tight",
    )


def _dependency_struct_sql(cell: StageAccessor, dep: Dependency, entry_no: int) -> str:
    if dep.is_predecessor:
        upstream = cell.layout.cells[dep.source]
        applies = any_of([cell.condition(dep)])
        own = upstream.fact("own")
        target = upstream.target
        actual = upstream.actual
    else:
        applies = f"{cell.anchor(dep)} IS NOT NULL"
        own = NULL_TIMESTAMP
        target = cell.anchor(dep)
        actual = NULL_TIMESTAMP
    id_fields = {
        "entry_no": str(entry_no),
        "source": literal(dep.source),
        "is_stage": str(dep.is_predecessor),
    }
    return struct_of(
        {
            **id_fields,
            "applies": applies,
            "own": own,
            "target": target,
            "actual": actual,
        }
    )
