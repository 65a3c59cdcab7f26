"""Timeline export formats: nested results, summaries and matrices.

All are built from the ``stages`` array on each line's row, so none needs a pivot or a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadline.domain import LINE_KEY
from leadline.functions.sql import (
    alias_expressions,
    array_of,
    case_when,
    literal,
    quoted,
    struct_of,
)
from leadline.timeline.cells import StageAccessor
from leadline.timeline.dependencies import entry_facts, dependency_output_columns
from leadline.timeline.graph import StageGraph
from leadline.timeline.propagation import Timeline, unpack_passthrough_columns

# Stages that have a fixed column in the returned matrices, regardless of configuration.
STANDARD_STAGE_IDS = (
    "B",
    "D",
    *sorted([*(f"{number:02d}" for number in range(1, 32)), "09a"]),
    "cus",
)
STANDARD_HEADINGS = {
    stage_id: f"s_{stage_id.lower()}" for stage_id in STANDARD_STAGE_IDS
}

# Result columns exported as matrices, mapped to their SQL types.
MEASURES = {
    "method": "STRING",
    "actual_ts": "DATE",
    "target_ts": "DATE",
    "final_ts": "DATE",
    "delay_days": "INT",
    "status": "STRING",
    "source": "STRING",
}

ID_COLUMNS = (*LINE_KEY, "line_ref")


def build_stage_headings(
    graph: StageGraph, suffix: str = "", taken: Sequence[str] = ID_COLUMNS
) -> dict[str, str]:
    """Map each stage id to a column heading: the stage name, with the id appended if it would be ambiguous."""
    base_names = {stage.stage_id: f"{stage.name}{suffix}" for stage in graph.stages}
    counts = Counter(heading.lower() for heading in (*base_names.values(), *taken, ""))
    return {
        stage_id: name if counts[name.lower()] == 1 else f"{name} ({stage_id})"
        for stage_id, name in base_names.items()
    }


def build_line_results(timeline: Timeline) -> DataFrame:
    """Build the full result for each line: its stages with lead times and dependencies, and any ``error``.

    A formula may fail on a line, and a sentinel date such as 9999-12-31 pushes downstream stages out of
    the supported timestamp range. Such stages get a null target, final date and delay, and the line's
    error names the first of them. Other lines are not affected.
    """

    def build_detail_fields(cell: StageAccessor) -> dict[str, str]:
        error_cases = (
            (
                timeline.layout.value_of(condition),
                literal(f"{key} of stage {cell.stage.stage_id} cannot be computed"),
            )
            for condition, key in cell.stage.faults
        )
        return {
            "lead_time": cell.lead_days,
            "fault": case_when(error_cases, literal(None)),
            **entry_facts(cell),
        }

    out_of_range_message = "concat('the target of stage ', stage.stage_id, ' lies outside the years 1 to 9999')"
    error_expr = f"coalesce(stage.fault, IF(NOT {_is_in_timestamp_range('stage.target')}, {out_of_range_message}, NULL))"
    dependency_struct = struct_of(dependency_output_columns(timeline.graph, "entry"))
    fields = {
        **timeline.rules.outcome("stage"),
        "lead_time": "stage.lead_time",
        "dependencies": f"transform(filter(stage.waits_for, entry -> entry.applies), entry -> {dependency_struct})",
    }
    is_valid = f"stage.fault IS NULL AND (stage.target IS NULL OR {_is_in_timestamp_range('stage.target')})"
    fields |= {
        name: f"IF({is_valid}, {fields[name]}, NULL)"
        for name in ("target_ts", "final_ts", "delay_days")
    }
    return timeline.facts(ID_COLUMNS, build_detail_fields).selectExpr(
        *unpack_passthrough_columns(ID_COLUMNS),
        f"get(array_compact(transform(stages, stage -> {error_expr})), 0) AS error",
        f"transform(stages, stage -> {struct_of(fields)}) AS stages",
    )


def with_summary(nested_df: DataFrame) -> DataFrame:
    """Add a ``summary`` struct with each line's stage counts by method, delay metrics and completion rate."""

    def count_sql(field: str, predicate: str) -> str:
        return f"CAST(size(filter(stages.{field}, cell -> cell {predicate})) AS BIGINT)"

    summary = {
        "total_stages": "CAST(size(stages.method) AS BIGINT)",
        "calculated_stages": count_sql("final_ts", "IS NOT NULL"),
        "projected": count_sql("method", "= 'Projected'"),
        "actual": count_sql("method", "= 'Actual'"),
        "adjusted": count_sql("method", "= 'Adjusted'"),
        "stages_with_delay": count_sql("delay_days", "IS NOT NULL"),
        "total_delay_days": "aggregate(stages.delay_days, 0L, (total, delay) -> total + coalesce(delay, 0))",
        "average_delay_days": "bround(try_divide(total_delay_days, stages_with_delay), 2)",
        "completion_rate": "bround(100 * calculated_stages / total_stages, 2)",
    }
    return nested_df.selectExpr(
        "*", *alias_expressions(summary), f"struct({', '.join(summary)}) AS summary"
    ).drop(*summary)


def summarize_lines(nested_df: DataFrame) -> DataFrame:
    return with_summary(nested_df).select(*ID_COLUMNS, "summary.*")


def build_result_documents(results: DataFrame, graph: StageGraph) -> DataFrame:
    """Convert ``build_line_results`` output to self-contained documents: a summary, and stages with metadata keyed by id."""
    stage_metadata = array_of(
        struct_of(
            {
                "name": literal(stage.name),
                "team_owner": literal(stage.team_owner),
                "process_type": literal(stage.process_type),
                "critical_path": str(stage.critical_path),
                "handoff_points": array_of(map(literal, stage.handoff_points)),
            }
        )
        for stage in graph.stages
    )
    fields = {
        name: f"stage.{name}"
        for name in results.schema["stages"].dataType.elementType.names
    }
    stage_struct = struct_of({"process_flow": f"{stage_metadata}[place]", **fields})
    stages_expr = f"map_from_arrays(stages.stage_id, transform(stages, (stage, place) -> {stage_struct})) AS stages"
    return with_summary(results).selectExpr(
        *ID_COLUMNS, "error", "summary", stages_expr
    )


def matrix(
    nested_df: DataFrame,
    graph: StageGraph,
    measure: str,
    headings: Mapping[str, str],
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return one measure in wide format, with one row per line and one column per stage."""
    cells_df = nested_df.selectExpr(*map(quoted, keep), f"{_cells(measure)} AS cells")
    return cells_df.selectExpr(
        *map(quoted, keep), *_stage_columns(graph, headings, MEASURES[measure])
    )


def input_with_final_dates(
    nested_df: DataFrame, graph: StageGraph, input_columns: Sequence[str]
) -> DataFrame:
    """Return each line's input columns plus a final date column per stage."""
    return matrix(
        nested_df,
        graph,
        "final_ts",
        build_stage_headings(graph, "_Date", taken=input_columns),
        input_columns,
    )


def stack_matrices(nested_df: DataFrame, graph: StageGraph) -> DataFrame:
    """Stack all matrices into one table of string values, with one row per line and measure."""
    stack_args = ", ".join(
        f"'{measure}', CAST({_cells(measure)} AS ARRAY<STRING>)" for measure in MEASURES
    )
    cells_df = nested_df.selectExpr(
        *LINE_KEY, f"stack({len(MEASURES)}, {stack_args}) AS (measure, cells)"
    )
    return cells_df.selectExpr(
        *LINE_KEY, "measure", *_stage_columns(graph, STANDARD_HEADINGS, "STRING")
    )


def _is_in_timestamp_range(ts_expr: str) -> str:
    return f"({ts_expr} >= TIMESTAMP_NTZ '0001-01-01' AND {ts_expr} <= TIMESTAMP_NTZ '9999-12-31 23:59:59.999999')"


def _cells(measure: str) -> str:
    """Return a SQL array of a measure for all stages. Out-of-range dates are nulled, as spreadsheets cannot show them."""
    if MEASURES[measure] == "DATE":
        return f"transform(stages.{measure}, moment -> IF({_is_in_timestamp_range('moment')}, CAST(moment AS DATE), NULL))"
    return f"CAST(stages.{measure} AS ARRAY<{MEASURES[measure]}>)"


def _stage_columns(
    graph: StageGraph, headings: Mapping[str, str], cell_type: str
) -> list[str]:
    def cell_sql(stage_id: str) -> str:
        return (
            f"cells[{graph.places[stage_id]}]"
            if stage_id in graph
            else f"CAST(NULL AS {cell_type})"
        )

    return alias_expressions(
        {heading: cell_sql(stage_id) for stage_id, heading in headings.items()}
    )
