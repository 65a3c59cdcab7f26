"""Load the stage graph from the ``stage_config`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from leadline.functions.sql import NULL_TIMESTAMP, add_days
from leadline.session import get_setting
from leadline.sources.tables import collect_settings
from leadline.timeline.graph import ALWAYS, NEVER, Dependency, Stage, StageGraph
from leadline.warehouse.milestones import DATE_COLUMNS

# SQL predicate for each ``only_if`` keyword. Unknown keywords never match.
CONDITIONS = {
    None: ALWAYS,
    "pi": "pi_applicable = 1",
    "no_pi": "pi_applicable <> 1",
    "ci": "ci_applicable = 1",
    "no_ci": "ci_applicable <> 1",
    "fob": "inco = 'FOB'",
    "no_fob": "inco <> 'FOB'",
}


def graph_from_table(stage_config: DataFrame) -> StageGraph:
    """Load and validate the stage graph. Row order does not matter."""
    rows = collect_stage_rows("stage_config", stage_config)
    stage_ids = {row.stage_id for row in rows}
    return StageGraph(_stage(row, stage_ids) for row in rows)


def collect_stage_rows(table_name: str, stages: DataFrame) -> list[Row]:
    return collect_settings(
        table_name, stages, get_setting(stages.sparkSession, "spark.leadline.maxStages")
    )


def _stage(row: Row, stage_ids: set[str]) -> Stage:
    lead_days = row.lead_days or 0
    return Stage(
        stage_id=row.stage_id,
        name=row.stage_name,
        own_date=_own_date_sql(row),
        lead_days=f"{lead_days} + plt" if row.adds_plt else str(lead_days),
        dependencies=tuple(
            _dependency(entry, stage_ids) for entry in row.preceded_by or ()
        ),
        fallback_date=_line_date_sql(row.fallback_field),
        team_owner=row.team_owner,
        process_type=row.process_type,
        critical_path=bool(row.critical_path),
    )


def _own_date_sql(row: Row) -> str | None:
    if not row.actual_field:
        return None
    actual_sql = _line_date_sql(row.actual_field)
    if row.not_before is None:
        return actual_sql
    return f"IF({_line_date_sql(row.not_before.source, row.not_before.shift_days)} > {actual_sql}, NULL, {actual_sql})"


def _dependency(entry: Row | None, stage_ids: set[str]) -> Dependency:
    if entry is None or entry.source is None:
        return Dependency(None, NULL_TIMESTAMP, NEVER)
    date_sql = (
        None
        if entry.source in stage_ids
        else _line_date_sql(entry.source, entry.shift_days)
    )
    return Dependency(entry.source, date_sql, CONDITIONS.get(entry.only_if, NEVER))


def _line_date_sql(column: str | None, shift_days: int | None = None) -> str:
    """Return SQL for a shifted date column, or null if the warehouse does not provide that column yet."""
    return (
        add_days(column, shift_days or 0) if column in DATE_COLUMNS else NULL_TIMESTAMP
    )
