"""Alerts for overdue critical-path stages, updated incrementally as milestone rows arrive."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.sql import array_of, days_between, literal
from leadline.sources.schemas import SCHEMAS, to_ddl
from leadline.sources.scratch import materialize
from leadline.streaming.live_table import LiveTable
from leadline.timeline.dependencies import stage_team_sql
from leadline.timeline.graph import StageGraph
from leadline.timeline.propagation import Timeline
from leadline.timeline.rules import CurrentRules, RuleSet
from leadline.warehouse.milestones import (
    PASSTHROUGH_TEXT_COLUMNS,
    DATE_COLUMNS,
    MILESTONE_KEY,
    derive_stage_inputs,
    filter_open_milestones,
)

_MILESTONE_COLUMNS = (
    "line_id",
    "item",
    "row_id",
    *PASSTHROUGH_TEXT_COLUMNS,
    *DATE_COLUMNS,
)


class OverdueStages(LiveTable):
    """Track each line's first open milestone row, computing target dates only for the lines in each micro-batch.

    Each row is stored with its active critical-path stages, overdue or not, so a new row replaces them all.
    Overdue status is evaluated at read time, as of the run date and for the lines open on that date.
    """

    source = "stage_dates"
    reads = tuple(SCHEMAS["stage_dates"])
    keys = MILESTONE_KEY
    schema = f"""document_number string, {to_ddl({name: SCHEMAS["stage_dates"][name] for name in _MILESTONE_COLUMNS})},
                 basis string, waiting array<struct<stage_id string, target_ts timestamp_ntz>>"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        open_lines_df: DataFrame,
        graph: StageGraph,
        run_date: date,
        rules: type[RuleSet] = CurrentRules,
    ) -> None:
        super().__init__(spark, folder)
        # Besides its milestone row, a line's target dates depend on the workflow and on its incoterm.
        workflow_hash = hashlib.sha256(
            repr((rules, graph.stages)).encode()
        ).hexdigest()[:16]
        fingerprint = F.concat_ws(":", F.lit(workflow_hash), "incoterms").alias(
            "current_basis"
        )
        self._open_lines = materialize(
            open_lines_df.select(*MILESTONE_KEY, "line_ref", "incoterms", fingerprint),
            "open-lines",
        )
        self._graph = graph
        self._rules = rules(run_date)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        milestones_df = filter_open_milestones(stream_df)
        first_row = F.min_by(F.struct(*milestones_df.columns), "row_id").alias("row")
        return milestones_df.groupBy(*MILESTONE_KEY).agg(first_row).select("row.*")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        milestones_df = materialize(batch_df, "milestones")
        targets_df = self._waiting(milestones_df).join(self._open_lines, list(LINE_KEY))
        targets_df = targets_df.selectExpr(
            *MILESTONE_KEY, "current_basis AS basis", "waiting"
        )
        self.table.upsert(
            milestones_df.join(targets_df, list(MILESTONE_KEY), "left"), batch_name
        )

    def result(self) -> DataFrame:
        """Return the open alerts, recomputing target dates for lines that are newly open or have a stale ``basis``."""
        lines_df = self.table.read().join(
            self._open_lines.select(*MILESTONE_KEY, "current_basis"),
            list(MILESTONE_KEY),
        )
        is_current = F.expr("basis <=> current_basis")
        waiting_df = (
            lines_df.where(is_current)
            .select(*LINE_KEY, "waiting")
            .union(self._waiting(lines_df.where(~is_current)))
        )
        overdue_df = waiting_df.select(*LINE_KEY, F.inline_outer("waiting")).where(
            f"target_ts < {self._rules.now}"
        )
        return overdue_df.selectExpr(
            *LINE_KEY,
            "stage_id",
            f"{stage_team_sql(self._graph, 'stage_id')} AS team_owner",
            "target_ts",
            f"{days_between(self._rules.now, 'target_ts')} AS overdue_days",
        )

    def _waiting(self, milestones_df: DataFrame) -> DataFrame:
        """Return the critical-path stages that are ready to start but not complete, for each open line in the input."""
        timeline = Timeline(
            derive_stage_inputs(milestones_df, self._open_lines),
            self._graph,
            self._rules,
        )
        critical_stage_ids = array_of(
            literal(stage.stage_id)
            for stage in self._graph.stages
            if stage.critical_path
        )
        is_waiting = f"s.method = 'Projected' AND s.status = 'Active' AND array_contains({critical_stage_ids}, s.stage_id)"
        stage_struct = "named_struct('stage_id', s.stage_id, 'target_ts', s.target_ts)"
        nested_df = timeline.nested(only=["stage_id", "method", "status", "target_ts"])
        return nested_df.selectExpr(
            *LINE_KEY,
            f"transform(filter(stages, s -> {is_waiting}), s -> {stage_struct}) AS waiting",
        )
