"""Build a timeline from the source tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from leadline.sources.tables import Tables
from leadline.timeline.config import graph_from_table
from leadline.timeline.graph import StageGraph
from leadline.timeline.propagation import Timeline
from leadline.timeline.rules import CurrentRules, RuleSet, StageFileRules
from leadline.timeline.stage_file import graph_from_file
from leadline.warehouse.extracts import Extracts

# Path to a user-defined workflow, or None to use the ``stage_config`` table.
StageFile = Path | str | None


def load_stage_graph(tables: Tables, stage_file: StageFile) -> StageGraph:
    """Load and validate the stage graph without reading any order data."""
    if stage_file:
        return graph_from_file(stage_file, Extracts(tables).stage_input_extract)
    return graph_from_table(tables["stage_config"])


def select_rule_set(stage_file: StageFile) -> type[RuleSet]:
    return StageFileRules if stage_file else CurrentRules


def build_timeline(
    extracts: Extracts,
    run_date: date,
    rules_cls: type[RuleSet] | None = None,
    stage_file: StageFile = None,
) -> Timeline:
    """Build the timeline for all open order lines, using ``stage_file`` if given and ``stage_config`` otherwise."""
    graph = load_stage_graph(extracts.tables, stage_file)
    return Timeline(
        extracts.stage_input_extract,
        graph,
        (rules_cls or select_rule_set(stage_file))(run_date),
    )


def load_timeline(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    rules_cls: type[RuleSet] | None = None,
    stage_file: StageFile = None,
) -> Timeline:
    """Call ``build_timeline`` on the source tables in ``data_dir``."""
    return build_timeline(
        Extracts(Tables.in_folder(spark, data_dir)), run_date, rules_cls, stage_file
    )
