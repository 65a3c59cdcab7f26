"""Timeline and delay analysis queries over a directory of source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE, LINE_KEY
from leadline.sources.files import Folder
from leadline.sources.tables import Tables, read_table
from leadline.timeline import delays, dependencies
from leadline.timeline.backtest import (
    DEFAULT_CUT_OFF,
    compute_forecast_errors,
    build_backtest_inputs,
)
from leadline.timeline.formulas import STANDARD_FORMULAS, evaluate_formulas
from leadline.timeline.loading import (
    StageFile,
    load_timeline,
    select_rule_set,
    load_stage_graph,
)
from leadline.timeline.propagation import Timeline
from leadline.timeline.rules import (
    RULE_SETS,
    CompletedDelayRules,
    FallbackRules,
    LegacyRules,
)
from leadline.timeline.stage_file import (
    EXAMPLE_WORKFLOW,
    FORMULA_TABLE,
    read_formula_table,
)
from leadline.warehouse.extracts import Extracts

FORMULA_TIMELINE_COLUMNS = (
    *LINE_KEY,
    *"stage_id method status own_ts lead_time target_ts actual_ts final_ts delay_days source".split(),
)


def stage_rule_inputs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the recorded date, lead time, predecessors and anchors for each order line and stage."""
    return dependencies.evaluate_rule_inputs(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def stage_formula_values(
    spark: SparkSession, data_dir: str, formulas: Mapping[str, str] = STANDARD_FORMULAS
) -> DataFrame:
    """Evaluate each named date formula for each order line."""
    return evaluate_formulas(
        Extracts(Tables.in_folder(spark, data_dir)).stage_input_extract, formulas
    )


def stage_timeline(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the target, actual and final dates, delay and status for each open order line and stage."""
    return load_timeline(spark, data_dir, run_date, stage_file=stage_file).rows()


def stage_timeline_fallback(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the timeline with fallback dates, including accrued delays for stages that could have started."""
    return load_timeline(spark, data_dir, run_date, FallbackRules, stage_file).rows()


def stage_timeline_completed_delays(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the timeline with fallback dates, reporting delays for completed stages only."""
    return load_timeline(
        spark, data_dir, run_date, CompletedDelayRules, stage_file
    ).rows()


def stage_timeline_legacy(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the timeline under the legacy rules, with an explanation of how each date was chosen."""
    return load_timeline(spark, data_dir, run_date, LegacyRules, stage_file).rows()


def stage_timeline_from_formulas(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
    rules: str = "stage-file",
) -> DataFrame:
    """Compute the timeline from a stage file of user-defined formulas, using one of the ``RULE_SETS``.

    ``stage_file`` defaults to the formula table in ``data_dir``, or to the example workflow if that is missing.
    """
    if not stage_file:
        has_formula_table = FORMULA_TABLE in Folder(spark, data_dir).names()
        stage_file = (
            f"{data_dir}/{FORMULA_TABLE}" if has_formula_table else EXAMPLE_WORKFLOW
        )
    timeline_df = load_timeline(
        spark, data_dir, run_date, RULE_SETS[rules], stage_file
    ).rows()
    return (
        timeline_df.select(*FORMULA_TIMELINE_COLUMNS)
        if rules == "stage-file"
        else timeline_df
    )


def timeline_backtest(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = DEFAULT_CUT_OFF,
    stage_file: StageFile = None,
) -> DataFrame:
    """Compute the forecast error per stage by comparing dates projected as of ``cut_off`` with later actuals."""
    tables = Tables.in_folder(spark, data_dir).as_of(cut_off)
    lines_df = build_backtest_inputs(
        tables["stage_dates"], Extracts(tables).open_order_lines
    )
    return compute_forecast_errors(
        Timeline(
            lines_df,
            load_stage_graph(tables, stage_file),
            select_rule_set(stage_file)(cut_off),
        ),
        cut_off,
    )


def stage_dependencies(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the predecessor stages and anchor dates for each order line and stage."""
    return dependencies.explode_dependencies(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def delay_root_cause(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the incomplete stage blocking each projected stage, with the dependency path to it."""
    return dependencies.trace_root_causes(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def stage_slack(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Compute how many days each incomplete stage can slip without delaying an end date."""
    return dependencies.compute_slack(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def timeline_run_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the totals for a timeline run as a single row."""
    return delays.compute_run_totals(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def stage_delay_classes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Classify each stage of each order line as delayed, early, on time, pending or overdue."""
    timeline = load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    return delays.classify_delays(timeline, read_table(spark, data_dir, "mapping_rows"))


def team_bottlenecks(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Rank each team's stages by the delay they cause."""
    return delays.rank_bottlenecks(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def critical_path_delays(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return the order lines with critical path delays, each with its most delayed stage."""
    return delays.summarize_critical_delays(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def monthly_delay_trend(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Compute the mean delay per stage and month, with the three-month rolling mean and previous month's value."""
    return delays.compute_monthly_trend(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )


def stage_delay_percentiles(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Compute each stage's median and tail delay, overall and per incoterm, for calibrating lead times."""
    return delays.compute_delay_percentiles(
        load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    )
