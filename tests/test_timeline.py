from __future__ import annotations

import json
import random
from datetime import timedelta

import pytest
from leadline.definitions import get_definition_sql
from leadline.timeline import exports, queries
from leadline.timeline.config import CONDITIONS, graph_from_table
from leadline.timeline.formula_table import graph_from_formulas
from leadline.timeline.formulas import FormulaError, evaluate_formulas
from leadline.timeline.graph import Stage, StageGraph, StageGraphError
from leadline.timeline.notation import FormulaCompiler
from leadline.timeline.propagation import Timeline
from leadline.timeline.rules import CurrentRules, FallbackRules, StageFileRules
from leadline.timeline.stage_file import EXAMPLE_WORKFLOW, graph_from_file
from leadline.warehouse.milestones import build_stage_inputs
from leadline.warehouse.orders import open_lines
from tests.builders import (
    RUN_DATE,
    at,
    collect_by_key,
    milestone_row,
    rows_of,
    settings,
    snapshot_row,
    stage,
    table,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


def make_stage_inputs(spark, *dates_per_line):
    numbered_dates = list(enumerate(dates_per_line, 1))
    snapshots_df = table(
        spark, "po_snapshots", *(snapshot_row(line=line) for line, _ in numbered_dates)
    )
    stage_dates_df = table(
        spark,
        "stage_dates",
        *(milestone_row(line=line, **dates) for line, dates in numbered_dates),
    )
    return build_stage_inputs(stage_dates_df, open_lines(snapshots_df))


def stage_file(tmp_path, *stages):
    path = tmp_path / "stages.json"
    path.write_text(json.dumps({"stages": stages}))
    return path


@pytest.fixture(scope="module")
def random_workflow_dir(spark, tmp_path_factory):
    """Write a seeded random workflow and order lines with ties, nulls, duplicate dependencies and unknown names."""
    rng = random.Random(3)
    date_columns = [
        "po_created_date",
        "po_approval_date",
        "pi_payment_date",
        "spd_ts",
        "planned_prd",
        "final_prd_date",
    ]
    fields = [*date_columns, None, "", "no_such_date", "inco"]
    stage_ids = [
        "01",
        "02",
        "B",
        "it's",
        "a b",
        "${x}",
        "10",
        "9",
        "cus",
        "é",
        "28",
        "31",
    ]

    def random_dependency(earlier_ids):
        source = rng.choice(earlier_ids[-3:] * 5 + fields)
        only_if = rng.choice([None] * 6 + [*CONDITIONS, "maybe"])
        return {
            "source": source,
            "shift_days": rng.choice([None, -2, 3]),
            "only_if": only_if,
        }

    stages = [
        stage(
            stage_id,
            *(random_dependency(stage_ids[:index]) for _ in range(rng.randrange(5))),
            actual_field=rng.choice(fields),
            fallback_field=rng.choice(fields),
            not_before=rng.choice(
                [None, None, {"source": rng.choice(fields), "shift_days": -1}]
            ),
            lead_days=rng.choice([None, -3, 0, 2]),
            adds_plt=rng.choice([None, False, False, True]),
            critical_path=rng.random() < 0.7,
            team_owner=rng.choice(["Buying", "Freight"]),
        )
        for index, stage_id in enumerate(stage_ids)
    ]

    def random_timestamp():
        return rng.choice(
            [None, at("2025-06-15") + timedelta(hours=12 * rng.randint(-12, 4))]
        )

    payment_terms = ["30% PI 0d 70% CI", "0% PI 0d 100% CI", None]
    return write_tables(
        tmp_path_factory.mktemp("random-workflow"),
        stage_config=rng.sample(stages, len(stages)),
        po_snapshots=[
            snapshot_row(line=line, incoterms=rng.choice(["FOB", "EXW", None]))
            for line in range(200)
        ],
        stage_dates=[
            milestone_row(
                line=line,
                supplier_payment_terms=rng.choice(payment_terms),
                **{name: random_timestamp() for name in date_columns},
            )
            for line in range(200)
        ],
    )


def test_legacy_timeline_matches_sql_and_includes_explanations(
    spark, random_workflow_dir
):
    timeline_df = queries.stage_timeline_legacy(spark, random_workflow_dir)
    assert_same_rows(
        timeline_df.drop("explanation"),
        run_sql(get_definition_sql("legacy_stage_dates"), random_workflow_dir),
    )
    for row in timeline_df.collect():
        assert row.explanation
        if row.own_ts and row.precedence_ts:
            assert (
                f"{row.own_ts:%Y-%m-%d}" in row.explanation
                and f"{row.precedence_ts:%Y-%m-%d}" in row.explanation
            )


def test_current_rules_compute_method_status_date_and_delay(spark):
    config_df = table(
        spark,
        "stage_config",
        stage("ship", "pay", lead_days=4, actual_field="actual_shipping_date"),
        stage(
            "approve",
            "po_created_date",
            None,
            lead_days=2,
            actual_field="po_approval_date",
        ),
        stage(
            "confirm", "approve", lead_days=3, actual_field="supplier_confirmation_date"
        ),
        stage("pay", "confirm", lead_days=1, actual_field="pi_payment_date"),
        stage("label", "confirm"),
        stage("hold"),
    )
    dates = {
        "po_created_date": at("2025-06-01 12:00"),
        "supplier_confirmation_date": at("2025-06-02"),
    }
    lines_df = make_stage_inputs(
        spark, {**dates, "po_approval_date": at("2025-06-03 11:00")}
    )
    timeline_df = Timeline(
        lines_df, graph_from_table(config_df), CurrentRules(RUN_DATE)
    ).rows()
    assert collect_by_key(
        timeline_df, "stage_id", "method", "status", "final_ts", "delay_days"
    ) == {
        "approve": ("Actual", "Historic", at("2025-06-03 11:00"), -1),
        "confirm": ("Adjusted", "Historic", at("2025-06-03 11:00"), -3),
        "pay": ("Projected", "Active", at("2025-06-04 11:00"), None),
        "ship": ("Projected", "Future", at("2025-06-08 11:00"), None),
        "label": ("Projected", "Historic_Virtual", at("2025-06-03 11:00"), None),
        "hold": ("Projected", "Result_None_None", None, None),
    }


@pytest.mark.parametrize(
    ("stages", "message"),
    [
        ([stage("10", "12"), stage("11", "10"), stage("12", "11")], "cycle"),
        ([stage("01", "01")], "cycle"),
        ([stage(" ")], "blank id"),
        ([stage("01"), stage("01")], "used twice"),
        ([], "no stages"),
    ],
)
def test_rejects_invalid_workflow(spark, stages, message):
    with pytest.raises(StageGraphError, match=message):
        graph_from_table(table(spark, "stage_config", *stages))


def test_stage_file_supports_formulas_in_dates_lead_days_and_conditions(
    spark, tmp_path
):
    path = stage_file(
        tmp_path,
        {
            "id": "b",
            "lead_days": "IF(plt > 40, 1.5, NULL)",
            "waits_for": [{"stage": "a", "if": "inco IN ('', 'EXW')"}],
        },
        {
            "id": "a",
            "own_date": "least(po_approval_date, spd_ts)",
            "waits_for": [{"date": "add_days(po_created_date, 2)"}],
        },
        {
            "id": "c",
            "fallback_date": "add_days(stage_date('b'), plt - 49)",
            "waits_for": [{"stage": "a", "if": "spd_ts > qi_date"}],
        },
        {
            "id": "d",
            "lead_days": "days_between(stage_date('a'), po_created_date)",
            "waits_for": ["c"],
        },
    )
    lines_df = make_stage_inputs(
        spark,
        {"po_created_date": at("2025-06-01"), "po_approval_date": at("2025-06-05")},
    )
    timeline_df = Timeline(
        lines_df, graph_from_file(path, lines_df), FallbackRules(RUN_DATE)
    ).rows()
    assert collect_by_key(timeline_df, "stage_id", "target_ts", "used_fallback") == {
        "a": (at("2025-06-03"), False),
        "b": (at("2025-06-06 12:00"), False),
        "c": (at("2025-06-07 12:00"), True),
        "d": (at("2025-06-11 12:00"), False),
    }


@pytest.mark.parametrize(
    ("entry", "message"),
    [
        ({"own_date": "no_such_column"}, "stage 'a', own_date.*no_such_column"),
        ({"own_date": "add_days(spd_ts,"}, "stage 'a', own_date"),
        ({"lead_days": "spd_ts"}, "not a number"),
        ({"waits_for": [{"date": "plt"}]}, "not a date"),
        ({"waits_for": [{"if": "true"}]}, "either a stage or a date"),
        ({"waits_for": ["b"]}, "unknown stages"),
        ({"fallback_date": "stage_date('a')"}, "cycle"),
        ({"lead_time": 3}, "unknown keys"),
    ],
)
def test_invalid_stage_file_raises_descriptive_error(spark, tmp_path, entry, message):
    with pytest.raises((FormulaError, StageGraphError), match=message):
        graph_from_file(
            stage_file(tmp_path, {"id": "a", **entry}), make_stage_inputs(spark)
        )


def test_example_workflow_produces_expected_target_dates(spark):
    # Ordered on a Thursday, with a deposit, 50 days of production and a postponement of 4 days.
    dates = {
        "po_created_date": at("2025-06-05"),
        "first_prd_date": at("2025-08-01"),
        "final_prd_date": at("2025-08-05"),
    }
    lines_df = make_stage_inputs(
        spark, {**dates, "supplier_payment_terms": "30% PI 0d 70% CI 0d 0% BL 0d"}
    )
    timeline_df = Timeline(
        lines_df, graph_from_file(EXAMPLE_WORKFLOW, lines_df), StageFileRules(RUN_DATE)
    ).rows()
    assert collect_by_key(timeline_df, "stage_id", "target_ts", "used_fallback") == {
        "committed": (at("2025-06-11"), False),
        "funded": (at("2025-06-18"), False),
        "sampled": (at("2025-06-28"), False),
        "packed": (at("2025-08-09"), False),
        "handed_over": (at("2025-08-11"), False),
        "on_shelf": (at("2025-09-17 12:00"), True),
        "claims_closed": (at("2025-10-31"), False),
    }


def test_formula_errors_are_isolated_per_line(spark, tmp_path):
    dependencies = [{"date": "po_created_date"}]
    path = stage_file(
        tmp_path,
        {"id": "a", "waits_for": dependencies, "lead_days": "plt / pi_applicable"},
        {
            "id": "b",
            "waits_for": [{"date": "add_days(po_created_date, CAST(batch_id AS INT))"}],
        },
        {"id": "c", "waits_for": [{"stage": "a", "if": "plt / pi_applicable > 1"}]},
        {
            "id": "d",
            "waits_for": dependencies,
            "lead_days": "IF(line_id = 4, 1e300, 1)",
        },
    )
    valid_line = {
        "po_created_date": at("2025-06-01"),
        "batch_id": "2",
        "supplier_payment_terms": "30% PI",
    }
    lines_df = make_stage_inputs(
        spark,
        valid_line,
        {**valid_line, "supplier_payment_terms": None},
        {**valid_line, "batch_id": "B1"},
        valid_line,
    )
    with settings(spark, {"spark.sql.ansi.enabled": "true"}):
        graph = graph_from_file(path, lines_df)
        results_df = exports.with_summary(
            exports.build_line_results(
                Timeline(lines_df, graph, CurrentRules(RUN_DATE))
            )
        )
        assert rows_of(results_df, "line_id", "error", "summary.completion_rate") == [
            (1, None, 100),
            (2, "lead_days of stage a cannot be computed", 50),
            (3, "waits_for of stage b cannot be computed", 75),
            (4, "lead_days of stage d cannot be computed", 75),
        ]
        targets_df = exports.matrix(
            results_df,
            graph,
            "target_ts",
            exports.build_stage_headings(graph),
            keep=["line_id"],
        )
        assert [str(day) for day in rows_of(targets_df, *"abcd")[-1]] == [
            "2025-07-21",
            "2025-06-03",
            "2025-07-21",
            "2025-06-02",
        ]


def test_planner_formulas_evaluate_to_expected_values(spark):
    expected = {
        "po_created_date + 0.5": at("2025-06-02 12:00"),
        "14 + po_created_date - 2 * (3 - 1)": at("2025-06-12"),
        "add_days(po_created_date, -1.9)": at("2025-06-01"),
        "max(spd_ts, qi_date, no_such_date, po_created_date)": at("2025-06-02"),
        "spd_ts - po_created_date": -1,
        "max(2, plt / 16)": 3.125,
        "cond(qi_date < spd_ts, 1, +2)": 2,
        "iff(batch_id != 'B1', 1, 2)": 1,
        "cond(batch_id == None, 1, 2)": 2,
        "cond(batch_id not in [None], 1, workdays(4))": 1,
        "max(3, qi_date + spd_ts)": 3,
        **dict.fromkeys(
            [
                "max(3, workdays(4))",
                "max(3, spd_ts + spd_ts)",
                "cond(spd_ts * 2 > 0, 1, 2)",
                "max(3, 5 % 2)",
            ]
        ),
        "cond(inco not in ['FOB', 7], cond(plt in [50], 3, 4), 5)": 3,
        "cond(plt > 45, 'long', spd_ts)": "long",
        **dict.fromkeys(
            [
                "12 / pi_applicable",
                "spd_ts + spd_ts",
                "spd_ts + 1e20",
                "1 + workdays(4)",
                "two days",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "max(spd_ts, 1)",
                "add_days(plt, 1)",
                "__import__('os')",
                "qi_date + 1",
                "",
            ]
        ),
    }
    lines_df = make_stage_inputs(
        spark, {"po_created_date": at("2025-06-02"), "spd_ts": at("2025-06-01 12:00")}
    )
    compiled_exprs = (
        FormulaCompiler(lines_df, ()).value(formula).kinds.values()
        for formula in expected
    )
    row = lines_df.selectExpr(
        *(
            f"struct({', '.join([*typed_exprs, 'NULL'])})"
            for typed_exprs in compiled_exprs
        )
    ).first()
    assert (
        dict(
            zip(
                expected,
                (
                    next((v for v in typed_values if v is not None), None)
                    for typed_values in row
                ),
            )
        )
        == expected
    )


def test_formula_table_supports_stage_and_date_dependencies(spark):
    formulas = {
        "1": (None, "3", "po_created_date"),
        "2": ("cond(plt > 45, ['1', '99'], ['spd_ts'])", "junk text", None),
        "3": ("['1', cond(inco == 'FOB', '2', 'spd_ts + 1')]", "0.25", None),
        "4": ("'3'", "1", "spd_ts - 10"),
        "5": ("['3', 'spd_ts", "1", None),
    }
    columns = ("stage_id", "preceding_formula", "lead_formula", "fallback_formula")
    stages_df = table(
        spark,
        "stage_formulas",
        *[dict(zip(columns, (stage_id, *row))) for stage_id, row in formulas.items()]
        * 2,
    )
    lines_df = make_stage_inputs(
        spark, {"po_created_date": at("2025-06-01"), "spd_ts": at("2025-06-20")}
    )
    timeline_df = Timeline(
        lines_df, graph_from_formulas(stages_df, lines_df), StageFileRules(RUN_DATE)
    ).rows()
    expected_targets = [
        at("2025-06-04"),
        at("2025-06-04"),
        at("2025-06-21 06:00"),
        at("2025-06-11"),
        None,
    ]
    assert collect_by_key(timeline_df, "stage_id", "target_ts") == dict(
        zip(formulas, expected_targets)
    )


def test_evaluates_configured_formulas_and_rejects_unsupported_types(spark):
    lines_df = make_stage_inputs(
        spark, {"po_created_date": at("2025-06-02"), "spd_ts": at("2025-06-01 12:00")}
    )
    values_df = evaluate_formulas(
        lines_df,
        {"gap": "days_between(spd_ts, po_created_date)", "day": "to_date(spd_ts)"},
    )
    assert collect_by_key(values_df, "formula", "ts_value", "days_value") == {
        "gap": (None, -1),
        "day": (at("2025-06-01"), None),
    }
    with pytest.raises(FormulaError, match="neither a date nor whole days"):
        evaluate_formulas(lines_df, {"text": "inco"})


def test_out_of_range_date_errors_are_isolated_per_line(spark):
    graph = graph_from_table(
        table(spark, "stage_config", stage("01", "planned_prd", lead_days=5))
    )
    lines_df = make_stage_inputs(
        spark, {"planned_prd": at("9999-12-31")}, {"planned_prd": at("2025-06-01")}
    )
    results_df = exports.build_line_results(
        Timeline(lines_df, graph, CurrentRules(RUN_DATE))
    )
    assert rows_of(results_df, "line_id", "error") == [
        (1, "the target of stage 01 lies outside the years 1 to 9999"),
        (2, None),
    ]
    nested_df = Timeline(lines_df, graph, CurrentRules(RUN_DATE)).nested(
        exports.ID_COLUMNS
    )
    assert rows_of(
        exports.matrix(nested_df, graph, "target_ts", {"01": "day"}), "day"
    ) == [
        (None,),
        (at("2025-06-06").date(),),
    ]


def test_headings_are_unique_when_stage_names_collide():
    graph = StageGraph(
        [
            Stage("1", "Pay"),
            Stage("2", "pay"),
            Stage("3", "line_id"),
            Stage("4", "Ship"),
        ]
    )
    assert exports.build_stage_headings(graph) == {
        "1": "Pay (1)",
        "2": "pay (2)",
        "3": "line_id (3)",
        "4": "Ship",
    }
