"""Load the stage graph from a user-defined TOML or JSON file, in which every value may be a formula.

See ``example_workflow.toml`` in this directory for the layout, and ``formulas`` for the formula
syntax. Formulas here may also use ``stage_date('08')`` to reference another stage's final date.
A formula that fails on a line (e.g. division by zero) returns null for that line instead of failing the run.
"""

from __future__ import annotations

import json
import tomllib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType

from leadline.functions.sql import NULL_TIMESTAMP
from leadline.sources.tables import Tables, conform_to_schema
from leadline.timeline.formula_table import graph_from_formulas
from leadline.timeline.formulas import (
    DATE_TYPES,
    MAX_DAYS,
    FormulaError,
    false_or_error_sql,
    expand_day_functions,
    infer_result_type,
)
from leadline.timeline.graph import (
    ALWAYS,
    STAGE_DATE_PATTERN,
    Dependency,
    Stage,
    StageGraph,
    StageGraphError,
)

EXAMPLE_WORKFLOW = Path(__file__).with_name("example_workflow.toml")
# File name of the user-defined workflow within a source data directory.
FORMULA_TABLE = "stage_formulas.parquet"

_METADATA_KEYS = {"team_owner", "process_type", "critical_path"}
_STAGE_KEYS = {
    "id",
    "name",
    "own_date",
    "lead_days",
    "waits_for",
    "fallback_date",
    "handoff_points",
} | _METADATA_KEYS


def graph_from_file(path: Path | str, lines: DataFrame) -> StageGraph:
    """Read a stage file and validate each formula against the schema of ``lines`` before any job runs.

    A .parquet path is read as a table in the ``formula_table`` format.
    """
    if Path(path).suffix == ".parquet":
        return graph_from_formulas(read_formula_table(lines.sparkSession, path), lines)
    text = Path(path).read_text(encoding="utf-8-sig")
    config = json.loads(text) if Path(path).suffix == ".json" else tomllib.loads(text)
    entries = config.get("stages", ())
    return StageGraph(
        _StageReader(lines, str(entry.get("id", ""))).stage(entry) for entry in entries
    )


def read_formula_table(spark: SparkSession, path: Path | str) -> DataFrame:
    return Tables(
        spark, lambda name: conform_to_schema(name, spark.read.parquet(str(path)))
    )["stage_formulas"]


class _StageReader:
    def __init__(self, lines: DataFrame, stage_id: str) -> None:
        self._lines = lines
        self._stage_id = stage_id
        self._where = f"stage {stage_id!r}"
        self._faults: list[tuple[str, str]] = []

    def stage(self, entry: dict) -> Stage:
        _reject_unknown_keys(entry, _STAGE_KEYS, self._where)
        return Stage(
            stage_id=self._stage_id,
            name=entry.get("name", self._stage_id),
            own_date=self._date(entry.get("own_date"), "own_date"),
            lead_days=self._days(entry.get("lead_days", 0)),
            dependencies=tuple(map(self._dependency, entry.get("waits_for", ()))),
            fallback_date=self._date(entry.get("fallback_date"), "fallback_date")
            or NULL_TIMESTAMP,
            handoff_points=tuple(entry.get("handoff_points", ())),
            faults=tuple(self._faults),
            **{key: entry[key] for key in _METADATA_KEYS & entry.keys()},
        )

    def _dependency(self, entry: dict | str) -> Dependency:
        if not isinstance(entry, dict):
            return Dependency(str(entry))
        _reject_unknown_keys(
            entry, {"stage", "date", "if"}, f"{self._where}, waits_for"
        )
        if ("stage" in entry) == bool(entry.get("date")):
            raise StageGraphError(
                f"{self._where}, waits_for: an entry names either a stage or a date"
            )
        condition = ALWAYS
        if "if" in entry:
            condition = self._guarded(
                self._typed(entry["if"], "a condition", BooleanType, "if"),
                "int({}) >= 0",
                "if",
            )
        if "stage" in entry:
            return Dependency(str(entry["stage"]), condition=condition)
        return Dependency(
            entry["date"], self._date(entry["date"], "waits_for"), condition
        )

    def _date(self, formula: str | None, key: str) -> str | None:
        if not formula:
            return None
        timestamp_sql = (
            f"CAST({self._typed(formula, 'a date', DATE_TYPES, key)} AS TIMESTAMP_NTZ)"
        )
        return (
            timestamp_sql
            if formula.isidentifier()
            else self._guarded(
                timestamp_sql, "year({0}) >= 1 AND year({0}) <= 9999", key
            )
        )

    def _days(self, days: str | float) -> str:
        if not isinstance(days, str):
            return str(days)
        days_sql = (
            f"coalesce({self._typed(days, 'a number', NumericType, 'lead_days')}, 0)"
        )
        return self._guarded(days_sql, f"abs({{}}) <= {MAX_DAYS}", "lead_days")

    def _typed(
        self,
        formula: str,
        expected_label: str,
        expected_types: type | tuple[type, ...],
        key: str,
    ) -> str:
        result_type = infer_result_type(
            self._lines,
            STAGE_DATE_PATTERN.sub(NULL_TIMESTAMP, expand_day_functions(formula)),
            f"{self._where}, {key}",
        )
        if not isinstance(result_type, expected_types):
            raise FormulaError(
                f"{self._where}, {key}: {formula!r} gives {result_type.simpleString()}, not {expected_label}"
            )
        return f"({expand_day_functions(formula)})"

    def _guarded(self, value_sql: str, check_template: str, key: str) -> str:
        """Wrap an expression to return null on an error or failed check, and register that condition as a stage fault."""
        failure_sql = false_or_error_sql(check_template.format(value_sql))
        self._faults.append((failure_sql, key))
        return f"IF({failure_sql}, NULL, {value_sql})"


def _reject_unknown_keys(entry: dict, allowed_keys: set[str], location: str) -> None:
    if entry.keys() - allowed_keys:
        raise StageGraphError(
            f"{location}: unknown keys {sorted(entry.keys() - allowed_keys)}"
        )
