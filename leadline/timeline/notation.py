"""The DSL that planners use for stage formulas, compiled to Spark SQL once per run.

A formula consists of column names, ``stage_<id>`` (that stage's final date), numbers, 'strings', ``None``, [lists],
``+ - * /``, comparisons, ``in``, ``not in`` and the functions ``max``, ``add_days`` and ``cond`` (or ``iff``). Adding
a number to a date adds that many days, and subtracting two dates returns whole days, rounded down.

Formulas are entered manually, so an invalid one never fails the job. Unknown names, arithmetic on null and division
by zero return null, and a comparison with null is true only for ``!=`` and ``not in``. The whole formula is null if
it cannot be parsed, and on rows where it evaluates an unknown function or arithmetic on incompatible types.
"""

from __future__ import annotations

import ast
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from leadline.functions.sql import (
    NULL_TIMESTAMP,
    any_of,
    days_between,
    latest_timestamp,
    literal,
    add_days,
    quoted,
)
from leadline.timeline.cells import only_if
from leadline.timeline.formulas import DATE_TYPES, MAX_DAYS
from leadline.timeline.graph import ALWAYS, Dependency

FUNCTIONS = ("add_days", "cond", "iff", "max")

_SPARK_TYPES_BY_KIND = {"date": DATE_TYPES, "number": NumericType, "text": StringType}
_COMPARISON_OPERATORS = {
    ast.Eq: "=",
    ast.Lt: "<",
    ast.LtE: "<=",
    ast.Gt: ">",
    ast.GtE: ">=",
}
_NEGATED_OPERATORS = {ast.NotEq: ast.Eq, ast.NotIn: ast.In}


def _add_bounded_days(timestamp: str, days: str) -> str:
    return add_days(timestamp, f"IF(abs({days}) <= {MAX_DAYS}, {days}, NULL)")


# Maps (left kind, operator, right kind) to (result kind, SQL template).
_ARITHMETIC = {
    ("number", ast.Add, "number"): ("number", "({0} + {1})"),
    ("number", ast.Sub, "number"): ("number", "({0} - {1})"),
    ("number", ast.Mult, "number"): ("number", "({0} * {1})"),
    ("number", ast.Div, "number"): ("number", "try_divide({0}, {1})"),
    ("date", ast.Add, "number"): ("date", _add_bounded_days("{0}", "{1}")),
    ("number", ast.Add, "date"): ("date", _add_bounded_days("{1}", "{0}")),
    ("date", ast.Sub, "number"): ("date", _add_bounded_days("{0}", "(-{1})")),
    ("date", ast.Sub, "date"): ("number", f"double({days_between('{0}', '{1}')})"),
    ("text", ast.Add, "text"): ("text", "concat({0}, {1})"),
    ("date", "add_days", "number"): (
        "date",
        _add_bounded_days("{0}", "({1} - {1} % 1)"),
    ),
}


@dataclass(frozen=True)
class CompiledValue:
    """The compiled result of a formula. Its type can vary by row, so each possible type is tracked separately.

    ``kinds``     SQL for each possible scalar kind (date, number, text); at most one is non-null per row
    ``lists``     (condition, elements) pairs for each possible list value
    ``written``   (condition, literal) pairs for each possible string or numeric literal value
    ``failures``  the error conditions under which the whole formula is null
    """

    kinds: dict[str, str] = field(default_factory=dict)
    lists: tuple[tuple[str, Sequence[CompiledValue]], ...] = ()
    written: tuple[tuple[str, str], ...] = ()
    failures: tuple[str, ...] = ()

    def is_a(self, *kinds: str) -> str:
        """Build a non-null SQL predicate for whether the value has one of ``kinds``, which may include 'list'."""
        scalar_checks = (
            f"{sql} IS NOT NULL" for kind, sql in self.kinds.items() if kind in kinds
        )
        return any_of(
            [
                *scalar_checks,
                *(condition for condition, _ in self.lists if "list" in kinds),
            ]
        )

    def possible_kinds(self) -> list[str]:
        return [*self.kinds, "list"] if self.lists else list(self.kinds)

    def where(self, condition: str) -> CompiledValue:
        """Return a copy that evaluates to this value where ``condition`` is true and to null otherwise."""
        return CompiledValue(
            {kind: only_if(condition, sql) for kind, sql in self.kinds.items()},
            tuple(
                (_and_sql(condition, guard), entries) for guard, entries in self.lists
            ),
            tuple((_and_sql(condition, guard), text) for guard, text in self.written),
            tuple(_and_sql(condition, failure) for failure in self.failures),
        )


class FormulaCompiler:
    """Compiles formulas to SQL over the columns of ``lines`` and the dates of the given stages."""

    def __init__(self, lines: DataFrame, stage_ids: Collection[str]) -> None:
        self._stage_ids = stage_ids
        ids_by_name = {f"stage_{stage_id}": stage_id for stage_id in stage_ids}
        self._stages = {
            name: stage_id
            for name, stage_id in ids_by_name.items()
            if name not in lines.columns
        }
        self._names = {
            name: CompiledValue({"date": f"stage_date('{stage_id}')"})
            for name, stage_id in self._stages.items()
        }
        for column, (kind, spark_types) in product(
            lines.schema, _SPARK_TYPES_BY_KIND.items()
        ):
            if isinstance(column.dataType, spark_types):
                sql = quoted(column.name)
                self._names[column.name] = CompiledValue(
                    {kind: f"double({sql})" if kind == "number" else sql}
                )

    def value(self, formula: str | None) -> CompiledValue:
        """Compile a complete formula. The result is null on rows where evaluation fails."""
        value = self._value(parsed(formula) or ast.Constant(None))
        return (
            replace(value, failures=()).where(f"NOT {any_of(value.failures)}")
            if value.failures
            else value
        )

    def date(self, formula: str | None) -> str:
        return self.value(formula).kinds.get("date", NULL_TIMESTAMP)

    def dependencies(self, formula: str | None) -> Iterator[Dependency]:
        """Yield the dependencies listed by a formula, each with the condition under which it applies.

        Only literal entries are used: a stage ID, or a quoted formula that can evaluate to a date.
        """
        for condition, entry in self._entries(formula):
            if entry in self._stage_ids:
                yield Dependency(entry, condition=condition)
            elif (anchor := self.date(entry)) != NULL_TIMESTAMP:
                yield Dependency(entry, anchor, condition)

    def anchor_formulas(self, formula: str | None) -> list[str]:
        return [
            entry for _, entry in self._entries(formula) if entry not in self._stage_ids
        ]

    def mentioned_stages(self, formula: str | None) -> set[str]:
        return {
            self._stages[name]
            for name, is_called in _names(formula)
            if name in self._stages and not is_called
        }

    def unknown_names(self, formula: str | None) -> list[str]:
        """Return the unresolved column, stage and function names in all branches, ignoring string literals."""
        known_names = {True: FUNCTIONS, False: self._names}
        return sorted(
            {
                name
                for name, is_called in _names(formula)
                if name not in known_names[is_called]
            }
        )

    def _entries(self, formula: str | None) -> Iterator[tuple[str, str]]:
        for guard, entries in self.value(formula).lists:
            yield from (
                (_and_sql(guard, condition), text)
                for entry in entries
                for condition, text in entry.written
            )

    def _value(self, node: ast.expr) -> CompiledValue:
        match node:
            case ast.Name(name):
                return self._names.get(name, CompiledValue())
            case ast.Constant(None | True | False):
                return CompiledValue()
            case ast.Constant(str(text)):
                return CompiledValue({"text": literal(text)}, written=((ALWAYS, text),))
            case ast.Constant(number):
                sql_by_kind = (
                    {"number": f"{float(number)!r}D"} if number < 1e300 else {}
                )
                return CompiledValue(sql_by_kind, written=((ALWAYS, str(number)),))
            case ast.List(elements):
                entries = list(map(self._value, elements))
                return CompiledValue(
                    lists=((ALWAYS, entries),), failures=_collect_failures(entries)
                )
            case ast.UnaryOp(sign, operand):
                factor = CompiledValue(
                    {"number": "(-1D)" if isinstance(sign, ast.USub) else "1D"}
                )
                return _compile_arithmetic(factor, ast.Mult, self._value(operand))
            case ast.BinOp(left, operator, right):
                return _compile_arithmetic(
                    self._value(left), type(operator), self._value(right)
                )
            case ast.Compare():
                predicate, failures = self._test(node)
                return CompiledValue(
                    {"number": f"double({predicate})"}, failures=failures
                )
            case ast.Call(ast.Name("cond" | "iff"), [condition, then, otherwise]):
                return _compile_conditional(
                    *self._test(condition), self._value(then), self._value(otherwise)
                )
            case ast.Call(ast.Name("max"), args):
                return _compile_max(list(map(self._value, args)))
            case ast.Call(ast.Name("add_days"), [timestamp, days]):
                return _compile_arithmetic(
                    self._value(timestamp), "add_days", self._value(days)
                )
        return CompiledValue(failures=(ALWAYS,))

    def _test(self, node: ast.expr) -> tuple[str, tuple[str, ...]]:
        """Compile a node to a non-null SQL predicate and its error conditions. Non-comparisons use truthiness."""
        if isinstance(node, ast.Compare):
            left = self._value(node.left)
            right = self._value(node.comparators[0])
            return _compile_comparison(
                left, type(node.ops[0]), right
            ), _collect_failures([left, right])
        value = self._value(node)
        truthy_templates = {
            "date": "{} IS NOT NULL",
            "number": "{} <> 0",
            "text": "{} <> ''",
        }
        scalar_checks = (
            truthy_templates[kind].format(sql) for kind, sql in value.kinds.items()
        )
        return (
            any_of(
                [
                    *scalar_checks,
                    *(condition for condition, entries in value.lists if entries),
                ]
            ),
            value.failures,
        )


def parsed(formula: str | None) -> ast.expr | None:
    """Parse a formula into an AST, or return None if it is not valid in the DSL (a small subset of Python)."""
    try:
        tree = ast.parse((formula or "").strip(), mode="eval").body
    except (SyntaxError, ValueError):
        return None
    return tree if all(map(_is_supported_node, ast.walk(tree))) else None


def _is_supported_node(node: ast.AST) -> bool:
    match node:
        case (
            ast.Name()
            | ast.List()
            | ast.Constant(None | str() | int() | float())
            | ast.Call(ast.Name(), _, [])
        ):
            return True
        case ast.UnaryOp(ast.UAdd() | ast.USub()) | ast.BinOp(
            _, ast.Add() | ast.Sub() | ast.Mult() | ast.Div()
        ):
            return True
        case ast.Compare(_, [operator]):
            return type(operator) in (
                *_COMPARISON_OPERATORS,
                *_NEGATED_OPERATORS,
                ast.In,
            )
    return not isinstance(node, ast.expr)


def _names(formula: str | None) -> Iterator[tuple[str, bool]]:
    """Yield each identifier and whether it is called as a function. True and False count as identifiers."""
    nodes = list(ast.walk(parsed(formula) or ast.Constant(None)))
    callees = {node.func for node in nodes if isinstance(node, ast.Call)}
    for node in nodes:
        match node:
            case ast.Name(name) | ast.Constant(bool(name)):
                yield str(name), node in callees


def _and_sql(left: str, right: str) -> str:
    return (
        right
        if left == ALWAYS
        else left if right == ALWAYS else f"({left} AND {right})"
    )


def _collect_failures(values: Iterable[CompiledValue]) -> tuple[str, ...]:
    return tuple(failure for value in values for failure in value.failures)


def _compile_arithmetic(
    left: CompiledValue, operator: type[ast.operator] | str, right: CompiledValue
) -> CompiledValue:
    exprs_by_kind = defaultdict(list)
    failures = _collect_failures([left, right])
    for left_kind, right_kind in product(left.possible_kinds(), right.possible_kinds()):
        if rule := _ARITHMETIC.get((left_kind, operator, right_kind)):
            exprs_by_kind[rule[0]].append(
                rule[1].format(left.kinds[left_kind], right.kinds[right_kind])
            )
        else:
            failures += (_and_sql(left.is_a(left_kind), right.is_a(right_kind)),)
    return CompiledValue(
        {
            kind: f"coalesce({', '.join(exprs)})"
            for kind, exprs in exprs_by_kind.items()
        },
        failures=failures,
    )


def _compile_max(values: list[CompiledValue]) -> CompiledValue:
    """Compile ``max`` over dates or numbers, ignoring nulls. Mixed or unsupported types fail the formula."""
    exprs_by_kind = {
        kind: [value.kinds[kind] for value in values if kind in value.kinds]
        for kind in ("date", "number")
    }
    result = CompiledValue(
        {
            kind: latest_timestamp(exprs)
            for kind, exprs in exprs_by_kind.items()
            if exprs
        }
    )
    invalid_type_checks = [
        value.is_a("text", "list")
        for value in values
        if "text" in value.kinds or value.lists
    ]
    mixed_type_checks = (
        [_and_sql(result.is_a("date"), result.is_a("number"))]
        if len(result.kinds) > 1
        else []
    )
    return replace(
        result,
        failures=(*_collect_failures(values), *invalid_type_checks, *mixed_type_checks),
    )


def _compile_conditional(
    predicate: str,
    failures: tuple[str, ...],
    then: CompiledValue,
    otherwise: CompiledValue,
) -> CompiledValue:
    """Compile a short-circuiting conditional: errors in the branch not taken do not fail the formula."""
    sql_by_kind = {
        kind: f"IF({predicate}, {then.kinds.get(kind, 'NULL')}, {otherwise.kinds.get(kind, 'NULL')})"
        for kind in then.kinds | otherwise.kinds
    }
    then, otherwise = then.where(predicate), otherwise.where(f"NOT {predicate}")
    failures += then.failures + otherwise.failures
    return CompiledValue(
        sql_by_kind,
        then.lists + otherwise.lists,
        then.written + otherwise.written,
        failures,
    )


def _compile_comparison(
    left: CompiledValue, operator: type[ast.cmpop], right: CompiledValue
) -> str:
    if operator in _NEGATED_OPERATORS:
        return f"(NOT {_compile_comparison(left, _NEGATED_OPERATORS[operator], right)})"
    if operator is ast.In:
        return any_of(
            _and_sql(guard, _compile_comparison(left, ast.Eq, entry))
            for guard, entries in right.lists
            for entry in entries
        )
    common_kinds = (kind for kind in left.kinds if kind in right.kinds)
    return any_of(
        f"{left.kinds[kind]} {_COMPARISON_OPERATORS[operator]} {right.kinds[kind]}"
        for kind in common_kinds
    )
