"""User-defined date formulas.

A formula is a Spark SQL expression over the columns of an order line, so ``IF``, ``CASE``, ``IN``,
``greatest`` (which ignores nulls), ``least`` and every other built-in function can be used.
Two additional functions simplify date arithmetic:

``add_days(timestamp, days)``     shifts the timestamp by the given days, preserving the time of day
``days_between(later, earlier)``  returns the elapsed whole days, rounded down
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NullType,
    TimestampNTZType,
)

from leadline.domain import LINE_KEY
from leadline.functions.sql import NULL_TIMESTAMP, days_between, literal, add_days

DATE_TYPES = (TimestampNTZType, DateType, NullType)

STANDARD_FORMULAS = {
    "production_end": "greatest(add_days(receive_first_prd_date, plt - 24), add_days(final_prd_date, -24))",
    "deposit_upload": "IF(pi_applicable = 1, add_days(supplier_confirmation_date, 1), NULL)",
    "valid_reconfirmation": "IF(add_days(final_prd_date, -24) > prd_reconfirmed_date, NULL, prd_reconfirmed_date)",
    "signoff_lead": """2 + coalesce(
        days_between(greatest(prd_reconfirmed_date, add_days(final_prd_date, -21)), prd_reconfirmed_date), 0)""",
}

# Upper bound on any lead time or date offset, so that their sum over a workflow cannot overflow a timestamp.
MAX_DAYS = 100_000

_DAY_FUNCTIONS = {
    "add_days": add_days("CAST({} AS TIMESTAMP_NTZ)", "CAST({} AS DOUBLE)"),
    "days_between": days_between(
        "CAST({} AS TIMESTAMP_NTZ)", "CAST({} AS TIMESTAMP_NTZ)"
    ),
}
# Matches a quoted string or identifier, a function name with its opening parenthesis, a word, or any other character.
_TOKEN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|\w+\s*\(|\w+|.""", re.DOTALL
)


class FormulaError(ValueError):
    """Raised when a formula cannot be evaluated against the order lines or returns the wrong type."""


def expand_day_functions(formula: str) -> str:
    """Expand ``add_days`` and ``days_between`` calls into native Spark SQL."""
    call_stack = [("", [""])]
    for token in _TOKEN.findall(formula):
        if token.endswith("("):
            call_stack.append((token, [""]))
        elif token == ",":
            call_stack[-1][1].append("")
        elif token == ")" and len(call_stack) > 1:
            open_token, args = call_stack.pop()
            template = (
                _DAY_FUNCTIONS.get(open_token[:-1].strip().lower())
                if len(args) == 2
                else None
            )
            call_stack[-1][1][-1] += (
                template.format(*args) if template else f"{open_token}{','.join(args)})"
            )
        else:
            call_stack[-1][1][-1] += token
    return "".join(open_token + ",".join(args) for open_token, args in call_stack)


def false_or_error_sql(predicate: str) -> str:
    """Build a SQL expression that is true where ``predicate`` is false or raises an error.

    For intervals, ``try_add`` returns null on any error in its arguments. The lambda and its condition
    prevent Catalyst from evaluating subexpressions of the predicate early, outside of ``try_add``.
    """
    probe_expr = f"transform(array(true), _now -> IF(_now, IF(({predicate}) <=> false, NULL, INTERVAL '0' DAY), NULL))[0]"
    return f"(try_add({probe_expr}, INTERVAL '0' DAY) IS NULL)"


def infer_result_type(
    lines_df: DataFrame, formula: str, error_context: str
) -> DataType:
    """Infer the result type of a formula without triggering a Spark job."""
    try:
        return lines_df.selectExpr(formula).schema[0].dataType
    except AnalysisException as error:
        raise FormulaError(
            f"{error_context}: {str(error).strip().splitlines()[0]}"
        ) from None


def evaluate_formulas(
    lines_df: DataFrame, formulas: Mapping[str, str] = STANDARD_FORMULAS
) -> DataFrame:
    """Return one row per order line and formula, with dates in ``ts_value`` and integers in ``days_value``."""
    formulas = {
        name: expand_day_functions(formula) for name, formula in formulas.items()
    }
    stack_args = []
    for i, (name, formula) in enumerate(formulas.items()):
        result_type = infer_result_type(lines_df, formula, f"formula {name!r}")
        if isinstance(result_type, DATE_TYPES):
            stack_args += [
                literal(name),
                f"CAST(value_{i} AS TIMESTAMP_NTZ)",
                "CAST(NULL AS INT)",
            ]
        elif isinstance(result_type, IntegralType):
            stack_args += [literal(name), NULL_TIMESTAMP, f"CAST(value_{i} AS INT)"]
        else:
            raise FormulaError(
                f"formula {name!r} gives {result_type.simpleString()}, neither a date nor whole days"
            )
    wide_df = lines_df.selectExpr(
        *LINE_KEY,
        *(f"({formula}) AS value_{i}" for i, formula in enumerate(formulas.values())),
    )
    return wide_df.selectExpr(
        *LINE_KEY,
        f"stack({len(formulas)}, {', '.join(stack_args)}) AS (formula, ts_value, days_value)",
    )
