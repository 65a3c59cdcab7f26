"""Spark SQL expression builders for configuration-driven rules."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date

NULL_TIMESTAMP = "CAST(NULL AS TIMESTAMP_NTZ)"

# Exceeds the number of days between any two valid dates.
_CALENDAR_SPAN_DAYS = 4_000_000


def literal(text: str | None) -> str:
    """Build a SQL string literal. Braces are escaped too, since Spark would expand ``${...}``."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    """Convert a name-to-expression mapping into aliased ``selectExpr`` arguments."""
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def struct_of(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def array_of(items: Iterable[str], empty_type: str = "STRING") -> str:
    items_sql = ", ".join(items)
    return (
        f"array({items_sql})" if items_sql else f"CAST(array() AS ARRAY<{empty_type}>)"
    )


def map_values_sql(
    text: str, mapping: Mapping[str, str], otherwise: str = "CAST(NULL AS STRING)"
) -> str:
    """Build a CASE expression that maps ``text`` to the corresponding SQL value in ``mapping``."""
    return case_when(
        ((f"{text} = {literal(key)}", value) for key, value in mapping.items()),
        otherwise,
    )


def select_by_index(index: str, exprs: Iterable[str]) -> str:
    """Select the string expression at a 0-based index; only that expression is evaluated.

    Unlike CASE, this references the index once. Catalyst traces a join key's lineage by inlining every column it
    derives from, so a key with several nested selections would otherwise grow to millions of expression nodes.
    """
    return f"elt({index} + 1, {', '.join(exprs)})"


def cast_money(amount: str, row_label: str) -> str:
    """Cast the amount to two decimal places. Overflow raises an error that includes the SQL value ``row_label``."""
    message = f"concat({literal(amount)}, ' of ', {row_label}, ' is ', {amount}, ', which is no printable amount')"
    return f"IF(({amount}) IS NULL, NULL, coalesce(try_cast({amount} AS DECIMAL(22, 2)), raise_error({message})))"


def midnight(day: date) -> str:
    return f"TIMESTAMP_NTZ '{day:%Y-%m-%d} 00:00:00'"


def add_days(timestamp: str, days: str | int) -> str:
    """Add days to a timestamp; adding whole days preserves the time of day."""
    return (
        timestamp
        if str(days) == "0"
        else f"({timestamp} + INTERVAL '1' DAY * ({days}))"
    )


def days_between(end: str, start: str) -> str:
    """Return SQL for the elapsed days, rounded down: an ``end`` one hour before ``start`` gives -1.

    ``extract`` truncates towards zero, so the difference is first offset to make it positive.
    """
    shifted = f"({end} - {start}) + INTERVAL '{_CALENDAR_SPAN_DAYS}' DAY"
    return f"(extract(DAY FROM {shifted}) - {_CALENDAR_SPAN_DAYS})"


def latest_timestamp(timestamps: Iterable[str]) -> str:
    """Return SQL for the latest of any number of timestamps, ignoring nulls."""
    return _reduce_timestamps("greatest", list(timestamps))


def earliest_timestamp(timestamps: Iterable[str]) -> str:
    """Return SQL for the earliest of any number of timestamps, ignoring nulls."""
    return _reduce_timestamps("least", list(timestamps))


def any_of(conditions: Iterable[str]) -> str:
    """Build a null-safe OR: true if any condition is true, otherwise false."""
    return f"(({' OR '.join(conditions) or 'false'}) <=> true)"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a CASE expression that returns the value of the first matching (condition, value) pair."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def _reduce_timestamps(function: str, timestamps: list[str]) -> str:
    if len(timestamps) > 1:
        return f"{function}({', '.join(timestamps)})"
    return timestamps[0] if timestamps else NULL_TIMESTAMP
