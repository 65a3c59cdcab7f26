"""Reference SQL definitions of the queries, for DuckDB.

Each package's ``sql`` directory has one file per result, written to specify it rather than to
scale. A file may reference source tables and other definitions by name. The tests compare their
output with that of the Spark jobs; analysts can read them as a specification.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_definition_sql(name: str) -> str:
    """Return a self-contained SQL statement for the named definition."""
    return expand_definitions(definition_texts()[name])


def expand_definitions(sql: str) -> str:
    """Prepend a CTE for every definition that the statement depends on."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{definition_texts()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def definition_texts() -> dict[str, str]:
    """Load the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


@cache
def _resolve_dependencies(sql: str) -> tuple[str, ...]:
    definitions = definition_texts()
    refs = [
        name for name in _TABLE_REFERENCE_PATTERN.findall(sql) if name in definitions
    ]
    return tuple(
        dict.fromkeys(
            dep
            for name in refs
            for dep in (*_resolve_dependencies(definitions[name]), name)
        )
    )
