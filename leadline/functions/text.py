"""String predicates and parsing helpers that handle null, blank and malformed values consistently across jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_filled(text: Column | str) -> Column:
    """Return a filter condition that excludes null and empty strings."""
    return as_column(text) != ""


def is_not_blank(text: Column | str) -> Column:
    """Return a filter condition that excludes null, empty and space-only strings."""
    return F.trim(text) != ""


def empty_as_null(text: Column | str) -> Column:
    return F.when(is_filled(text), as_column(text))


def null_as_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is no separator."""
    return F.substring_index(text, separator, 1)


def after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is no separator."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def parse_unsigned_int(text: Column | str, max_digits: int = 18) -> Column:
    """Parse a string of ASCII digits as a bigint. Values with signs, spaces or fractions become null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def classify(
    text: Column | str,
    classes: Mapping[str, tuple[str, ...]],
    default: str | None = None,
) -> Column:
    """Return the name of the first class that contains the value, or ``default`` if none does."""
    text = as_column(text)
    return F.coalesce(
        *(F.when(text.isin(*members), name) for name, members in classes.items()),
        F.lit(default),
    )
