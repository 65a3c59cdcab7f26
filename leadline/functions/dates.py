"""Strict parsers for date strings. Unparseable values become null."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.sql import literal

_YEAR = "((?!0000)[0-9]{4})"
_ONE_OR_TWO_DIGITS = "([0-9]{1,2})"
_TWO_DIGITS = "([0-9]{2})"
_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = f"{_MINUTE}:[0-5][0-9]"


class DateFormat(NamedTuple):
    """A date format: a regex pattern and an optional replacement that puts its groups in ISO order."""

    pattern: str
    iso_order: str | None = None

    def sql(self, expr: str) -> str:
        """Return SQL that parses ``expr`` as a timestamp in this format.

        The regex validates the format and the cast validates the calendar date, so malformed input avoids the
        cost of a parser exception and the result does not depend on the session time zone.
        """
        anchored_pattern = literal(rf"\A{self.pattern}\z")
        iso_expr = (
            f"regexp_replace({expr}, {anchored_pattern}, {literal(self.iso_order)})"
            if self.iso_order
            else expr
        )
        return f"IF({expr} RLIKE {anchored_pattern}, try_cast({iso_expr} AS TIMESTAMP_NTZ), NULL)"

    def timestamp(self, expr: str) -> Column:
        return F.expr(self.sql(expr))

    def date(self, expr: str) -> Column:
        return self.timestamp(expr).cast("date")


DOTTED_DAY = DateFormat(rf"{_TWO_DIGITS}\.{_TWO_DIGITS}\.{_YEAR}", "$3-$2-$1")
DOTTED_MINUTE = DateFormat(f"{DOTTED_DAY.pattern} {_MINUTE}", "$3-$2-$1")
ISO_SECOND = DateFormat(f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS} {_SECOND}")

# Formats of manually entered dates, in the order they are tried: month-first takes precedence over day-first.
MANUAL_DATE_FORMATS = (
    DateFormat(f"{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}"),
    DateFormat(f"{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS} {_SECOND}"),
    DateFormat(f"{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_YEAR}", "$3-$1-$2"),
    DateFormat(f"{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_YEAR}", "$3-$2-$1"),
    DateFormat(f"{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}T{_SECOND}"),
)


def parse_manual_date(column: str) -> Column:
    """Parse a manually entered date using the first matching format in ``MANUAL_DATE_FORMATS``."""
    return F.coalesce(*_parse_with_each_format(column))


def detect_manual_date_format(column: str) -> Column:
    """Return the 1-based index of the format that ``parse_manual_date`` uses for the value."""
    return F.coalesce(
        *(
            F.when(parsed.isNotNull(), n)
            for n, parsed in enumerate(_parse_with_each_format(column), 1)
        )
    )


def _parse_with_each_format(column: str) -> list[Column]:
    return [
        date_format.timestamp(f"trim({column})") for date_format in MANUAL_DATE_FORMATS
    ]
