"""Payment terms such as ``30% PI 0d 70% CI 0d 0% BL 45d``.

PI is the deposit invoice, CI the goods invoice and BL the bill-of-lading invoice. Each has a
share of the amount and days of credit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.sql import literal
from leadline.functions.text import before, null_as_empty, parse_unsigned_int

# With a shorter credit period, payment is due before the goods arrive, so it does not count as credit.
MIN_CREDIT_DAYS = 45


def share_sql(terms: str, invoice_type: str) -> str:
    """Return SQL that extracts the percentage for an invoice type; null if the type is absent."""
    return f"try_cast(regexp_extract({terms}, {literal(f'([0-9]+)% {invoice_type}')}, 1) AS DOUBLE)"


def credit_days_sql(terms: str) -> str:
    """Return SQL that extracts the bill-of-lading credit days; 0 if absent or below ``MIN_CREDIT_DAYS``."""
    days = f"try_cast(regexp_extract({terms}, 'BL ([0-9]+)', 1) AS BIGINT)"
    return f"IF({days} >= {MIN_CREDIT_DAYS}, {days}, 0)"


def split_by_position(terms: str) -> dict[str, Column]:
    """Parse the three percentages and the credit days by position rather than by name, as the ledger does."""
    parts = {n: _split_part(null_as_empty(terms), "%", n) for n in (1, 2, 3, 4)}
    return {
        "pi_value": parse_unsigned_int(parts[1], 9).cast("int"),
        "ci_value": _parse_int_or_zero(_split_part(parts[2], "d ", 2)),
        "bl_value": _parse_int_or_zero(_split_part(parts[3], "d ", 2)),
        "bl_days": _parse_int_or_zero(before(_split_part(parts[4], " ", 3), "d")),
    }


def _split_part(text: Column, separator: str, position: int) -> Column:
    return F.split_part(text, F.lit(separator), F.lit(position))


def _parse_int_or_zero(text: Column) -> Column:
    return F.when(text == "", 0).otherwise(parse_unsigned_int(text, 9).cast("int"))
