"""Read a tracker or mapping sheet as a lookup table with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import as_column


def get_first_per_key(
    sheet_rows: DataFrame,
    sheet: str,
    key: Column | str = "key_cell",
    **value_exprs: str,
) -> DataFrame:
    """Evaluate the named SQL expressions on the first row for each key in a sheet."""
    return _entries(sheet_rows, sheet, key, value_exprs, "min_by")


def get_last_per_key(
    sheet_rows: DataFrame,
    sheet: str,
    key: Column | str = "key_cell",
    **value_exprs: str,
) -> DataFrame:
    """Evaluate the named SQL expressions on the last row for each key in a sheet."""
    return _entries(sheet_rows, sheet, key, value_exprs, "max_by")


def _entries(
    sheet_rows: DataFrame,
    sheet: str,
    key: Column | str,
    value_exprs: dict[str, str],
    agg_func: str,
) -> DataFrame:
    agg_exprs = [
        F.expr(f"{agg_func}({expr}, row_id) AS {name}")
        for name, expr in value_exprs.items()
    ]
    return (
        sheet_rows.where(F.col("sheet") == sheet)
        .groupBy(as_column(key).alias("key"))
        .agg(*agg_exprs)
    )
