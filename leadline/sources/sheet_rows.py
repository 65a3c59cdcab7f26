"""Parse exported sheet files into typed rows and report the first validation error in each invalid file."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadline.functions.sql import array_of, case_when, map_values_sql
from leadline.operators.stacking import union_by_name
from leadline.sources.csv_records import build_cells_expr, read_records
from leadline.sources.schemas import to_ddl
from leadline.sources.scratch import materialize, release
from leadline.sources.sheet_layouts import Layouts
from leadline.sources.tables import create_settings_table

# Limits on the number of title lines above a header and on the header's length.
MAX_TITLE_LINES = 20
_MAX_HEADER_CHARACTERS = 100_000

_PROVENANCE_COLUMNS = {
    "sheet": "string",
    "sheet_date": "date",
    "file": "string",
    "place": "bigint",
}
_HEADERS_SCHEMA = (
    "file string, sheet string, sheet_date date, header_no bigint, header_width int, places map<string, int>, "
    "rows_before bigint, separator string"
)


class SheetStatus(StrEnum):
    """Validation status of a sheet, ordered from most to least severe."""

    ABSENT = "absent"
    MISSING_COLUMN = "missing_column"
    MALFORMED = "malformed"
    EMPTY = "empty"
    OK = "ok"


class SheetIssue(NamedTuple):
    sheet: str
    verdict: SheetStatus
    detail: str


class SheetFile(NamedTuple):
    sheet: str
    day: date | None
    path: str


def read_sheet_files(
    spark: SparkSession,
    files: Sequence[SheetFile],
    layouts: Layouts,
    column_types: Mapping[str, str],
) -> tuple[DataFrame, list[SheetIssue]]:
    """Return the data rows of the sheet files, along with any validation issues.

    Rows have ``sheet``, ``sheet_date``, ``file``, ``place`` (1-based position) and the layouts' columns. If a layout
    has no ``row_id``, rows are numbered across the files in the order given. The driver collects one summary row
    per file, holding its record count and the first few records, which it searches for the header.
    """
    column_types = {name: column_types[name] for name in layouts.columns}
    if not files:
        return (
            create_settings_table(
                spark, [], to_ddl(_PROVENANCE_COLUMNS | column_types)
            ),
            [],
        )
    paths_by_dialect = defaultdict(list)
    for file in files:
        paths_by_dialect[layouts[file.sheet].dialect].append(file.path)
    record_dfs = [
        read_records(spark, paths, dialect)
        for dialect, paths in paths_by_dialect.items()
    ]
    records_df = union_by_name(record_dfs)
    headers, issues = _detect_headers(records_df, files, layouts)
    data_df = records_df.join(
        F.broadcast(create_settings_table(spark, headers, _HEADERS_SCHEMA)), "file"
    ).where("record_no > header_no")
    typed_df = materialize(
        _typed(data_df.selectExpr("*", f"{_cells(headers)} AS cells"), column_types),
        "sheet-rows",
    )
    release(*record_dfs)

    errors_df = (
        typed_df.where("fault IS NOT NULL")
        .groupBy("sheet", "file")
        .agg(F.min_by("fault", "place"))
    )
    issues += [
        SheetIssue(sheet, SheetStatus.MALFORMED, f"{unquote(file)}: {error}")
        for sheet, file, error in errors_df.collect()
    ]
    return typed_df.select(*_PROVENANCE_COLUMNS, *column_types), issues


def _detect_headers(
    records_df: DataFrame, files: Sequence[SheetFile], layouts: Layouts
) -> tuple[list[Row], list[SheetIssue]]:
    """Find each file's header: the first record that contains all of its sheet's expected column headers."""
    is_candidate = f"record_no <= {MAX_TITLE_LINES + 1} AND width > 0 AND length(text) <= {_MAX_HEADER_CHARACTERS}"
    candidate_sql = "struct(record_no, make_valid_utf8(text) AS text)"
    candidates_agg = F.expr(
        f"sort_array(collect_list(IF({is_candidate}, {candidate_sql}, NULL)))"
    )
    summary_df = records_df.groupBy("file").agg(F.count("*"), candidates_agg)
    summaries = {
        _strip_scheme_and_host(unquote(row.file)): row for row in summary_df.collect()
    }

    headers, issues, row_offset = [], [], 0
    for file in files:
        uri, record_count, leading_records = summaries.get(
            _strip_scheme_and_host(file.path), (None, 0, [])
        )
        expected_headers, separator = (
            layouts[file.sheet].headers,
            layouts[file.sheet].dialect.separator,
        )
        candidates = [
            (record_no, _names(text, separator)) for record_no, text in leading_records
        ]
        record_no, names = max(
            candidates,
            key=lambda candidate: len(
                set(expected_headers.values()) & set(candidate[1])
            ),
            default=(0, []),
        )
        if missing := [
            header for header in expected_headers.values() if header not in names
        ]:
            detail = (
                f"{file.path} has no header that names {', '.join(map(repr, missing))}"
            )
            issues.append(SheetIssue(file.sheet, SheetStatus.MISSING_COLUMN, detail))
            continue
        column_indexes = {
            column: names.index(header) for column, header in expected_headers.items()
        }
        header = {
            "header_no": record_no,
            "header_width": len(names),
            "places": column_indexes,
            "rows_before": row_offset,
        }
        headers.append(
            Row(
                file=uri,
                sheet=file.sheet,
                sheet_date=file.day,
                **header,
                separator=separator,
            )
        )
        row_offset += record_count - record_no
    return headers, issues


def _names(header: str, separator: str) -> list[str]:
    return [cell.strip(" ") for cell in next(csv.reader([header], delimiter=separator))]


def _cells(headers: Sequence[Row]) -> str:
    widths_by_sep = defaultdict(list)
    for header in headers:
        widths_by_sep[header.separator].append(header.header_width)
    return map_values_sql(
        "separator",
        {sep: build_cells_expr(widths, sep) for sep, widths in widths_by_sep.items()},
        array_of(()),
    )


def _strip_scheme_and_host(path: str) -> str:
    """Strip the URI scheme and host, which Spark and the file system format differently."""
    parsed = urlparse(path)
    return path.removeprefix(f"{parsed.scheme}:").removeprefix(f"//{parsed.netloc}")


def _typed(records_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast cells to their column types and flag malformed records in a ``fault`` column.

    Separator-only records, which spreadsheets leave below their data, are valid at any width.
    """
    cell_sql = "get(cells, places['{}'])".format
    column_exprs = {
        name: f"try_cast({cell_sql(name)} AS {dtype})"
        for name, dtype in column_types.items()
    }
    cast_checks = (
        (
            f"{cell_sql(name)} IS NOT NULL AND {column_exprs[name]} IS NULL",
            f"'has the unreadable {name} ' || {cell_sql(name)}",
        )
        for name, dtype in column_types.items()
        if dtype != "string"
    )
    is_row_id_missing = (
        f"map_contains_key(places, 'row_id') AND {cell_sql('row_id')} IS NULL"
    )
    checks = [
        ("NOT is_valid_utf8(text)", "'is not UTF-8'"),
        ("width IS NULL", "'has a stray quote or line break'"),
        ("length(text) < width", "NULL"),
        ("width > header_width", "'is wider than the header'"),
        (
            "width < header_width",
            "concat('is cut off after ', width, ' of ', header_width, ' cells')",
        ),
        *cast_checks,
        (
            f"{is_row_id_missing} AND coalesce({', '.join(map(cell_sql, column_types))}) IS NOT NULL",
            "'has no row_id'",
        ),
    ]
    column_exprs["row_id"] = (
        f"IF(map_contains_key(places, 'row_id'), {column_exprs['row_id']}, rows_before + place)"
    )
    return records_df.withColumn("place", F.expr("record_no - header_no")).selectExpr(
        *_PROVENANCE_COLUMNS,
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
        f"concat('record ', record_no, ' ', {case_when(checks, 'NULL')}) AS fault",
    )
