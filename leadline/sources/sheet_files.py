"""Load and validate manually maintained sheets from a folder of spreadsheet exports::

    trackers/sheet=<name>/sheet_date=<yyyy-MM-dd or undated>/*.csv
    mappings/sheet=<name>/*.csv
    overrides.json      a list of rules, or a folder of files with one rule per line

Exports start with a byte-order mark and may have title lines above the header, LF or CRLF line endings,
and multiline cells. Users also add and reorder columns, so column positions are resolved from each file's
header, using the names defined in ``sheet_layouts``. A file either loads completely or fails the load with
an error that names it. When a run date is given, partitions for other dates are pruned without being listed.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.operators.concurrency import run_concurrently
from leadline.operators.stacking import union_by_name
from leadline.sources.files import Folder
from leadline.sources.rule_files import read_rule_file
from leadline.sources.schemas import SCHEMAS
from leadline.sources.sheet_layouts import (
    MAPPING_COLUMNS,
    LayoutFile,
    load_mapping_layouts,
    load_tracker_layouts,
)
from leadline.sources.sheet_rows import (
    SheetIssue,
    SheetFile,
    SheetStatus,
    read_sheet_files,
)
from leadline.sources.tables import SourceError, Tables, create_settings_table
from leadline.trackers.sheets import get_sheet_date

UNDATED = "undated"
RULES_SHEET = "overrides"

# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Sheets(NamedTuple):
    """The ``rows`` parsed by ``sheet_rows``, validation ``faults``, and the expected date of each ``required`` sheet."""

    rows: DataFrame
    faults: Collection[SheetIssue]
    required: dict[str, date | None]

    def sound_rows(self) -> DataFrame:
        """Return the rows that have a ``row_id``, or raise one ``SourceError`` listing every invalid sheet and file."""
        if self.faults:
            raise SourceError(
                "; ".join(
                    f"sheet {issue.sheet}: {issue.detail}"
                    for issue in sorted(self.faults)
                )
            )
        return self.rows.where("row_id IS NOT NULL")

    def verdicts(self) -> DataFrame:
        """Return the status of each required sheet. ``records`` and ``distinct_keys`` are null for invalid sheets."""

        def summarize_issues(sheet: str) -> tuple[str | None, str | None]:
            issues = [
                issue
                for status in SheetStatus
                for issue in sorted(self.faults)
                if issue[:2] == (sheet, status)
            ]
            return (
                (issues[0].verdict.value, "; ".join(issue.detail for issue in issues))
                if issues
                else (None, None)
            )

        status_rows = (
            (sheet, str(day or UNDATED), *summarize_issues(sheet))
            for sheet, day in self.required.items()
        )
        schema = "sheet string, day string, fault string, detail string"
        required_df = create_settings_table(self.rows.sparkSession, status_rows, schema)
        counts_df = self.rows.groupBy(
            "sheet", F.expr(f"coalesce(string(sheet_date), '{UNDATED}') AS day")
        ).agg(
            F.count("*").alias("records"),
            F.expr("count(DISTINCT nullif(key_cell, '')) AS distinct_keys"),
        )
        return required_df.join(counts_df, ["sheet", "day"], "left").selectExpr(
            "sheet",
            f"coalesce(fault, IF(records > 0, '{SheetStatus.OK}', '{SheetStatus.EMPTY}')) AS verdict",
            *(
                f"IF(fault IS NULL, coalesce({name}, 0), NULL) AS {name}"
                for name in ("records", "distinct_keys")
            ),
            "detail",
        )


def with_exported_sheets(
    tables: Tables, folder: str, run_date: date, layout_file: LayoutFile = None
) -> Tables:
    """Return the source tables with the run date's ``tracker_rows`` and ``mapping_rows`` loaded from exported files."""
    spark = tables.spark
    rules_path = f"{folder}/overrides.json"
    return tables.replacing(
        tracker_rows=partial(
            load_tracker_files, spark, f"{folder}/trackers", run_date, layout_file
        ),
        mapping_rows=partial(
            load_mapping_files, spark, f"{folder}/mappings", rules_path, layout_file
        ),
    )


def validate_sheet_folder(
    spark: SparkSession, folder: str, run_date: date, layout_file: LayoutFile = None
) -> DataFrame:
    """Return the status of every sheet required for the run date, using the same checks as the loaders."""
    readers = [
        partial(read_trackers, spark, f"{folder}/trackers", run_date, layout_file),
        partial(
            read_mappings,
            spark,
            f"{folder}/mappings",
            f"{folder}/overrides.json",
            layout_file,
        ),
    ]
    return union_by_name(
        sheets.verdicts() for sheets in run_concurrently(spark, readers)
    )


def load_tracker_files(
    spark: SparkSession,
    folder: str,
    run_date: date | None = None,
    layout_file: LayoutFile = None,
) -> DataFrame:
    """Load the exported tracker sheets into one DataFrame with the ``tracker_rows`` schema.

    Empty cells become null and all others are preserved exactly. Raises ``SourceError`` if a file has an incomplete
    header, malformed quoting, a record with fewer or more cells than its header, or an unparseable number. When a
    run date is given, it also raises if a required sheet has no file; a header-only file counts as an empty sheet.
    """
    df = read_trackers(spark, folder, run_date, layout_file).sound_rows()
    return df.select(
        "row_id", "sheet", "sheet_date", "key_cell", "main_cell", "side_cell", "note"
    )


def load_mapping_files(
    spark: SparkSession, folder: str, rules_path: str, layout_file: LayoutFile = None
) -> DataFrame:
    """Load the exported mapping sheets and override rules into one DataFrame with the ``mapping_rows`` schema."""
    return (
        read_mappings(spark, folder, rules_path, layout_file)
        .sound_rows()
        .select(*SCHEMAS["mapping_rows"])
    )


def read_trackers(
    spark: SparkSession,
    folder: str,
    run_date: date | None,
    layout_file: LayoutFile = None,
) -> Sheets:
    """Read the undated sheets and those for the run date's business day, or all partitions if no run date is given."""
    layouts = load_tracker_layouts(layout_file)
    target_date = run_date and get_sheet_date(run_date)
    if not target_date and not Folder(spark, folder).exists():
        raise SourceError(f"{folder} does not exist")
    files = [
        SheetFile(sheet, sheet_date, path)
        for sheet, sheet_folder in _list_sheet_folders(spark, folder)
        for sheet_date in (
            [None, target_date] if target_date else _days(spark, sheet_folder)
        )
        for path in _list_visible_paths(
            spark, f"{sheet_folder}/sheet_date={sheet_date or UNDATED}"
        )
    ]
    df, issues = read_sheet_files(spark, files, layouts, SCHEMAS["tracker_rows"])
    required = {
        sheet: target_date if layouts[sheet].is_daily else None
        for sheet in layouts.required()
        if target_date
    }
    for sheet, sheet_date in required.items() - {file[:2] for file in files}:
        issues.append(
            SheetIssue(
                sheet,
                SheetStatus.ABSENT,
                f"{folder}/sheet={sheet}/sheet_date={sheet_date or UNDATED} has no file",
            )
        )
    return Sheets(df, issues, required)


def read_mappings(
    spark: SparkSession, folder: str, rules_path: str, layout_file: LayoutFile = None
) -> Sheets:
    layouts = load_mapping_layouts(layout_file)
    column_types = SCHEMAS["mapping_rows"]
    folders = _list_sheet_folders(spark, folder)
    files = [
        SheetFile(sheet, None, path)
        for sheet, sheet_folder in folders
        for path in _list_visible_paths(spark, sheet_folder)
    ]
    df, issues = read_sheet_files(spark, files, layouts, column_types)
    for sheet in set(layouts.required()) - {file.sheet for file in files}:
        issues.append(
            SheetIssue(sheet, SheetStatus.ABSENT, f"{folder}/sheet={sheet} has no file")
        )
    try:
        rules_df = read_rule_file(
            spark, rules_path, {name: column_types[name] for name in MAPPING_COLUMNS}
        )
        df = union_by_name(
            [df, rules_df.drop("place").withColumn("sheet", F.lit(RULES_SHEET))]
        )
    except SourceError as error:
        status = (
            SheetStatus.MALFORMED
            if Folder(spark, rules_path).exists()
            else SheetStatus.ABSENT
        )
        issues.append(SheetIssue(RULES_SHEET, status, str(error)))
    return Sheets(df, issues, dict.fromkeys([*layouts.required(), RULES_SHEET]))


def _list_visible_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths in a folder, excluding the hidden ones that Spark also ignores."""
    return [
        f"{folder}/{name}"
        for name in sorted(Folder(spark, folder).names())
        if not name.startswith(("_", "."))
    ]


def _list_sheet_folders(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    for path in _list_visible_paths(spark, Folder(spark, folder).qualified()):
        key, _, value = path.rpartition("/")[2].partition("=")
        if key == "sheet":
            yield "" if value == _HIVE_DEFAULT_PARTITION else unquote(value), path


def _days(spark: SparkSession, sheet_folder: str) -> Iterator[date | None]:
    for path in _list_visible_paths(spark, sheet_folder):
        partition_value = path.removeprefix(f"{sheet_folder}/sheet_date=")
        try:
            sheet_date = (
                None
                if partition_value == UNDATED
                else date.fromisoformat(partition_value)
            )
        except ValueError:
            sheet_date = None
        if partition_value != str(sheet_date or UNDATED):
            raise SourceError(
                f"{path} is named neither sheet_date=<yyyy-MM-dd> nor sheet_date={UNDATED}"
            )
        yield sheet_date
