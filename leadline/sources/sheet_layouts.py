"""Layout configuration for manually maintained sheets: required sheets, header names and CSV dialects."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from leadline.sources.csv_dialects import DEFAULT_DIALECT, Dialect
from leadline.sources.tables import SourceError
from leadline.trackers.sheets import DAILY_SHEETS, UNDATED_SHEETS

EXAMPLE_LAYOUT = Path(__file__).with_name("example_layout.toml")

TRACKER_COLUMNS = ("row_id", "key_cell", "main_cell", "side_cell", "note")
MAPPING_COLUMNS = ("row_id", "key_cell", "main_cell")
# The mapping sheets exported as CSV, each with its additional columns.
MAPPING_SHEETS = {
    "blockers": (),
    "buffers": ("buffer_days", "keep_future"),
    "memo": (),
    "status": ("reporting_status", "accountable", "responsible"),
    "teams": (),
    "vendors": ("cm", "sm"),
}
# Wildcard key in a layout file; applies to every sheet without its own entry.
ANY_SHEET = "*"
# These keys can be set per sheet, or at the top level as defaults for all sheets.
_DIALECT_KEYS = ("separator", "encoding")

# Path to a layout file, or None if the sheet headers already match the column names.
LayoutFile = Path | str | None


@dataclass(frozen=True)
class SheetLayout:
    """``headers`` maps each column to its header in the file. Without ``row_id``, rows are numbered in file order."""

    headers: Mapping[str, str]
    is_required: bool = False
    is_daily: bool = False
    dialect: Dialect = DEFAULT_DIALECT


@dataclass(frozen=True)
class Layouts:
    """The layouts of either the tracker or the mapping sheets, and the ``columns`` allowed in them."""

    columns: tuple[str, ...]
    by_sheet: Mapping[str, SheetLayout]

    def __getitem__(self, sheet: str) -> SheetLayout:
        return self.by_sheet.get(sheet) or self.by_sheet[ANY_SHEET]

    def required(self) -> list[str]:
        return sorted(
            sheet for sheet, layout in self.by_sheet.items() if layout.is_required
        )


def load_tracker_layouts(layout_file: LayoutFile = None) -> Layouts:
    return _load_layouts(
        layout_file,
        "trackers",
        TRACKER_COLUMNS,
        dict.fromkeys(DAILY_SHEETS + UNDATED_SHEETS, ()),
    )


def load_mapping_layouts(layout_file: LayoutFile = None) -> Layouts:
    return _load_layouts(layout_file, "mappings", MAPPING_COLUMNS, MAPPING_SHEETS)


def _load_layouts(
    path: LayoutFile,
    section: str,
    common_columns: tuple[str, ...],
    standard_sheets: Mapping[str, tuple[str, ...]],
) -> Layouts:
    config = _read(path)
    entries = config.get(section, {})
    columns = common_columns + tuple(
        name for extra_columns in standard_sheets.values() for name in extra_columns
    )

    def build_layout(sheet: str) -> SheetLayout:
        entry = entries.get(sheet, entries.get(ANY_SHEET, {}))
        expected_types = {
            **dict.fromkeys(columns + _DIALECT_KEYS, str),
            "required": bool,
            "daily": bool,
        }
        if not isinstance(entry, dict) or any(
            type(value) is not expected_types.get(key) for key, value in entry.items()
        ):
            allowed = f"headers for {', '.join(columns)}, and 'separator', 'encoding', 'required' and 'daily'"
            raise SourceError(f"{path}: {section}.{sheet} may have {allowed}")
        custom_headers = {
            column: header for column, header in entry.items() if column in columns
        }
        headers = custom_headers or {
            column: column for column in common_columns + standard_sheets.get(sheet, ())
        }
        if "key_cell" not in headers:
            raise SourceError(f"{path}: {section}.{sheet} names no header for key_cell")
        is_required = sheet != ANY_SHEET and entry.get("required", True)
        is_daily = section == "trackers" and entry.get("daily", sheet in DAILY_SHEETS)
        try:
            dialect = Dialect(
                **{
                    key: value
                    for key, value in (config | entry).items()
                    if key in _DIALECT_KEYS
                }
            )
        except ValueError as error:
            raise SourceError(f"{path}: for {section}.{sheet} {error}") from error
        return SheetLayout(headers, is_required, is_daily, dialect)

    return Layouts(
        columns,
        {
            sheet: build_layout(sheet)
            for sheet in (*standard_sheets, *entries, ANY_SHEET)
        },
    )


def _read(path: LayoutFile) -> dict:
    try:
        config = (
            tomllib.loads(Path(path).read_text(encoding="utf-8-sig")) if path else {}
        )
    except (OSError, ValueError) as error:
        raise SourceError(f"{path} cannot be read: {error}") from error
    if unknown_keys := config.keys() - {"trackers", "mappings", *_DIALECT_KEYS}:
        raise SourceError(
            f"{path} has {sorted(unknown_keys)} beside 'trackers', 'mappings', 'separator' and 'encoding'"
        )
    return config
