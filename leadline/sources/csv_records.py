"""Parallel reader for multiline CSV files, with one task per file split.

Spark's multiline reader processes each file in a single task, because a split cannot tell whether it starts inside
a quoted field. That depends only on the parity of the preceding quote count. This reader summarizes each split for
both parities, resolves the actual one with a prefix scan over the summaries, and then numbers the records within
each split. Field parsing is delegated to Spark's CSV parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.functions.sql import array_of, case_when, literal
from leadline.operators.lookups import Lookup, join_lookups
from leadline.sources.csv_dialects import DEFAULT_DIALECT, Dialect
from leadline.sources.scratch import materialize, release

# No spreadsheet row is longer. A larger record implies an unclosed quote and must not grow to the rest of the file.
MAX_RECORD_BYTES = 64 << 20

_QUOTED_CELL_PATTERN = r'(?<=\A|[{separator}])"(?:[^"]++|"")*+"(?=[{separator}]|\z)'
# The CSV parser drops U+0000 and treats U+FFFF as a line ending, so both are escaped with a U+FFFE prefix.
_SPECIAL_CHAR_ESCAPES = {
    rf"'\u{code}'": rf"'\ufffe{n}'" for n, code in enumerate(["fffe", "ffff", "0000"])
}
_PRECEDING_LINES_WINDOW = "OVER (PARTITION BY file, split ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_PRECEDING_SPLITS_WINDOW = "OVER (PARTITION BY file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def read_records(
    spark: SparkSession,
    files: Sequence[str],
    dialect: Dialect = DEFAULT_DIALECT,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read CSV files into a scratch table of ``file``, ``record_no`` (1-based), ``text`` and ``width`` (field count).

    LF and CRLF line endings may be mixed. A byte-order mark is dropped and empty lines are skipped. ``width`` is
    null for malformed records: those with a stray or unclosed quote, or a line break outside quotes.
    """
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", file) for file in files]
    lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS number",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
        r"value NOT IN ('', '\r') AS is_filled",
        f"{dialect.decoded('value')} AS text",
    )
    lines = materialize(lines, "csv-lines")
    # Strip the trailing CR by byte offset, since counting characters would mask a malformed character before it.
    records = _merge_multiline_records(
        _assign_record_numbers(lines), max_record_bytes
    ).withColumn(
        "text",
        F.expr(
            r"string(substr(binary(text), 1, octet_length(text) - int(endswith(text, '\r'))))"
        ),
    )
    quoted_cell_regex = literal(
        _QUOTED_CELL_PATTERN.format(separator=dialect.separator)
    )
    unquoted_df = records.selectExpr(
        "*", f"regexp_replace(text, {quoted_cell_regex}, '') AS bare"
    )
    separator_count_expr = (
        f"length(bare) - length(replace(bare, {literal(dialect.separator)}))"
    )
    width_expr = (
        rf"""IF(bare RLIKE '["\r\n]', NULL, {separator_count_expr} + 1) AS width"""
    )
    result_df = materialize(
        unquoted_df.selectExpr(*records.columns, width_expr), "csv-records"
    )
    release(lines)
    return result_df


def build_cells_expr(
    widths: Iterable[int], separator: str = DEFAULT_DIALECT.separator
) -> str:
    """Build SQL that parses a record with one of the given widths into an array. Empty fields become null."""
    escape_expr, unescape_expr = "text", "cell"
    for character, escape_sequence in _SPECIAL_CHAR_ESCAPES.items():
        escape_expr = f"replace({escape_expr}, {character}, {escape_sequence})"
    for character, escape_sequence in reversed(_SPECIAL_CHAR_ESCAPES.items()):
        unescape_expr = f"replace({unescape_expr}, {escape_sequence}, {character})"

    def build_parse_expr(width: int) -> str:
        names = [f"c{n}" for n in range(width)]
        options = f"""map('escape', '"', 'sep', {literal(separator)})"""
        row_expr = f"""from_csv({escape_expr}, '{", ".join(f"{name} string" for name in names)}', {options})"""
        return f"transform(array({row_expr}), parsed -> {array_of(f'parsed.{name}' for name in names)})[0]"

    cells_expr = case_when(
        (
            (f"width = {width}", build_parse_expr(width))
            for width in sorted(set(widths))
        ),
        array_of(()),
    )
    return f"transform({cells_expr}, cell -> nullif({unescape_expr}, ''))"


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``record_no`` and an ``is_inside`` flag for lines that start inside a quoted field."""
    local_parity_df = lines.selectExpr(
        "*", f"coalesce(sum(flips) {_PRECEDING_LINES_WINDOW}, 0) % 2 AS parity"
    )
    split_summary_df = local_parity_df.groupBy("file", "split").agg(
        F.sum("flips").alias("flips"),
        F.expr(
            "array(count_if(is_filled AND parity = 0), count_if(is_filled AND parity = 1)) AS starts"
        ),
    )
    split_parity_df = split_summary_df.selectExpr(
        "*",
        f"int(coalesce(sum(flips) {_PRECEDING_SPLITS_WINDOW}, 0) % 2) AS parity_before",
    )
    split_offsets_df = split_parity_df.selectExpr(
        "file",
        "split",
        "parity_before",
        f"coalesce(sum(starts[parity_before]) {_PRECEDING_SPLITS_WINDOW}, 0) AS records_before",
    )
    flagged_df = local_parity_df.join(split_offsets_df, ["file", "split"]).withColumn(
        "is_inside", F.expr("parity <> parity_before")
    )
    record_start_expr = "int(NOT is_inside)"
    return flagged_df.where("is_filled OR is_inside").selectExpr(
        "*",
        f"records_before + coalesce(sum({record_start_expr}) {_PRECEDING_LINES_WINDOW}, 0) + {record_start_expr} AS record_no",
    )


def _merge_multiline_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Merge lines into records, shuffling only the multiline ones.

    An oversized record is truncated to its first line, which contains the unclosed quote.
    """
    is_single_line = F.expr("NOT is_inside AND flips = 0")
    record_key = ["file", "record_no"]
    fragments_df = lines.where(~is_single_line)
    record_sizes_df = fragments_df.groupBy(*record_key).agg(
        F.sum(F.octet_length("text") + 1).alias("size")
    )
    with_size_df = join_lookups(
        fragments_df, Lookup(record_key, record_sizes_df), spread_by=["number"]
    )
    filtered_df = with_size_df.where(f"size <= {max_record_bytes} OR NOT is_inside")
    merged_text = F.expr(
        r"array_join(sort_array(collect_list(struct(split, number, text))).text, '\n') AS text"
    )
    return (
        lines.where(is_single_line)
        .select(*record_key, "text")
        .union(filtered_df.groupBy(*record_key).agg(merged_text))
    )
