"""Document numbering, and the register that assigns a serial number to each issued pair of documents."""

from __future__ import annotations

import logging
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.functions.dates import parse_manual_date
from leadline.functions.text import is_not_blank, parse_unsigned_int
from leadline.operators.sequences import with_sequence_columns, assign_range_slices
from leadline.sources.versions import Version, VersionConflict, Versions

logger = logging.getLogger(__name__)

# A document number consists of the issue date, document type, batch ID suffix and form version.
BATCH_SUFFIX_LENGTH = 7
FORM_VERSION = "V7"

_SCHEMA = "serial bigint, row_id bigint, issued_on date, batch_id string, pl_key string, ci_key string"
_SHEET_IMPORT_PART = "from-sheet"


def build_document_numbers(issued_on: Column) -> dict[str, Column]:
    """Build the ``pl_key`` and ``ci_key`` expressions from the issue date and the ``batch_id`` column."""
    day = F.replace(issued_on.cast("string"), F.lit("-"), F.lit(""))
    suffix = F.right("batch_id", F.lit(BATCH_SUFFIX_LENGTH))
    kinds = {"pl_key": "PL", "ci_key": "CI"}
    return {
        name: F.concat(day, F.lit(f"-{kind}-"), suffix, F.lit(f"-{FORM_VERSION}"))
        for name, kind in kinds.items()
    }


def get_worklist(tracker_rows: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``batch_id`` for each worklist row with a non-blank batch ID."""
    worklist_rows = tracker_rows.where(
        (F.col("sheet") == "doc_worklist") & is_not_blank("key_cell")
    )
    return worklist_rows.select("row_id", F.trim("key_cell").alias("batch_id"))


class DocumentRegister:
    """An append-only register. Each run adds one labeled part and never modifies earlier ones.

    Uses optimistic concurrency control: a part is committed only if no other was added since its serial numbers
    were assigned. Otherwise the run renumbers the worklist and retries, so serial numbers are gapless and unique.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._parts = Versions(spark, folder)

    def entries(self) -> DataFrame:
        """Return all committed entries."""
        return self._read(*self._parts.finished())

    def issue(
        self, tracker_rows: DataFrame, run_date: date, run_id: str | None = None
    ) -> DataFrame:
        """Register the worklist and return the new entries.

        The idempotency key is ``run_id``, which defaults to the run date and a fingerprint of the worklist.
        A different worklist on the same day is therefore registered too, while a rerun appends nothing and
        returns the original run's entries.
        """
        batches = get_worklist(tracker_rows)
        count, fingerprint = batches.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64("row_id", "batch_id")))
        ).first()
        label = (
            f"run-{run_id}" if run_id else f"run-{run_date}-{count}-{fingerprint or 0}"
        )
        numbered = cache(
            lambda: with_sequence_columns(
                assign_range_slices(batches, [], ["row_id"]), [], ["row_id"]
            )
        )
        while not (parts := self._parts.finished()) or label not in {
            part.label for part in parts
        }:
            try:
                if parts:
                    serial = F.col("position") + self._last_serial(parts)
                    self._append(
                        numbered().withColumns(
                            {"serial": serial, "issued_on": F.lit(run_date)}
                        ),
                        label,
                        parts,
                    )
                else:
                    self._append(
                        _extract_sheet_entries(tracker_rows), _SHEET_IMPORT_PART, parts
                    )
            except VersionConflict as conflict:
                logger.info("%s; reading the register again", conflict)

        total = tracker_rows.where(F.col("sheet") == "doc_worklist").count()
        logger.info(
            "batches: %d listed, %d succeeded, %d failed (blank id)",
            total,
            count,
            total - count,
        )
        return self._read(self._parts.labelled(label))

    def _last_serial(self, parts: list[Version]) -> int:
        for part in reversed(parts):
            entry_count, serial = (
                self._read(part).agg(F.count("*"), F.max_by("serial", "row_id")).first()
            )
            if entry_count:
                return serial or 0
        return 0

    def _append(self, entries: DataFrame, label: str, parts: list[Version]) -> None:
        numbered = entries.select("serial", "row_id", "issued_on", "batch_id")
        with self._parts.writing(label, after=parts) as path:
            numbered.withColumns(
                build_document_numbers(F.col("issued_on"))
            ).write.parquet(path)

    def _read(self, *parts: Version) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(*(part.path for part in parts))


def _extract_sheet_entries(tracker_rows: DataFrame) -> DataFrame:
    """Extract entries from the manually maintained register sheet to seed the stored register."""
    return tracker_rows.where(F.col("sheet") == "doc_register").select(
        parse_unsigned_int("main_cell").alias("serial"),
        "row_id",
        parse_manual_date("side_cell").cast("date").alias("issued_on"),
        F.col("key_cell").alias("batch_id"),
    )
