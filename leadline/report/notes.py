"""Second-level ("L2") blocker notes for each line, looked up from the tracker sheets."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import functions as F

from leadline.operators.lookups import Lookup
from leadline.report.logistics import SHIPMENT
from leadline.report.topics import (
    BATCH_JOIN_KEY,
    LINE_REF_JOIN_KEY,
    ORDER_JOIN_KEY,
    SHIPMENT_JOIN_KEY,
    ReportInputs,
    ColumnGroup,
)
from leadline.trackers.blockers import get_blocker_entries


class NoteSource(NamedTuple):
    """The source of a note: sheet name, display title and join key."""

    sheet: str
    title: str
    key: tuple[str, ...]

    @property
    def when_unlisted(self) -> str:
        return f"Not in {self.title} Sheet"


NOTE_SOURCES = {
    "l2_compliance": NoteSource("compliance", "Compliance", LINE_REF_JOIN_KEY),
    "l2_prd": NoteSource("prd", "PRD", LINE_REF_JOIN_KEY),
    "l2_cprd": NoteSource("cprd", "CPRD", LINE_REF_JOIN_KEY),
    "l2_g2": NoteSource("g2", "G2", LINE_REF_JOIN_KEY),
    "l2_qc": NoteSource("qc", "QC", LINE_REF_JOIN_KEY),
    "l2_pi": NoteSource("prepayment", "PI", ORDER_JOIN_KEY),
    "l2_g4": NoteSource("g4", "G4", BATCH_JOIN_KEY),
    "l2_spd": NoteSource("spd", "SPD", BATCH_JOIN_KEY),
    "l2_pickup": NoteSource("ffw_status", "FFW", BATCH_JOIN_KEY),
    "l2_telex_supplier": NoteSource("telex_supplier", "Telex", BATCH_JOIN_KEY),
    "l2_telex_ffw": NoteSource("telex_ffw", "FFW Telex", SHIPMENT_JOIN_KEY),
}


def _build_note_lookups(inputs: ReportInputs) -> list[Lookup]:
    """Build one lookup per join key, aggregating all sheets that share the key in a single pass."""
    sources_by_key: dict[tuple[str, ...], dict[str, NoteSource]] = defaultdict(dict)
    for column, source in NOTE_SOURCES.items():
        sources_by_key[source.key][column] = source

    lookups = []
    for join_key, sources in sources_by_key.items():
        entries = get_blocker_entries(
            inputs.sheets, [source.sheet for source in sources.values()]
        )
        first_blocker_exprs = (
            F.expr(
                f"min_by(blocker, row_id) FILTER (WHERE sheet = '{source.sheet}') AS {column}"
            )
            for column, source in sources.items()
        )
        defaults = {column: source.when_unlisted for column, source in sources.items()}
        lookups.append(
            Lookup(
                join_key,
                entries.groupBy("lookup_key").agg(*first_blocker_exprs),
                defaults,
            )
        )
    return lookups


TRACKER_NOTES = ColumnGroup(
    needs=[SHIPMENT], reads=["line_ref", "batch_id"], lookups=_build_note_lookups
)
