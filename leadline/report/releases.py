"""Telex release status of sea cargo at each stage: supplier, sourcing manager, then forwarder."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadline.operators.lookups import Lookup
from leadline.report.logistics import SHIPMENT
from leadline.report.topics import (
    BATCH_JOIN_KEY,
    SHIPMENT_JOIN_KEY,
    ReportInputs,
    ColumnGroup,
)
from leadline.trackers.gates import get_sheet_verdicts
from leadline.warehouse.shipments import release_state, aggregate_shipment_releases


def _build_release_lookups(inputs: ReportInputs) -> list[Lookup]:
    release_dates = inputs.extracts.release_dates
    batch_releases = release_dates.groupBy("batch_id").agg(
        release_state(F.count("supplier_date") > 0).alias("batch_release")
    )
    return [
        Lookup(BATCH_JOIN_KEY, batch_releases),
        Lookup(SHIPMENT_JOIN_KEY, aggregate_shipment_releases(release_dates)),
        Lookup(
            SHIPMENT_JOIN_KEY,
            get_sheet_verdicts(inputs.sheets, "telex_ffw", "forwarder_verdict"),
        ),
        Lookup(
            SHIPMENT_JOIN_KEY,
            get_sheet_verdicts(inputs.sheets, "telex_supplier", "supplier_verdict"),
        ),
    ]


def _build_release_status_expr(
    condition: str, status_column: str, unrecorded: str = "Not Released"
) -> str:
    return f"IF({condition}, 'Released', coalesce({status_column}, '{unrecorded}'))"


# Stages are derived in reverse order because a later release implies the earlier ones.
CARGO_RELEASE = ColumnGroup(
    needs=[SHIPMENT],
    reads=["batch_id"],
    lookups=_build_release_lookups,
    rules={
        "ffw_telex": _build_release_status_expr(
            "shipment_number IS NULL OR substatus = 'Delivered' OR forwarder_status = 'Released'",
            "forwarder_verdict",
        ),
        "sm_telex": _build_release_status_expr(
            "ffw_telex = 'Released'", "supplier_status"
        ),
        "supplier_telex": _build_release_status_expr(
            "sm_telex = 'Released'", "supplier_verdict"
        ),
        "batch_telex": _build_release_status_expr(
            "ffw_telex = 'Released'", "batch_release", unrecorded="Released"
        ),
    },
)
