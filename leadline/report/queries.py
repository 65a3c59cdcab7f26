"""Report queries over a directory of source tables. Each returns one row per open line."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.domain import DEFAULT_RUN_DATE, LINE_KEY
from leadline.report import attributes, clearances, logistics, payments, steps
from leadline.report.notes import NOTE_SOURCES, TRACKER_NOTES
from leadline.report.ownership import FINAL_BLOCKER, build_lines_with_owners
from leadline.report.releases import CARGO_RELEASE
from leadline.report.sub_status import SUB_STATUS
from leadline.report.topics import ReportInputs, ColumnGroup, enrich_lines


def line_attributes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each line's market, placement group, priority, vendor managers and portal listing flag."""
    column_groups = [
        attributes.CLASSIFICATION,
        attributes.PORTAL_LISTING,
        attributes.VENDOR_MANAGERS,
    ]
    columns = [
        "market",
        "on_portal",
        "placement_batch",
        "priority",
        "cm",
        "sm",
        "vendor_team",
    ]
    return _part(spark, data_dir, run_date, column_groups, columns)


def ready_date_decision(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify each line's production-ready date as on schedule, an agreed delay or requiring action."""
    return _part(spark, data_dir, run_date, [attributes.READY_DATE], ["prd_decision"])


def line_prepayment_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the order's deposit status in the ledger, portal and pay run for each line."""
    return _part(
        spark,
        data_dir,
        run_date,
        [payments.DEPOSIT],
        ["ledger_status", "portal_status", "payrun_status"],
    )


def line_payment_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each line's payment terms and its invoice's submission, payment and approval status."""
    return _part(
        spark,
        data_dir,
        run_date,
        [payments.LINE_PAYMENT],
        payments.LINE_PAYMENT.line_rules,
    )


def group_payment_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the payment status of each line's batch and shipment, using the worst line status in each."""
    column_groups = [payments.BATCH_PAYMENT, payments.SHIPMENT_PAYMENT]
    return _part(
        spark,
        data_dir,
        run_date,
        column_groups,
        [column for group in column_groups for column in group.rules],
    )


def line_shipment_link(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each line's first shipment and its batch details, including freight dates."""
    columns = [*logistics.SHIPMENT_COLUMN_MAP, *logistics.BATCH_COLUMN_MAP]
    return _part(
        spark, data_dir, run_date, [logistics.SHIPMENT, logistics.BATCH], columns
    )


def line_logistics_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each line's pickup, booking, shipping and booking form status."""
    columns = ["pickup_status", "booking_status", "shipping_status", "form_status"]
    return _part(
        spark, data_dir, run_date, [logistics.MOVEMENT, logistics.BOOKING_FORM], columns
    )


def estimated_delivery_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate each line's delivery date from the furthest milestone it has reached."""
    return _part(
        spark,
        data_dir,
        run_date,
        [logistics.DELIVERY_ESTIMATE],
        ["estimated_delivery", "basis"],
    )


def batch_quality_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the inspection status of each line and its batch, and the batch's latest inspection date."""
    columns = ["qc_stage", "qc_pending", "batch_qc_pending", "max_qc_date", "qc_state"]
    return _part(spark, data_dir, run_date, [clearances.INSPECTION], columns)


def line_compliance_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return line and batch compliance status, HS code status and any master data blocker."""
    columns = ["compliance_status", "batch_compliance", "hs_status", "md_blocker"]
    return _part(
        spark,
        data_dir,
        run_date,
        [clearances.BATCH_COMPLIANCE, clearances.ITEM_DATA],
        columns,
    )


def line_label_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return whether packaging artwork and unit labels are pending for each line."""
    columns = ["packaging_pending", "packaging_code", "label_needed", "label_pending"]
    return _part(spark, data_dir, run_date, [clearances.LABELS], columns)


def line_telex_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the telex release status of each line's sea cargo."""
    return _part(
        spark,
        data_dir,
        run_date,
        [CARGO_RELEASE],
        ["supplier_telex", "sm_telex", "ffw_telex", "batch_telex"],
    )


def pending_flags_ordering(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return pending flags for the four holds and the steps through deposit payment."""
    return _part(
        spark,
        data_dir,
        run_date,
        [steps.ORDERING_FLAGS],
        _get_flag_columns(steps.ORDERING_STEPS),
    )


def pending_flags_production(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return pending flags for the steps from packaging through batch sign-off."""
    return _part(
        spark,
        data_dir,
        run_date,
        [steps.PRODUCTION_FLAGS],
        _get_flag_columns(steps.PRODUCTION_STEPS),
    )


def pending_flags_pickup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return pending flags for the steps from commercial invoice approval through pickup."""
    return _part(
        spark,
        data_dir,
        run_date,
        [steps.PICKUP_FLAGS],
        _get_flag_columns(steps.PICKUP_STEPS),
    )


def pending_flags_transit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return pending flags for the steps from shipment creation through order closing."""
    return _part(
        spark,
        data_dir,
        run_date,
        [steps.TRANSIT_FLAGS],
        _get_flag_columns(steps.TRANSIT_STEPS),
    )


def line_current_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the codes of each line's current step and all its pending steps."""
    return _part(
        spark,
        data_dir,
        run_date,
        [steps.CURRENT_STATUS],
        ["status_code", "pending_codes"],
    )


def sub_status_ordering(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return sub-statuses for lines on hold or at any step through ready-date confirmation."""
    return _get_sub_statuses_in_range(spark, data_dir, run_date, "A", "10")


def sub_status_batching(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return sub-statuses for lines at any step from planner sign-off through freight booking."""
    return _get_sub_statuses_in_range(spark, data_dir, run_date, "11", "18")


def sub_status_pickup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return sub-statuses for lines at any step from pickup scheduling through departure."""
    return _get_sub_statuses_in_range(spark, data_dir, run_date, "19", "24")


def sub_status_transit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return sub-statuses for lines at any step from bill-of-lading invoice approval through order closing."""
    return _get_sub_statuses_in_range(spark, data_dir, run_date, "25", "31")


def line_blocker_notes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each line's blocker notes from the eleven tracker sheets."""
    return _part(spark, data_dir, run_date, [TRACKER_NOTES], NOTE_SOURCES)


def line_final_blocker(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the single blocker that explains each line's status."""
    return _part(
        spark,
        data_dir,
        run_date,
        [FINAL_BLOCKER],
        ["status_code", "sub_code", "blocker"],
    )


def line_ownership(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the role, contact and team responsible for each line."""
    return build_lines_with_owners(
        ReportInputs.in_folder(spark, data_dir, run_date).store_shared()
    ).select(
        *LINE_KEY,
        "sub_status",
        "reporting_status",
        "accountable",
        "responsible",
        "responsibility",
        "contact",
        "final_team",
    )


def _part(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    topics: Sequence[ColumnGroup],
    columns: Collection[str],
) -> DataFrame:
    inputs = ReportInputs.in_folder(spark, data_dir, run_date)
    # Materialize shared inputs because the status depends on nearly every sheet and extract.
    if "status_code" in columns:
        inputs.store_shared()
    return enrich_lines(inputs, *topics).select(*LINE_KEY, *columns)


def _get_flag_columns(selected_steps: Sequence[steps.Step]) -> list[str]:
    return [step.flag for step in selected_steps]


def _get_sub_statuses_in_range(
    spark: SparkSession, data_dir: str, run_date: date, first: str, last: str
) -> DataFrame:
    codes = [step.code for step in steps.STEPS]
    lines = _part(spark, data_dir, run_date, [SUB_STATUS], ["status_code", "sub_code"])
    return lines.where(
        F.col("status_code").isin(codes[codes.index(first) : codes.index(last) + 1])
    )
