"""Build the order book from the snapshot history of order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.dates import DOTTED_DAY, DOTTED_MINUTE
from leadline.functions.terms import split_by_position
from leadline.functions.text import (
    before,
    is_not_blank,
    null_as_empty,
    parse_unsigned_int,
)
from leadline.operators.picking import first_per_key
from leadline.operators.sieve import mark_candidates

# Terminal order statuses.
CLOSED_STATUSES = ("Closed", "Legacy Closed", "Fully Billed")
# Memo that identifies intercompany transfers, which are not tracked.
INTERCOMPANY_MEMO = "import_ic_flow"

OPEN_LINE_COLUMNS = """
    document_number line_id line_ref id date_created subsidiary_no_hierarchy scm_associated_brands po_vendor vendor_id
    supplier_confirmation_status final_status scm_po_scm_memo marketplace_header supplier_payment_terms incoterms item
    asin quantity quantity_fulfilled quantity_on_shipments quantity_billed item_rate currency item_rate_eur
    amount_foreign_currency first_prd prd planned_prd accepted_prd prd_status confirmed_crd quality_control_date
    quality_control_status im_line_signoff sm_line_signoff production_status batch_id wh_type considered_for_anti_po
    prd_reconfirmation prd_change_reason invoice_number invoice_status historical_anti_po pending_units pending_value
""".split()


def has_open_status() -> Column:
    return ~F.col("final_status").isin(*CLOSED_STATUSES)


def is_external() -> Column:
    return ~F.col("scm_po_scm_memo").eqNullSafe(INTERCOMPANY_MEMO)


def has_pending_units() -> Column:
    return F.col("quantity") > F.col("quantity_fulfilled")


def _is_open() -> Column:
    return F.coalesce(
        has_open_status() & has_pending_units() & is_external(), F.lit(False)
    )


def filter_numbered_orders(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(is_not_blank("document_number"))


def derive_line_states(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with an order number and add ``is_open``, ``pending_units`` and ``pending_value``."""
    pending_units = F.col("quantity") - F.col("quantity_fulfilled")
    return filter_numbered_orders(snapshots).withColumns(
        {
            "is_open": _is_open(),
            "pending_units": pending_units,
            "pending_value": pending_units * F.col("item_rate_eur"),
        }
    )


def get_latest_states(states: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return the latest state per key. Break ties by preferring open rows, then the highest ``row_id``."""
    return first_per_key(
        states, keys, F.desc("snapshot_datetime"), F.desc("is_open"), F.desc("row_id")
    )


def get_latest_snapshots(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest snapshot per key, whether open or closed."""
    return first_per_key(snapshots, keys, F.desc("snapshot_datetime"), F.desc("row_id"))


def line_keys(snapshots: DataFrame) -> DataFrame:
    """Build the ``po_line_unique_key`` lookup used by shipments, covering both open and closed lines.

    ``batch_id`` comes from the latest snapshot, and ``line_id`` from the latest snapshot with pending units.
    """
    recency = F.struct("snapshot_datetime", "row_id")
    grouped = snapshots.where("po_line_unique_key IS NOT NULL").groupBy(
        "po_line_unique_key"
    )
    return grouped.agg(
        F.max_by("batch_id", recency).alias("batch_id"),
        F.max_by("line_id", F.when(has_pending_units(), recency)).alias("line_id"),
        F.bool_or(has_pending_units()).alias("was_awaited"),
    )


def line_ends(snapshots: DataFrame) -> DataFrame:
    """Summarize each line's history: ``last_seen``, ``last_seen_unclosed``, and ``is_open`` as of its latest snapshot.

    Reads only a few columns and requires no sort.
    """
    snapshot_ts = F.col("snapshot_datetime")
    last_open_ts = F.max(F.when(_is_open(), snapshot_ts))
    return snapshots.groupBy(*LINE_KEY).agg(
        F.max(snapshot_ts).alias("last_seen"),
        F.max(F.when(has_open_status(), snapshot_ts)).alias("last_seen_unclosed"),
        (F.bool_or(_is_open()) & last_open_ts.eqNullSafe(F.max(snapshot_ts))).alias(
            "is_open"
        ),
    )


def get_open_orders(ends: DataFrame) -> DataFrame:
    """Return open orders as defined by ``get_keys_open_on_last_day``, computed from the output of ``line_ends``."""
    is_open = F.max("last_seen").cast("date") == F.max("last_seen_unclosed").cast(
        "date"
    )
    return (
        ends.groupBy("document_number")
        .agg(is_open.alias("is_open"))
        .where("is_open")
        .select("document_number")
    )


def open_lines(snapshots: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Return one row per open line with pending units. An older open snapshot never reopens a line.

    When reading most columns, pass the materialized ``line_ends`` of the same snapshots as ``ends``. The result is the
    same, but little more than the latest load of each open line is sorted and shuffled, instead of the full history.
    """
    derived_cols = {
        "line_ref": F.concat(
            "document_number", null_as_empty("item"), F.col("line_id").cast("string")
        ),
        "vendor_id": parse_unsigned_int(before("po_vendor", " ")),
        "date_created": DOTTED_MINUTE.date("date_created"),
        "first_prd": DOTTED_DAY.date("first_prd"),
        "accepted_prd": DOTTED_DAY.date("accepted_prd"),
    }
    states = derive_line_states(snapshots)
    latest_states = (
        get_latest_states(states)
        if ends is None
        else _get_latest_unless_closed(states, ends)
    )
    return (
        latest_states.where("is_open")
        .withColumns(derived_cols)
        .selectExpr(*OPEN_LINE_COLUMNS)
    )


def _get_latest_unless_closed(states: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the latest state of each line not known to be closed, prefiltering to reduce the shuffle.

    Prefilter false positives are removed by deduplication or by the anti join on closed lines.
    Rows with a null ``line_id`` cannot match in that join, so they all bypass the prefilter.
    """
    latest_open_keys = ends.where("is_open").selectExpr(
        *LINE_KEY, "last_seen AS snapshot_datetime"
    )
    candidates = mark_candidates(states, latest_open_keys, "_may_decide").where(
        "_may_decide OR line_id IS NULL"
    )
    return get_latest_states(candidates.drop("_may_decide")).join(
        ends.where("NOT is_open").select(*LINE_KEY), list(LINE_KEY), "anti"
    )


def get_keys_open_on_last_day(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have a row with an open status on their latest snapshot date."""
    snapshot_date = F.col("snapshot_datetime").cast("date")
    open_flags = snapshots.groupBy(*keys).agg(
        (F.max(snapshot_date) == F.max(F.when(has_open_status(), snapshot_date))).alias(
            "is_open"
        )
    )
    return open_flags.where("is_open").select(*keys)


def parse_payment_terms(snapshots: DataFrame) -> DataFrame:
    """Parse the distinct payment terms in each line's history into payment shares and credit days."""
    terms = snapshots.where("po_line_unique_key IS NOT NULL").select(
        "po_line_unique_key", "supplier_payment_terms"
    )
    return terms.distinct().withColumns(split_by_position("supplier_payment_terms"))
