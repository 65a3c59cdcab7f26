"""Three-way match of purchase orders, shipments and receipts, and vendor bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.sql import case_when, literal
from leadline.operators.stacking import union_by_name
from leadline.warehouse.bills import get_invoice_lines
from leadline.warehouse.orders import get_latest_snapshots

_LINE_KEY = "po_line_unique_key"
# A bill may differ from the ordered price by up to 99 cents.
PRICE_TOLERANCE_EUR = 0.995

# Match statuses in descending order of severity. A line that matches no rule is 'incomplete'.
MATCH_STATUS_RULES = {
    "no_order": "is_ordered IS NULL",
    "no_quantity": "ordered_units IS NULL",
    "over_shipped": "shipped_units > ordered_units",
    "over_received": "received_units > ordered_units",
    "over_billed": "billed_units > ordered_units",
    "price_gap": f"abs(billed_eur - billed_units * rate) > {PRICE_TOLERANCE_EUR}D",
    "matched": "received_units = ordered_units AND billed_units = ordered_units",
}


def three_way_match(
    snapshots_df: DataFrame, shipment_lines_df: DataFrame, bills_df: DataFrame
) -> DataFrame:
    """Return one row per line key found in any of the three sources, with its quantities and match status.

    The sources are unioned and aggregated once, which avoids two full outer joins.
    """
    ordered_df = get_latest_snapshots(snapshots_df, [_LINE_KEY]).selectExpr(
        _LINE_KEY,
        "true AS is_ordered",
        "quantity AS ordered_units",
        "item_rate_eur AS rate",
    )
    shipped_df = shipment_lines_df.selectExpr(
        _LINE_KEY,
        "row_id",
        "quantity_expected AS shipped_units",
        "quantity_received AS received_units",
    )
    billed_df = get_invoice_lines(bills_df).selectExpr(
        _LINE_KEY, "row_id", "quantity AS billed_units", "amount_eur AS billed_eur"
    )

    sum_columns = ("shipped_units", "received_units", "billed_units", "billed_eur")
    line_totals_df = (
        union_by_name([ordered_df, shipped_df.distinct(), billed_df.distinct()])
        .where(F.col(_LINE_KEY).isNotNull())
        .groupBy(_LINE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_ordered", "ordered_units", "rate")
            ),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns),
        )
    )
    status_expr = case_when(
        ((condition, literal(name)) for name, condition in MATCH_STATUS_RULES.items()),
        "'incomplete'",
    )
    return line_totals_df.selectExpr(
        _LINE_KEY, "ordered_units", *sum_columns, f"{status_expr} AS verdict"
    )
