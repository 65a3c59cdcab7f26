"""Sales blocks, compliance verdicts and customs codes per item and market, from the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import is_filled, is_not_blank, null_as_empty
from leadline.operators.picking import first_per_key

# Countries grouped into the single Pan-EU market for purchasing.
EU_COUNTRIES = ("BE", "DE", "ES", "FR", "IT", "NL", "PL", "SE")
# Maps each market to its customs code column.
CUSTOMS_CODE_COLUMNS = {
    "Pan-EU": "hs_code_eu",
    "UK": "hs_code_uk",
    "US": "hs_code_us",
    "CA": "hs_code_ca",
}
# Free-text values entered in place of a customs code.
INVALID_CUSTOMS_CODES = (
    "none",
    "prohibited",
    "prohibited (add/cvd)",
    "anti dumping applicable",
)


def get_latest_market_blocks(products: DataFrame) -> DataFrame:
    """Return the latest block per item and market, with the action to take on its open orders."""
    states = products.select(
        "item", "row_id", F.posexplode("market_states").alias("entry_no", "state")
    )
    blocks = states.select("item", "row_id", "entry_no", "state.*").where(
        is_not_blank("block_reason_code")
    )
    latest_blocks = first_per_key(
        blocks,
        ["item", "market_place"],
        *map(F.desc, ("snapshot_date", "row_id", "entry_no")),
    )
    impact = F.col("stock_impact")
    action = (
        F.when(impact == "None", "No Blocker")
        .when(impact == "Reroute to non-Blocked Geo or Cancel PO", "Reroute or Cancel")
        .when((impact == "On Hold") & (F.col("operating_status") == "F"), "Cancel PO")
        .otherwise(impact)
    )
    return latest_blocks.select(
        "item",
        "market_place",
        "operating_status",
        "block_reason_code",
        "stock_impact",
        action.alias("block_action"),
    )


def get_ordered_item_blocks(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter ``get_latest_market_blocks`` to items that were ever on order for the blocked market."""
    on_order = snapshots.where("quantity > coalesce(quantity_fulfilled, 0)")
    ordered_items = on_order.select(
        "item", F.col("marketplace_header").alias("market_place")
    ).distinct()
    return get_latest_market_blocks(products).join(
        ordered_items, ["item", "market_place"]
    )


def get_first_compliance_verdicts(products: DataFrame) -> DataFrame:
    """Return the first recorded compliance verdict per item, market and vendor."""
    entries = products.where("item IS NOT NULL").select(
        "item", "row_id", F.posexplode("compliance").alias("entry_no", "entry")
    )
    country = F.col("entry.marketplace")
    verdicts = entries.where(
        country.isNotNull() & is_not_blank("entry.compliance_status")
    ).select(
        F.trim("item").alias("item"),
        F.when(country.isin(*EU_COUNTRIES), "Pan-EU")
        .otherwise(country)
        .alias("market"),
        F.regexp_extract(null_as_empty("entry.vendor"), r"\A\S*", 0).alias(
            "vendor_code"
        ),
        F.trim("entry.compliance_status").alias("compliance_status"),
        "entry.test_results",
        "row_id",
        "entry_no",
    )
    return first_per_key(
        verdicts, ["item", "market", "vendor_code"], "row_id", "entry_no"
    ).drop("row_id", "entry_no")


def unpivot_customs_codes(products: DataFrame) -> DataFrame:
    """Unpivot non-empty customs codes to one row per product row and market, marked as available or missing."""
    market_cols = [
        F.col(column).alias(market) for market, column in CUSTOMS_CODE_COLUMNS.items()
    ]
    items = (
        products.where("item IS NOT NULL")
        .select("row_id", F.trim("item").alias("item"), *market_cols)
        .distinct()
    )
    codes = items.unpivot(["row_id", "item"], None, "market", "hs_code").where(
        is_filled("hs_code")
    )
    status = F.when(
        F.lower(F.trim("hs_code")).isin(*INVALID_CUSTOMS_CODES), "HS Code Missing"
    ).otherwise("Available")
    return codes.select(
        "row_id", "market", "item", "hs_code", status.alias("hs_status")
    )
