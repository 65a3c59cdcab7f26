"""Line items for packing lists and commercial invoices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.text import is_filled
from leadline.operators.lookups import Lookup, join_lookups
from leadline.operators.sequences import with_sequence_columns, slice_if_skewed
from leadline.sources.scratch import materialize
from leadline.warehouse.products import unpivot_customs_codes

# The printed form has room for three lines of 32 characters per product name.
LINE_WIDTH = 32
MAX_LINES = 3
ELLIPSIS = "..."
TRUNCATED_LENGTH = LINE_WIDTH * MAX_LINES - len(ELLIPSIS)
# Truncate at a word boundary only if that retains more than 80% of TRUNCATED_LENGTH.
MIN_BREAK_POSITION = TRUNCATED_LENGTH * 4 // 5 + 1

# Columns that an invoice line needs in addition to the packing list columns.
INVOICE_ATTRIBUTES = (
    "po_vendor",
    "vendor_id",
    "subsidiary_no_hierarchy",
    "marketplace_header",
    "item_rate",
    "currency",
    "item_rate_eur",
)
CARTON_MEASURES = ("net_kg", "gross_kg", "volume_cbm")
INVOICE_COLUMNS = "batch_id line_no item printed_name hs_code quantity currency item_rate amount cartons".split()


def lines_needed(name: Column) -> Column:
    return F.ceil(F.length(name) / LINE_WIDTH).cast("int")


def printed_name(name: Column) -> Column:
    """Truncate a name that does not fit the form, preferably at a space, comma or hyphen near the limit."""
    prefix = F.substring(name, 1, TRUNCATED_LENGTH)
    end_offset = F.instr(F.reverse(F.translate(prefix, ",-", "  ")), " ")
    has_word_break = end_offset.between(1, TRUNCATED_LENGTH + 1 - MIN_BREAK_POSITION)
    truncated = F.when(
        has_word_break, F.rtrim(F.left(prefix, TRUNCATED_LENGTH + 1 - end_offset))
    ).otherwise(prefix)
    return F.when(lines_needed(name) <= MAX_LINES, name).otherwise(
        F.concat(truncated, F.lit(ELLIPSIS))
    )


def packing_lines(open_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return open lines assigned to a batch, numbered within that batch, with printable names and prices."""
    batched = open_lines.where(is_filled("batch_id") & is_filled("item"))
    lines = materialize(
        batched.select(*LINE_KEY, "batch_id", "item", "quantity", *INVOICE_ATTRIBUTES),
        "packing-lines",
    )
    numbered = with_sequence_columns(
        slice_if_skewed(lines, ["batch_id"], LINE_KEY), ["batch_id"], LINE_KEY
    )
    product_names = products.groupBy(F.trim("item")).agg(
        F.min_by("product_name", "row_id").alias("name")
    )
    return join_lookups(
        numbered, Lookup(["trim(item)"], product_names), spread_by=LINE_KEY
    ).select(
        *LINE_KEY,
        "batch_id",
        F.col("position").cast("int").alias("line_no"),
        "item",
        "quantity",
        printed_name(F.col("name")).alias("printed_name"),
        lines_needed(F.col("name")).alias("lines_needed"),
        *INVOICE_ATTRIBUTES,
    )


def build_invoice_lines(
    lines: DataFrame, products: DataFrame, item_cartons: DataFrame
) -> DataFrame:
    """Add amount, customs code and carton measures to ``packing_lines`` output. Carton counts are rounded up."""
    first_code = F.expr(
        "min_by(IF(hs_status = 'Available', hs_code, NULL), row_id) AS hs_code"
    )
    customs_codes = (
        unpivot_customs_codes(products).groupBy("item", "market").agg(first_code)
    )
    first_carton = F.min_by(
        F.struct("units_per_carton", *CARTON_MEASURES), "row_id"
    ).alias("carton")
    cartons = (
        item_cartons.where("units_per_carton > 0")
        .groupBy(F.trim("item"), "vendor_code")
        .agg(first_carton)
    )
    return join_lookups(
        lines,
        Lookup(["trim(item)", "marketplace_header"], customs_codes),
        Lookup(["trim(item)", "CAST(vendor_id AS STRING)"], cartons),
        spread_by=LINE_KEY,
    ).selectExpr(
        *lines.columns,
        "hs_code",
        "quantity * item_rate AS amount",
        "quantity DIV carton.units_per_carton + int(quantity % carton.units_per_carton > 0) AS cartons",
        *(f"cartons * carton.{name} AS {name}" for name in CARTON_MEASURES),
    )


def aggregate_totals(
    lines: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum ``build_invoice_lines`` output by ``keys``. Sums ignore nulls, so also count lines with missing values."""
    has_missing_measure = " OR ".join(f"{name} IS NULL" for name in CARTON_MEASURES)
    return lines.groupBy(*keys).agg(
        F.min("line_no").alias("first_line_no"),
        F.count("*").alias("line_count"),
        *(
            F.sum(name).alias(name)
            for name in ("quantity", "amount", "cartons", *CARTON_MEASURES)
        ),
        F.expr("count_if(amount IS NULL) AS unpriced_lines"),
        F.expr(f"count_if({has_missing_measure}) AS unmeasured_lines"),
        *extra_aggs,
    )


def build_customs_summary(lines: DataFrame) -> DataFrame:
    """Aggregate ``build_invoice_lines`` output by batch, customs code and currency. Code and currency may be null."""
    return aggregate_totals(lines, ["batch_id", "hs_code", "currency"])
