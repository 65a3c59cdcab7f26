"""Render each batch's packing list and commercial invoice into a single CSV file.

Titles, parties, lines and totals are all rows of one DataFrame. They are formatted and concatenated in parts of
bounded size, so rendering a batch of any size is distributed across tasks. The task that writes the file only
streams the rendered parts, in order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.documents.packing import (
    CARTON_MEASURES,
    build_customs_summary,
    build_invoice_lines,
    packing_lines,
    aggregate_totals,
)
from leadline.documents.parties import get_batch_parties
from leadline.documents.register import build_document_numbers
from leadline.domain import LINE_KEY
from leadline.functions.sql import array_of, literal, cast_money
from leadline.operators.lookups import Lookup, inner_join_lookup
from leadline.operators.stacking import union_by_name
from leadline.session import get_shuffle_partitions
from leadline.sources.scratch import materialize, working_tables, write_and_read
from leadline.sources.tables import empty_table
from leadline.sources.text_files import write_text_files
from leadline.sources.versions import Versions

LINES_PER_PART = 2000

# Columns of each table in the form, as a mapping from header to SQL expression.
_ORDER_LINE_COLUMNS = {"No.": "line_no", "Order": "document_number", "Line": "line_id"}
_PRODUCT_COLUMNS = _ORDER_LINE_COLUMNS | {
    "Item": "item",
    "Description": "printed_name",
    "Quantity": "quantity",
}
_MEASURE_COLUMNS = {
    "Cartons": "cartons",
    "Net kg": "net_kg",
    "Gross kg": "gross_kg",
    "Volume cbm": "volume_cbm",
}
_VALUE_COLUMNS = {"Amount": "amount", "Currency": "currency"}
_SALE_COLUMNS = {
    "Unit price": "item_rate",
    **_VALUE_COLUMNS,
    "Vendor": "po_vendor",
    "Customs code": "hs_code",
}
_PACKING_LIST_COLUMNS = _PRODUCT_COLUMNS | _MEASURE_COLUMNS
_INVOICE_COLUMNS = _PRODUCT_COLUMNS | _SALE_COLUMNS | _MEASURE_COLUMNS
_CUSTOMS_COLUMNS = (
    {"Customs code": "coalesce('HS ' || hs_code, 'No code')", "Quantity": "quantity"}
    | _VALUE_COLUMNS
    | _MEASURE_COLUMNS
)
_TOTAL_COLUMNS = {"quantity", *_VALUE_COLUMNS.values(), *_MEASURE_COLUMNS.values()}

# Totals ignore nulls, so missing-data counts are reported in the index and in the file footer.
_MISSING_DATA_LABELS = {
    "unpriced_lines": "Lines without a price",
    "uncoded_lines": "Lines without a customs code",
    "unmeasured_lines": "Lines without a weight or volume",
    "unaddressed_parties": "Parties without an address",
}

# A batch ID that is not safe as a directory name is replaced by its hash.
_DOCUMENT_NAME_SQL = (
    r"IF(batch_id RLIKE '\\A[A-Za-z0-9_-]{1,60}\\z', batch_id, sha2(batch_id, 256))"
)
_LINE_NAME_SQL = f"concat_ws(' ', 'line', {', '.join(LINE_KEY)})"


def write_documents(
    batches: DataFrame,
    open_lines: DataFrame,
    products: DataFrame,
    run_date: date,
    output_dir: str,
    lines_per_part: int = LINES_PER_PART,
    item_cartons: DataFrame | None = None,
    party_addresses: DataFrame | None = None,
) -> DataFrame:
    """Write the documents for ``batches`` as a new version of ``output_dir`` and return its index.

    The index has one row per file, stored under ``files/document=<document>/``. A requested batch
    without open lines gets an empty form, so that it is not overlooked. An amount that overflows its decimal
    type fails the run with an error identifying the order line.

    Totals sum the values as printed. A missing price, code, measure or address leaves its cell empty and is
    counted in the index and in the file footer. Without ``item_cartons`` or ``party_addresses``, all
    measures or addresses are treated as missing.
    """
    spark = batches.sparkSession
    batches = batches.select("batch_id").distinct()
    cartons = (
        empty_table(spark, "item_cartons") if item_cartons is None else item_cartons
    )
    addresses = (
        empty_table(spark, "party_addresses")
        if party_addresses is None
        else party_addresses
    )
    with working_tables():
        batch_lines = inner_join_lookup(
            open_lines, Lookup(["batch_id"], batches), spread_by=LINE_KEY
        )
        lines = build_invoice_lines(
            packing_lines(batch_lines, products), products, cartons
        )
        lines = materialize(_cast_to_decimals(lines), "document-lines")
        parties = materialize(get_batch_parties(lines, addresses), "document-parties")
        with Versions(spark, output_dir).writing() as path:
            index = write_and_read(
                _build_index(batches, lines, parties, run_date), f"{path}/index"
            )
            _write_files(
                _render_rows(index, lines, parties, run_date),
                lines_per_part,
                f"{path}/files",
            )
    return index


def _cast_to_decimals(lines: DataFrame) -> DataFrame:
    """Cast amounts and measures to decimals, so that totals do not depend on summation order."""
    return lines.withColumns(
        {
            "amount": F.expr(cast_money("quantity * item_rate", _LINE_NAME_SQL)),
            "amount_eur": F.expr(
                cast_money("quantity * item_rate_eur", _LINE_NAME_SQL)
            ),
            **{
                name: F.col(name).try_cast("decimal(22, 3)") for name in CARTON_MEASURES
            },
        }
    )


def _build_index(
    batches: DataFrame, lines: DataFrame, parties: DataFrame, run_date: date
) -> DataFrame:
    extra_aggs = F.sum("amount_eur").alias("total_eur"), F.expr(
        "count_if(hs_code IS NULL) AS uncoded_lines"
    )
    totals = aggregate_totals(lines, ["batch_id"], *extra_aggs).withColumnRenamed(
        "quantity", "total_quantity"
    )
    missing_address_counts = parties.groupBy("batch_id").agg(
        F.expr("count_if(address IS NULL) AS unaddressed_parties")
    )
    zero_fill_cols = [
        "line_count",
        "total_quantity",
        "total_eur",
        *_MISSING_DATA_LABELS,
    ]
    documents = batches.join(totals, "batch_id", "left").join(
        missing_address_counts, "batch_id", "left"
    )
    documents = documents.select(
        "batch_id", *zero_fill_cols, *_MEASURE_COLUMNS.values()
    ).fillna(0, zero_fill_cols)
    return documents.withColumns(
        {
            **build_document_numbers(F.lit(run_date)),
            "document": F.expr(_DOCUMENT_NAME_SQL),
        }
    )


def _render_rows(
    index: DataFrame, lines: DataFrame, parties: DataFrame, run_date: date
) -> DataFrame:
    batch_rows = index.withColumn("first_line_no", F.lit(0))
    line_rows = lines.withColumn("first_line_no", F.col("line_no"))

    def build_form(
        title: str, number_col: str, columns: dict[str, str], totals: DataFrame
    ) -> list[tuple]:
        total_exprs = [
            expr if expr in _TOTAL_COLUMNS else "NULL" for expr in columns.values()
        ]
        return [
            (
                batch_rows,
                (
                    literal(title),
                    number_col,
                    "'Batch'",
                    "batch_id",
                    "'Date'",
                    f"'{run_date}'",
                ),
            ),
            (parties.where("role = 'seller'"), ("'Seller'", "party_name", "address")),
            (parties.where("role = 'buyer'"), ("'Buyer'", "party_name", "address")),
            (batch_rows, map(literal, columns)),
            (line_rows, columns.values()),
            (totals, ("'Total'", *total_exprs[1:])),
        ]

    stack_args = ", ".join(
        f"{i}, {literal(label)}, {name}"
        for i, (name, label) in enumerate(_MISSING_DATA_LABELS.items())
    )
    missing_counts = index.selectExpr(
        "batch_id",
        f"stack({len(_MISSING_DATA_LABELS)}, {stack_args}) AS (first_line_no, gap, cases)",
    )
    sections = (
        *build_form(
            "PACKING LIST",
            "pl_key",
            _PACKING_LIST_COLUMNS,
            batch_rows.withColumnRenamed("total_quantity", "quantity"),
        ),
        *build_form(
            "COMMERCIAL INVOICE",
            "ci_key",
            _INVOICE_COLUMNS,
            aggregate_totals(lines, ["batch_id", "currency"]),
        ),
        (batch_rows, map(literal, _CUSTOMS_COLUMNS)),
        (build_customs_summary(lines), _CUSTOMS_COLUMNS.values()),
        (missing_counts.where("cases > 0"), ("'Incomplete'", "gap", "cases")),
    )
    return union_by_name(
        section_df.selectExpr(
            f"{_DOCUMENT_NAME_SQL} AS document",
            f"{i} AS section",
            "first_line_no AS position",
            f"{array_of(f'CAST({expr} AS STRING)' for expr in cell_exprs)} AS cells",
        )
        for i, (section_df, cell_exprs) in enumerate(sections)
    )


def _write_files(rows: DataFrame, lines_per_part: int, path: str) -> None:
    cell_template = (
        """concat('"', replace(coalesce(get(cells, {}), ''), '"', '""'), '"')"""
    )
    csv_line = F.concat_ws(
        ",", *(F.expr(cell_template.format(n)) for n in range(len(_INVOICE_COLUMNS)))
    ).alias("text")
    parts = rows.groupBy(
        "document", "section", F.expr(f"position DIV {lines_per_part} AS part")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", csv_line)))["text"], "\n"
        ).alias("text")
    )
    # File creation dominates the write cost, so set the partition count to stop AQE from coalescing by size.
    by_document = parts.repartition(
        get_shuffle_partitions(rows.sparkSession), "document"
    )
    sorted_parts = by_document.sortWithinPartitions(
        "document", "section", "part"
    ).select("document", "text")
    write_text_files(sorted_parts, path)
