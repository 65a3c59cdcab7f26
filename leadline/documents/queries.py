"""Shipping document jobs that read from a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.documents.packing import (
    CARTON_MEASURES,
    INVOICE_COLUMNS,
    INVOICE_ATTRIBUTES,
    build_customs_summary,
    build_invoice_lines,
    packing_lines,
)
from leadline.documents.parties import get_batch_parties
from leadline.documents.register import DocumentRegister, get_worklist
from leadline.documents.rendering import write_documents
from leadline.domain import DEFAULT_RUN_DATE, LINE_KEY
from leadline.sources.files import Folder
from leadline.sources.scratch import resolve_output_folder
from leadline.sources.tables import Tables, read_table
from leadline.warehouse.orders import open_lines


def packing_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's numbered packing list lines, with product names truncated to fit the form."""
    tables = Tables.in_folder(spark, data_dir)
    return packing_lines(
        open_lines(tables["po_snapshots"]), tables["product_master"]
    ).drop(*INVOICE_ATTRIBUTES)


def commercial_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's invoice lines, with price, customs code, cartons, weights and volume."""
    tables = Tables.in_folder(spark, data_dir)
    lines = packing_lines(open_lines(tables["po_snapshots"]), tables["product_master"])
    invoice_lines = build_invoice_lines(
        lines, tables["product_master"], tables["item_cartons"]
    )
    return invoice_lines.select(*LINE_KEY, *INVOICE_COLUMNS, *CARTON_MEASURES)


def batch_customs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity, value, cartons and weights by customs code and currency for each batch's declaration."""
    return build_customs_summary(commercial_invoice_lines(spark, data_dir))


def shipping_document_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers and buyers on each batch's documents, with their addresses."""
    tables = Tables.in_folder(spark, data_dir)
    lines = packing_lines(open_lines(tables["po_snapshots"]), tables["product_master"])
    return get_batch_parties(lines, tables["party_addresses"])


def shipping_document_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Number the documents of every batch on the worklist, append them to the register and return them."""
    register = DocumentRegister(
        spark, resolve_output_folder(spark, output_dir, "document_register")
    )
    return register.issue(read_table(spark, data_dir, "tracker_rows"), run_date, run_id)


def shipping_document_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write one file with packing list and invoice per batch on the worklist, and return the file index.

    Carton measures and addresses come from the optional ``item_cartons`` and ``party_addresses`` tables in
    ``data_dir``. If a table is absent, its values are reported as missing.
    """
    tables = Tables.in_folder(spark, data_dir)
    output_path = f"{resolve_output_folder(spark, output_dir, 'documents')}/{run_date}"
    files = Folder(spark, data_dir).names()
    optional_tables = {
        name: tables[name]
        for name in ("item_cartons", "party_addresses")
        if f"{name}.parquet" in files
    }
    batches = get_worklist(tables["tracker_rows"])
    lines = open_lines(tables["po_snapshots"])
    return write_documents(
        batches,
        lines,
        tables["product_master"],
        run_date,
        output_path,
        **optional_tables,
    )
