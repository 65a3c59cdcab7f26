"""Sellers and buyers of each batch, with the addresses printed on its shipping documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.domain import NULL_STRINGS
from leadline.operators.lookups import Lookup, join_lookups

# Sellers are keyed by vendor ID, buyers by subsidiary name.
_UNPIVOT_PARTIES_SQL = """stack(2, 'seller', CAST(vendor_id AS STRING), po_vendor,
                               'buyer', nullif(trim(subsidiary_no_hierarchy), ''), subsidiary_no_hierarchy)
                      AS (role, party_key, party_name)"""


def format_address(address: Column) -> Column:
    """Format the address as one comma-separated line; null if it has only blanks or null placeholders."""
    parts = F.transform(
        F.split(address, r"[\r\n]"), lambda part: F.btrim(part, F.lit(" ,"))
    )
    return F.nullif(
        F.array_join(F.filter(parts, lambda part: ~part.isin("", *NULL_STRINGS)), ", "),
        F.lit(""),
    )


def build_address_lookup(party_addresses: DataFrame) -> DataFrame:
    """Return the first non-null formatted ``address`` per ``role`` and trimmed ``party_key``."""
    formatted = party_addresses.withColumn(
        "address", format_address(F.col("address"))
    ).where("address IS NOT NULL")
    by_party = formatted.groupBy("role", F.trim("party_key").alias("party_key"))
    return by_party.agg(F.min_by("address", "row_id").alias("address"))


def get_batch_parties(lines: DataFrame, party_addresses: DataFrame) -> DataFrame:
    """Return one row per batch and party in ``packing_lines`` output, as a batch may have several sellers or buyers.

    Each party's name comes from its ``first_line_no``. Sellers without a vendor ID are grouped by name. They get a
    null ``address``, as do parties missing from ``party_addresses``.
    """
    unpivoted = lines.selectExpr("batch_id", "line_no", _UNPIVOT_PARTIES_SQL)
    parties = unpivoted.groupBy(
        "batch_id", "role", "party_key", F.coalesce("party_key", "party_name")
    ).agg(
        F.min_by("party_name", "line_no").alias("party_name"),
        F.min("line_no").alias("first_line_no"),
        F.count("*").alias("line_count"),
    )
    enriched = join_lookups(
        parties,
        Lookup(["role", "party_key"], build_address_lookup(party_addresses)),
        spread_by=["batch_id"],
    )
    return enriched.select(
        "batch_id",
        "role",
        "party_key",
        "party_name",
        "address",
        "first_line_no",
        "line_count",
    )
