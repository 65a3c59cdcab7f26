"""Groups of linked orders. A hold on one order blocks its batch or shipment and can propagate to the whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import is_filled
from leadline.operators.components import connected_components
from leadline.operators.lookups import Lookup, join_lookups


def find_order_groups(
    batch_lines_df: DataFrame, shipment_lines_df: DataFrame
) -> DataFrame:
    """Return each order with the ID (minimum order number) and size of its connected component.

    Each order is linked only to the minimum order number in each of its batches and shipments.
    This gives the same components as linking all pairs, with one edge per membership.
    """
    batch_orders_df = batch_lines_df.selectExpr(
        "po_number", "'batch' AS kind", "batch_id AS carrier"
    )
    shipment_orders_df = shipment_lines_df.selectExpr(
        "po AS po_number", "'shipment' AS kind", "shipment_number AS carrier"
    )
    order_refs_df = batch_orders_df.unionByName(shipment_orders_df).where(
        is_filled("po_number")
    )

    memberships_df = order_refs_df.where(is_filled("carrier")).distinct()
    min_orders_df = memberships_df.groupBy("kind", "carrier").agg(
        F.min("po_number").alias("leader")
    )
    edges_df = join_lookups(
        memberships_df,
        Lookup(["kind", "carrier"], min_orders_df),
        spread_by=["po_number"],
    ).select("po_number", "leader")
    components_df = connected_components(edges_df).toDF("po_number", "root")

    group_sizes_df = components_df.groupBy("root").agg(
        (F.count("*") + 1).alias("group_size")
    )
    orders_df = (
        order_refs_df.select("po_number")
        .distinct()
        .join(components_df, "po_number", "left")
    )
    order_groups_df = orders_df.select(
        "po_number", F.coalesce("root", "po_number").alias("group_id")
    )
    return join_lookups(
        order_groups_df,
        Lookup(["group_id"], group_sizes_df, {"group_size": 1}),
        spread_by=["po_number"],
    )
