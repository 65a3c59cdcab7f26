"""Referential integrity checks. The report fills failed lookups with defaults, so violations are counted here."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.sql import array_of, literal
from leadline.operators.lookups import Lookup, inner_join_lookup
from leadline.operators.stacking import union_by_name
from leadline.sources.scratch import materialize
from leadline.sources.tables import Tables
from leadline.sources.versions import replace_table


class ForeignKey(NamedTuple):
    """A child table column whose values should all exist in a parent table column."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("stage_dates", "po_number", "po_snapshots", "document_number"),
    ForeignKey("batch_lines", "po_number", "po_snapshots", "document_number"),
    ForeignKey("po_snapshots", "batch_id", "batch_lines", "batch_id"),
    ForeignKey(
        "shipment_lines", "po_line_unique_key", "po_snapshots", "po_line_unique_key"
    ),
    ForeignKey(
        "shipment_lines", "shipment_number", "shipment_headers", "shipment_number"
    ),
    ForeignKey(
        "shipment_notes", "shipment_number", "shipment_headers", "shipment_number"
    ),
)


def audit_foreign_keys(tables: Tables, quarantine_dir: str) -> DataFrame:
    """Write all orphan rows to ``quarantine_dir`` and return one row of counts per foreign key."""
    key_states_df = materialize(_compute_key_states(tables), "link-audit")
    replace_table(_find_orphan_rows(tables, key_states_df), quarantine_dir)

    fk_names_df = tables.spark.sql(
        f"SELECT explode({array_of(literal(fk.name) for fk in FOREIGN_KEYS)}) AS link_name"
    )
    count_exprs = {
        "total_rows": "delivered_rows",
        "repeated_rows": "delivered_rows - distinct_rows",
        **{
            f"{state}_rows": f"IF(state = '{state}', distinct_rows, 0)"
            for state in ("missing", "linked", "orphan")
        },
    }
    return (
        key_states_df.unionByName(fk_names_df, allowMissingColumns=True)
        .groupBy("link_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in count_exprs.items()
            )
        )
    )


def _compute_key_states(tables: Tables) -> DataFrame:
    """Return one row per foreign key and child key value. Both sides are deduplicated before the join."""
    children_df = union_by_name(
        _select_link_key(tables[fk.child], fk, fk.column, "row_id")
        for fk in FOREIGN_KEYS
    )
    parents_df = union_by_name(
        _select_link_key(tables[fk.parent], fk, fk.parent_column, "true AS has_parent")
        for fk in FOREIGN_KEYS
    )
    child_keys_df = children_df.groupBy("link_name", "key").agg(
        F.count("*").alias("delivered_rows"),
        F.count_distinct("row_id").alias("distinct_rows"),
    )
    state_expr = "CASE WHEN coalesce(trim(key), '') = '' THEN 'missing' WHEN has_parent THEN 'linked' ELSE 'orphan' END"
    return child_keys_df.join(
        parents_df.distinct(), ["link_name", "key"], "left"
    ).withColumn("state", F.expr(state_expr))


def _find_orphan_rows(tables: Tables, key_states_df: DataFrame) -> DataFrame:
    """Return the distinct orphan rows, serialized as JSON because the child tables have different schemas."""

    def find_orphans_for_fk(fk: ForeignKey) -> DataFrame:
        child_df = tables[fk.child]
        orphan_keys_df = key_states_df.where(
            (F.col("link_name") == fk.name) & (F.col("state") == "orphan")
        ).select("key")
        orphans_df = inner_join_lookup(
            child_df,
            Lookup([f"CAST({fk.column} AS STRING)"], orphan_keys_df),
            spread_by=["row_id"],
        )
        return _select_link_key(
            orphans_df, fk, fk.column, "row_id", "to_json(struct(*)) AS row"
        )

    return union_by_name(map(find_orphans_for_fk, FOREIGN_KEYS)).distinct()


def _select_link_key(
    df: DataFrame, fk: ForeignKey, column: str, *extra_exprs: str
) -> DataFrame:
    return df.selectExpr(
        f"'{fk.name}' AS link_name", f"CAST({column} AS STRING) AS key", *extra_exprs
    )
