"""Report column groups and a generic job that computes any subset of them.

Lookups are declared separately from their execution so that column groups can share joins: order lines are
shuffled once per join key rather than once per lookup column, and a small query reads only what it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.sql import alias_expressions, midnight
from leadline.operators.concurrency import run_concurrently
from leadline.operators.lookups import Lookup, join_lookups
from leadline.sources.line_tables import materialize_step
from leadline.sources.scratch import materialize, write_and_read
from leadline.sources.tables import Tables
from leadline.trackers.sheets import filter_current_rows
from leadline.warehouse.extracts import Extracts, MaterializeFn

# Lookup join keys shared by multiple column groups.
ORDER_JOIN_KEY = ("document_number",)
LINE_REF_JOIN_KEY = ("line_ref",)
ITEM_MARKET_JOIN_KEY = ("item", "marketplace_header")
BATCH_JOIN_KEY = ("IF(batch_id = '', NULL, batch_id)",)
SHIPMENT_JOIN_KEY = ("shipment_number",)


class ReportInputs:
    """The report's input tables for a given run date."""

    def __init__(self, tables: Tables, run_date: date) -> None:
        self.tables = tables
        self.run_date = run_date
        self.extracts = Extracts(tables)
        self._is_stored = False

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, run_date: date
    ) -> ReportInputs:
        return cls(Tables.in_folder(spark, data_dir), run_date)

    def store_shared(
        self, materialize_fn: MaterializeFn = materialize_step
    ) -> ReportInputs:
        """Materialize shared inputs so that history tables are scanned only once.

        Intended for jobs that need most of the report. Subsequent calls are no-ops.
        """
        if not self._is_stored:
            run_concurrently(
                self.tables.spark,
                [
                    partial(self.extracts.store_shared, materialize_fn),
                    self._store_sheets,
                ],
            )
            self._is_stored = True
        return self

    def _store_sheets(self) -> None:
        """Materialize the run date's tracker rows, partitioned by sheet so that lookups can prune partitions."""
        self.sheets = materialize(
            self.sheets, "sheets", partial(write_and_read, partition_by=["sheet"])
        )

    @cached_property
    def sheets(self) -> DataFrame:
        return filter_current_rows(self.tables["tracker_rows"], self.run_date)

    @property
    def mappings(self) -> DataFrame:
        return self.tables["mapping_rows"]


@dataclass(frozen=True, eq=False)
class ColumnGroup:
    """A group of report columns. Rules and totals are Spark SQL expressions that may reference any earlier column.

    ``needs``            column groups that this group depends on
    ``reads``            required columns of the open order lines
    ``lookups``          lookups against other tables
    ``line_rules``       columns derived from the line alone
    ``batch_totals``     aggregates over the open lines in the same batch; null if the line has no batch
    ``shipment_totals``  the equivalent aggregates per shipment
    ``rules``            columns derived from any of the above and from ``run_ts``
    """

    needs: Sequence[ColumnGroup] = ()
    reads: Sequence[str] = ()
    lookups: Callable[[ReportInputs], list[Lookup]] | None = None
    line_rules: Mapping[str, str] = field(default_factory=dict)
    batch_totals: Mapping[str, str] = field(default_factory=dict)
    shipment_totals: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)


def enrich_lines(inputs: ReportInputs, *requested_groups: ColumnGroup) -> DataFrame:
    """Return exactly one row per open line, with the columns of the requested groups and their dependencies."""
    groups = _resolve_dependencies(requested_groups)
    lookups = [
        lookup for group in groups if group.lookups for lookup in group.lookups(inputs)
    ]
    aggs_by_key = {
        BATCH_JOIN_KEY: _flatten_aliased_exprs(group.batch_totals for group in groups),
        SHIPMENT_JOIN_KEY: _flatten_aliased_exprs(
            group.shipment_totals for group in groups
        ),
    }

    input_columns = dict.fromkeys(
        [*LINE_KEY, *(name for group in groups for name in group.reads)]
    )
    lines = inputs.extracts.open_order_lines.selectExpr(*input_columns)
    lines = join_lookups(
        lines,
        *(lookup for lookup in lookups if tuple(lookup.on) not in aggs_by_key),
        spread_by=LINE_KEY,
    )
    lines = lines.selectExpr(
        "*", *_flatten_aliased_exprs(group.line_rules for group in groups)
    )

    agg_key_lookups = [lookup for lookup in lookups if tuple(lookup.on) in aggs_by_key]
    if any(aggs_by_key.values()):
        lines = materialize(lines, "report-lines")
        agg_key_lookups += [
            _build_aggregate_lookup(lines, key, agg_exprs)
            for key, agg_exprs in aggs_by_key.items()
            if agg_exprs
        ]
    lines = join_lookups(lines, *agg_key_lookups, spread_by=LINE_KEY)
    return lines.selectExpr(
        "*",
        f"{midnight(inputs.run_date)} AS run_ts",
        *_flatten_aliased_exprs(group.rules for group in groups),
    )


def _resolve_dependencies(groups: Iterable[ColumnGroup]) -> list[ColumnGroup]:
    return list(
        dict.fromkeys(
            required
            for group in groups
            for required in (*_resolve_dependencies(group.needs), group)
        )
    )


def _flatten_aliased_exprs(expr_maps: Iterable[Mapping[str, str]]) -> list[str]:
    return [
        expression
        for expr_map in expr_maps
        for expression in alias_expressions(expr_map)
    ]


def _build_aggregate_lookup(
    lines: DataFrame, key: Sequence[str], agg_exprs: list[str]
) -> Lookup:
    return Lookup(key, lines.groupBy(*map(F.expr, key)).agg(*map(F.expr, agg_exprs)))
