"""Approximate distinct counts of orders, lines, items and batches in the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.text import empty_as_null
from leadline.warehouse.orders import filter_numbered_orders

# 2^14 registers per sketch: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

_ROLLUP_COLUMNS = ("marketplace_header", "month_start")


def estimate_distinct_counts(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct counts per market and month (``depth`` 2), per market (1) and overall (0).

    Each row is added to one HyperLogLog sketch per measure. Totals are unions of those
    sketches, so a value seen in several months is counted once and the input is scanned once.
    """
    measures = {
        "order_count": F.col("document_number"),
        "line_count": F.xxhash64(*LINE_KEY),
        "item_count": empty_as_null("item"),
        "batch_count": empty_as_null("batch_id"),
    }
    sketches = (
        filter_numbered_orders(snapshots)
        .withColumn(
            "month_start", F.trunc(F.col("snapshot_datetime").cast("date"), "month")
        )
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(
            *(
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in measures.items()
            )
        )
    )
    totals = sketches.rollup(*_ROLLUP_COLUMNS).agg(
        (len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in measures
        ),
    )
    return totals.select("depth", *_ROLLUP_COLUMNS, *measures)
