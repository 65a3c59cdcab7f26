"""Test the generic operators against brute-force references and check their query plans under key skew."""

from __future__ import annotations

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from leadline.operators.components import connected_components
from leadline.operators.concurrency import run_concurrently
from leadline.operators.lookups import Lookup, join_lookups, inner_join_lookup
from leadline.operators.picking import first_per_key, top_n_per_key
from leadline.operators.sequences import (
    SLICE_COLUMN,
    has_skewed_key,
    with_sequence_columns,
    assign_range_slices,
)
from tests.builders import collect_by_key, physical_plan, rows_of, settings

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition. Reads `id` so it is not pruned from any shuffle."""
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("id").alias("rows")
    )
    sizes = [partition.rows for partition in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def test_top_rows_per_key_use_partial_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "IF(id < 900, NULL, id % 2) AS key")
    top_df = top_n_per_key(df, ["key"], [F.desc("id")], 2, "place")
    assert collect_by_key(first_per_key(df, ["key"], F.desc("id")), "key", "id") == {
        None: 899,
        0: 998,
        1: 999,
    }
    assert rows_of(top_df.where("key IS NULL"), "place", "id") == [(1, 899), (2, 898)]
    assert "Partial" in physical_plan(top_df).split("Exchange")[-1]


def test_lookup_joins_preserve_rows_and_fill_defaults(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (2, 'a'), (3, 'b'), (4, 'c'), (5, NULL) AS t(id, key)"
    )
    colours_df = spark.sql(
        "SELECT * FROM VALUES ('a', 'red'), ('b', NULL), (NULL, 'black') AS t(name, colour)"
    )
    sizes_df = spark.sql(
        "SELECT * FROM VALUES ('b', 2), ('c', 3), (NULL, 9) AS t(code, size)"
    )
    joined_df = join_lookups(
        df,
        Lookup(["key"], colours_df, {"colour": "plain"}),
        Lookup(["key"], sizes_df),
        spread_by=["id"],
    )
    assert joined_df.columns == ["id", "key", "colour", "size"]
    assert collect_by_key(joined_df, "id", "colour", "size") == {
        1: ("red", None),
        2: ("red", None),
        3: ("plain", 2),
        4: ("plain", 3),
        5: ("plain", None),
    }
    assert rows_of(
        inner_join_lookup(df, Lookup(["key"], colours_df), spread_by=["id"]), "id"
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "key",
    [
        "IF(id % 2 = 0, NULL, id % 5000)",
        "IF(id % 2 = 0, 7, id % 5000)",
        "IF(id % 2 = 0, 7, id & 4095)",
    ],
)
def test_join_to_group_totals_splits_skewed_key_regardless_of_nullability(spark, key):
    df = spark.range(0, 120_000, numPartitions=12).selectExpr("id", f"{key} AS key")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, {**NO_BROADCAST, **skew_join_conf}):
        totals_lookup = Lookup(
            ["key"], df.groupBy("key").agg(F.count("*").alias("size")), {"size": 0}
        )
        assert (
            max_partition_fraction(
                join_lookups(df, totals_lookup, spread_by=["id"]).where("size >= 0")
            )
            < 0.2
        )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("in_slices", [False, True])
def test_sequence_columns_match_reference_sort(spark, keys, in_slices):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot", "hot", None, f"k{n % 9}"]), n, rng.choice([None, "x", "y"]))
        for n in range(300)
    ]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "key string, time int, value string")
    df = (assign_range_slices(df, keys, ["time"]) if in_slices else df).where(
        "time NOT BETWEEN 100 AND 220"
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = {}
    sorted_rows = sorted(
        (row for row in data if not 100 <= row[1] <= 220),
        key=lambda row: (get_group_key(row), row[1]),
    )
    for _, group in groupby(sorted_rows, get_group_key):
        padded = [None, *(row[1:] for row in group), None]
        for position in range(1, len(padded) - 1):
            expected[padded[position][0]] = (
                position,
                len(padded) - 2,
                padded[position - 1],
                padded[position + 1],
            )
    result_df = with_sequence_columns(df, keys, ["time"], ["value"])
    assert (
        collect_by_key(result_df, "time", "position", "group_size", "previous", "next")
        == expected
    )


def test_skewed_key_is_detected_and_sliced_evenly(spark):
    df = spark.range(150_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS hot", "id DIV 5 AS even"
    )
    assert has_skewed_key(df, ["hot"])
    assert not has_skewed_key(df, ["even"])
    assert not has_skewed_key(df.where("false"), ["hot"])
    assert (
        max(
            collect_by_key(
                assign_range_slices(df, ["hot"], ["id"]).groupBy(SLICE_COLUMN).count(),
                SLICE_COLUMN,
                "count",
            ).values()
        )
        < 30_000
    )


@pytest.mark.parametrize("edges_per_chunk", [3, 1000])
def test_connected_components_match_brute_force(spark, edges_per_chunk):
    rng = random.Random(2)
    path_nodes = rng.sample([f"chain{n}" for n in range(150)], 150)
    star_edges = [("\N{PACKAGE}", f"\N{REPLACEMENT CHARACTER}{n}") for n in range(60)]
    random_edges = [
        (f"t{rng.randrange(80)}", f"t{rng.randrange(80)}") for _ in range(60)
    ]
    edges = [
        *pairwise(path_nodes),
        *star_edges,
        *star_edges,
        *random_edges,
        ("loop", "loop"),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_chunk
    )
    assert collect_by_key(roots_df, "node", "root") == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(8)]) == list(
        range(8)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
