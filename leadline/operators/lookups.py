"""Lookup joins that add columns while preserving the row count.

Lookup tables grow with the data, so there are no broadcast hints; Spark broadcasts the tables it
measures to be small. For the rest, three techniques reduce shuffle cost and skew:

* Lookups with the same join key are merged first, so the input is shuffled once per join key.
* Rows with a null key, often half of the input, are salted across all partitions.
* Each side reaches the join directly from its own shuffle, which adaptive query execution needs
  to split a skewed partition. A plain "aggregate and join back" prevents this by reusing the
  aggregate's partitioning. Adding the salt as an extra join key forces both shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.operators.stacking import union_by_name


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key, and the expressions to join it on.

    ``on`` holds SQL expressions over the input DataFrame. They are matched by position to the
    leading columns of ``table``; its remaining columns are added. Null keys never match.
    ``defaults`` replace nulls in the added columns.
    """

    on: Sequence[str]
    table: DataFrame
    defaults: Mapping[str, object] = field(default_factory=dict)


def join_lookups(
    df: DataFrame, *lookups: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Left join all lookups to ``df``. Rows with a null key are salted by the ``spread_by`` columns."""
    tables_by_key: dict[tuple[str, ...], list[DataFrame]] = {}
    for lookup in lookups:
        tables_by_key.setdefault(tuple(lookup.on), []).append(lookup.table)
    for on, tables in tables_by_key.items():
        keys = [f"_key_{i}" for i in range(len(on))]
        df = _salted_left_join(
            df, on, _merge_lookup_tables(tables, keys), keys, spread_by
        )
    defaults = {
        name: F.coalesce(name, F.lit(value))
        for lookup in lookups
        for name, value in lookup.defaults.items()
    }
    return df.withColumns(defaults) if defaults else df


def inner_join_lookup(
    df: DataFrame, lookup: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Like ``join_lookups``, but keep only the rows whose key is in the lookup table."""
    flagged_lookup = Lookup(
        lookup.on, lookup.table.withColumn("_found", F.lit(True)), lookup.defaults
    )
    return (
        join_lookups(df, flagged_lookup, spread_by=spread_by)
        .where("_found")
        .drop("_found")
    )


def _merge_lookup_tables(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    tables = [table.toDF(*keys, *table.columns[len(keys) :]) for table in tables]
    if len(tables) == 1:
        return tables[0]
    union_df = union_by_name(tables)
    return union_df.groupBy(*keys).agg(
        *(F.expr(f"max({name}) AS {name}") for name in union_df.columns[len(keys) :])
    )


def _salted_left_join(
    df: DataFrame,
    on: Sequence[str],
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
) -> DataFrame:
    # Salt non-null keys with their hash: Catalyst would fold away a constant salt if the key is non-nullable.
    def hash_expr(key: str) -> str:
        return f"hash(CAST({key} AS STRING))"

    has_null_key = " OR ".join(f"({expr}) IS NULL" for expr in on)
    salt = f"IF({has_null_key}, hash({', '.join(spread_by)}), {hash_expr(on[0])})"
    join_conditions = [f"({expr}) = {key}" for expr, key in zip(on, keys)] + [
        f"{salt} = {hash_expr(keys[0])}"
    ]
    return df.join(lookup_df, F.expr(" AND ".join(join_conditions)), "left").drop(*keys)
