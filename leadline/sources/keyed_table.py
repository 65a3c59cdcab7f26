"""A merge-on-read Parquet table that supports upserts and has one row per key.

Plain Parquet cannot be updated in place, and rewriting a large table for a small batch would be
wasteful. Instead, each upsert writes only its own rows, and readers select the latest row per key.

The table is hash-partitioned on its first key column, and files are sorted by key. Looking up a
batch's keys scans only the matching partitions, and only the row groups within the batch's key range.
Partitions that accumulate too many upserts are compacted; other partitions are not rewritten.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.operators.lookups import Lookup, inner_join_lookup
from leadline.operators.picking import first_per_key
from leadline.session import get_setting, get_shuffle_partitions
from leadline.sources.files import Folder
from leadline.sources.scratch import materialize
from leadline.sources.versions import Version, Versions

_UPSERT_PREFIX = "upsert-"
_COMPACTED_LABEL = "folded"
_PARTS_MARKER = "parts="
_PART_FOLDER_PREFIX = "_part="


class KeyedTable:
    """A table with idempotent, named upserts. Each upsert's rows and name are committed atomically.

    The partition count is fixed by ``spark.leadline.tableParts`` at the time of the first upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: str,
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.keys = keys
        self.schema = schema
        self.compact_after = compact_after
        self._versions = Versions(spark, folder)
        self._parts_by_version: dict[Version, list[int]] = {}

    def applied(self) -> list[str]:
        """Return the names of all committed upserts, in commit order."""
        labels = (version.label for version in self._versions.finished())
        return [
            label.removeprefix(_UPSERT_PREFIX)
            for label in labels
            if label != _COMPACTED_LABEL
        ]

    def upsert(self, df: DataFrame, name: str) -> None:
        """Insert or replace rows, one per key. No-op if an upsert with this name is already committed."""
        if name in self.applied():
            return
        self._write(df, _UPSERT_PREFIX + name)
        to_compact = {
            partition: paths
            for partition, paths in self._piles().items()
            if len(paths) > self.compact_after
        }
        if to_compact:
            self._write(
                self._newest(
                    self._scan(
                        [path for paths in to_compact.values() for path in paths]
                    )
                ),
                _COMPACTED_LABEL,
            )

    def add(self, increments_df: DataFrame, name: str) -> None:
        """Add increments to a table of running totals. The input may have multiple rows per key."""
        if name in self.applied():
            return
        sum_exprs = [
            F.sum(column).alias(column)
            for column in increments_df.columns
            if column not in self.keys
        ]
        increments_df = materialize(
            increments_df.groupBy(*self.keys).agg(*sum_exprs), "amounts"
        )
        existing_df = self.read(matching=increments_df.select(*self.keys))
        self.upsert(
            increments_df.unionByName(existing_df).groupBy(*self.keys).agg(*sum_exprs),
            name,
        )

    def rows_of(self, name: str) -> DataFrame:
        """Return the rows written by the named upsert."""
        return self._scan(
            self._folders(self._versions.labelled(_UPSERT_PREFIX + name)).values()
        ).drop("_version")

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the upsert named by ``before``.

        ``matching`` limits the result to rows with its values. It must include the first key column and may have others.
        """
        paths_by_partition = self._piles(before)
        if matching is None or not paths_by_partition:
            df = self._scan(
                [path for paths in paths_by_partition.values() for path in paths]
            )
        else:
            key = F.col(self.keys[0])
            partitions, min_key, max_key = matching.agg(
                F.collect_set(self._part()), F.min(key), F.max(key)
            ).first()
            df = self._scan(
                [
                    path
                    for partition in partitions
                    for path in paths_by_partition.get(partition, ())
                ]
            )
            # Wrap the join key in a struct to make the join null-safe.
            join_key = f"struct({', '.join(matching.columns)})"
            key_lookup = Lookup([join_key], matching.selectExpr(join_key).distinct())
            df = inner_join_lookup(
                df.where(key.between(min_key, max_key) | key.isNull()),
                key_lookup,
                spread_by=self.keys,
            )
        return (
            self._newest(df)
            if any(len(paths) > 1 for paths in paths_by_partition.values())
            else df.drop("_version")
        )

    def superseded(self) -> list[str]:
        """Return the folders that a retention policy can safely delete.

        Only folders compacted before the latest upsert qualify, because that upsert may still be retried.
        """
        latest_upsert = self.applied()[-1] if self.applied() else None
        required_paths = {
            path
            for paths in self._piles(before=latest_upsert).values()
            for path in paths
        }
        written_paths = (
            path
            for version in self._until(latest_upsert)
            for path in self._folders(version).values()
        )
        return [path for path in written_paths if path not in required_paths]

    def _until(self, name: str | None) -> list[Version]:
        stop_label = None if name is None else _UPSERT_PREFIX + name
        return list(
            takewhile(
                lambda version: version.label != stop_label, self._versions.finished()
            )
        )

    def _piles(self, before: str | None = None) -> dict[int, list[str]]:
        """Map each partition to the paths of its latest compacted version and all subsequent upserts."""
        paths_by_partition: dict[int, list[str]] = {}
        for version in self._until(before):
            for partition, path in self._folders(version).items():
                paths_by_partition[partition] = (
                    [path]
                    if version.label == _COMPACTED_LABEL
                    else [*paths_by_partition.get(partition, ()), path]
                )
        return paths_by_partition

    def _folders(self, version: Version) -> dict[int, str]:
        if version not in self._parts_by_version:
            names = Folder(self.spark, version.path).names()
            if any(name.endswith(".parquet") for name in names):
                raise ValueError(
                    f"{version.path} is not divided into parts; load the table anew into an empty folder"
                )
            partitions = [
                int(name.removeprefix(_PART_FOLDER_PREFIX))
                for name in names
                if name.startswith(_PART_FOLDER_PREFIX)
            ]
            self._parts_by_version[version] = partitions
        return {
            partition: f"{version.path}/{_PART_FOLDER_PREFIX}{partition}"
            for partition in self._parts_by_version[version]
        }

    @cached_property
    def _part_count(self) -> int:
        folder = Folder(self.spark, f"{self._versions.folder}/layout")
        if not folder.names():
            folder.touch(
                f"{_PARTS_MARKER}{get_setting(self.spark, 'spark.leadline.tableParts')}"
            )
        return int(folder.names()[0].removeprefix(_PARTS_MARKER))

    def _part(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(self._part_count)
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = f"{self.schema}, _version int"
        if not folders:
            return (
                self.spark.range(0)
                .selectExpr(f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*folders)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, F.desc("_version")).drop("_version")

    def _write(self, df: DataFrame, label: str) -> None:
        """Write a new version, salting the shuffle so that a partition is not bottlenecked on a single task."""
        salt = F.pmod(
            F.hash(*self.keys),
            F.lit(max(get_shuffle_partitions(self.spark) // self._part_count, 1)),
        )
        committed_versions = self._versions.finished()
        versioned_df = df.withColumns(
            {"_version": F.lit(len(committed_versions) + 1), "_part": self._part()}
        )
        sorted_df = versioned_df.repartition("_part", salt).sortWithinPartitions(
            "_part", *self.keys
        )
        with self._versions.writing(label, after=committed_versions) as path:
            sorted_df.write.partitionBy("_part").parquet(path)
