"""Exact Jaccard similarity join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Texts with the same
MinHash are split into small groups, and each group stores the union of its shingles. A query's overlap
with that union is an upper bound on its overlap with any member, so most groups can be pruned.

Queries find candidate groups by looking up their rarest shingles in the matrix. A very large cluster of
near-duplicates would still need all-pairs comparison, so the join runs in two passes. The first compares
the texts containing a shingle with a single hub group, which connects such clusters with linear work. The
second is exhaustive, but only compares texts that are not yet in the same connected component.

Candidate group pairs are never materialized or shuffled. Candidate groups are packed into size-bounded buckets
(the ``shelf`` column), each with its own part of the matrix. A query group is shuffled once to each bucket containing
one of its rare shingles and compared with the groups that survive pruning. If texts differ in no rare shingle, as in
templated text, nothing is pruned: comparisons are then quadratic in cluster size, but the shuffle grows only with
the cluster's bucket count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.shingles import CHUNK_BYTES, find_shared_shingles, text_digest
from leadline.llm.tasks import (
    columns_of,
    map_groups,
    map_partitions,
    split_batches,
    rows_of,
    store,
)
from leadline.llm.token_groups import DisjointSet, TokenGroup, TokenGroupMatrix
from leadline.operators.components import connected_components
from leadline.operators.lookups import Lookup, join_lookups, inner_join_lookup

# A new group starts once the current one reaches this many texts or bytes of shingles.
TEXTS_PER_GROUP = 64
_BYTES_PER_GROUP = 1 << 20
# Approximate per-task memory budget, applied separately to indexed groups and to queries.
BUCKET_BYTES = 4 << 20

_EDGE_SCHEMA = "a bigint, b bigint"
_GROUP_SCHEMA = (
    "group_id bigint, min_hash bigint, bytes bigint, ids array<bigint>, labels array<bigint>, "
    "matrix struct<sizes: array<bigint>, shingles: binary, bits: binary>, prefixes array<array<bigint>>, "
    "shared array<bigint>"
)
_SIZE_FILTER_SQL = "size <= other_largest AND other_size <= largest"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    texts_per_group: int = TEXTS_PER_GROUP,
    chunk_bytes: int = CHUNK_BYTES,
    shelf_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Cluster documents into connected components, linking those with a Jaccard similarity of at least ``percent``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms a
    single shingle. Shingles are compared by 64-bit hash. For each input row, returns ``doc_id``, ``digest`` (of
    the text), ``n_shingles``, ``component_id`` (the smallest id in the component) and ``is_representative``,
    which is true for one (id, text) pair per component.

    Null or blank texts never match. Rows with duplicate ids are treated as separate documents. ``component_id``
    is null only if every id in the component is null. Texts are never truncated, so memory use is proportional
    to text length. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    shingle_sets = find_shared_shingles(docs, shingle_words, percent, chunk_bytes)
    groups = _groups(shingle_sets, percent, texts_per_group)
    postings = _find_shared_postings(groups, percent)

    intra_group_edges = groups.selectExpr(
        "inline(arrays_zip(ids, labels)) AS (a, b)"
    ).where("a <> b")
    roots = _find_component_roots(
        intra_group_edges.union(
            _find_similarity_edges(
                *_plan_hub_probes(postings, groups, shelf_bytes), groups, percent
            )
        )
    )
    probe_plan = _plan_cross_component_probes(
        _add_component_root(postings, roots), groups, shelf_bytes
    )
    cross_component_edges = store(
        _find_similarity_edges(*probe_plan, _relabel_groups(groups, roots), percent),
        "links",
    )
    if not cross_component_edges.isEmpty():
        roots = _find_component_roots(cross_component_edges.union(roots))

    texts = _add_component_root(shingle_sets, roots).selectExpr(
        "digest", "size AS n_shingles", "root"
    )
    members = docs.select("doc_id", text_digest().alias("digest"))
    members = store(
        join_lookups(members, Lookup(["digest"], texts), spread_by=["digest"]),
        "members",
    )
    doc_key = F.expr("struct(doc_id IS NULL AS unnamed, doc_id, digest)")
    representatives = members.groupBy("root").agg(F.min(doc_key).alias("head"))
    representative_key = F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(
        doc_key
    )
    return join_lookups(
        members, Lookup(["root"], representatives), spread_by=["digest"]
    ).select(
        "doc_id",
        "digest",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == doc_key).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``, with all its columns.

    Ties between rows with the same id and text go to the row whose other columns sort first when cast to a string.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, percent)
    representative_keys = (
        clusters.where("is_representative")
        .selectExpr("struct(doc_id, digest) AS key")
        .distinct()
    )
    keyed = docs.select(
        F.struct("doc_id", text_digest().alias("digest")).alias("key"),
        F.struct("*").alias("row"),
    )
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    return (
        keyed.groupBy("key")
        .agg(first_row)
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def _groups(shingle_sets: DataFrame, percent: int, texts_per_group: int) -> DataFrame:
    sort_keys = ("min_hash", "size", "text_id")
    candidates = shingle_sets.where("min_hash IS NOT NULL").select(*sort_keys, "shared")
    ordered = candidates.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return store(
        map_partitions(
            ordered,
            partial(_split_into_groups, percent, texts_per_group),
            _GROUP_SCHEMA,
        ),
        "groups",
    )


def _split_into_groups(
    percent: int, texts_per_group: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    members, group_bytes = [], 0
    for batch in split_batches(batches):
        group_rows = []
        for row in rows_of(batch):
            if members and (
                row[0] != members[0][0]
                or len(members) == texts_per_group
                or group_bytes >= _BYTES_PER_GROUP
            ):
                group_rows.append(_build_group_row(members, percent))
                members, group_bytes = [], 0
            members.append(row)
            group_bytes += len(row[-1])
        yield columns_of(group_rows)
    if members:
        yield columns_of([_build_group_row(members, percent)])


def _build_group_row(members: list[tuple], percent: int) -> tuple:
    """Build a ``_GROUP_SCHEMA`` row, including each member's prefix for prefix filtering.

    A prefix holds enough of a text's rarest shingles that the prefixes of any two similar texts must overlap.
    """
    min_hashes, sizes, ids, packed_shingles = zip(*members)
    shingle_sets = [np.frombuffer(buffer, np.int64) for buffer in packed_shingles]
    group = TokenGroup.of(ids, sizes, shingle_sets)
    components = DisjointSet()
    group.connect(group, percent, components)
    labels = list(map(components.root_of, ids))
    group_bytes = group.shingles.nbytes + group.holds.size // 8 + 16 * len(ids)
    prefixes = [
        shingles[: len(shingles) - (percent * size - 1) // 100]
        for shingles, size in zip(shingle_sets, sizes)
    ]
    return (
        ids[0],
        min_hashes[0],
        group_bytes,
        ids,
        labels,
        group.packed(),
        prefixes,
        [len(shingles) for shingles in shingle_sets],
    )


def _find_shared_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Return postings for prefix shingles that occur in multiple groups, each joined to the shingle's hub.

    The hub is the group of the smallest text containing the shingle. ``largest`` is the maximum size of a
    set that the text can match if this is their first common shingle. For any similar pair, the smaller
    text satisfies ``size <= largest`` at that shingle.
    """
    explode_texts_sql = "inline(arrays_zip(ids, matrix.sizes, shared, prefixes)) AS (text_id, size, shared, prefix)"
    max_size_sql = (
        f"{100 + percent} * (shared - passed) DIV {percent} - size AS largest"
    )
    postings = (
        groups.selectExpr("group_id", explode_texts_sql)
        .selectExpr("*", "posexplode(prefix) AS (passed, shingle)")
        .selectExpr("shingle", "group_id", "text_id", "size", max_size_sql)
    )
    hubs = postings.groupBy("shingle").agg(
        F.expr(
            "min(IF(size <= largest, struct(size, group_id, largest), NULL)) AS hub"
        ),
        F.expr("min(group_id) < max(group_id) AS is_contested"),
    )
    hubs = hubs.where("is_contested AND hub IS NOT NULL").selectExpr(
        "shingle",
        "hub.group_id AS other_group",
        "hub.size AS other_size",
        "hub.largest AS other_largest",
    )
    return store(
        inner_join_lookup(postings, Lookup(["shingle"], hubs), spread_by=["text_id"]),
        "postings",
    )


def _assign_buckets(
    group_ids: DataFrame, groups: DataFrame, shelf_bytes: int
) -> DataFrame:
    """Assign a bucket (``shelf``) to each group in ``group_ids``, keeping groups with the same MinHash adjacent."""
    selected = groups.select("group_id", "min_hash", "bytes").join(
        group_ids.distinct(), "group_id"
    )
    partitioned = selected.repartitionByRange("min_hash", "group_id").withColumn(
        "slice", F.spark_partition_id()
    )
    byte_offset_sql = (
        "sum(bytes) OVER (PARTITION BY slice ORDER BY min_hash, group_id) - bytes"
    )
    bucket_sql = (
        f"shiftleft(bigint(slice), 32) + ({byte_offset_sql}) DIV {shelf_bytes} AS shelf"
    )
    return store(partitioned.selectExpr("group_id", bucket_sql), "shelves")


def _plan_hub_probes(
    postings: DataFrame, groups: DataFrame, shelf_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket assignments of the hub groups, and the groups that probe each bucket."""
    candidates = postings.where(f"{_SIZE_FILTER_SQL} AND group_id <> other_group")
    hub_probes = store(candidates.select("group_id", "other_group").distinct(), "hubs")
    buckets = _assign_buckets(
        hub_probes.selectExpr("other_group AS group_id"), groups, shelf_bytes
    )
    return buckets, join_lookups(
        hub_probes, Lookup(["other_group"], buckets), spread_by=["group_id"]
    )


def _plan_cross_component_probes(
    postings: DataFrame, groups: DataFrame, shelf_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket assignments and probes for shingles that span multiple components.

    Postings are aggregated by (shingle, group) on the probe side and by (shingle, bucket) on the index side. An
    aggregated row keeps its ``root`` only if all its postings share it. Groups are joined to per-component aggregates
    before being joined to individual buckets, which avoids a self-join within a large component.
    """
    aggregations = (
        F.min("size").alias("size"),
        F.max("largest").alias("largest"),
        F.expr(
            "IF(count(root) = count(*) AND min(root) = max(root), min(root), NULL) AS root"
        ),
    )
    group_postings = store(
        postings.groupBy("shingle", "group_id").agg(*aggregations), "cells"
    )
    cross_component_shingles = (
        group_postings.groupBy("shingle")
        .agg(*aggregations)
        .where("root IS NULL")
        .select("shingle")
    )
    group_postings = store(
        inner_join_lookup(
            group_postings,
            Lookup(["shingle"], cross_component_shingles),
            spread_by=["group_id"],
        ),
        "cells",
    )
    index_postings = group_postings.where("size <= largest")
    buckets = _assign_buckets(index_postings.select("group_id"), groups, shelf_bytes)

    index_columns = (
        "shingle",
        "struct(root) AS other",
        "size AS other_size",
        "largest AS other_largest",
    )
    bucket_postings = (
        index_postings.join(buckets, "group_id")
        .groupBy("shingle", "shelf")
        .agg(*aggregations)
    )
    components = (
        bucket_postings.groupBy("shingle", "root")
        .agg(*aggregations[:2])
        .selectExpr(*index_columns)
    )
    candidates = group_postings.join(components, "shingle").where(
        f"coalesce(root <> other.root, true) AND {_SIZE_FILTER_SQL}"
    )
    probes = candidates.select(*group_postings.columns, "other").join(
        bucket_postings.selectExpr(*index_columns, "shelf"), ["shingle", "other"]
    )
    return buckets, probes.where(_SIZE_FILTER_SQL)


def _relabel_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    members = _add_component_root(
        groups.selectExpr("group_id", "posexplode(ids) AS (place, text_id)"), roots
    )
    labels = members.groupBy("group_id").agg(
        F.expr("sort_array(collect_list(struct(place, root))).root AS labels")
    )
    return groups.drop("labels").join(labels, "group_id", "left")


def _find_similarity_edges(
    buckets: DataFrame, probes: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return similarity edges between query groups and indexed groups. Hot buckets are salted to limit skew."""
    probes = store(probes.select("group_id", "shelf").distinct(), "visits")
    active_groups = groups.join(
        probes.union(buckets).select("group_id").distinct(), "group_id"
    )
    active_groups = store(
        active_groups.select("group_id", "bytes", "labels", "matrix"), "involved"
    )
    salt_counts = (
        probes.join(active_groups, "group_id")
        .groupBy("shelf")
        .agg(F.ceil(F.sum("bytes") / BUCKET_BYTES).alias("lanes"))
    )
    index_side = buckets.join(salt_counts, "shelf").withColumn(
        "number", F.expr("explode(sequence(0, lanes - 1))")
    )
    probe_side = join_lookups(
        probes, Lookup(["shelf"], salt_counts), spread_by=["group_id"]
    ).withColumn("number", F.expr("pmod(xxhash64(group_id), lanes)"))
    columns = ("array(shelf, number) AS lane", "group_id", "labels", "matrix")
    sides = [
        side.join(active_groups, "group_id").selectExpr(*columns)
        for side in (index_side, probe_side)
    ]
    return map_groups(sides, "lane", partial(_search_bucket, percent), _EDGE_SCHEMA)


def _search_bucket(percent: int, shelf: pa.Table, visitors: pa.Table) -> Sequence:
    indexed_groups, query_groups = (
        {
            group_id: TokenGroup.unpacked(labels, **matrix)
            for _, group_id, labels, matrix in rows_of(side)
        }
        for side in (shelf, visitors)
    )
    matrix = TokenGroupMatrix(indexed_groups)
    components = DisjointSet()
    for group_id, queries in query_groups.items():
        for group in matrix.candidates(group_id, queries, percent):
            queries.connect(group, percent, components)
    return columns_of(components.links())


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return store(connected_components(edges), "roots")


def _add_component_root(texts: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookups(texts, Lookup(["text_id"], roots), spread_by=["text_id"])
    return joined.withColumn("root", F.coalesce("root", "text_id"))
