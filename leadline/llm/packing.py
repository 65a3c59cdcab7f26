"""Best-fit packing of documents into training sequences, in bulk-synchronous rounds.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Each round range-sorts the pending chunks together with the gaps (remaining capacity) of
the open sequences, by descending size. In that order, assignment reduces to bracket matching: gaps open
brackets and chunks close them, so each chunk matches the smallest gap that fits it and was not taken by a
larger chunk. Matching pairs share a nesting level, which is derived from a row's rank among rows of the
same size, so all chunks are matched in parallel. The gaps are then updated for the next round.

Only row counts per size and slice are collected to the driver. The number of rounds depends on the size
distribution, not on the number of chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from leadline.llm.slices import range_partition_and_sort
from leadline.llm.tasks import columns_of, map_partitions, split_batches, store
from leadline.llm.tokens import encoder_for, resolve_vocabulary_file

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

_GAP, _WAITING, _PLACED = 0, 1, 2
# Larger batches benefit more from repeated words, but encoding needs 20x the batch size in memory.
_ENCODED_BYTES = 4 << 20


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks of ``capacity`` tokens.

    Only the first chunk of a document can be shorter. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). Null or empty text
    produces only ``end_id``. Each row is encoded in full as one document, even if its ID is null or duplicated.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    path = resolve_vocabulary_file(tokenizer_file)

    def chunk_document(doc_id: object, encoded: pa.LargeListScalar) -> Iterator[tuple]:
        ids = encoded.values.to_numpy().astype("<u4").tobytes() + end_id.to_bytes(
            4, "little"
        )
        n_tokens = len(ids) // 4
        for chunk_index, end in enumerate(
            range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[4 * start : 4 * end]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches, _ENCODED_BYTES):
            documents = zip(
                batch["doc_id"].to_pylist(), encoder_for(path).encode(batch["text"])
            )
            yield columns_of(
                chunk for document in documents for chunk in chunk_document(*document)
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return map_partitions(docs.select("doc_id", "text"), encode_partition, schema)


def pack_best_fit(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, filling each sequence contiguously from 0.

    Ties on length are broken by input order. Both columns are null if the length is null or outside
    ``[1, capacity]``. Existing columns with these names are overwritten. Empty input returns an empty DataFrame.
    """
    indexed_df = store(
        chunks_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
        ),
        "pieces",
    )
    state_df = indexed_df.where(F.col("row.length").between(1, capacity)).selectExpr(
        f"{_WAITING} AS kind",
        "bigint(row.length) AS size",
        "id",
        "bigint(NULL) AS sequence_id",
        "bigint(NULL) AS offset",
    )
    placement_dfs, n_sequences = [], 0
    while True:
        state_df = store(
            range_partition_and_sort(state_df, F.desc("size"), "kind", "id"), "packing"
        )
        placement_dfs.append(
            state_df.where(F.col("kind") == _PLACED).select(
                "id", "sequence_id", "offset"
            )
        )
        state_df = state_df.where(F.col("kind") != _PLACED)
        runs = state_df.groupBy("size", "kind", "slice").agg(
            F.min("index").alias("first"), F.count("*").alias("rows")
        )
        runs = sorted(runs.collect(), key=lambda run: (run.slice, run.first))
        if not any(run.kind == _WAITING for run in runs):
            break
        new_sequence_ids = range(
            n_sequences, n_sequences + _count_sequences_needed(runs, capacity)
        )
        state_df = _run_packing_round(state_df, runs, new_sequence_ids, capacity)
        n_sequences = new_sequence_ids.stop
    joined_df = indexed_df.join(reduce(DataFrame.union, placement_dfs), "id", "left")
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def _count_sequences_needed(runs: list[Row], capacity: int) -> int:
    """Return the number of new sequences needed for the largest chunks that have no matching gap.

    Smaller chunks are deferred so they can fill the gaps these leave. A chunk only loses a gap to one at
    least as large, so an unmatched chunk longer than half the largest gap would not fit later either.
    """
    run_depths = _compute_nesting_depths(
        runs, max(run.size for run in runs if run.kind == _WAITING)
    ).to_pylist()
    unmatched = [
        (run.size, count)
        for run, nesting in zip(runs, run_depths)
        if run.kind == _WAITING
        and (count := run.rows - (nesting["depth"] - nesting["floor"])) > 0
    ]
    max_length = max(unmatched, default=[capacity])[0]
    max_gap = max((run.size for run in runs if run.kind == _GAP), default=0)
    per_sequence = capacity // max_length
    size_cutoff = max(
        max_gap // 2,
        capacity // (per_sequence + 1) if per_sequence < 4 else 3 * max_length // 4,
    )
    return math.ceil(
        sum(
            Fraction(count, capacity // size)
            for size, count in unmatched
            if size > size_cutoff
        )
    )


def _run_packing_round(
    state_df: DataFrame, runs: list[Row], new_sequence_ids: range, capacity: int
) -> DataFrame:
    """Match pending chunks to gaps and return the updated state.

    Each gap opens one bracket per copy of the longest chunk it can hold, with a minimum of one.
    """
    spark = state_df.sparkSession
    pending_sizes = [run.size for run in runs if run.kind == _WAITING]
    new_gap_run = Row(
        size=capacity,
        kind=_GAP,
        slice=-1,
        first=new_sequence_ids.start,
        rows=len(new_sequence_ids),
    )
    new_gaps_df = spark.range(new_sequence_ids.start, new_sequence_ids.stop).selectExpr(
        "id", "id AS index", f"{_GAP} AS kind", f"{capacity}L AS size", "-1 AS slice"
    )
    depths_df = spark.createDataFrame(
        _compute_nesting_depths([new_gap_run, *runs], max(pending_sizes))
    )
    levels_df = (
        state_df.unionByName(new_gaps_df, allowMissingColumns=True)
        .join(F.broadcast(depths_df), ["size", "kind", "slice"])
        .withColumn(
            "top",
            F.expr(
                f"depth + IF(kind = {_GAP}, brackets * (index - first + 1), first - index) - 1"
            ),
        )
    )
    brackets_df = levels_df.where("top >= floor").selectExpr(
        "kind",
        "size",
        "id",
        "explode(sequence(greatest(top - brackets + 1, floor), top)) AS level",
    )
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), "kind")
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    matched_df = (
        brackets_df.withColumns(
            {
                "sequence_id": F.lag("id").over(level_window),
                "room": F.lag("size").over(level_window),
            }
        )
        .where(F.col("kind") == _WAITING)
        .withColumns(
            {
                "rest": F.col("room") - F.sum("size").over(sequence_window),
                "next": F.lead("id").over(sequence_window),
            }
        )
    )
    # Emit a placement for each chunk. The last chunk of a sequence also emits the remaining gap.
    updates_df = matched_df.selectExpr(
        f"""stack(2, {_PLACED}, size, id, sequence_id, {capacity} - rest - size,
                     {_GAP}, IF(next IS NULL, rest, 0), sequence_id, NULL, NULL)
            AS (kind, size, id, sequence_id, offset)"""
    )
    return updates_df.union(
        levels_df.where("top < floor").select(*updates_df.columns)
    ).where(F.col("size") >= min(pending_sizes))


def _compute_nesting_depths(runs: list[Row], max_length: int) -> pa.Table:
    """Compute each run's starting nesting ``depth`` and its ``floor``, the lowest level at which it has a match."""
    bracket_counts = [
        max(run.size // max_length, 1) if run.kind == _GAP else 1 for run in runs
    ]
    deltas = (
        run.rows * count if run.kind == _GAP else -run.rows
        for run, count in zip(runs, bracket_counts)
    )
    depths = list(accumulate(deltas, initial=0))
    prefix_min = list(accumulate(depths, min))
    suffix_min = list(accumulate(reversed(depths), min))[::-1]
    floors = [
        suffix_min[i + 1] if run.kind == _GAP else prefix_min[i]
        for i, run in enumerate(runs)
    ]
    run_columns = {
        name: [run[name] for run in runs] for name in ("size", "kind", "slice", "first")
    }
    return pa.table(
        {
            **run_columns,
            "brackets": bracket_counts,
            "depth": depths[:-1],
            "floor": floors,
        }
    )
