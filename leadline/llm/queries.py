"""Queries that run the corpus operators on a directory of tables, reducing large outputs to counts and digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import (
    chat,
    chat_template,
    decontamination,
    divergence,
    hard_negatives,
    language,
    near_duplicates,
    neighbours,
    packing,
    pieces,
    pii,
    repeats,
    secret_scan,
    sharding,
)
from leadline.llm.tasks import columns_of, map_partitions, split_batches, rows_of
from leadline.sources.scratch import create_scratch_folder

SHARDS = 24
# Embedding ID intervals for sampling nearest-neighbour queries and hard-negative mining anchors.
QUERY_STRIDE = 50
ANCHOR_STRIDE = 100


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus all secret spans, including encoded ones."""
    scanned_df = secret_scan.find_secrets(read_corpus_table(spark, data_dir))
    return _build_span_report(
        scanned_df, "secrets", "size(span.encodings) = 0", secret_scan.PATTERNS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in duplicated 400-byte substrings and a digest of the deduplicated text.

    A 50-word passage is often too short to be removed, so ``n_repeated`` counts bytes using a 256-byte threshold.
    """
    docs = read_corpus_table(spark, data_dir)
    return repeats.remove_repeated_substrings(
        docs, reported_bytes=repeats.REPORTED_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(repeated, 0L, (total, span) -> total + span.end - span.start) AS n_repeated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out())
    profiles = language.fit_language_profiles(docs.where("NOT held_out"))
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1024-token sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token IDs with a checksum."""
    chunks_df = packing.tokenize_and_chunk(docs)
    return packing.pack_best_fit(
        chunks_df.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return decontamination.find_overlap(
        docs.select("doc_id", "text"), benchmark_df
    ).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.items)) AS n_items",
        "sha2(array_join(overlap.items, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    clusters_df = near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of well-formed PII, plus all detected spans."""
    detected_df = pii.detect_pii(
        read_corpus_table(spark, data_dir), pii.train_baseline_model(spark)
    )
    return _build_span_report(
        detected_df, "personal", "span.certain", ("email", "ip", "card", "phone")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and digests for each conversation's training windows."""
    return compute_conversation_digests(
        read_corpus_table(spark, data_dir, "conversations")
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations into windows, then hash the turns and training targets parsed from those windows.

    Hashing is order-dependent, so each conversation's windows are streamed sequentially through a single task.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = (row for batch in split_batches(batches) for row in rows_of(batch))
        digests = (
            (conv_id, *_digest_windows(conv_windows))
            for conv_id, conv_windows in groupby(rows, itemgetter(0))
        )
        return map(columns_of, batched(digests, 1024))

    windows_df = (
        chat.build_chat_windows(turns_df)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return map_partitions(
        windows_df.selectExpr("bigint(conv_id)", "text", "n_repeated", "loss_spans"),
        digest_partition,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, n_windows bigint",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose ID is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 24 shuffled shards with equal row counts, and return a manifest of their contents."""
    sharded_df = sharding.assign_shuffled_shards(
        read_corpus_table(spark, data_dir), SHARDS
    )
    return sharding.write_shards(
        sharded_df, f"{output_dir or create_scratch_folder(spark, 'corpus')}/shards"
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every embedding whose ID is divisible by 100."""
    return mine_anchor_negatives(read_corpus_table(spark, data_dir, "embeddings"))


def mine_anchor_negatives(embeddings_df: DataFrame) -> DataFrame:
    return hard_negatives.mine_hard_negatives(
        embeddings_df, F.col("vec_id") % ANCHOR_STRIDE == 0
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise vocabulary divergence between sources and each source's 200 most overrepresented terms."""
    return divergence.compute_source_divergence(read_corpus_table(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token IDs and decoded text."""
    return pieces.round_trip(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(ids) DIV {pieces.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _build_span_report(
    docs: DataFrame, spans_col: str, base_filter: str, kinds: Iterable[str]
) -> DataFrame:
    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return docs.selectExpr(
        "doc_id",
        f"{spans_col} AS found",
        f"filter({spans_col}, span -> {base_filter}) AS base",
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def _digest_windows(windows: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    targets_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for _, text, n_repeated, loss_spans in windows:
        for role, content in chat_template.parse_turns(text)[n_repeated:]:
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in loss_spans:
            target = chat_template.unescape(text[span["start"] : span["end"]])
            targets_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(text)
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        targets_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
