"""Detect and remove benchmark contamination in training documents.

Each document's words are streamed through a broadcast suffix automaton of the benchmark items, so the corpus is never
shuffled. A benchmark too large for one automaton is sharded across executors (see ``item_shards``). A Bloom filter of
its windows then rules out most documents, and the remaining candidates are checked against the shards they may match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm import spans
from leadline.llm.item_shards import ItemShards
from leadline.llm.suffix_automaton import SuffixAutomaton
from leadline.llm.tasks import store, make_struct_udf
from leadline.sources.scratch import release

WINDOW_WORDS = 10
# Bytes of item text per automaton. The automaton uses about 100 times that much memory.
AUTOMATON_BYTES = 1 << 20
# Maximum Bloom filter size. Below this cap, the filter uses one byte per byte of item text.
FILTER_BYTES = 64 << 20
# Placeholder for a removed passage. It counts as a word, so the surrounding words do not become adjacent.
OMISSION_MARKER = "[…]"

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    code if _WORD_PATTERN.match(bytes([code])) else ord(" ") for code in range(256)
).lower()
_OVERLAP_SCHEMA = f"n_words bigint, n_hit bigint, hits {spans.SPANS_TYPE}, items array<string>, remainder string"


def words_of(text: str | None) -> list[bytes]:
    """Tokenise text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return (text or "").encode().translate(_NORMALISATION_TABLE).split()


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Add an ``overlap`` struct column describing which words of each ``text`` match a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. A window is an n-gram of ``window_words`` words from an item, or the
    whole item if it is shorter. The struct has ``n_words``, ``n_hit``, ``hits`` (merged word spans), ``items`` (sorted
    ids as strings) and, if there are hits, ``remainder`` (the text with hits replaced by ``OMISSION_MARKER``).

    Null texts have no words, and items without words match nothing. An item with a null id produces hits but is not
    listed, and duplicate ids are listed once. Each document is scanned independently and without truncation. Either
    input may be empty. An existing ``overlap`` column is overwritten.
    """
    spark = docs.sparkSession
    items = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", "text"
    ).distinct()
    total_bytes = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws(' ', item_id, text)) + 1), 0)"
    ).first()[0]
    if total_bytes > automaton_bytes:
        shards = ItemShards.of(
            items, words_of, window_words, math.ceil(total_bytes / automaton_bytes)
        )
        return _find_overlap_sharded(docs, shards, min(total_bytes, filter_bytes))
    tokenised_items = [(item_id, words_of(text)) for item_id, text in items.collect()]
    automaton = spark.sparkContext.broadcast(
        SuffixAutomaton(tokenised_items, window_words)
    )
    return docs.withColumn(
        "overlap",
        make_struct_udf(spark, partial(_scan, automaton), _OVERLAP_SCHEMA)("text"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Replace the passages matched by ``find_overlap`` with ``OMISSION_MARKER``.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``. Clean documents, including
    those with null text, and all other columns are unchanged.
    """
    overlaps = find_overlap(
        docs.select("text", F.struct("*").alias("row")), benchmark, window_words
    )
    retained_docs = overlaps.where(
        F.col("overlap.n_hit") <= max_coverage * F.col("overlap.n_words")
    )
    cleaned_row = F.col("row").withField(
        "text", F.coalesce("overlap.remainder", "row.text")
    )
    return retained_docs.select(cleaned_row.alias("row")).select("row.*")


def _find_overlap_sharded(
    docs: DataFrame, shards: ItemShards, filter_bytes: int
) -> DataFrame:
    """Find overlaps with a sharded benchmark.

    To avoid materialising the corpus, the prefilter runs twice: once to store candidates, once to select clean rows.
    """
    spark = docs.sparkSession
    bloom_filter = spark.sparkContext.broadcast(shards.window_filter(filter_bytes))
    prefilter_udf = make_struct_udf(
        spark,
        partial(_prefilter_texts, bloom_filter),
        f"hashes array<bigint>, clear struct<{_OVERLAP_SCHEMA}>",
    )
    prefiltered = docs.select(
        F.struct("*").alias("row"), prefilter_udf("text").alias("screen")
    ).select("row", "screen.*")
    candidates = (
        prefiltered.where("size(hashes) > 0")
        .drop("clear")
        .withColumn("suspect", F.monotonically_increasing_id())
    )
    candidates = store(candidates, "suspects")

    def with_overlap(df: DataFrame, overlap: Column) -> DataFrame:
        return df.select(
            F.col("row").withField("overlap", overlap).alias("row")
        ).select("row.*")

    joined = candidates.join(
        shards.matches(candidates.select("suspect", "row.text", "hashes")),
        "suspect",
        "left",
    )
    merged = joined.withColumn(
        "merged",
        make_struct_udf(spark, _merge_hits, _OVERLAP_SCHEMA)(
            "row.text", "hits", "items"
        ),
    )
    candidate_overlaps = store(with_overlap(merged, F.col("merged")), "overlaps")
    release(candidates, shards.passages)
    return with_overlap(prefiltered.where("size(hashes) = 0"), F.col("clear")).union(
        candidate_overlaps
    )


def _prefilter_texts(windows: Broadcast, texts: list[str | None]) -> Iterator[tuple]:
    """Yield each text's window hashes that pass the Bloom filter, and the overlap row to use if it has no hits."""
    for words in map(words_of, texts):
        yield np.unique(windows.value.suspected(words)).view(
            np.int64
        ), _build_overlap_row(None, len(words), [], ())


def _scan(automaton: Broadcast, texts: list[str | None]) -> Iterator[tuple]:
    for text in texts:
        words = words_of(text)
        yield _build_overlap_row(text, len(words), *automaton.value.find(words))


def _merge_hits(
    texts: list[str], hits: list[list[dict] | None], items: list[list[str] | None]
) -> Iterator[tuple]:
    for text, doc_hits, doc_items in zip(texts, hits, items):
        yield _build_overlap_row(
            text,
            len(words_of(text)),
            spans.spans_from_structs(doc_hits),
            doc_items or (),
        )


def _build_overlap_row(
    text: str | None, n_words: int, hits: list[spans.Span], items: Iterable[str | None]
) -> tuple:
    hits = spans.merged(hits)
    remainder = _redact_passages(text, hits) if hits else None
    return (
        n_words,
        sum(end - start for start, end in hits),
        hits,
        sorted(set(items) - {None}),
        remainder,
    )


def _redact_passages(text: str, hits: list[spans.Span]) -> str:
    text_bytes = text.encode()
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text_bytes)]
    passage_spans = [
        (word_spans[start][0], word_spans[end - 1][1]) for start, end in hits
    ]
    return (
        OMISSION_MARKER.encode()
        .join(spans.split_around_spans(text_bytes, passage_spans))
        .decode()
    )
